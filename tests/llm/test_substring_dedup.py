"""Removed strings against a search of every string in all earlier documents."""

from __future__ import annotations

import random

import numpy as np
import pytest

from orderlake.llm.substring_dedup import _earlier, _range_of, _runs, repeated_strings_removed


def expected(rows, length):
    seen, out = set(), {}
    for doc, text in sorted(rows):
        data = (text or "").encode()
        strings = [data[i : i + length] for i in range(len(data) - length + 1)]
        gone = {j for i, s in enumerate(strings) if s in seen for j in range(i, i + length)}
        seen.update(strings)
        spans = sum(j - 1 not in gone for j in gone)
        out[doc] = (len(data), len(gone), spans, bytes(b for j, b in enumerate(data) if j not in gone))
    return out


@pytest.mark.parametrize("shard_bytes", [4000, 1 << 22])
def test_matches_search(spark, shard_bytes):
    # Made-up texts from shared pieces, with repeats inside a text, non-ASCII letters and odd rows.
    rng = random.Random(2)
    pieces = ["".join(rng.choice("abcé ") for _ in range(rng.randrange(10, 90))) for _ in range(30)]
    rows = [(i * 3 - 50, "".join(rng.choice(pieces) for _ in range(rng.randrange(1, 7)))) for i in range(150)]
    rows += [(900, None), (901, ""), (902, "x" * 400), (903, "x" * 49), (904, "x" * 50), (905, rows[4][1]), (906, "\0" * 60)]
    df = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, shard int")
    got = repeated_strings_removed(df.repartition(3), shard_bytes=shard_bytes).collect()
    assert len(got) == len(rows)
    found = {r.id: (r.n_bytes, sum(s.stop - s.start for s in r.spans), len(r.spans), bytes(r.kept)) for r in got}
    assert found == expected(rows, 50)


def test_empty_table(spark):
    assert not repeated_strings_removed(spark.createDataFrame([], "doc_id long, text string")).collect()


def test_strings_of_few_runs():
    text = np.frombuffer(bytes(range(100)), np.uint8)
    texts = np.stack([text, np.where(np.arange(100) == 55, 0, text), text[::-1]])
    masks = _earlier(texts, np.array([1, 2, 3]), np.array([30, 30, 30]), 50)
    assert masks.tolist() == [0, 0b111111, 0]


def test_ranges_of_anchors_are_even():
    data = np.random.default_rng(3).integers(0, 256, 400_000).astype(np.uint8)
    anchors = _runs(data, np.array([0, len(data)]), 50)[0]
    sizes = np.bincount(_range_of(anchors, 64), minlength=64)
    assert sizes.max() < 1.5 * sizes.mean()
