"""Document lengths from flat token files, with blocks smaller than documents."""

from __future__ import annotations

import random
from pathlib import Path

import numpy as np
import pytest

from orderlake.llm.token_files import document_lengths


@pytest.mark.parametrize(("width", "block"), [(2, 7), (4, 64), (2, 1 << 20)])
def test_lengths(spark, tmp_root, width, block):
    rng = random.Random(4)
    want = {}
    for name in ("a", "b", "open", "only-ends", "empty", "cut"):
        lengths = [rng.choice([0, 1, 5, 7, 13, 40]) for _ in range(60)] if name not in ("only-ends", "empty") else [0] * 9 * (name != "empty")
        ids = [x for n in lengths for x in [*(rng.randrange(9) for _ in range(n)), 9]]
        if name == "open":
            ids += [1, 2, 3]
            lengths.append(3)
        Path(tmp_root, name).write_bytes(np.array(ids, f"<u{width}").tobytes() + b"\x09" * (name == "cut"))
        want |= {(name, i): n for i, n in enumerate(lengths)}
    got = document_lengths(spark, tmp_root, 9, width, block).collect()
    assert len(got) == len(want)
    assert {(r.path.rsplit("/", 1)[1], r.place): r.n_tokens for r in got} == want


@pytest.mark.parametrize(("width", "end"), [(2, 0), (2, 0x0909), (4, 0x01000001), (2, 50256)])
def test_files_are_read_in_ranges(spark, tmp_root, width, end):
    rng = random.Random(7)
    near = [end >> 8, end & 0xFF, (end << 8) & 0xFFFF, 0xBBEF, 0x00BF, 7]  # ids that hold parts of the end id
    lengths = [rng.randrange(30) for _ in range(200)]
    lengths[0] = 2
    docs = [[rng.choice([x for x in near if x != end]) for _ in range(n)] for n in lengths]
    docs[0] = [0xBBEF, 0x00BF] if end else [0xBBEF, 0x01BF]  # as 16-bit ids these start like a byte order mark
    Path(tmp_root, "a").write_bytes(np.array([x for d in docs for x in [*d, end]], f"<u{width}").tobytes())
    small = {"spark.sql.files.maxPartitionBytes": "101", "spark.sql.files.openCostInBytes": "1", "spark.sql.sources.binaryFile.maxLength": "1000"}
    old = {k: spark.conf.get(k) for k in small}
    try:
        for k, v in small.items():
            spark.conf.set(k, v)
        got = document_lengths(spark, tmp_root, end, width)
    finally:
        for k, v in old.items():
            spark.conf.set(k, v)
    assert [r.n_tokens for r in sorted(got.collect(), key=lambda r: r.place)] == lengths
