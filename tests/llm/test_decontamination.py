"""Benchmark overlaps against a search of every ten-word window."""

from __future__ import annotations

import hashlib
import random
import re

from orderlake.llm.decontamination import benchmark_overlaps
from orderlake.llm.queries import contamination_report

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(documents, items):
    windows = {}
    for item, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(tuple(w[i : i + 10]), set()).add(item)
    lengths = {len(w) for w in windows}
    out = {}
    for doc, text in documents:
        w, hit, found = words(text), set(), set()
        for n in lengths:
            for i in range(len(w) - n + 1):
                if (key := tuple(w[i : i + n])) in windows:
                    hit.update(range(i, i + n))
                    found |= windows[key]
        ids = ",".join(sorted(map(str, found)))
        out[doc] = (len(w), len(hit), len(found), hashlib.sha256(ids.encode()).hexdigest(), bool(hit))
    return out


def made_up_rows():
    """Invented texts over a small vocabulary, so that chance matches and repeats occur."""
    rng = random.Random(11)
    some = lambda n, vocabulary=60: " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
    long = [some(40) for _ in range(6)]
    items = [(f"q{i}", t) for i, t in enumerate(long)]
    items += [("q-copy", long[0]), ("short", "one two Three"), ("single", "uniqueword"), ("five", "a b c d e")]
    items += [("ten", some(10)), ("none", None), ("blank", " .,! "), ("same", "z " * 30), ("nine", some(9))]
    documents = [(0, None), (1, ""), (2, "..."), (3, "ONE, two -- three!"), (4, "z " * 500), (5, "z " * 9)]
    documents += [(6, "a b c d e f"), (7, "é uniqueword"), (8, items[-5][1]), (9, some(3000, 4))]
    for i in range(10, 200):
        source = rng.choice(long).split()
        a = rng.randrange(30)
        cut = source[a : a + rng.randrange(5, 25)]
        documents.append((i, f"{some(rng.randrange(30))} {', '.join(cut).upper()} {some(rng.randrange(30))}"))
    return documents, items


def test_matches_every_window(spark):
    documents, items = made_up_rows()
    d = spark.createDataFrame([(*r, 1, "x") for r in documents], "doc_id long, text string, gram int, id string")
    b = spark.createDataFrame([(*r, 2) for r in items + items[:3]], "item_id string, text string, gram int")
    got = contamination_report(*benchmark_overlaps(d.repartition(3), b))
    assert {r[0]: tuple(r[1:]) for r in got.collect()} == expected(documents, items)


def test_empty_tables(spark):
    documents, items = made_up_rows()
    d = spark.createDataFrame(documents, "doc_id long, text string")
    b = spark.createDataFrame(items, "item_id string, text string")
    assert not contamination_report(*benchmark_overlaps(d.limit(0), b)).collect()
    clean = contamination_report(*benchmark_overlaps(d, b.limit(0))).collect()
    assert len(clean) == len(documents) and not any(r.contaminated for r in clean)
