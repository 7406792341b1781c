"""Similar groups against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import pytest

from orderlake.llm.similarity_join import similar_groups


def expected(rows, words, percent):
    sets, root = {}, {}
    for key, text in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(w[i : i + words]) for i in range(max(1, len(w) - words + 1))} if w else set()
        root[key] = key

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    keys = sorted(sets)
    for i, a in enumerate(keys):
        for b in keys[i + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k)) for k in keys}


def made_up_rows():
    """Invented texts: families of edited copies, a passage many share, and odd ones."""
    rng = random.Random(3)
    word = lambda: f"w{rng.randrange(5000)}"
    passage = [word() for _ in range(30)]
    texts = [None, "", "  \t", "one", "ONE", "one two", "a b c d", "A b\nc d", "x " * 300, "x " * 90]
    for size in (12, 40, 90, 200, 400):
        base = [word() for _ in range(size)]
        for _ in range(35):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 25)):
                copy[rng.randrange(size)] = word()
            texts.append(" ".join(copy))
    texts += [" ".join(passage + [word() for _ in range(rng.randrange(20))]) for _ in range(60)]
    texts += [" ".join(word() for _ in range(50)) for _ in range(30)]
    rng.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize(("words", "percent"), [(4, 85), (5, 80)])
def test_matches_all_pairs(spark, words, percent):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, 0, "y") for r in rows], "doc_id long, text string, n int, token string")
    got = similar_groups(df.repartition(4), words=words, percent=percent).collect()
    assert len(got) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected(rows, words, percent)


def test_texts_inside_longer_ones(spark):
    rng = random.Random(6)
    rows = []
    for i in range(60):  # 64 sequences of four words, all among the 75 of the longer text
        words = [f"t{i}w{rng.randrange(10**9)}" for _ in range(78)]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:67]))]
    got = similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {k: (64 if k % 2 else 75, k - k % 2) for k, _ in rows}


def test_empty_table(spark):
    assert not similar_groups(spark.createDataFrame([], "doc_id long, text string")).collect()
