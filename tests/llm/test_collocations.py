"""Collocations against counts made phrase by phrase in memory."""

from __future__ import annotations

import random
import re
from collections import Counter

from orderlake.llm import collocations
from orderlake.llm.collocations import best_phrases, scored


def phrases_of(text, longest):
    lower = "".join(c.lower() if c.isascii() else c for c in text or "")
    for piece in re.split("[.,;:!?\n-\r]", lower):
        words = re.findall("[^ \t]+", piece)
        for n in range(1, longest + 1):
            for i in range(len(words) - n + 1):
                yield tuple(words[i : i + n])


def best_in_memory(rows, top, least, longest):
    counts, totals = {}, Counter()
    for text, lang in rows:
        lang = lang or "und"
        for phrase in phrases_of(text, longest):
            counts.setdefault(lang, Counter())[phrase] += 1
            totals[lang] += len(phrase) == 1
    out = []
    for lang, f in counts.items():
        candidates = {p: n for p, n in f.items() if len(p) > 1 and n >= least}
        found = []
        for p, a in candidates.items():
            if any(q != p and f" {' '.join(p)} " in f" {' '.join(q)} " and n >= a for q, n in candidates.items()):
                continue
            score, k = min((1000 * a * totals[lang] // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), f[p[:k]], f[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(2)
    words = ["a", "b", "c", "New", "york", "\u00c9t\u00e9", "\U0001f600", "x\u00a0y"]
    ends = [" ", " ", " ", "\t", "  ", ". ", ",", "\n", " \r\n"]
    rows = [("".join(rng.choice(words) + rng.choice(ends) for _ in range(rng.randrange(80))), rng.choice(["en", "fr", None])) for _ in range(60)]
    rows += [(None, "en"), ("", "en"), (" . \t,", "xx"), ("a " * 3000, "en"), ("one two three four five six. " * 30, "fr")]
    return rows + rows[:5]


def test_matches_counts_in_memory(spark):
    rows = made_up_rows()
    df = spark.createDataFrame(rows, "text string, lang string").repartition(3)
    for top, least, longest in ((2000, 4, 5), (7, 10, 3)):
        got = best_phrases(df, top=top, least=least, longest=longest)
        assert sorted(map(tuple, got.collect())) == best_in_memory(rows, top, least, longest)


def test_scores_are_exact_beyond_64_bits(spark):
    n, left, right, total = 3_000_000_000_001, 4_000_000_000_037, 5_000_000_000_011, 9_000_000_000_000_001
    words = spark.createDataFrame([("en", "p", left), ("en", "q", right)], "lang string, phrase string, n long")
    phrase = spark.createDataFrame([("en", "p q", n)], "lang string, phrase string, n long")
    totals = spark.createDataFrame([("en", total)], "lang string, total long")
    assert scored(phrase, [words, phrase], totals).first().score == 1000 * n * total // (left * right)


def test_empty_table_and_clashing_names(spark):
    schema = "text string, lang string, piece int, position int, id int, phrase string"
    assert best_phrases(spark.createDataFrame([], schema)).collect() == []
    row = ("p q. " * 3, None, 1, 1, 1, "z")
    got = best_phrases(spark.createDataFrame([row] * 2, schema), least=6)
    assert [tuple(r) for r in got.collect()] == [("und", 1, "p q", 6, 6, 6, 12, 2000)]


def test_occurrence_joins_need_no_shuffle(spark, tmp_root, monkeypatch):
    stored = []
    write = collocations._stored
    monkeypatch.setattr(collocations, "_stored", lambda rows, name: stored.append(write(rows, name)) or stored[-1])
    collocations.frequent_phrases(spark.createDataFrame(made_up_rows(), "text string, lang string"), least=4, longest=3)
    with collocations.joins_within_buckets(spark):
        plan = collocations.next_to_each_other(stored[0])._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Exchange" not in plan
