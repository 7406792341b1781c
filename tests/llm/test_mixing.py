"""Source mixing: targets against a step-by-step division, and what each document gives."""

from __future__ import annotations

import math

import pytest

from orderlake.llm.mixing import mix_sources, source_targets, word_count, written_out


def filled(sizes, weights, most):
    """Hand out the total by weight, hold what reaches its limit, and share the excess again."""
    left, total, out = dict(enumerate(sizes)), float(sum(sizes)), {}
    while left:
        share = {i: total * weights[i % len(weights)] / sum(weights[j % len(weights)] for j in left) for i in left}
        full = [i for i in left if share[i] > most * sizes[i]]
        if not full:
            return {**out, **share}
        for i in full:
            out[i] = float(most * left.pop(i))
            total -= out[i]
    return out


@pytest.mark.parametrize("sizes", [[100, 2000, 30, 0, 500, 500, 1], [7], [10, 10, 10, 10], [0, 0], [1, 1000, 1, 1]])
def test_targets(spark, sizes):
    rows = [(f"s{i}" if i < len(sizes) - 1 else None, n) for i, n in enumerate(sizes)]
    got = source_targets(spark.createDataFrame(rows, "source string, source_size long"), (5.0, 2.0, 1.0)).collect()
    want = filled(sizes, (5.0, 2.0, 1.0), 3)
    names = [r[0] for r in rows]
    assert {r.source: r.target for r in got} == pytest.approx({names[i]: t for i, t in want.items()})


def test_taken_meets_targets_and_favours_quality(spark):
    # Made-up documents: one large source, small ones, and rows without source, words or a usable weight.
    rows = [(i, "big" if i % 3 else f"s{i % 5}", 1 + i % 50, 10.0 if i % 2 else 0.1) for i in range(3000)]
    rows += [(5000, None, 40, None), (5001, None, 0, -1.0), (5002, "empty", 0, 1.0)]
    df = spark.createDataFrame(rows, "doc_id long, source string, size long, quality double")
    got = mix_sources(df.repartition(5), (5.0, 2.0, 1.0)).collect()
    assert len(got) == len(rows)
    assert got and sorted(got) == sorted(mix_sources(df.repartition(2), (5.0, 2.0, 1.0)).collect())
    for source in {r.source for r in got}:
        own = [r for r in got if r.source == source]
        assert sum(r.size for r in own) == own[0].source_size
        assert sum(r.taken for r in own) == math.floor(own[0].target)
        assert sum(r.size > 0 and r.taken % r.size > 0 for r in own) <= 1
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    big = [r for r in got if r.source == "big"]
    share = lambda good: sum(r.taken for r in big if (r.quality > 1) == good) / sum(r.size for r in big if (r.quality > 1) == good)
    assert share(True) > 1.5 * share(False)


def test_written_out(spark):
    docs = spark.createDataFrame([(1, "a b  c", "x"), (2, None, "x"), (3, " d e", "x")], "doc_id long, text string, source string")
    mixed = spark.createDataFrame([(1, 3, 7), (2, 0, 0), (3, 2, 2)], "doc_id long, size long, taken long")
    got = sorted((r.doc_id, r.copy, r.text) for r in written_out(docs, mixed).collect())
    assert got == [(1, 1, "a b  c"), (1, 2, "a b  c"), (1, 3, "a"), (3, 1, " d e")]
    assert [r.n for r in docs.select(word_count("text").alias("n")).collect()] == [3, 0, 2]


def test_written_mix_of_documents_with_clashing_names(spark):
    documents = spark.createDataFrame([(1, "a b c", 9, 9), (2, None, 9, 9)], "doc_id long, text string, taken int, copy int")
    sized = documents.select("doc_id", word_count("text").alias("size"))
    mixed = sized.selectExpr("doc_id", "size", "size * 2 - 1 as taken")
    got = written_out(documents, mixed).orderBy("copy")
    assert (got.columns, [tuple(r) for r in got.collect()]) == (documents.columns, [(1, "a b c", 9, 1), (1, "a b", 9, 2)])


def test_mix_of_an_empty_table_and_of_repeated_rows(spark):
    schema = "doc_id long, source string, size long, quality double"
    assert mix_sources(spark.createDataFrame([], schema), (1.0,)).collect() == []
    twice = mix_sources(spark.createDataFrame([(7, "s", 10, 1.0)] * 2, schema), (1.0,)).collect()
    assert [(r.source_size, r.taken) for r in twice] == [(20, 10)] * 2
