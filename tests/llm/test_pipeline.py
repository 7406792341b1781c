"""The pipeline on a small table with NULLs and repeated rows."""

from __future__ import annotations

import corpus_pipeline
from orderlake.sources.tables import read_table
from tests.conftest import data_dir


def test_stages_keep_columns_and_drop_copies(spark):
    tables = str(data_dir() / "sf0.001")
    docs = read_table(spark, tables, "documents")
    mixed = corpus_pipeline.run(spark, tables)
    assert mixed.columns == [*docs.columns, "copy"]
    kept = mixed.select("doc_id").distinct()
    assert 0 < kept.count() <= docs.count() and kept.join(docs, "doc_id", "left_anti").isEmpty()
    assert mixed.filter("copy > 3").isEmpty()


def test_mix_draws_low_quality_less_often(spark, tmp_root):
    docs = spark.range(1800).selectExpr("id as doc_id", "'one two three' as text", "concat('s', id % 3) as source")
    spark.range(1800).selectExpr("id as doc_id", "int(id % 2) as quality", "0 as toxic").write.parquet(f"{tmp_root}/labels.parquet")
    drawn = corpus_pipeline.mix(spark, docs, tmp_root).filter("source = 's2'")
    good = drawn.filter("doc_id % 2 = 1").count()
    assert 0 < drawn.count() - good < 0.75 * good
