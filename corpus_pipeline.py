"""From raw documents to a training mix, in five stages.

Each stage takes what the one before it kept. ``run`` writes every stage's
result as Parquet in the shared checkpoint folder and reads it back, so a lost
executor never costs more than the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontamination import benchmark_overlaps
from orderlake.llm.importance_sampling import resample
from orderlake.llm.line_dedup import without_repeated_lines
from orderlake.llm.mixing import mix_sources, word_count, written_out
from orderlake.llm.queries import SOURCE_WEIGHTS
from orderlake.llm.similarity_join import similar_groups
from orderlake.session import spool
from orderlake.sources.tables import read_table


def keep_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that resemble those labelled good and not toxic."""
    sample_key, least, _ = resample(docs, read_table(spark, tables_dir, "labels"))
    return docs if least is None else docs.filter(sample_key >= least)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that repeat earlier ones; those made up of such lines go."""
    found = without_repeated_lines(docs)
    changed = F.col("n_removed") > 0
    return (
        found.filter(~changed | F.col("text").rlike(r"\S"))
        .withColumn("n_chars", F.when(changed, F.length("text").cast(docs.schema["n_chars"].dataType)).otherwise(F.col("n_chars")))
        .select(docs.columns)
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group that shares at least 80% of its five-word sequences."""
    groups = similar_groups(docs, words=5, percent=80)
    copies = groups.filter("component_id <> doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti")


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without any passage of the benchmark."""
    _, overlaps = benchmark_overlaps(docs, read_table(spark, tables_dir, "benchmark"))
    return docs.join(overlaps.select("doc_id").distinct(), "doc_id", "left_anti")


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The training mix: documents as often as their source's target asks, numbered by ``copy``.

    Where a source is sampled, documents labelled as low quality weigh half.
    """
    low = read_table(spark, tables_dir, "labels").filter("quality = 0").select("doc_id", F.lit(0.5).alias("quality")).distinct()
    sized = docs.select("doc_id", "source", word_count("text").alias("size")).join(low, "doc_id", "left")
    return written_out(docs, mix_sources(sized, SOURCE_WEIGHTS))


STAGES = [
    ("quality classifier", keep_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate documents", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_text),
    ("source mix", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the documents table."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = spool(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
