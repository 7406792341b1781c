"""Corpus jobs over a folder of tables: each applies one operator to a whole table."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.llm.collocations import best_phrases
from orderlake.llm.decontamination import benchmark_overlaps
from orderlake.llm.html_text import main_text
from orderlake.llm.importance_sampling import resample
from orderlake.llm.language_id import predict_language, train_language_model
from orderlake.llm.line_dedup import without_repeated_lines
from orderlake.llm.mixing import mix_sources, word_count
from orderlake.llm.secret_scan import secret_spans
from orderlake.llm.similarity_join import similar_groups
from orderlake.llm.substring_dedup import repeated_strings_removed
from orderlake.llm.token_alignment import align_tokens, link_counts
from orderlake.session import spool
from orderlake.sources.tables import read_table

SOURCE_WEIGHTS = (5.0, 2.0, 1.0)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its words, how many of them repeat benchmark text, and of which items."""
    words, overlaps = benchmark_overlaps(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark")
    )
    return contamination_report(words, overlaps)


def contamination_report(words: DataFrame, overlaps: DataFrame) -> DataFrame:
    """One row per document of ``words``, clean ones included, from the overlaps found."""
    overlaps = spool(overlaps, "overlaps")
    so_far = Window.partitionBy("doc_id").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.greatest("start", F.coalesce(F.max("stop").over(so_far), F.lit(0)))
    hits = (
        overlaps.select("doc_id", "start", "stop")
        .distinct()
        .withColumn("new", F.greatest(F.col("stop") - covered, F.lit(0)))
        .groupBy("doc_id")
        .agg(F.sum("new").alias("n_hit"))
    )
    items = (
        overlaps.filter(F.col("item_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    none = F.array().cast("array<string>")
    return (
        words.join(hits, "doc_id", "left")
        .join(items, "doc_id", "left")
        .select(
            "doc_id",
            "n_words",
            n_hit.alias("n_hit"),
            F.size(F.coalesce("items", none)).cast("long").alias("n_items"),
            F.sha2(F.array_join(F.coalesce("items", none), ","), 256).alias("items_sha256"),
            (n_hit > 0).alias("contaminated"),
        )
    )


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its predicted language, from a model that never saw a fifth of the documents."""
    documents = read_table(spark, tables_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train_language_model(documents.filter(~held_out), "doc_id", "text", "lang")
    found = documents.select("doc_id", held_out.alias("held_out"), predict_language("text", model).alias("found"))
    return found.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"), "found.accepted"
    )


def quality_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its log weight, its sample key, and whether the sample keeps it."""
    _, least, keys = resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
    kept = F.lit(True) if least is None else F.col("sample_key") >= least
    return keys.select("doc_id", F.col("weight").alias("log_weight"), "sample_key", kept.alias("kept"))


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many of its words a mix by source weights 5, 2, 1, repeating, takes."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", F.when(F.col("quality") == 0, 0.5).alias("quality"))
    sized = read_table(spark, tables_dir, "documents").select("doc_id", "source", word_count("text").alias("size"))
    mixed = mix_sources(sized.join(labels, "doc_id", "left"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken", "source")


def similar_document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: the size of its set of word sequences and the group of similar documents it is in."""
    return similar_groups(read_table(spark, tables_dir, "documents"))


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: its text without lines that repeat earlier ones, and how many went."""
    found = without_repeated_lines(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", "n_lines", "n_removed", "text")


def page_articles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page: its article's text and length."""
    pages = main_text(read_table(spark, tables_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def repeated_string_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many bytes repeat strings of earlier documents, and a digest of the rest."""
    found = repeated_strings_removed(read_table(spark, tables_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.stop - s.start)
    return found.select(
        F.col("id").alias("doc_id"),
        "n_bytes",
        removed.alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: how many secrets of each known form it holds, and where these and random-looking keys stand."""
    found = secret_spans(read_table(spark, tables_dir, "documents"))
    known = F.filter("spans", lambda s: s.kind != "random")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s.kind == kind)).cast("long")

    def listed(spans: Column | str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.stop.cast("string"))), ",")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed("spans").alias("spans"),
    )


def collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per language: the 2,000 phrases that stand out most from what their parts suggest."""
    best = best_phrases(read_table(spark, tables_dir, "documents"))
    counts = {"n": "a", "l": "l", "r": "r", "total": "n", "score": "score"}
    return best.select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", *[F.col(c).cast("long").alias(name) for c, name in counts.items()]
    )


def aligned_tokens(spark: SparkSession, tables_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Per document: how two tokenizers' tokens correspond, and how usual its links are in the corpus.

    ``tokenizers`` is the folder of the tokenizer files; by default TOKENIZER_DIR names it.
    """
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    documents = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    aligned = align_tokens(documents, f"{folder}/byte_bpe_50k.json", f"{folder}/piece_bpe_32k.model")

    digest = F.when(F.col("alignment") != "", F.sha2("alignment", 256)).otherwise("")
    rows = spool(aligned.select("doc_id", "n_a", "n_b", digest.alias("groups_sha256"), "links"), "alignment")
    # Bounded by the bytes of both vocabularies, under a million rows.
    usual = F.broadcast(link_counts(rows.select(F.inline("links"))))
    linked = rows.select("doc_id", F.inline("links")).join(usual, ["a", "b"])
    sums = linked.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_links"), F.count_if("best").alias("n_best"), F.sum("n").alias("count_sum"))
    zero = F.lit(0).cast("long")
    return rows.join(sums, "doc_id", "left").select(
        "doc_id",
        "n_a",
        "n_b",
        F.coalesce("n_links", zero).alias("n_groups"),  # Each group has one link.
        *[F.coalesce(c, zero).alias(c) for c in ("n_links", "n_best", "count_sum")],
        "groups_sha256",
    )
