"""Mixing sources to target weights by weighted sampling without replacement.

Every document draws an exponential key divided by its quality weight, and the
smallest keys of a source are its sample (Efraimidis and Spirakis, "Weighted
random sampling with a reservoir", 2006). Sizes are summed in key order up to
the source's budget. A budget above the source's size first takes every document
once or more, and only the rest is sampled.

A source may hold most of the corpus, so its order is built from ranges of the
key: sums per range are added up first, then each range is ordered by itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import spool

MOST_EPOCHS = 3  # times a source may be taken in full
RANGES = 4096  # key ranges per source; each is ordered in one task


def word_count(text: str) -> Column:
    """Words between white space in the whole text; 0 for NULL."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sources: DataFrame, weights: tuple[float, ...], most: int = MOST_EPOCHS) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    Sources in code point order, NULL last, weigh ``weights``, repeated as often
    as needed. Targets share the total size by weight. None exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    """
    in_order = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), in_order % len(weights))
    limit = F.col("source_size") * float(most)
    # Sources reach their limit in order of limit to weight. The first one that
    # can hold its share of what the full ones leave sets the level for the rest.
    filled = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    before = filled.rowsBetween(Window.unboundedPreceding, -1)
    onwards = filled.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = (F.sum("source_size").over(Window.partitionBy()) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / F.sum("weight").over(onwards)
    return (
        sources.withColumn("weight", weight)
        .withColumn("limit", limit)
        .withColumn("level", level)
        .withColumn("place", F.row_number().over(filled))
        .withColumn("found", F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct("place", "level"))).over(Window.partitionBy()))
        .withColumn("level", F.col("found.level"))
        .select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")).alias("target"))
    )


def mix_sources(sized: DataFrame, weights: tuple[float, ...], most: int = MOST_EPOCHS, seed: int = 1) -> DataFrame:
    """How much of each document a mix takes.

    ``sized`` has one row per document: ``doc_id``, ``source``, ``size`` and
    ``quality``, a weight above 0 (others and NULL count as 1). Returns these
    with ``source_size``, ``target`` and ``taken``. ``taken`` is a multiple of
    ``size`` but for one document per source, which the budget cuts; a source's
    sum is its target, rounded down. Keys come from a hash of ``doc_id`` and
    ``seed``, so reruns agree. Documents of size 0 are taken 0 times.
    """
    quality = F.when(F.col("quality") > 0, F.col("quality")).otherwise(1.0)
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id"), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    keyed = spool(
        sized.withColumn("key", -F.log(uniform) / quality).withColumn(
            "range", F.floor((1 - F.exp(-F.col("key"))) * RANGES).cast("int")
        ),
        "keys",
    )
    ranges = keyed.groupBy("source", "range").agg(F.sum("size").alias("range_size"))
    earlier = Window.partitionBy("source").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    targets = source_targets(ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, most)
    ranges = ranges.withColumn("before", F.coalesce(F.sum("range_size").over(earlier), F.lit(0))).alias("r")
    ranges = ranges.join(targets.alias("t"), F.col("r.source").eqNullSafe(F.col("t.source"))).select(
        F.col("r.source").alias("_source"), F.col("range").alias("_range"), "before", "source_size", "target"
    )
    in_range = Window.partitionBy("source", "range").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, -1)
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    rest = F.floor("target") - F.col("epochs") * F.col("source_size")
    so_far = F.col("before") + F.coalesce("within", F.lit(0))
    return (
        keyed.withColumn("within", F.sum("size").over(in_range))
        .join(ranges, F.col("source").eqNullSafe(F.col("_source")) & (F.col("range") == F.col("_range")))
        .withColumn("epochs", epochs)
        .withColumn("part", F.greatest(F.lit(0), F.least("size", rest - so_far)))
        .select(*sized.columns, "source_size", "target", (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))
    )


def written_out(documents: DataFrame, mixed: DataFrame, text: str = "text") -> DataFrame:
    """The rows of the mix: each document as often as it is taken, with ``copy`` counting from 1.

    A copy that the budget cuts holds the first words of the text, joined by spaces.
    A column ``copy`` of ``documents`` is replaced.
    """
    taken = mixed.filter("taken > 0").select(F.col("doc_id").alias("_id"), F.col("taken").alias("_taken"), F.col("size").alias("_size"))
    words = F.regexp_extract_all(F.col(text), F.lit(r"[^\x20\x09-\x0D]+"), F.lit(0))
    rest = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    cut = F.when(rest >= F.col("_size"), F.col(text)).otherwise(F.array_join(F.slice(words, 1, rest.cast("int")), " "))
    return (
        documents.join(taken, F.col("doc_id") == F.col("_id"))
        .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("_taken") / F.col("_size")).cast("int"))))
        .withColumn(text, cut)
        .select(*[c for c in documents.columns if c != "copy"], F.col("_copy").alias("copy"))
    )
