"""Surrogate keys: unique integers that continue after the largest key issued.

A global ``row_number()`` would pull every row through one task. Both
strategies here number rows in parallel and only bring a small table of
group sizes together, so the result does not depend on how the data is
split across tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import bounded
from orderlake.session import spool

# Fewest hash buckets used to spread rows for numbering; more are used when
# the session has more shuffle partitions, so numbering keeps every task busy.
MIN_BUCKETS = 512


def _bucket_count(df: DataFrame) -> int:
    setting = df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")
    return max(MIN_BUCKETS, int(setting) if setting.isdigit() else MIN_BUCKETS)


def _offsets(sizes: DataFrame, group: str, size: str) -> DataFrame:
    """Cumulative start offset of each group, ordered by ``group``.

    ``sizes`` has one row per group (files or hash buckets), a small table,
    so the unpartitioned running sum is cheap.
    """
    w = Window.orderBy(group).rowsBetween(Window.unboundedPreceding, -1)
    return sizes.select(group, F.coalesce(F.sum(size).over(w), F.lit(0)).cast("bigint").alias("_offset"))


def keys_by_position(
    df: DataFrame, group_col: str, position_col: str, start: int | Column, key: str, sizes: DataFrame | None = None
) -> DataFrame:
    """Key rows that carry a unique position within a group (a row in a file).

    key = start + (sum of the largest positions of earlier groups) + position.
    Only one row per group is moved; the rows themselves are not shuffled.
    ``sizes`` (group_col, _size) holds the largest position of each group, if the caller
    has them; else ``df`` is computed once for them and once for its rows.
    Requires (group_col, position_col) to be unique and positions >= 1.
    """
    if sizes is None:
        sizes = spool(df.groupBy(group_col).agg(F.max(position_col).alias("_size")), "sizes")
    offsets = bounded(_offsets(sizes, group_col, "_size"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return df.join(offsets, group_col, "inner").withColumn(
        key, (start_col.cast("bigint") + F.col("_offset") + F.col(position_col).cast("bigint"))
    ).drop("_offset")


def keys_by_order(
    df: DataFrame,
    order_cols: Sequence[str],
    start: int | Column,
    key: str,
    buckets: int | None = None,
) -> DataFrame:
    """Key arbitrary rows: distinct integers above ``start``.

    Rows are spread over a fixed number of hash buckets of ``order_cols``,
    numbered inside their bucket in ``order_cols`` order, and offset by the
    sizes of earlier buckets. The bucket-size table has at most ``buckets``
    rows and is broadcast. Equal ``order_cols`` still get distinct keys.
    """
    buckets = buckets or _bucket_count(df)
    hashed = [F.col(c) for c in order_cols]
    bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*hashed), F.lit(buckets)).cast("int"))
    w = Window.partitionBy("_bucket").orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    numbered = bucketed.withColumn("_pos", F.row_number().over(w))
    sizes = bucketed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_size"))
    offsets = F.broadcast(_offsets(sizes, "_bucket", "_size"))
    start_col = start if isinstance(start, Column) else F.lit(start)
    return (
        numbered.join(offsets, "_bucket", "inner")
        .withColumn(key, start_col.cast("bigint") + F.col("_offset") + F.col("_pos").cast("bigint"))
        .drop("_bucket", "_pos", "_offset")
    )


def max_key(df: DataFrame, key: str) -> int:
    """Largest key in ``df``, 0 when empty. Reads one column."""
    row = df.agg(F.max(key).alias("m")).first()
    return int(row["m"]) if row is not None and row["m"] is not None else 0
