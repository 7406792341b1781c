"""Daily series: align currencies by date, add missing days, carry values forward.

Rate series have one row per day and currency, a few hundred rows a year,
so the per-currency windows here are small by construction.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import date_spine


def align_by_date(long: DataFrame, key_col: str, value_col: str, keys: Sequence[str], names: Sequence[str]) -> DataFrame:
    """Pivot a long series (date, key, value) to one column per key, aligned by date.

    Identical repeated rows count once; two different values for one key and
    date raise an error.
    """
    distinct = long.select("date", key_col, value_col).distinct()
    conflicts = distinct.groupBy("date", key_col).agg(F.count(F.lit(1)).alias("n"))
    checked = distinct.join(conflicts, ["date", key_col], "inner").select(
        "date",
        key_col,
        F.when(F.col("n") == 1, F.col(value_col))
        .otherwise(F.raise_error(F.concat(F.lit("conflicting values for "), F.col(key_col), F.lit(" on "), F.col("date").cast("string"))))
        .alias(value_col),
    )
    wide = checked.groupBy("date").pivot(key_col, list(keys)).agg(F.first(value_col))
    return wide.select("date", *[F.col(k).cast(long.schema[value_col].dataType).alias(n) for k, n in zip(keys, names)])


def densify(wide: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """One row per calendar day between the least and greatest date, inclusive.

    Days present keep their values and get ``quoted = true``; added days have
    NULL values. The bounds are computed on executors and the spine is built
    from them with ``sequence``; nothing is collected.
    """
    bounds = wide.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = bounds.select(date_spine(F.col("lo"), F.col("hi")).alias("date"))
    present = wide.withColumn("quoted", F.lit(True))
    return (
        spine.join(present, "date", "left")
        .select("date", *value_cols, F.coalesce(F.col("quoted"), F.lit(False)).alias("quoted"))
    )


def to_long(wide: DataFrame, value_cols: Sequence[str], labels: Sequence[str], key_col: str, value_col: str) -> DataFrame:
    """Unpivot ``value_cols`` into (date, key, value) rows."""
    return wide.unpivot("date", list(value_cols), key_col, value_col).replace(
        dict(zip(value_cols, labels)), subset=[key_col]
    )


def forward_fill(long: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Carry each key's last non-NULL value forward in date order.

    Adds ``filled``: true when the value comes from an earlier day. Leading
    days before a key's first value stay NULL.
    """
    w = Window.partitionBy(key_col).orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return long.select(
        key_col,
        "date",
        F.last(value_col, ignorenulls=True).over(w).alias(value_col),
        (F.col(value_col).isNull() & F.last(value_col, ignorenulls=True).over(w).isNotNull()).alias("filled"),
    )


def as_of(dates: DataFrame, wide: DataFrame, value_cols: Sequence[str]) -> DataFrame:
    """For each of ``dates`` (column ``date``), each series' last value on or before it.

    Only days that are asked for or have a value are looked at, not every day between.
    Adds ``<column>_since``, the day the value is from. Days after the last day of
    ``wide`` have no values, and days before a series' first value none of it. There is
    one row per distinct day, so the ordered window is small.
    """
    asked = dates.select("date").filter(F.col("date").isNotNull()).distinct().withColumn("asked", F.lit(True))
    days = wide.select("date", *value_cols).join(asked, "date", "full")
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    onwards = Window.orderBy("date").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    known = F.greatest(*[F.col(c).isNotNull().cast("int") for c in value_cols])
    found = [F.last(c, ignorenulls=True).over(upto).alias(c) for c in value_cols]
    since = [F.last(F.when(F.col(c).isNotNull(), F.col("date")), ignorenulls=True).over(upto).alias(f"{c}_since") for c in value_cols]
    filled = days.select("date", "asked", F.max(known).over(onwards).alias("covered"), *found, *since)
    return filled.filter("asked").select("date", *[F.when(F.col("covered") == 1, F.col(c)).alias(c) for c in filled.columns[3:]])
