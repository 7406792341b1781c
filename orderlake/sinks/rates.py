"""Export of the daily rate table as a single CSV file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas


def write_rates_csv(rates: DataFrame, path: str) -> None:
    """One CSV file with a header, rows in ascending date order, replacing any earlier export.

    The table has one row per calendar day, so a single output file is small;
    ``orderBy`` range-partitions by date and ``coalesce(1)`` concatenates the
    sorted ranges in order.
    """
    (
        schemas.conform(rates, schemas.RATES)
        .orderBy("date")
        .coalesce(1)
        .write.mode("overwrite")
        .option("header", True)
        .csv(path)
    )


def read_rates_csv(spark: SparkSession, path: str) -> DataFrame:
    """The exported file read back in file order, with ``line`` its 1-based data line."""
    df = spark.read.schema(schemas.RATES).option("header", True).csv(path)
    pos = df.withColumn("_pos", F.monotonically_increasing_id())
    # One file of one row per day: a single ordered window is small.
    return pos.select(
        F.row_number().over(Window.orderBy("_pos")).cast("bigint").alias("line"), *schemas.columns(schemas.RATES)
    )
