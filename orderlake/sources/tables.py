"""Reading the source tables of a tables folder (one Parquet file or folder per table)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def order_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw order records: one row per record read from a landed order file."""
    return read_table(spark, tables_dir, "order_records")
