"""Writers of order files into the landing layout, one folder per market, format and date.

Records are grouped by the date directory of their source path and written
with Spark's partitioned writers, so each date becomes one folder. CSV and
Parquet use the built-in writers; JSON is written as one array per file,
built by an aggregation per date and hash bucket, because Spark's JSON writer
emits JSON Lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.config import FIELD_NAMES, FILE_FIELD_NAMES, MARKET_BY_COUNTRY

# Records per written file, so no task or array grows with a busy date.
RECORDS_PER_FILE = 20_000


def _dated(records: DataFrame, country: str) -> DataFrame:
    m = MARKET_BY_COUNTRY[country]
    return records.filter(F.col("source") == m.country).select(
        F.lit(m.country).alias("source"),
        F.lit(m.file_format).alias("format"),
        F.regexp_extract("file_path", r"(?:^|/)date=([^/]*)/", 1).alias("date"),
        "file_path",
        "file_row_number",
        *FIELD_NAMES,
    )


def _spread(d: DataFrame) -> DataFrame:
    """Adds ``_bucket``: a hash bucket within the record's date, about
    ``RECORDS_PER_FILE`` records each.

    The per-date counts are one row per calendar day and are broadcast.
    """
    per_date = d.groupBy("date").agg(F.ceil(F.count(F.lit(1)) / RECORDS_PER_FILE).cast("int").alias("_buckets"))
    return d.join(F.broadcast(per_date), "date").withColumn(
        "_bucket", F.pmod(F.xxhash64("file_path", "file_row_number"), F.col("_buckets"))
    ).drop("_buckets")


def write_csv_orders(records: DataFrame, root: str, country: str = "CHN") -> None:
    """CSV with a header of the 16 field names; commas, quotes and newlines are quoted."""
    d = _spread(_dated(records, country))
    (
        d.repartition("source", "format", "date", "_bucket")
        .sortWithinPartitions("date", "file_path", "file_row_number")
        .select("source", "format", "date", *[F.col(n).alias(label) for n, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)])
        .write.mode("append")
        .partitionBy("source", "format", "date")
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("emptyValue", "")
        .option("encoding", "UTF-8")
        .csv(root)
    )


def write_parquet_orders(records: DataFrame, root: str, country: str = "US") -> None:
    """Parquet with the raw, spaced field names, all text."""
    d = _spread(_dated(records, country))
    (
        d.repartition("source", "format", "date", "_bucket")
        .sortWithinPartitions("date", "file_path", "file_row_number")
        .select("source", "format", "date", *[F.col(n).alias(label) for n, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)])
        .write.mode("append")
        .partitionBy("source", "format", "date")
        .parquet(root)
    )


def write_json_orders(records: DataFrame, root: str, country: str = "FR") -> None:
    """One JSON array of objects per file; NULL fields are left out of an object.

    Each date's records are split into buckets of about
    ``RECORDS_PER_FILE``; each bucket is aggregated into one array and
    written as one text file. Non-ASCII text is written as is.
    """
    d = _spread(_dated(records, country))
    obj = F.to_json(F.struct(*[F.col(n).alias(label) for n, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)]))
    bucketed = d.withColumn("_obj", obj)
    arrays = bucketed.groupBy("source", "format", "date", "_bucket").agg(
        F.concat(F.lit("[\n"), F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("file_path", "file_row_number", "_obj"))), lambda s: s["_obj"]), ",\n"), F.lit("\n]")).alias("value")
    )
    (
        arrays.repartition("source", "format", "date", "_bucket")
        .select("source", "format", "date", "value")
        .write.mode("append")
        .option("maxRecordsPerFile", 1)
        .partitionBy("source", "format", "date")
        .text(root)
    )
