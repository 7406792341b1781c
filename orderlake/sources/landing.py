"""Landing area: order files under ``source=X/format=Y/date=YYYY-MM-DD/``.

Readers turn a market's files into raw records (the 16 fields as text plus
the file's relative path, the record's 1-based position and the file's
modification time). Text formats are read with an all-text schema and typed
later, so one bad value rejects one record, not a whole file.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.config import FIELD_NAMES, FILE_FIELD_NAMES, MARKET_BY_COUNTRY

CORRUPT = "_corrupt_record"

# Raw-text schema of an order CSV file, positional (header text is ignored).
CSV_SCHEMA = ", ".join(f"`{n}` string" for n in FILE_FIELD_NAMES) + f", {CORRUPT} string"
PARQUET_SCHEMA = ", ".join(f"`{n}` string" for n in FILE_FIELD_NAMES)


def prefix(country: str) -> str:
    """Relative folder of a market's files, e.g. ``source=CHN/format=csv``."""
    m = MARKET_BY_COUNTRY[country]
    return f"source={m.country}/format={m.file_format}"


def relative_path(uri: Column, root: str) -> Column:
    """The file's path relative to the landing root, percent-decoding undone."""
    root_path = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:(//[^/]*)?", "", root.rstrip("/"))
    decoded = F.url_decode(F.regexp_replace(uri, r"\+", "%2B"))
    return F.regexp_replace(decoded, "^.*?" + re.escape(root_path) + "/", "")


def utc_wall_clock(ts: Column) -> Column:
    """An instant as a timestamp without time zone, in UTC."""
    return F.convert_timezone(F.current_timezone(), F.lit("UTC"), ts.cast("timestamp_ntz"))


def _lineage(root: str) -> list[Column]:
    return [
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        utc_wall_clock(F.col("_metadata.file_modification_time")).alias("file_modified"),
    ]


def csv_reader(spark: SparkSession):
    return (
        spark.read.schema(CSV_SCHEMA)
        .option("header", True)
        .option("multiLine", True)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("columnNameOfCorruptRecord", CORRUPT)
        .option("encoding", "UTF-8")
    )


# Most files whose first-row table is broadcast; the file listing gives the count.
BROADCAST_MAX_FILES = 200_000


def number_csv_rows(df: DataFrame, n_files: int) -> DataFrame:
    """Adds ``file_row_number``: the record's position in its file, from 1.

    With ``multiLine`` a file is never split, so its records are read by one
    task, in order, and get consecutive scan ids. Subtracting the file's
    first id numbers the rows without moving them; only one row per file is
    aggregated and joined back, broadcast when the listing has at most
    ``BROADCAST_MAX_FILES`` files.
    """
    scanned = df.withColumn("_scan_id", F.monotonically_increasing_id())
    firsts = scanned.groupBy("file_path").agg(F.min("_scan_id").alias("_first_id"))
    if n_files <= BROADCAST_MAX_FILES:
        firsts = F.broadcast(firsts)
    return (
        scanned.join(firsts, "file_path")
        .withColumn("file_row_number", F.col("_scan_id") - F.col("_first_id") + 1)
        .drop("_scan_id", "_first_id")
    )


def _raw_columns(country: str) -> list[Column]:
    return [F.lit(country).alias("source")]


def read_csv_orders(spark: SparkSession, root: str, country: str = "CHN") -> DataFrame:
    """A market's CSV files (``.csv`` and gzip ``.csv.gz``) as raw records.

    Records whose field count differs from 16 keep their number and carry
    the malformed text in ``_corrupt_record``; the bronze load rejects them.
    """
    df = csv_reader(spark).option("pathGlobFilter", "*.csv*").option("recursiveFileLookup", True).csv(f"{root.rstrip('/')}/{prefix(country)}")
    flat = df.select(*_lineage(root), *[F.col(f"`{label}`").alias(name) for name, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)], F.col(CORRUPT))
    numbered = number_csv_rows(flat, len(df.inputFiles()))
    return numbered.select("file_path", "file_row_number", "file_modified", *_raw_columns(country), *FIELD_NAMES, CORRUPT)


def read_json_orders(spark: SparkSession, root: str, country: str = "FR") -> DataFrame:
    """A market's JSON files, each one array of objects, as raw records.

    Each file is read whole and parsed as ``array<map<string,string>>``, so
    numbers keep their written text and a missing key is NULL. A file that is
    not a complete array gives one record with NULL fields and its text in
    ``_corrupt_record``; an empty array or file gives none.
    """
    text = (
        spark.read.option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.{json,txt}")
        .text(f"{root.rstrip('/')}/{prefix(country)}", wholetext=True)
        .select(*_lineage(root), F.col("value"))
    )
    records = text.withColumn("records", F.from_json("value", "array<map<string,string>>"))
    records = records.filter((F.trim("value") != "") & (F.col("records").isNull() | (F.size("records") > 0)))
    parsed = records.select("*", F.posexplode_outer("records").alias("pos", "rec"))
    return parsed.select(
        "file_path",
        F.coalesce(F.col("pos") + 1, F.lit(1)).cast("bigint").alias("file_row_number"),
        "file_modified",
        *_raw_columns(country),
        *[F.try_element_at("rec", F.lit(label)).alias(name) for name, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)],
        F.when(F.col("rec").isNull(), F.col("value")).alias(CORRUPT),
    )


def read_parquet_orders(spark: SparkSession, root: str, country: str = "US") -> DataFrame:
    """A market's Parquet files (raw, spaced column names) as raw records."""
    df = (
        spark.read.schema(PARQUET_SCHEMA)
        .option("recursiveFileLookup", True)
        .option("pathGlobFilter", "*.parquet")
        .parquet(f"{root.rstrip('/')}/{prefix(country)}")
    )
    return df.select(
        *_lineage(root)[:1],
        (F.col("_metadata.row_index") + 1).alias("file_row_number"),
        *_lineage(root)[1:],
        *_raw_columns(country),
        *[F.col(f"`{label}`").alias(name) for name, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)],
        F.lit(None).cast("string").alias(CORRUPT),
    )


READERS = {"csv": read_csv_orders, "json": read_json_orders, "parquet": read_parquet_orders}


def read_orders(spark: SparkSession, root: str, country: str) -> DataFrame:
    """A market's landed order files as raw records, by the market's file format."""
    return READERS[MARKET_BY_COUNTRY[country].file_format](spark, root, country)


def with_partitions(raw: DataFrame) -> DataFrame:
    """Adds the market and date directory of each record's path."""
    return raw.withColumns(
        {
            "part_source": F.regexp_extract("file_path", r"(?:^|/)source=([^/]*)/", 1),
            "part_date": F.regexp_extract("file_path", r"(?:^|/)date=([^/]*)/", 1).try_cast("date"),
        }
    )


def raw_records(df: DataFrame) -> DataFrame:
    """Only the raw-record columns (drops the corrupt-text column)."""
    return schemas.conform(df, schemas.RAW_RECORDS)
