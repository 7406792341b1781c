"""Files of the landing area: listing them without reading, and reading only chosen ones.

Files come as other systems write them: CSV whose header may say anything, JSON arrays
with numbers, and Parquet whose whole numbers turn into floating point where a value is
missing. All fields become text, as in :mod:`orderlake.sources.landing`.
"""

from __future__ import annotations

import re
from functools import reduce
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.config import FIELD_NAMES, FILE_FIELD_NAMES
from orderlake.sources.landing import CORRUPT, csv_reader, relative_path, utc_wall_clock

# Texts that stand for a missing value in CSV files.
MISSING = ("", "null")

# Types under which a file may store these fields; all others are text, or floating point for amounts.
WHOLE_NUMBERS = ("Quantity", "Price per Unit", "Total Price")
AMOUNTS = ("Order Amount", "GST")


def landing_files(spark: SparkSession, root: str) -> DataFrame:
    """One row per file under ``root``, with size and time, from the file listing alone.

    Columns: file_path (relative), source, format, part_date (NULL outside a date
    folder), file_name, size_bytes, modified_at. Names that begin with a dot or an
    underscore are left out, as Spark does not list them.
    """
    found = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(exactly(root))
    listed = found.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        F.col("length").alias("size_bytes"),
        utc_wall_clock(F.col("modificationTime")).alias("modified_at"),
    )
    return with_folders(listed.unionByName(_empty_files(found, listed, root)))


def with_folders(files: DataFrame) -> DataFrame:
    """Add what a file's relative path says to ``file_path``, ``size_bytes`` and ``modified_at``."""

    def folder(key: str) -> Column:
        return F.nullif(F.regexp_extract("file_path", rf"(?:^|/){key}=([^/]*)/", 1), F.lit(""))

    return files.select(
        "file_path",
        folder("source").alias("source"),
        folder("format").alias("format"),
        folder("date").try_cast("date").alias("part_date"),
        F.regexp_extract("file_path", "([^/]*)$", 1).alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def _empty_files(found: DataFrame, listed: DataFrame, root: str) -> DataFrame:
    """Files without a byte: Spark's scans skip them, so only its list of inputs names them."""
    spark, jvm = found.sparkSession, found.sparkSession._jvm
    inputs, rows = found._jdf.inputFiles(), []
    if len(inputs) > listed.count():
        names = jvm.org.apache.hadoop.util.StringUtils.join("\n", inputs).split("\n")
        uris = spark.createDataFrame([(name,) for name in names], "uri string").withColumn("file_path", relative_path(F.col("uri"), root))
        conf = spark._jsc.hadoopConfiguration()
        for uri, path in uris.join(listed, "file_path", "left_anti").select("uri", "file_path").collect():
            file = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uri))
            rows.append((path, 0, file.getFileSystem(conf).getFileStatus(file).getModificationTime()))
    empty = spark.createDataFrame(rows, "file_path string, size_bytes long, millis long")
    return empty.select("file_path", "size_bytes", utc_wall_clock(F.timestamp_millis("millis")).alias("modified_at"))


def exactly(path: str) -> str:
    """``path`` for a reader, with no character of it acting as a pattern."""
    return re.sub(r"([][{}*?\\])", r"\\\1", path)


def _locations(root: str, paths: list[str]) -> list[str]:
    return [exactly(f"{root.rstrip('/')}/{path}") for path in paths]


def _records(df: DataFrame, root: str, country: str, number: Column, fields: list[Column], corrupt: Column) -> DataFrame:
    return df.select(
        relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
        number.cast("long").alias("number"),
        F.lit(country).alias("source"),
        *[field.cast("string").alias(name) for field, name in zip(fields, FIELD_NAMES)],
        corrupt.alias(CORRUPT),
    )


def _csv(spark: SparkSession, root: str, paths: list[str], country: str) -> DataFrame:
    fields = [F.when(~F.col(f"`{name}`").isin(*MISSING), F.col(f"`{name}`")) for name in FILE_FIELD_NAMES]
    read = csv_reader(spark).csv(_locations(root, paths))
    # A multi-line file is read by one task from first to last record.
    return _records(read, root, country, F.monotonically_increasing_id(), fields, F.col(CORRUPT))


def _json(spark: SparkSession, root: str, paths: list[str], country: str) -> DataFrame:
    texts = spark.read.text(_locations(root, paths), wholetext=True).select("value", "_metadata")
    parsed = texts.filter(F.trim("value") != "").withColumn("records", F.from_json("value", "array<map<string,string>>"))
    rows = parsed.filter(F.col("records").isNull() | (F.size("records") > 0)).select("*", F.posexplode_outer("records").alias("at", "record"))
    fields = [F.try_element_at("record", F.lit(name)) for name in FILE_FIELD_NAMES]
    return _records(rows, root, country, F.coalesce("at", F.lit(0)), fields, F.when(F.col("record").isNull(), F.col("value")))


def _parquet(spark: SparkSession, root: str, paths: list[str], country: str) -> DataFrame:
    """Each file is read under the one set of types that fits it; under the others it gives no rows."""
    variants = [dict.fromkeys(FILE_FIELD_NAMES, "string")]
    for types in product(("bigint", "double"), repeat=len(WHOLE_NUMBERS)):
        variants.append(variants[0] | dict.fromkeys(AMOUNTS, "double") | dict(zip(WHOLE_NUMBERS, types)))
    parts = []
    for types in variants:
        schema = ", ".join(f"`{name}` {kind}" for name, kind in types.items())
        read = spark.read.schema(schema).option("ignoreCorruptFiles", True).parquet(*_locations(root, paths))
        fields = [F.col(f"`{name}`") for name in FILE_FIELD_NAMES]
        parts.append(_records(read, root, country, F.col("_metadata.row_index"), fields, F.lit(None).cast("string")))
    return reduce(DataFrame.unionByName, parts)


_READERS = {"csv": _csv, "json": _json, "parquet": _parquet}


def read_files(spark: SparkSession, root: str, paths: list[str], country: str, file_format: str) -> DataFrame:
    """Raw records of the given files of one market and format.

    ``number`` rises with a record's position in its file: by one, from 0, or in CSV
    files from any start. A JSON file that is no complete array gives one record with
    its text in ``_corrupt_record``, as a CSV record with too few or too many fields
    does. A broken Parquet file gives no record (see :func:`broken_parquet`).
    """
    return _READERS[file_format](spark, root, paths, country)


def broken_parquet(spark: SparkSession, root: str, paths: list[str]) -> list[str]:
    """Those of ``paths`` that do not end as a Parquet file does, for files that gave no records."""
    if not paths:
        return []
    read = spark.read.format("binaryFile").load(_locations(root, paths))
    ends = read.select(relative_path(F.col("_metadata.file_path"), root).alias("file_path"), F.expr("right(hex(content), 8)").alias("end"))
    return [r.file_path for r in ends.filter(F.col("end") != b"PAR1".hex().upper()).collect()]
