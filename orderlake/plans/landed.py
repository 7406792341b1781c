"""Keeping a warehouse up to date with a landing area of files.

A run compares the list of files with the log of file versions already read, and opens
only new or changed ones. Their records go to bronze, rejects and the log, and the
orders they touch are merged into silver; then all of it is published at once. A run
that breaks off leaves nothing behind that readers or the next run would see.

Silver lies in hash buckets of the order, and a merge rewrites only the buckets that new
records fall into. Buckets double in number when they outgrow ``ROWS_PER_BUCKET``, so
the work for a small batch does not grow with the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.config import MARKET_BY_COUNTRY
from orderlake.plans import bronze, silver
from orderlake.plans.quality import order_files
from orderlake.session import spool
from orderlake.sources.files import broken_parquet, landing_files, read_files
from orderlake.sources.landing import CORRUPT
from orderlake.versions import VersionedWarehouse

FILES_PER_RUN = 10_000  # file names that the session's driver handles at once
FEWEST_BUCKETS = 16
ROWS_PER_BUCKET = 1_000_000


def unread(files: DataFrame, wh: VersionedWarehouse) -> DataFrame:
    """Order files of which no load has read this version; a new time makes a new version."""
    return order_files(files).join(wh.read("file_log"), ["file_path", "modified_at"], "left_anti")


def load_files(wh: VersionedWarehouse, root: str, files: Sequence[Row]) -> list[Row]:
    """Read the given files (file_path, source, format, modified_at, size_bytes) into bronze, rejects and log.

    Each input file is parsed once. Returns the log's new rows. A broken JSON or Parquet
    file counts as one rejected record.
    """
    stray = [f for f in files if f.source not in MARKET_BY_COUNTRY]
    if stray:
        raise ValueError(f"unknown market {stray[0].source!r} in {stray[0].file_path}")
    spark, by_kind = wh.spark, {}
    for f in files:
        by_kind.setdefault((f.source, f.format), []).append(f.file_path)
    raw = spool(reduce(DataFrame.unionByName, [read_files(spark, root, paths, *kind) for kind, paths in by_kind.items()]), "landed")
    # At most FILES_PER_RUN rows each.
    versions = F.broadcast(spark.createDataFrame([(f.file_path, f.modified_at) for f in files], "file_path string, file_modified timestamp_ntz"))
    first = F.broadcast(raw.groupBy("file_path").agg(F.min("number").alias("first")))
    records = (
        raw.join(versions, "file_path").join(first, "file_path").withColumn("file_row_number", F.col("number") - F.col("first") + 1).drop("number", "first")
    )
    counts = {
        r.file_path: r
        for r in bronze.with_failure(records).groupBy("file_path").agg(F.count(F.lit(1)).alias("n"), F.count("_failed_field").alias("rejected")).collect()
    }
    silent = [f.file_path for f in files if f.format == "parquet" and f.size_bytes and f.file_path not in counts]
    broken = set(broken_parquet(spark, root, silent))
    log = []
    for f in files:
        n, rejected = (counts[f.file_path].n, counts[f.file_path].rejected) if f.file_path in counts else (0, 0)
        log.append(Row(file_path=f.file_path, modified_at=f.modified_at, source=f.source, accepted=n - rejected, rejected=rejected + (f.file_path in broken)))
    start = wh.reserve_keys(sum(r.n for r in counts.values()))
    wh.append(bronze.accepted(records, None, start), "bronze")
    unreadable = [(f.file_path, 1, f.source, CORRUPT, None, f.modified_at) for f in files if f.file_path in broken]
    wh.append(bronze.rejects(records).unionByName(spark.createDataFrame(unreadable, schemas.REJECTS)), "bronze_rejects")
    wh.append(spark.createDataFrame(log, schemas.FILE_LOG), "file_log")
    return log


def _bucket(buckets: int) -> Column:
    return F.pmod(F.xxhash64("country", "order_id"), F.lit(buckets))


def _place(folder: str) -> tuple[int, int]:
    """How many buckets there were when a silver folder was written, and which one it holds."""
    buckets, bucket = folder.rsplit("=", 1)[1].split("-")
    return int(buckets), int(bucket)


def merge_silver(wh: VersionedWarehouse, new_rows: DataFrame, rates: DataFrame) -> int:
    """Merge new bronze rows into silver; returns how many buckets were rewritten.

    The result equals silver computed over all of bronze, if ``rates`` are those that the
    stored rows were converted with (else see :func:`rebuild_silver`).
    """
    held = wh.folders["silver"]
    before = buckets = _place(held[0])[0] if held else FEWEST_BUCKETS
    while wh.count("silver") > buckets * ROWS_PER_BUCKET:
        buckets *= 2
    touched = {r[0] for r in silver.settled(new_rows).select(_bucket(before)).distinct().collect()}
    if not touched:
        return 0
    replaced = [f for f in held if buckets != before or _place(f)[1] in touched]
    merged = silver.upsert(wh.read_folders("silver", replaced), new_rows, rates)
    placed = schemas.conform(merged, schemas.SILVER_STORED).withColumn("bucket", F.format_string(f"{buckets}-%d", _bucket(buckets)))
    folder = wh.new_folder("silver")
    placed.repartition("bucket").write.partitionBy("bucket").parquet(f"{wh.root}/{folder}")
    written = [f"{folder}/bucket={r.bucket}" for r in wh.spark.read.parquet(f"{wh.root}/{folder}").select("bucket").distinct().collect()]
    wh.folders["silver"] = [f for f in held if f not in replaced] + sorted(written)
    return len(written)


def rebuild_silver(wh: VersionedWarehouse, rates: DataFrame) -> int:
    """Compute silver anew from all of bronze, as new rates require; returns the number of buckets."""
    wh.folders["silver"] = []
    return merge_silver(wh, wh.read("bronze"), rates)


def take(wh: VersionedWarehouse, root: str, files: DataFrame, rates: DataFrame) -> list[Row]:
    """Load those of ``files`` that no load has read, oldest first, and publish after each ``FILES_PER_RUN``."""
    wh.reopen()
    log = []
    while chosen := unread(files, wh).orderBy("modified_at", "file_path").limit(FILES_PER_RUN).collect():
        log += load_files(wh, root, chosen)
        merge_silver(wh, wh.read_folders("bronze", wh.folders["bronze"][-1:]), rates)
        wh.publish()
    return log


def refresh(wh: VersionedWarehouse, root: str, rates: DataFrame) -> list[Row]:
    """Bring bronze and silver up to date with the files under ``root``; returns what was read, file by file.

    Without new or changed files, no data file is opened.
    """
    return take(wh, root, landing_files(wh.spark, root), rates)
