"""Streaming ingest: order files become bronze rows exactly once.

A file stream source keeps, in its checkpoint, the set of files it has
taken; each micro-batch is typed and keyed like a batch load and written by
``foreachBatch`` into its own folder ``bronze/ingest_batch=<stream>-<id>/``
in overwrite mode. A micro-batch replayed after a crash (written but not yet
committed) rewrites the same folder with the same keys, because the range of
keys reserved for it is on record. Rejected records go to
``bronze_rejects`` the same way.

Silver can be maintained in the same micro-batch: the batch's new settled
rows are merged into silver, rewriting only the countries they touch.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.operators.joins import bounded
from orderlake.plans import bronze, silver
from orderlake.warehouse import Warehouse

BATCH_COL = "ingest_batch"

#: Most micro-batches that waiting files are taken in. Each costs several jobs, however
#: small it is, and rewrites the silver rows of the countries it touches.
BACKLOG_BATCHES = 8


def files_per_batch(waiting: int, least: int = 1) -> int:
    """How many files a micro-batch takes at most, if ``waiting`` files are there when the stream starts.

    With a fixed number, the time for a backlog grows with the square of its files.
    """
    return max(least, -(-waiting // BACKLOG_BATCHES))


def record_stream(spark: SparkSession, path: str, max_files: int = 1) -> DataFrame:
    """Stream of raw-record files (Parquet, lineage in columns), oldest file first."""
    return (
        spark.readStream.schema(schemas.RAW_RECORDS)
        .option("maxFilesPerTrigger", max_files)
        .option("latestFirst", False)
        .parquet(path)
    )


def write_batch(
    wh: Warehouse,
    raw: DataFrame,
    batch: str,
    skip: DataFrame | None = None,
) -> DataFrame:
    """Type, key and write one micro-batch of raw records; returns its accepted rows.

    ``skip`` lists file paths loaded before (an earlier run's log); their
    records are ignored. Writing is an overwrite of the batch's own folder.
    """
    if skip is not None:
        raw = raw.join(bounded(skip.select("file_path").distinct()), "file_path", "left_anti")
    raw = raw.persist()
    files = bronze.file_sizes(raw).persist()
    start = wh.reserve_keys(files.agg(F.sum("size")).first()[0] or 0, batch)
    accepted = bronze.accepted(raw, None, start, files)
    (
        schemas.conform(accepted, schemas.BRONZE)
        .write.mode("overwrite")
        .partitionBy("country")
        .parquet(f"{wh.path('bronze')}/{BATCH_COL}={batch}")
    )
    (
        schemas.conform(bronze.rejects(raw), schemas.REJECTS)
        .write.mode("overwrite")
        .partitionBy("source")
        .parquet(f"{wh.path('bronze_rejects')}/{BATCH_COL}={batch}")
    )
    files.unpersist()
    raw.unpersist()
    return wh.spark.read.schema(schemas.BRONZE).parquet(f"{wh.path('bronze')}/{BATCH_COL}={batch}")


def merge_into_silver(wh: Warehouse, new_rows: DataFrame, rates: DataFrame) -> None:
    """Merge new bronze rows into silver; only touched countries are rewritten.

    The merged partitions are staged first, because an overwrite must not
    read from its own target. Re-merging rows already in silver (same key)
    changes nothing.
    """
    touched = [r["country"] for r in new_rows.filter(silver.is_settled()).select("country").distinct().collect()]
    if not touched:
        return
    current = wh.read("silver")
    merged = silver.upsert(current, new_rows, rates).filter(F.col("country").isin(touched))
    staged = f"{wh.root}/_staging/silver-{uuid.uuid4().hex[:8]}"
    schemas.conform(merged, schemas.SILVER_STORED).write.partitionBy("country").parquet(staged)
    wh.overwrite_partitions(wh.spark.read.schema(schemas.SILVER_STORED).parquet(staged), "silver")


def batch_handler(
    wh: Warehouse,
    stream_name: str,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
    skip: DataFrame | None = None,
    rates: DataFrame | None = None,
    after: Callable[[Warehouse, DataFrame], None] | None = None,
):
    """The ``foreachBatch`` function: bronze write, optional silver merge and follow-up."""

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        batch = f"{stream_name}-{batch_id:012d}"
        new_rows = write_batch(wh, finish(batch_df), batch, skip)
        if rates is not None:
            merge_into_silver(wh, new_rows, rates)
        if after is not None:
            after(wh, new_rows)

    return handle


def run_available(
    stream: DataFrame,
    handler,
    checkpoint: str,
) -> None:
    """Process every file available now, then stop; a rerun takes only new files."""
    q = (
        stream.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def refresh_daily_revenue(wh: Warehouse, new_rows: DataFrame) -> None:
    """Recompute settled dollar revenue per country and day for the countries a batch touched."""
    touched = [r["country"] for r in new_rows.filter(silver.is_settled()).select("country").distinct().collect()]
    if not touched:
        return
    s = wh.read("silver").filter(F.col("country").isin(touched) & F.col("order_date").isNotNull())
    daily = s.groupBy("country", "order_date").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("us_total_order_amount").cast("decimal(20,2)").alias("revenue_usd")
    )
    staged = f"{wh.root}/_staging/daily-{uuid.uuid4().hex[:8]}"
    daily.write.partitionBy("country").parquet(staged)
    wh.overwrite_partitions(wh.spark.read.parquet(staged), "daily_revenue")
