"""End-to-end warehouse runs: rates, bronze, silver and gold, in that order.

A run is repeatable: bronze skips files already in the warehouse load log,
silver and the fact are recomputed and overwritten, and dimensions only
gain members they do not have. A failed run is repaired by running it again.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.config import MARKETS
from orderlake.plans import bronze, gold, rates, silver
from orderlake.session import spool
from orderlake.sources.landing import read_orders
from orderlake.warehouse import Warehouse

LAYER_TABLES = (
    "rates",
    "bronze",
    "bronze_rejects",
    "silver",
    "region_dim",
    "product_dim",
    "promo_code_dim",
    "customer_dim",
    "payment_dim",
    "date_dim",
    "sales_fact",
)


def load_rates(wh: Warehouse, rate_sheet: DataFrame) -> int:
    """Replace the rate table from the prepared sheet; refuses the whole sheet on a bad value.

    The validated rows are staged first, so the old table is only replaced
    once the new one is complete.
    """
    typed = rates.validated_rates(rate_sheet)
    staged = f"{wh.root}/_staging/rates-{uuid.uuid4().hex[:8]}"
    typed.write.parquet(staged)
    wh.overwrite(wh.spark.read.parquet(staged), "rates")
    return wh.count("rates")


def load_bronze(wh: Warehouse, raw: DataFrame) -> list[bronze.LoadReport]:
    """Load each market's new records, in market order; a record of an unknown market stops the load before it begins."""
    known = F.coalesce(F.col("source").isin([m.country for m in MARKETS]), F.lit(False))
    stray = raw.filter(~known).select("source", "file_path").first()
    if stray:
        raise ValueError(f"unknown market {stray.source!r} in {stray.file_path}")
    return [bronze.load_market(wh, bronze.records_of(raw, m.country), m.country) for m in MARKETS]


def load_landed(wh: Warehouse, root: str, country: str) -> bronze.LoadReport:
    """Load a market's landed order files under ``root`` into bronze.

    Records with too few or too many fields and files that do not parse are set
    aside like values that do not convert. A load goes over its records several times,
    so each file is parsed once and its records are kept.
    """
    return bronze.load_market(wh, spool(read_orders(wh.spark, root, country), "landed"), country)


def build_silver(wh: Warehouse) -> DataFrame:
    """Recompute silver from bronze and rates and overwrite it; stores and returns settled and surviving rows per market."""
    b = wh.read("bronze")
    wh.overwrite(silver.silver_rows(b, wh.read("rates")), "silver")
    wh.overwrite(silver.dedup_counts(b), "silver_counts")
    return wh.read("silver_counts")


def refresh_warehouse(wh: Warehouse, raw: DataFrame, rate_sheet: DataFrame) -> DataFrame:
    """Run every layer; returns (table_name, row_count) after the run."""
    load_rates(wh, rate_sheet)
    load_bronze(wh, raw)
    build_silver(wh)
    gold.refresh(wh, wh.read("silver"))
    return table_counts(wh, LAYER_TABLES)


def table_counts(wh: Warehouse, tables) -> DataFrame:
    """(table_name, row_count) for the given tables."""
    counts = [(t, wh.count(t)) for t in tables]
    return wh.spark.createDataFrame(counts, "table_name string, row_count bigint")


def merge_batch(wh: Warehouse, batch_raw: DataFrame) -> None:
    """Load a new batch of records into bronze and merge it into silver.

    Silver takes all bronze rows with keys above its own, so a merge that broke
    off after the load is made good by the next one, and merging a batch again
    changes nothing.

    Only the countries the batch touches are rewritten. The merged rows are
    staged before they replace the silver partitions, because an overwrite
    must not read from its own target.
    """
    load_bronze(wh, batch_raw)
    current = wh.read("silver")
    known = current.select(F.max("sales_order_key").alias("m")).first()["m"] or 0
    new_rows = wh.read("bronze").filter(F.col("sales_order_key") > F.lit(known))
    if new_rows.filter(silver.is_settled()).isEmpty():
        return
    merged = silver.upsert(current, new_rows, wh.read("rates"))
    touched = new_rows.filter(silver.is_settled()).select("country").distinct()
    staged = f"{wh.root}/_staging/silver-{uuid.uuid4().hex[:8]}"
    merged.join(F.broadcast(touched), "country", "left_semi").write.parquet(staged)
    wh.overwrite_partitions(wh.spark.read.schema(merged.schema).parquet(staged), "silver")
