"""Checks and diagnostics over raw records and landing metadata."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.config import FIELD_NAMES, ORDER_FILE_EXTENSIONS
from orderlake.functions import pricing
from orderlake.functions.casts import CONVERSIONS, fails, money, whole_number
from orderlake.functions.product import product_parts
from orderlake.operators.latest import keep_latest
from orderlake.plans import bronze
from orderlake.plans.silver import is_settled


def data_quality_report(records: DataFrame) -> DataFrame:
    """Per market and raw field: records, NULL values and values that fail conversion.

    One aggregate per market computes all 32 counts at once; only the small
    result is unpivoted.
    """
    aggs = [F.count(F.lit(1)).alias("records")]
    for name in FIELD_NAMES:
        aggs.append(F.count_if(F.col(name).isNull()).alias(f"nulls__{name}"))
        if name in CONVERSIONS:
            aggs.append(F.count_if(fails(F.col(name), CONVERSIONS[name](F.col(name)))).alias(f"invalid__{name}"))
        else:
            aggs.append(F.lit(0).cast("bigint").alias(f"invalid__{name}"))
    per_source = records.groupBy("source").agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(n).alias("field"), F.col(f"nulls__{n}").alias("nulls"), F.col(f"invalid__{n}").alias("invalid"))
                for n in FIELD_NAMES
            ]
        )
    )
    return per_source.select("source", "records", stacked.alias("s")).select(
        "source", "s.field", "records", "s.nulls", "s.invalid"
    )


def price_check(records: DataFrame) -> DataFrame:
    """Recomputed total, discounted amount and tax per record, and whether the stated values agree."""
    q = whole_number(F.col("quantity"))
    p = whole_number(F.col("price_per_unit"))
    pct = pricing.discount_pct(F.col("promotion_code"))
    total = pricing.expected_total(q, p)
    exact = pricing.exact_amount(total, pct)
    return (
        records.filter(q.isNotNull() & p.isNotNull())
        .select(
            "file_path",
            "file_row_number",
            pct.cast("int").alias("discount_pct"),
            total.cast("bigint").alias("expected_total"),
            pricing.to_cents(exact).alias("expected_amount"),
            pricing.expected_tax(exact).alias("expected_tax"),
            "total_price",
            "order_amount",
            "gst",
        )
        .select(
            "file_path",
            "file_row_number",
            "discount_pct",
            "expected_total",
            "expected_amount",
            "expected_tax",
            (whole_number(F.col("total_price")) == F.col("expected_total")).alias("total_ok"),
            (money(F.col("order_amount")) == F.col("expected_amount")).alias("amount_ok"),
            (money(F.col("gst")) == F.col("expected_tax")).alias("tax_ok"),
        )
    )


def _content(columns: Sequence[str]) -> Column:
    """SHA-256 of the columns' texts, each behind its length, so that only equal rows have equal digests."""
    texts = [F.coalesce(F.concat(F.octet_length(c).cast("string"), F.lit(":"), F.col(c)), F.lit("-")) for c in columns]
    return F.unhex(F.sha2(F.concat(*texts), 256))


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Groups of records equal in market and all 16 fields (NULL equal to NULL) with copies.

    Records are grouped by a digest of their fields: names and addresses of any length
    are neither shuffled nor kept in memory.
    """
    shown = ["source", "order_id", "payment_status", "shipping_status"]
    slim = records.select(*shown, _content(FIELD_NAMES).alias("content"), _content(["file_path"]).alias("file"), "file_modified")
    return (
        slim.groupBy(*shown, "content")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("file").alias("files"),
            F.min("file_modified").alias("first_modified"),
            F.max("file_modified").alias("last_modified"),
        )
        .filter(F.col("copies") > 1)
        .select(*shown, "copies", "files", "first_modified", "last_modified")
    )


def late_arrivals(landing_files: DataFrame, min_lag_days: int = 2) -> DataFrame:
    """Files that landed ``min_lag_days`` or more after the date of their directory."""
    lag = F.datediff(F.to_date("modified_at"), F.col("part_date"))
    return (
        landing_files.filter(F.col("part_date").isNotNull())
        .select("file_path", "source", "part_date", "modified_at", lag.cast("int").alias("lag_days"))
        .filter(F.col("lag_days") >= min_lag_days)
    )


def version_churn(records: DataFrame) -> DataFrame:
    """Orders per market by their number of distinct versions (file times)."""
    per_order = (
        records.filter(F.col("order_id").isNotNull())
        .groupBy("source", "order_id")
        .agg(F.count_distinct("file_modified").alias("versions"), F.count(F.lit(1)).alias("records"))
    )
    return per_order.groupBy("source", F.col("versions").cast("int").alias("versions")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("records").cast("bigint").alias("records")
    )


def status_regressions(bronze_rows: DataFrame) -> DataFrame:
    """Orders once settled whose latest version is no longer settled."""
    keyed = bronze_rows.filter(F.col("order_id").isNotNull())
    v = F.col("_metadata_last_modified")
    per_order = keyed.groupBy("country", "order_id").agg(
        F.max(F.when(is_settled(), v)).alias("settled_at"), F.max(v).alias("latest_at")
    )
    regressed = per_order.filter(F.col("settled_at") < F.col("latest_at"))
    latest_status = (
        keep_latest(keyed, ["country", "order_id"], "_metadata_last_modified")
        .join(regressed.select("country", "order_id"), ["country", "order_id"], "left_semi")
        .groupBy("country", "order_id")
        .agg(F.min("payment_status").alias("latest_payment_status"))
    )
    return regressed.join(latest_status, ["country", "order_id"], "left").select(
        "country", "order_id", "settled_at", "latest_at", "latest_payment_status"
    )


def order_status_funnel(bronze_rows: DataFrame) -> DataFrame:
    """Rows and orders per current payment and shipping status, latest version of each order."""
    keyed = bronze_rows.filter(F.col("order_id").isNotNull())
    latest = keep_latest(keyed, ["country", "order_id"], "_metadata_last_modified")
    return latest.groupBy("country", "payment_status", "shipping_status").agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct("order_id").alias("orders")
    )


def load_skip_bad_rows(records: DataFrame) -> DataFrame:
    """Per file: records read, accepted and rejected by the bronze rule."""
    failed = bronze.with_failure(records).select("file_path", "source", F.col("_failed_field").isNotNull().alias("bad"))
    return failed.groupBy("file_path", "source").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(~F.col("bad")).alias("accepted"),
        F.count_if(F.col("bad")).alias("rejected"),
    )


def split_product_key(records: DataFrame) -> DataFrame:
    """Each distinct product key, its four parts and the records that name it."""
    return (
        records.filter(F.col("mobile_model").isNotNull())
        .groupBy("mobile_model")
        .agg(F.count(F.lit(1)).alias("orders"))
        .select("mobile_model", *product_parts(F.col("mobile_model")), "orders")
    )


def market_table(records: DataFrame) -> DataFrame:
    """Country, region, currency and rate column of each market present."""
    from orderlake.plans.silver import tag_markets

    return tag_markets(records.select(F.col("source").alias("country")).distinct()).select(
        "country", "region", "local_currency", "rate_column"
    )


def latest_records(records: DataFrame) -> DataFrame:
    """Records from each order's newest file per market; ties all stay."""
    return keep_latest(records, ["source", "order_id"], "file_modified").select(
        "file_path", "file_row_number", "source", "order_id", "file_modified"
    )


def settled_records(records: DataFrame) -> DataFrame:
    """Records that are exactly Paid and Delivered."""
    return records.filter(is_settled()).select("file_path", "file_row_number", "source", "order_id")


def landing_inventory(landing_files: DataFrame) -> DataFrame:
    """Landing files by extension, with name, directory and path; markers and checksums are absent."""
    exts = sorted({e for v in ORDER_FILE_EXTENSIONS.values() for e in v})
    ext = F.lit(None).cast("string")
    for e in sorted(exts, key=len):
        ext = F.when(F.col("file_name").endswith(F.lit(e)), F.lit(e)).otherwise(ext)
    return (
        landing_files.select(
            ext.alias("extension"),
            "file_path",
            "file_name",
            F.regexp_extract("file_path", r"^(.*)/[^/]*$", 1).alias("directory"),
            "source",
            "part_date",
        )
        .filter(F.col("extension").isNotNull())
    )


def order_files(landing_files: DataFrame) -> DataFrame:
    """Landing files that are order files: in a date directory, not hidden, extension matching the format."""
    name = F.col("file_name")
    ok = F.lit(False)
    for fmt, exts in ORDER_FILE_EXTENSIONS.items():
        ends = F.lit(False)
        for e in exts:
            ends = ends | name.endswith(F.lit(e))
        ok = ok | ((F.col("format") == F.lit(fmt)) & ends)
    return landing_files.filter(
        F.col("part_date").isNotNull() & ~name.startswith(".") & ~name.startswith("_") & ok
    )


def new_files(landing_files: DataFrame, load_log: DataFrame) -> DataFrame:
    """Order files whose exact relative path no earlier ingest run logged."""
    return (
        order_files(landing_files)
        .join(load_log.select("file_path").distinct(), "file_path", "left_anti")
        .select("file_path", "source", "format", "part_date", "file_name", "modified_at")
    )


__all__ = [
    "data_quality_report",
    "price_check",
    "duplicate_deliveries",
    "late_arrivals",
    "version_churn",
    "status_regressions",
    "order_status_funnel",
    "load_skip_bad_rows",
    "split_product_key",
    "market_table",
    "latest_records",
    "settled_records",
    "landing_inventory",
    "new_files",
]
