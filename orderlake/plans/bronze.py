"""Bronze: raw order records typed into the 21-column bronze table, with lineage.

Input is a frame of raw records (all business fields as text, plus the file
path, row position and modification time of the file each came from), as
produced by :mod:`orderlake.sources.landing` or stored in a record table.
A record is accepted when every present checked field converts; otherwise
it is set aside with the first field that failed.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.config import CHECKED_FIELDS, MARKET_BY_COUNTRY
from orderlake.functions.casts import CONVERSIONS, first_failure, iso_date, money, whole_number
from orderlake.operators import keys
from orderlake.operators.joins import bounded
from orderlake.session import spool
from orderlake.sources.landing import CORRUPT
from orderlake.warehouse import Warehouse


def market(country: str):
    """The configured market for ``country``; an unknown market is an error."""
    try:
        return MARKET_BY_COUNTRY[country]
    except KeyError:
        raise ValueError(f"unknown market {country!r}") from None


def with_failure(raw: DataFrame) -> DataFrame:
    """Adds ``_failed_field``: the first checked field that does not convert, else NULL.

    A record that its file reader could not parse fails as a whole, under the
    name of the column that holds its text.
    """
    failed = first_failure(CHECKED_FIELDS)
    if CORRUPT in raw.columns:
        failed = F.when(F.col(CORRUPT).isNotNull(), CORRUPT).otherwise(failed)
    return raw.withColumn("_failed_field", failed)


def checked_source() -> F.Column:
    """The record's market from its ``source``; an unknown market raises at run time."""
    known = F.col("source").isin([m for m in MARKET_BY_COUNTRY])
    return F.when(known, F.col("source")).otherwise(
        F.raise_error(F.concat(F.lit("unknown market "), F.coalesce(F.col("source"), F.lit("NULL"))))
    )


def typed_rows(raw: DataFrame, country: str | None = None) -> DataFrame:
    """Every raw record converted to bronze columns (no key yet), plus ``_failed_field``.

    ``country`` fixes the market of a single-market load; without it each
    record's market comes from its ``source`` column.
    """
    country_col = F.lit(market(country).country) if country else checked_source()
    return with_failure(raw).select(
        F.col("order_id"),
        F.col("customer_name"),
        F.col("mobile_model").alias("mobile_key"),
        whole_number(F.col("quantity")).alias("order_quantity"),
        whole_number(F.col("price_per_unit")).alias("unit_price"),
        whole_number(F.col("total_price")).alias("order_value"),
        F.col("promotion_code"),
        money(F.col("order_amount")).alias("final_order_amount"),
        money(F.col("gst")).alias("tax_amount"),
        iso_date(F.col("order_date")).alias("order_date"),
        F.col("payment_status"),
        F.col("shipping_status"),
        F.col("payment_method"),
        F.col("payment_provider"),
        F.col("mobile").alias("phone_number"),
        F.col("delivery_address").alias("shipping_address"),
        F.col("file_path").alias("_metadata_file_name"),
        F.col("file_row_number").alias("_metadata_row_number"),
        F.col("file_modified").alias("_metadata_last_modified"),
        country_col.alias("country"),
        F.col("_failed_field"),
    )


def rejects(raw: DataFrame) -> DataFrame:
    """Records that do not convert: lineage, the first failing field and its raw text."""
    failed = with_failure(raw).filter(F.col("_failed_field").isNotNull())
    raw_value = F.lit(None).cast("string")
    for name in [c for c in (*CHECKED_FIELDS, CORRUPT) if c in raw.columns]:
        raw_value = F.when(F.col("_failed_field") == name, F.col(name)).otherwise(raw_value)
    return failed.select(
        "file_path",
        "file_row_number",
        "source",
        F.col("_failed_field").alias("field"),
        raw_value.alias("raw_value"),
        "file_modified",
    )


def file_sizes(raw: DataFrame) -> DataFrame:
    """Per file, the position of its last record (``size``) and of its last accepted one (``last``, NULL if none)."""
    accepted_at = F.when(F.col("_failed_field").isNull(), F.col("file_row_number"))
    return with_failure(raw).groupBy("file_path").agg(F.max("file_row_number").alias("size"), F.max(accepted_at).alias("last"))


def accepted(raw: DataFrame, country: str | None, start_key: int, files: DataFrame | None = None) -> DataFrame:
    """Accepted bronze rows of one market with keys above ``start_key``.

    Keys follow file and row position, so each file's rows get one
    contiguous range and the rows are never shuffled for numbering. With the
    :func:`file_sizes` of the records in ``files``, they are typed only once.
    """
    sizes = None
    if files is not None:
        sizes = files.filter("last is not null").select(F.col("file_path").alias("_metadata_file_name"), F.col("last").alias("_size"))
    rows = typed_rows(raw, country).filter(F.col("_failed_field").isNull()).drop("_failed_field")
    keyed = keys.keys_by_position(rows, "_metadata_file_name", "_metadata_row_number", start_key, "sales_order_key", sizes)
    return schemas.conform(keyed, schemas.BRONZE)


def unkeyed(raw: DataFrame, country: str | None) -> DataFrame:
    """Accepted bronze rows without drawing keys (``sales_order_key`` NULL)."""
    rows = typed_rows(raw, country).filter(F.col("_failed_field").isNull()).drop("_failed_field")
    return schemas.conform(rows.withColumn("sales_order_key", F.lit(None).cast("bigint")), schemas.BRONZE)


def conversion_checks() -> dict[str, F.Column]:
    """Per checked field, a column that is true when its present value fails to convert."""
    return {name: F.col(name).isNotNull() & CONVERSIONS[name](F.col(name)).isNull() for name in CHECKED_FIELDS}


@dataclass
class LoadReport:
    country: str
    rows_before: int
    rows_after: int
    rejected: int
    files: int


def unloaded(raw: DataFrame, loaded_files: DataFrame) -> DataFrame:
    """Records of files that ``loaded_files`` does not name (a rerun loads nothing twice).

    The names are kept and sent to the records, which are not moved to be compared with them.
    """
    names = spool(loaded_files.select("file_path").distinct(), "loaded")
    return raw.join(bounded(names), "file_path", "left_anti")


def load_market(wh: Warehouse, raw: DataFrame, country: str, batch_id: int | None = None) -> LoadReport:
    """Append one market's new records to bronze, set rejects aside, log the files.

    ``raw`` holds that market's raw records. Files already in the warehouse
    load log are skipped, so running the load again adds nothing. The log is
    written last; a load that broke off before is completed by running it again,
    because each table then takes only files that it has no rows of.
    """
    market(country)
    log = wh.read("load_log")
    fresh = unloaded(raw, log)
    files = file_sizes(fresh).persist()
    n_files, n_records = files.agg(F.count(F.lit(1)), F.sum("size")).first()
    before = wh.count("bronze")
    if n_files == 0:
        files.unpersist()
        return LoadReport(country, before, before, 0, 0)
    start = wh.reserve_keys(n_records)
    # Rows are counted while they are written, not by re-reading the tables.
    written, set_aside = Observation("accepted"), Observation("rejected")
    stored = wh.read("bronze").filter(F.col("country") == country).select(F.col("_metadata_file_name").alias("file_path"))
    wh.append(accepted(unloaded(fresh, stored), country, start, files).observe(written, F.count(F.lit(1)).alias("n")), "bronze")
    set_aside_before = wh.read("bronze_rejects").filter(F.col("source") == country)
    wh.append(rejects(unloaded(fresh, set_aside_before)).observe(set_aside, F.count(F.lit(1)).alias("n")), "bronze_rejects")
    n_accepted, n_rejected = written.get["n"], set_aside.get["n"]
    if batch_id is None:
        batch_id = keys.max_key(log, "batch_id") + 1
    wh.append(
        files.select(F.lit(batch_id).cast("bigint").alias("batch_id"), "file_path", F.lit(datetime.now()).cast("timestamp_ntz").alias("loaded_at")),
        "load_log",
    )
    files.unpersist()
    return LoadReport(country, before, before + n_accepted, n_rejected, n_files)


def records_of(raw: DataFrame, country: str) -> DataFrame:
    """The raw records of one market."""
    return raw.filter(F.col("source") == F.lit(market(country).country))
