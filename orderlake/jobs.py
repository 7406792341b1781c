"""Runnable jobs: each takes a Spark session and a folder of source tables.

The folder holds ``order_records``, ``landing_files``, ``load_log``,
``rate_quotes``, ``rate_sheet`` (and ``customer`` for the connection
preview) as Parquet. Jobs that write a warehouse create a fresh one under
the session's checkpoint folder and return what they wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.config import MARKETS
from orderlake.operators import keys
from orderlake.operators.identity import identity_groups
from orderlake.plans import bronze, gold, quality, rates, refresh, reports, silver
from orderlake.session import scratch_dir
from orderlake.sinks.rates import read_rates_csv, write_rates_csv
from orderlake.sources.tables import order_records, read_table
from orderlake.warehouse import Warehouse


# ---------------------------------------------------------------- frames


def bronze_frame(spark: SparkSession, tables_dir: str, keyed: bool = True) -> DataFrame:
    """Accepted bronze rows of all markets (not written).

    With ``keyed`` the rows get surrogate keys in file order; reports that
    never read the key skip that step (``sales_order_key`` is NULL).
    """
    raw = order_records(spark, tables_dir)
    if keyed:
        return bronze.accepted(raw, None, 0)
    return bronze.unkeyed(raw, None)


def rates_frame(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The validated daily rate table from the prepared rate sheet (not written)."""
    return rates.validated_rates(read_table(spark, tables_dir, "rate_sheet"))


def silver_frame(spark: SparkSession, tables_dir: str, keyed: bool = True) -> DataFrame:
    """Silver rows of all markets in stored form (not written)."""
    return silver.silver_rows(bronze_frame(spark, tables_dir, keyed), rates_frame(spark, tables_dir))


def new_warehouse(spark: SparkSession, name: str) -> Warehouse:
    return Warehouse(spark, scratch_dir(spark, name))


# ---------------------------------------------------------------- rates


def daily_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free daily rates from the trading-day quote histories, also written as one CSV export."""
    daily = rates.daily_rates(read_table(spark, tables_dir, "rate_quotes"))
    write_rates_csv(daily, scratch_dir(spark, "rates-csv"))
    return daily


def scan_rate_quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.quotes(read_table(spark, tables_dir, "rate_quotes"))


def align_rate_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.aligned(read_table(spark, tables_dir, "rate_quotes"))


def densify_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.densified(read_table(spark, tables_dir, "rate_quotes"))


def forward_fill(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rates.filled_long(read_table(spark, tables_dir, "rate_quotes"))


def rate_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per currency: quoted, filled and empty days, and the longest unquoted run."""
    return rates.gap_report(read_table(spark, tables_dir, "rate_quotes"))


def rate_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Replace the typed rate table from the rate sheet; returns the stored table."""
    wh = new_warehouse(spark, "rates")
    refresh.load_rates(wh, read_table(spark, tables_dir, "rate_sheet"))
    return wh.read("rates")


def sink_rates_csv(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the daily rates as one CSV file and read it back in file order."""
    path = scratch_dir(spark, "rates-export")
    write_rates_csv(daily_rates(spark, tables_dir), path)
    return read_rates_csv(spark, path)


# ---------------------------------------------------------------- records


def cast_whole_number(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlake.functions.casts import whole_number

    r = order_records(spark, tables_dir)
    return r.select("file_path", "file_row_number", *[whole_number(F.col(c)).alias(c) for c in ("quantity", "price_per_unit", "total_price")])


def cast_decimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlake.functions.casts import money

    r = order_records(spark, tables_dir)
    return r.select("file_path", "file_row_number", *[money(F.col(c)).alias(c) for c in ("order_amount", "gst")])


def cast_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    from orderlake.functions.casts import iso_date

    r = order_records(spark, tables_dir)
    return r.select("file_path", "file_row_number", iso_date(F.col("order_date")).alias("order_date"))


def split_product_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.split_product_key(order_records(spark, tables_dir))


def filter_settled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.settled_records(order_records(spark, tables_dir))


def tag_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.market_table(order_records(spark, tables_dir))


def latest_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.latest_records(order_records(spark, tables_dir))


def surrogate_keys(spark: SparkSession, tables_dir: str, existing_max: int = 0) -> DataFrame:
    """A key for every record, distinct and above ``existing_max``."""
    r = order_records(spark, tables_dir).select("file_path", "file_row_number")
    return keys.keys_by_position(r, "file_path", "file_row_number", existing_max, "sales_order_key")


def price_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.price_check(order_records(spark, tables_dir))


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_deliveries(order_records(spark, tables_dir))


def data_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.data_quality_report(order_records(spark, tables_dir))


def version_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.version_churn(order_records(spark, tables_dir))


def load_skip_bad_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.load_skip_bad_rows(order_records(spark, tables_dir))


def landing_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.landing_inventory(read_table(spark, tables_dir, "landing_files"))


def new_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.new_files(read_table(spark, tables_dir, "landing_files"), read_table(spark, tables_dir, "load_log"))


def late_arrivals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrivals(read_table(spark, tables_dir, "landing_files"))


def preview_limit(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` customers with the smallest keys: a connection check."""
    return read_table(spark, tables_dir, "customer").orderBy("c_custkey").limit(n)


# ---------------------------------------------------------------- bronze


def _load_one(spark: SparkSession, tables_dir: str, country: str) -> DataFrame:
    wh = new_warehouse(spark, f"bronze-{country}")
    raw = bronze.records_of(order_records(spark, tables_dir), country)
    bronze.load_market(wh, raw, country)
    return wh.read("bronze").filter(F.col("country") == country)


def bronze_china(spark: SparkSession, tables_dir: str) -> DataFrame:
    """China's records typed into bronze with lineage and keys; bad records set aside."""
    return _load_one(spark, tables_dir, "CHN")


def bronze_france(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "FR")


def bronze_us(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _load_one(spark, tables_dir, "US")


def load_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every record the bronze loads skip, from the quarantine table."""
    wh = new_warehouse(spark, "rejects")
    refresh.load_bronze(wh, order_records(spark, tables_dir))
    return wh.read("bronze_rejects").select("file_path", "file_row_number", "source", "field", "raw_value")


def load_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze size before and after each market's load, loads in market order."""
    wh = new_warehouse(spark, "load-counts")
    reports_ = refresh.load_bronze(wh, order_records(spark, tables_dir))
    rows = [(r.country, r.rows_before, r.rows_after) for r in reports_]
    return spark.createDataFrame(rows, "country string, rows_before bigint, rows_after bigint")


def join_rates_left(spark: SparkSession, tables_dir: str) -> DataFrame:
    b = bronze_frame(spark, tables_dir, keyed=False)
    return silver.with_rates(b, rates_frame(spark, tables_dir)).select(
        "_metadata_file_name", "_metadata_row_number", "order_date", "usd2usd", "usd2eur", "usd2jpy"
    )


def convert_to_usd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each bronze row's amount and tax in dollars at its market's rate of the order day."""
    b = silver.with_rates(bronze_frame(spark, tables_dir, keyed=False), rates_frame(spark, tables_dir))
    r = silver.market_rate(F.col("country")).cast("decimal(15,7)")
    return b.select(
        "_metadata_file_name",
        "_metadata_row_number",
        "country",
        r.alias("exchange_rate"),
        silver.to_usd(F.col("final_order_amount"), r).cast("decimal(10,2)").alias("us_amount"),
        silver.to_usd(F.col("tax_amount"), r).cast("decimal(10,2)").alias("us_tax"),
    )


def dedup_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return silver.dedup_counts(bronze_frame(spark, tables_dir, keyed=False))


def order_status_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.order_status_funnel(bronze_frame(spark, tables_dir, keyed=False))


def status_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.status_regressions(bronze_frame(spark, tables_dir, keyed=False))


# ---------------------------------------------------------------- silver


def silver_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load rates and bronze, then overwrite silver; returns the stored silver rows."""
    wh = new_warehouse(spark, "silver")
    refresh.load_rates(wh, read_table(spark, tables_dir, "rate_sheet"))
    refresh.load_bronze(wh, order_records(spark, tables_dir))
    refresh.build_silver(wh)
    return silver.public(wh.read("silver"))


def union_markets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver rows of the three markets as one set of distinct rows."""
    s = silver.public(silver_frame(spark, tables_dir))
    return s.filter(F.col("country").isin([m.country for m in MARKETS])).distinct().select("sales_order_key", "order_id", "country", "order_date", "us_total_order_amount")


def _report(fn):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        return fn(silver_frame(spark, tables_dir, keyed=False))

    run.__name__ = fn.__name__
    run.__doc__ = fn.__doc__
    return run


revenue_by_country_quarter = _report(reports.revenue_by_country_quarter)
product_revenue_ranking = _report(reports.product_revenue_ranking)
top_customers = _report(reports.top_customers)
promotion_performance = _report(reports.promotion_performance)
payment_mix = _report(reports.payment_mix)
monthly_market_share = _report(reports.monthly_market_share)
daily_revenue_rolling = _report(reports.daily_revenue_rolling)
customer_order_history = _report(reports.customer_order_history)
orders_without_rate = _report(reports.orders_without_rate)
date_bounds = _report(reports.date_bounds)
approx_distinct_customers = _report(reports.approx_distinct_customers)
approx_order_value_quantiles = _report(reports.approx_order_value_quantiles)
customer_retention = _report(reports.customer_retention)


def revenue_restatement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each month's dollar revenue when it closed, and what later files have made of it."""
    return reports.revenue_restatement(bronze_frame(spark, tables_dir, keyed=False), rates_frame(spark, tables_dir))


def rate_quote_gaps_by_market(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each market's revenue was converted at a rate carried over from an earlier day."""
    return reports.carried_rates(bronze_frame(spark, tables_dir, keyed=False), read_table(spark, tables_dir, "rate_quotes"))


# ---------------------------------------------------------------- gold


def _gold(spark: SparkSession, tables_dir: str, name: str) -> tuple[Warehouse, dict]:
    wh = new_warehouse(spark, name)
    s = silver_frame(spark, tables_dir)
    wh.overwrite(s, "silver")
    result = gold.refresh(wh, wh.read("silver"))
    return wh, result


def _dimension(table: str):
    def run(spark: SparkSession, tables_dir: str) -> DataFrame:
        wh = new_warehouse(spark, table)
        s = silver_frame(spark, tables_dir)
        wh.overwrite(s, "silver")
        gold.extend_dimension(wh, gold.DIMENSION_BY_TABLE[table], wh.read("silver"))
        return wh.read(table)

    run.__name__ = table
    run.__doc__ = f"Extend an empty {table.replace('_', ' ')} from silver; returns its members."
    return run


region_dim = _dimension("region_dim")
product_dim = _dimension("product_dim")
promo_code_dim = _dimension("promo_code_dim")
customer_dim = _dimension("customer_dim")
payment_dim = _dimension("payment_dim")
date_dim = _dimension("date_dim")


def sales_fact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dimensions, then the fact, from silver; returns the stored fact."""
    wh, _ = _gold(spark, tables_dir, "fact")
    return wh.read("sales_fact")


def gold_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extend all dimensions and rebuild the fact; returns each gold table's size."""
    wh, result = _gold(spark, tables_dir, "gold")
    return spark.createDataFrame(list(result["sizes"].items()), "table_name string, row_count bigint")


def key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations of the star's primary and foreign keys after a gold refresh."""
    wh, _ = _gold(spark, tables_dir, "integrity")
    dims = {d.table: wh.read(d.table) for d in gold.DIMENSIONS}
    return gold.key_integrity(dims, wh.read("sales_fact"))


def append_if_nonempty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the six dimension loads twice; rows added and whether each run wrote."""
    wh = new_warehouse(spark, "append")
    wh.overwrite(silver_frame(spark, tables_dir), "silver")
    s = wh.read("silver")
    rows = []
    for run in (1, 2):
        for d in gold.DIMENSIONS:
            n, written = gold.extend_dimension(wh, d, s)
            rows.append((d.table, run, n, written))
    return spark.createDataFrame(rows, "dimension string, run int, rows_added bigint, written boolean")


def warehouse_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates, bronze, silver and gold in one run; row counts per written table."""
    wh = new_warehouse(spark, "warehouse")
    return refresh.refresh_warehouse(wh, order_records(spark, tables_dir), read_table(spark, tables_dir, "rate_sheet"))


def customer_identity_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer members linked by shared phone or normalised name and address."""
    members = gold.new_members(gold.DIMENSION_BY_TABLE["customer_dim"], silver_frame(spark, tables_dir), spark.createDataFrame([], schemas.CUSTOMER_DIM), 0)
    return identity_groups(members)


# ---------------------------------------------------------------- landing files


def scan_partition_prefix(spark: SparkSession, tables_dir: str, prefix: str = "source=CHN/format=csv/") -> DataFrame:
    """Records of one market and format folder, all dates; market and date from the path."""
    from orderlake.sources.landing import with_partitions

    r = order_records(spark, tables_dir).filter(F.col("file_path").startswith(F.lit(prefix)))
    return with_partitions(r).select(
        "file_path", "file_row_number", F.col("part_source").alias("source"), "part_date", "order_id"
    )


def _written_back(spark: SparkSession, root: str, country: str) -> DataFrame:
    from orderlake.sources.landing import read_orders

    raw = read_orders(spark, root, country).filter(F.col("_corrupt_record").isNull()).drop("source")
    parts = raw.select(
        F.regexp_extract("file_path", r"(?:^|/)source=([^/]*)/", 1).alias("source"),
        F.regexp_extract("file_path", r"(?:^|/)format=([^/]*)/", 1).alias("format"),
        F.regexp_extract("file_path", r"(?:^|/)date=([^/]*)/", 1).try_cast("date").alias("date"),
        "*",
    )
    return parts.drop("file_path", "file_row_number", "file_modified", "_corrupt_record")


def sink_csv_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write China's records as dated CSV folders and read them back."""
    from orderlake.sinks.landing import write_csv_orders

    root = scratch_dir(spark, "landing-csv")
    write_csv_orders(order_records(spark, tables_dir), root, "CHN")
    return _written_back(spark, root, "CHN").select(
        "source", "format", "date", "order_id", "customer_name", "order_amount", "order_date", "delivery_address"
    )


def sink_json_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write France's records as dated JSON array files and read them back."""
    from orderlake.sinks.landing import write_json_orders

    root = scratch_dir(spark, "landing-json")
    write_json_orders(order_records(spark, tables_dir), root, "FR")
    return _written_back(spark, root, "FR").select(
        "source", "format", "date", "order_id", "customer_name", "order_amount", "delivery_address"
    )


def sink_parquet_partitioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the US records as dated Parquet folders and read them back."""
    from orderlake.sinks.landing import write_parquet_orders

    root = scratch_dir(spark, "landing-parquet")
    write_parquet_orders(order_records(spark, tables_dir), root, "US")
    return _written_back(spark, root, "US").select(
        "source", "format", "date", "order_id", "customer_name", "order_amount", "order_date"
    )
