"""Silver: the latest settled version of each order, converted to US dollars.

One plan for all markets: the status filter is pushed into the bronze scan,
the latest version per (country, order_id) is the first rank of a window (see
:mod:`orderlake.operators.latest`), and the small daily rate table is broadcast
into the join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.config import DELIVERED, MARKETS, PAID
from orderlake.operators.joins import bounded
from orderlake.operators.latest import keep_latest

VERSION = "_metadata_last_modified"


def is_settled() -> Column:
    """Paid and delivered, compared exactly; NULL is not settled."""
    return (F.col("payment_status") == F.lit(PAID)) & (F.col("shipping_status") == F.lit(DELIVERED))


def settled(bronze: DataFrame) -> DataFrame:
    return bronze.filter(is_settled())


def _by_market(attr: str, country: Column) -> Column:
    """A market attribute chosen by country; an unknown market raises at run time."""
    expr = F.raise_error(F.concat(F.lit("unknown market "), F.coalesce(country, F.lit("NULL"))))
    for m in reversed(MARKETS):
        expr = F.when(country == F.lit(m.country), F.lit(getattr(m, attr))).otherwise(expr)
    return expr


def market_rate(country: Column) -> Column:
    """The rate column of the row's market (local units per US dollar)."""
    expr = F.raise_error(F.concat(F.lit("unknown market "), F.coalesce(country, F.lit("NULL"))))
    for m in reversed(MARKETS):
        expr = F.when(country == F.lit(m.country), F.col(m.rate_column)).otherwise(expr)
    return expr


def tag_markets(df: DataFrame) -> DataFrame:
    """Adds region, local currency and the name of the market's rate column."""
    c = F.col("country")
    return df.withColumns(
        {
            "region": _by_market("region", c),
            "local_currency": _by_market("local_currency", c),
            "rate_column": _by_market("rate_column", c),
        }
    )


def to_usd(amount: Column, rate: Column) -> Column:
    """Local amount / rate, exact decimal division rounded half up to cents."""
    return F.round(amount / rate, 2)


def with_rates(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Each row with the rates of its order date; rows without a rate are kept."""
    r = bounded(rates.select("date", "usd2usd", "usd2eur", "usd2jpy"))
    return bronze.join(r, bronze["order_date"] == r["date"], "left").drop("date")


def latest_settled(bronze: DataFrame) -> DataFrame:
    """Settled rows that carry their order's newest version (ties kept)."""
    return keep_latest(settled(bronze), ["country", "order_id"], VERSION)


def silver_rows(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Silver rows in stored form (22 columns plus the version)."""
    return converted(latest_settled(bronze), rates)


def converted(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Bronze rows in the form of silver ones, in dollars at the rate of their day; all rows are kept."""
    joined = with_rates(tag_markets(bronze), rates)
    rate = market_rate(F.col("country")).cast("decimal(15,7)")
    out = joined.select(
        "sales_order_key",
        "order_id",
        "order_date",
        "customer_name",
        "phone_number",
        "mobile_key",
        "country",
        "region",
        "order_quantity",
        "local_currency",
        F.col("unit_price").alias("local_unit_price"),
        "promotion_code",
        F.col("final_order_amount").alias("local_total_order_amount"),
        F.col("tax_amount").alias("local_tax_amount"),
        rate.alias("exchange_rate"),
        to_usd(F.col("final_order_amount"), rate).alias("us_total_order_amount"),
        to_usd(F.col("tax_amount"), rate).alias("us_tax_amount"),
        "payment_status",
        "shipping_status",
        "payment_method",
        "payment_provider",
        "shipping_address",
        VERSION,
    )
    return schemas.conform(out, schemas.SILVER_STORED)


def public(silver: DataFrame) -> DataFrame:
    """The 22 silver columns, without the stored version."""
    return silver.select(*schemas.columns(schemas.SILVER))


def dedup_counts(bronze: DataFrame) -> DataFrame:
    """Per market: settled rows, rows kept as latest, distinct order ids among them."""
    s = settled(bronze).groupBy("country").agg(F.count(F.lit(1)).alias("settled_rows"))
    latest = latest_settled(bronze).groupBy("country").agg(
        F.count(F.lit(1)).alias("latest_rows"), F.count_distinct("order_id").alias("distinct_orders")
    )
    return s.join(latest, "country", "left").select(
        "country",
        "settled_rows",
        F.coalesce("latest_rows", F.lit(0)).alias("latest_rows"),
        F.coalesce("distinct_orders", F.lit(0)).alias("distinct_orders"),
    )


def upsert(silver: DataFrame, batch_bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Silver after merging a new batch of bronze rows; the caller writes it.

    Per (country, order_id) touched by the batch's settled rows, the newest
    version over the existing and new rows wins, ties joining; rows already
    merged (same bronze key) are not added twice. Untouched orders keep their
    rows and keys. Only the touched countries need rewriting.
    """
    incoming = silver_rows(batch_bronze, rates)
    fresh = incoming.join(silver.select("sales_order_key"), "sales_order_key", "left_anti")
    combined = silver.unionByName(fresh)
    return keep_latest(combined, ["country", "order_id"], VERSION)
