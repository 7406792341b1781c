"""Reports over silver: revenue, rankings, mixes, shares and customer summaries.

All are aggregations of the silver rows. Sums are decimal(20,2); partial
aggregation runs map-side, so a market or customer holding a large share of
the rows does not concentrate work in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.calendar import date_spine
from orderlake.plans import silver
from orderlake.plans.gold import promo_code
from orderlake.plans.rates import rates_on

MONEY = "decimal(20,2)"
CUSTOMER = ("customer_name", "phone_number", "shipping_address")


def _sum(c: str) -> F.Column:
    return F.sum(c).cast(MONEY)


def revenue_by_country_quarter(silver: DataFrame) -> DataFrame:
    """Dollar revenue and tax by country, year and quarter; NULL dates form their own group."""
    return silver.groupBy(
        "country",
        F.year("order_date").alias("order_year"),
        F.quarter("order_date").alias("order_quarter"),
    ).agg(
        F.count(F.lit(1)).alias("orders"),
        _sum("us_total_order_amount").alias("revenue_usd"),
        _sum("us_tax_amount").alias("tax_usd"),
        F.count_if(F.col("exchange_rate").isNull()).alias("unrated"),
    )


def _top_by_revenue(grouped: DataFrame, partition: str, top: int) -> DataFrame:
    """Rows whose rank (1 + groups with greater revenue in the partition) is at most ``top``.

    The window runs over per-group totals, one row per product or customer,
    not over order rows.
    """
    w = Window.partitionBy(partition).orderBy(F.col("revenue_usd").desc_nulls_last())
    return grouped.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= top)


def product_revenue_ranking(silver: DataFrame, top: int = 10) -> DataFrame:
    """Top products by dollar revenue per country, ties at the boundary included."""
    totals = (
        silver.filter(F.col("us_total_order_amount").isNotNull())
        .groupBy("country", "mobile_key")
        .agg(_sum("us_total_order_amount").alias("revenue_usd"), F.sum("order_quantity").cast("bigint").alias("units"))
    )
    return _top_by_revenue(totals, "country", top).select("country", "mobile_key", "revenue_usd", "units", F.col("rank").cast("int"))


def top_customers(silver: DataFrame, top: int = 10) -> DataFrame:
    """The customers with most dollar revenue per country, ties included."""
    totals = silver.groupBy("country", *CUSTOMER).agg(
        F.count(F.lit(1)).alias("orders"), _sum("us_total_order_amount").alias("revenue_usd")
    )
    # A customer without any dollar amount has NULL revenue; it ranks after
    # every customer with revenue.
    return _top_by_revenue(totals, "country", top).select(
        "country", *CUSTOMER, "orders", "revenue_usd", F.col("rank").cast("int")
    )


def promotion_performance(silver: DataFrame) -> DataFrame:
    """Orders, units, local and dollar revenue and order share per promotion code."""
    per_code = silver.groupBy("country", promo_code(F.col("promotion_code")).alias("promotion_code")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("order_quantity").cast("bigint").alias("units"),
        _sum("local_total_order_amount").alias("local_amount"),
        _sum("us_total_order_amount").alias("revenue_usd"),
    )
    w = Window.partitionBy("country")
    return per_code.withColumn("share", F.col("orders") / F.sum("orders").over(w))


def payment_mix(silver: DataFrame) -> DataFrame:
    """Orders and dollar revenue per payment method and provider, with order share."""
    per_pair = silver.groupBy("country", "payment_method", "payment_provider").agg(
        F.count(F.lit(1)).alias("orders"), _sum("us_total_order_amount").alias("revenue_usd")
    )
    w = Window.partitionBy("country")
    return per_pair.withColumn("order_share", F.col("orders") / F.sum("orders").over(w))


def monthly_market_share(silver: DataFrame) -> DataFrame:
    """Each market's share of the month's dollar revenue; NULL in a month without revenue."""
    per_month = (
        silver.filter(F.col("order_date").isNotNull() & F.col("us_total_order_amount").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("month"), "country")
        .agg(_sum("us_total_order_amount").alias("revenue_usd"))
    )
    w = Window.partitionBy("month")
    return per_month.withColumn(
        "share", F.try_divide("revenue_usd", F.sum("revenue_usd").over(w)).cast("double")
    )


def daily_revenue_rolling(silver: DataFrame) -> DataFrame:
    """Daily dollar revenue per country and its trailing seven-day total.

    The calendar spans the least to the greatest order date over all
    countries; days without orders count as zero.
    """
    dated = silver.filter(F.col("order_date").isNotNull())
    daily = dated.groupBy("country", "order_date").agg(
        F.coalesce(_sum("us_total_order_amount"), F.lit(0).cast(MONEY)).alias("revenue_usd")
    )
    # One row per country with the global date range (a window over a few
    # rows), expanded to its calendar with sequence: no join builds the grid.
    per_country = dated.groupBy("country").agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    everywhere = Window.partitionBy()
    spans = per_country.select(
        "country", F.min("lo").over(everywhere).alias("lo"), F.max("hi").over(everywhere).alias("hi")
    )
    grid = spans.select("country", date_spine(F.col("lo"), F.col("hi")).alias("order_date"))
    full = grid.join(daily, ["country", "order_date"], "left").select(
        "country", "order_date", F.coalesce("revenue_usd", F.lit(0).cast(MONEY)).alias("revenue_usd")
    )
    w = Window.partitionBy("country").orderBy(F.unix_date("order_date")).rangeBetween(-6, 0)
    return full.withColumn("revenue_7d", F.sum("revenue_usd").over(w).cast(MONEY))


def customer_order_history(silver: DataFrame) -> DataFrame:
    """Per customer member: rows, distinct orders, dollar revenue, first and last order date."""
    return silver.groupBy(*CUSTOMER, "country", "region").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_distinct("order_id").alias("distinct_orders"),
        _sum("us_total_order_amount").alias("revenue_usd"),
        F.min("order_date").alias("first_order"),
        F.max("order_date").alias("last_order"),
    )


def orders_without_rate(silver: DataFrame) -> DataFrame:
    """Settled orders left without dollars for lack of a rate, per country and day."""
    return (
        silver.filter(F.col("exchange_rate").isNull())
        .groupBy("country", "order_date")
        .agg(F.count(F.lit(1)).alias("orders"), _sum("local_total_order_amount").alias("local_amount"))
    )


def date_bounds(silver: DataFrame) -> DataFrame:
    """Least and greatest order date and the days between them, inclusive."""
    b = silver.agg(F.min("order_date").alias("min_date"), F.max("order_date").alias("max_date"))
    return b.select("min_date", "max_date", (F.datediff("max_date", "min_date") + 1).cast("int").alias("days"))


def approx_distinct_customers(silver: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per country and month."""
    return (
        silver.filter(F.col("order_date").isNotNull())
        .groupBy("country", F.trunc("order_date", "month").alias("month"))
        .agg(
            F.approx_count_distinct(
                F.struct(*[F.coalesce(F.col(c), F.lit("\u0000")) for c in CUSTOMER], *[F.col(c).isNull() for c in CUSTOMER]),
                rsd,
            )
            .cast("double")
            .alias("customers_estimate")
        )
    )


def approx_order_value_quantiles(silver: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value in dollars per country."""
    v = F.col("us_total_order_amount").cast("double")
    q = F.percentile_approx(v, [0.5, 0.9, 0.99], accuracy)
    return (
        silver.filter(F.col("us_total_order_amount").isNotNull())
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("country", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def revenue_restatement(bronze: DataFrame, rates: DataFrame) -> DataFrame:
    """Each month's dollar revenue as reported when the month closed, and as it is known now.

    A month closes after the first day of the next one. A settled version counts from
    its arrival until a later one of the same order arrives, so one pass over all versions
    gives both figures. Rows of one version are added up first: orders without an id, of
    which there may be very many, weigh no more than the files they came in.
    """
    rows = silver.converted(silver.settled(bronze), rates)
    order = ("country", "order_id")
    versions = rows.groupBy(*order, silver.VERSION, F.trunc("order_date", "month").alias("month")).agg(
        F.coalesce(_sum("us_total_order_amount"), F.lit(0)).alias("revenue")
    )
    at = F.unix_micros(F.col(silver.VERSION).cast("timestamp"))
    later = Window.partitionBy(*order).orderBy(at).rangeBetween(1, Window.unboundedFollowing)
    replaced = versions.withColumn("replaced", F.min(silver.VERSION).over(later)).filter(F.col("month").isNotNull())
    closes = F.date_add(F.add_months("month", 1), 1).cast("timestamp_ntz")
    reported = (F.col(silver.VERSION) < closes) & (F.col("replaced").isNull() | (F.col("replaced") >= closes))
    current = F.col("replaced").isNull()

    def revenue(counts: F.Column) -> F.Column:
        return F.sum(F.when(counts, F.col("revenue")).otherwise(0)).cast(MONEY)

    return (
        replaced.filter(reported | current)
        .groupBy("country", "month")
        .agg(revenue(reported).alias("reported_us_revenue"), revenue(current).alias("current_us_revenue"))
        .withColumn("restated", (F.col("current_us_revenue") - F.col("reported_us_revenue")).cast(MONEY))
    )


def carried_rates(bronze: DataFrame, rate_quotes: DataFrame) -> DataFrame:
    """Per market: orders and revenue converted at a rate carried over from an earlier day.

    Rates are looked up for the days that have orders, straight from the quotes.
    """
    days = rates_on(rate_quotes, silver.settled(bronze).select(F.col("order_date").alias("date")))
    own = F.when(F.col("country") == "CHN", F.col("usd2jpy_since")).when(F.col("country") == "FR", F.col("usd2eur_since"))
    rows = silver.silver_rows(bronze, days).join(F.broadcast(days.select("date", "usd2jpy_since", "usd2eur_since")), F.col("order_date") == F.col("date"), "left")
    carried = F.col("exchange_rate").isNotNull() & F.coalesce(own < F.col("order_date"), F.lit(False))
    none = F.lit(0).cast(MONEY)
    return rows.groupBy("country").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(carried).alias("filled_orders"),
        F.count_if(F.col("exchange_rate").isNull()).alias("unrated_orders"),
        F.coalesce(_sum("us_total_order_amount"), none).alias("us_revenue"),
        F.coalesce(F.sum(F.when(carried, F.col("us_total_order_amount"))).cast(MONEY), none).alias("filled_us_revenue"),
    )


def customer_retention(silver_rows: DataFrame) -> DataFrame:
    """How many customers of each first month order again in later months.

    Customers are told apart as in the customer dimension, NULL equal to NULL. Their
    orders are reduced to months first, so a customer with very many orders has no more
    rows than others.
    """
    customer = ("country", "region", *CUSTOMER)
    active = silver_rows.filter(F.col("order_date").isNotNull()).select(*customer, F.trunc("order_date", "month").alias("month")).distinct()
    since = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy(*customer)))
    months = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = since.groupBy("country", "cohort_month", months.cast("int").alias("months_since")).agg(F.count(F.lit(1)).alias("customers"))
    cohort = Window.partitionBy("country", "cohort_month")
    return counts.withColumn("cohort_size", F.max(F.when(F.col("months_since") == 0, F.col("customers"))).over(cohort))
