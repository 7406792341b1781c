"""Whole-warehouse invariants on the smallest scale factor."""

from __future__ import annotations

from pyspark.sql import functions as F

from orderlake import jobs
from orderlake.plans import gold, refresh
from orderlake.sources.tables import order_records, read_table
from orderlake.warehouse import Warehouse
from tests.conftest import data_dir


def test_refresh_invariants_and_rerun(spark, tmp_root):
    tables = str(data_dir() / "sf0.001")
    wh = Warehouse(spark, tmp_root)
    raw = order_records(spark, tables)
    sheet = read_table(spark, tables, "rate_sheet")
    counts = {r["table_name"]: r["row_count"] for r in refresh.refresh_warehouse(wh, raw, sheet).collect()}
    assert counts["bronze"] + counts["bronze_rejects"] == raw.count()
    s = wh.read("silver")
    assert counts["sales_fact"] == s.filter(F.col("order_date").isNotNull()).count()
    undated = s.filter(F.col("order_date").isNull()).count()
    assert wh.read("fact_counts").collect() == [(counts["sales_fact"], undated)]
    assert wh.read("silver_counts").agg(F.sum("latest_rows")).first()[0] == s.count()
    fact_usd = wh.read("sales_fact").agg(F.sum("us_total_order_amount")).first()[0]
    silver_usd = s.filter(F.col("order_date").isNotNull()).agg(F.sum("us_total_order_amount")).first()[0]
    assert fact_usd == silver_usd
    b = wh.read("bronze")
    assert b.select("sales_order_key").distinct().count() == b.count()
    dims = {d.table: wh.read(d.table) for d in gold.DIMENSIONS}
    assert all(r["violations"] == 0 for r in gold.key_integrity(dims, wh.read("sales_fact")).collect())
    keys_before = {d.table: sorted(map(tuple, wh.read(d.table).collect())) for d in gold.DIMENSIONS}
    again = {r["table_name"]: r["row_count"] for r in refresh.refresh_warehouse(wh, raw, sheet).collect()}
    assert again == counts
    assert keys_before == {d.table: sorted(map(tuple, wh.read(d.table).collect())) for d in gold.DIMENSIONS}


def test_reports_agree_with_each_other(spark):
    tables = str(data_dir() / "sf0.001")
    rev = jobs.revenue_by_country_quarter(spark, tables).agg(F.sum("revenue_usd")).first()[0]
    hist = jobs.customer_order_history(spark, tables).agg(F.sum("revenue_usd")).first()[0]
    assert rev == hist
    share = jobs.monthly_market_share(spark, tables).groupBy("month").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1) < 1e-9 for r in share)


def test_approximations_are_close(spark):
    tables = str(data_dir() / "sf0.01")
    s = jobs.silver_frame(spark, tables, keyed=False).filter(F.col("order_date").isNotNull())
    exact = {
        (r["country"], r["month"]): r["n"]
        for r in s.groupBy("country", F.trunc("order_date", "month").alias("month"))
        .agg(F.count_distinct("customer_name", "phone_number", "shipping_address").alias("n"))
        .collect()
    }
    for r in jobs.approx_distinct_customers(spark, tables).collect():
        n = exact[(r["country"], r["month"])]
        assert abs(r["customers_estimate"] - n) <= max(1, 0.05 * n)
    q = jobs.approx_order_value_quantiles(spark, tables).collect()
    assert all(r["p50"] <= r["p90"] <= r["p99"] for r in q)
