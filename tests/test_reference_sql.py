"""Each query against its independently written DuckDB SQL, on three data sets."""

from __future__ import annotations

import pytest

from orderlake import jobs
from orderlake.plans import reference_sql as ref
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

CASES = {
    "revenue_by_country_quarter": (jobs.revenue_by_country_quarter, ref.REVENUE_BY_COUNTRY_QUARTER),
    "dedup_counts": (jobs.dedup_counts, ref.DEDUP_COUNTS),
    "cast_whole_number": (jobs.cast_whole_number, ref.CAST_WHOLE_NUMBER),
    "cast_decimal": (jobs.cast_decimal, ref.CAST_DECIMAL),
    "cast_date": (jobs.cast_date, ref.CAST_DATE),
    "load_rejects": (jobs.load_rejects, ref.LOAD_REJECTS),
    "load_skip_bad_rows": (jobs.load_skip_bad_rows, ref.LOAD_SKIP_BAD_ROWS),
    "filter_settled": (jobs.filter_settled, ref.FILTER_SETTLED),
    "latest_version": (jobs.latest_version, ref.LATEST_VERSION),
    "split_product_key": (jobs.split_product_key, ref.SPLIT_PRODUCT_KEY),
    "version_churn": (jobs.version_churn, ref.VERSION_CHURN),
    "duplicate_deliveries": (jobs.duplicate_deliveries, ref.DUPLICATE_DELIVERIES),
    "late_arrivals": (jobs.late_arrivals, ref.LATE_ARRIVALS),
    "new_files": (jobs.new_files, ref.NEW_FILES),
    "landing_inventory": (jobs.landing_inventory, ref.LANDING_INVENTORY),
    "preview_limit": (jobs.preview_limit, ref.PREVIEW_LIMIT),
    "scan_rate_quotes": (jobs.scan_rate_quotes, ref.SCAN_RATE_QUOTES),
    "align_rate_series": (jobs.align_rate_series, ref.ALIGN_RATE_SERIES),
    "densify_dates": (jobs.densify_dates, ref.DENSIFY_DATES),
    "forward_fill": (jobs.forward_fill, ref.FORWARD_FILL),
    "daily_rates": (jobs.daily_rates, ref.DAILY_RATES),
    "rate_gaps": (jobs.rate_gaps, ref.RATE_GAPS),
    "rate_table_load": (jobs.rate_table_load, ref.RATE_TABLE_LOAD),
    "join_rates_left": (jobs.join_rates_left, ref.JOIN_RATES_LEFT),
    "order_status_funnel": (jobs.order_status_funnel, ref.ORDER_STATUS_FUNNEL),
    "data_quality_report": (jobs.data_quality_report, ref.DATA_QUALITY_REPORT),
    "orders_without_rate": (jobs.orders_without_rate, ref.ORDERS_WITHOUT_RATE),
    "date_bounds": (jobs.date_bounds, ref.DATE_BOUNDS),
    "customer_order_history": (jobs.customer_order_history, ref.CUSTOMER_ORDER_HISTORY),
    "payment_mix": (jobs.payment_mix, ref.PAYMENT_MIX),
    "promotion_performance": (jobs.promotion_performance, ref.PROMOTION_PERFORMANCE),
    "monthly_market_share": (jobs.monthly_market_share, ref.MONTHLY_MARKET_SHARE),
    "product_revenue_ranking": (jobs.product_revenue_ranking, ref.PRODUCT_REVENUE_RANKING),
    "top_customers": (jobs.top_customers, ref.TOP_CUSTOMERS),
    "daily_revenue_rolling": (jobs.daily_revenue_rolling, ref.DAILY_REVENUE_ROLLING),
    "status_regressions": (jobs.status_regressions, ref.STATUS_REGRESSIONS),
    "revenue_restatement": (jobs.revenue_restatement, ref.REVENUE_RESTATEMENT),
    "rate_quote_gaps_by_market": (jobs.rate_quote_gaps_by_market, ref.RATE_QUOTE_GAPS_BY_MARKET),
    "customer_retention": (jobs.customer_retention, ref.CUSTOMER_RETENTION),
    "price_check": (jobs.price_check, ref.PRICE_CHECK),
}

DATASETS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_reference_sql(spark, name, dataset):
    fn, sql = CASES[name]
    tables = data_dir() / dataset
    assert_same_rows(fn(spark, str(tables)), duck(tables, sql))


@pytest.mark.parametrize("dataset", DATASETS)
def test_silver_matches_reference_sql(spark, dataset):
    tables = data_dir() / dataset
    result = jobs.silver_orders(spark, str(tables))
    expected = duck(tables, ref.SILVER_ORDERS)
    assert_same_rows(result, expected, [c for c in result.columns if c != "sales_order_key"])
