"""Edge cases of typing, versions, rates, keys and the star schema, on hand-built rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.casts import iso_date, money, whole_number
from orderlake.functions.product import compose_product_key, product_parts
from orderlake.operators import keys
from orderlake.plans import bronze, gold, quality, rates, refresh, silver
from orderlake.warehouse import Warehouse
from tests.rows import frame, record

T1 = dt.datetime(2024, 5, 31, 17, 22, 20)
T2 = dt.datetime(2024, 5, 31, 17, 22, 23)
T3 = dt.datetime(2024, 5, 31, 17, 22, 29)


def rate_sheet(spark, rows=None):
    rows = rows or [("2024-05-30", "1", "150", "0.9"), ("2024-05-31", "1", "150", "0.9")]
    return spark.createDataFrame(rows, "rate_date string, usd2usd string, usd2jpy string, usd2eur string")


def silver_of(spark, raw_rows, sheet=None):
    b = bronze.accepted(frame(spark, raw_rows), None, 0)
    return silver.silver_rows(b, rates.validated_rates(sheet or rate_sheet(spark)))


def test_casts(spark):
    df = spark.createDataFrame(
        [("12.5", "382.5", "2024-05-30 00:00:00"), ("bad", "53232.525", "05/31/2024"), (None, "100000000", "2024-05-30 12:00:00"), ("7", None, None)],
        "q string, m string, d string",
    )
    got = df.select(whole_number(F.col("q")).alias("q"), money(F.col("m")).alias("m"), iso_date(F.col("d")).alias("d")).collect()
    assert [r["q"] for r in got] == [13, None, None, 7]
    assert [r["m"] for r in got] == [Decimal("382.50"), Decimal("53232.53"), None, None]
    assert [r["d"] for r in got] == [dt.date(2024, 5, 30), None, None, None]


def test_bad_values_reject_only_their_rows(spark):
    raw = frame(
        spark,
        [record(row=1, quantity="bad"), record(row=2, order_amount="100000000"), record(row=3, order_date="05/31/2024"), record(row=4)],
    )
    assert bronze.accepted(raw, "US", 0).count() == 1
    rej = {r["file_row_number"]: r["field"] for r in bronze.rejects(raw).collect()}
    assert rej == {1: "quantity", 2: "order_amount", 3: "order_date"}


def test_seeded_versions_without_key_and_with_keys(spark):
    # Three versions of one settled order; the newest wins.
    rows = [record(row=i + 1, modified=t) for i, t in enumerate((T1, T2, T3))]
    s = silver_of(spark, rows)
    assert [r["sales_order_key"] for r in s.collect()] == [3]


def test_ties_null_ids_and_markets(spark):
    rows = [
        record(row=1, modified=T1),
        record(row=2, modified=T1),
        record(row=3, modified=T1, order_id=None),
        record(row=4, modified=T2, order_id=None),
        record(path="source=FR/format=json/date=2024-05-30/b.json", source="FR", row=1, modified=T1),
    ]
    s = silver_of(spark, rows).collect()
    us = sorted(r["sales_order_key"] for r in s if r["country"] == "US")
    assert len(us) == 3  # two tied rows and the newest NULL-id row
    assert sum(1 for r in s if r["country"] == "FR") == 1


def test_later_failure_keeps_older_settled_row(spark):
    rows = [record(row=1, modified=T1), record(row=2, modified=T2, payment_status="Failed")]
    assert silver_of(spark, rows).count() == 1
    regress = quality.status_regressions(bronze.accepted(frame(spark, rows), None, 0)).collect()
    assert len(regress) == 1 and regress[0]["latest_payment_status"] == "Failed"


def test_status_spelling_is_exact(spark):
    rows = [record(row=1, payment_status="paid"), record(row=2, payment_status=None), record(row=3, shipping_status="DELIVERED")]
    assert silver_of(spark, rows).count() == 0


def test_conversion_column_order_and_half_cent(spark):
    rows = [
        record(path="source=FR/format=json/date=2024-05-30/f.json", source="FR", order_amount="90", gst="13.5"),
        record(path="source=CHN/format=csv/date=2024-05-30/c.csv", source="CHN", order_amount="15000", gst="0"),
        record(row=1, order_amount="2.01", gst="0"),
    ]
    sheet = rate_sheet(spark, [("2024-05-30", "1", "150", "0.9")])
    got = {r["country"]: r["us_total_order_amount"] for r in silver_of(spark, rows, sheet).collect()}
    assert got == {"FR": Decimal("100.00"), "CHN": Decimal("100.00"), "US": Decimal("2.01")}
    half = spark.createDataFrame([(Decimal("2.01"), Decimal("2.0000000"))], "a decimal(10,2), r decimal(15,7)")
    assert half.select(silver.to_usd(F.col("a"), F.col("r")).cast("decimal(10,2)")).first()[0] == Decimal("1.01")


def test_no_rate_keeps_row(spark):
    s = silver_of(spark, [record(order_date="2024-06-02")]).first()
    assert s["exchange_rate"] is None and s["us_total_order_amount"] is None


def test_unknown_market_fails(spark):
    rows = [record(source="ES", path="source=ES/format=csv/date=2024-05-30/e.csv")]
    with pytest.raises(Exception, match="unknown market"):
        silver_of(spark, rows).collect()
    with pytest.raises(ValueError):
        bronze.market("spain")


def test_rate_load_refuses_bad_sheets(spark):
    with pytest.raises(rates.RateLoadError):
        rates.validated_rates(rate_sheet(spark, [("2024-05-30", "1", "150", "0")]))
    with pytest.raises(rates.RateLoadError):
        rates.validated_rates(rate_sheet(spark, [("2024-05-30", "1", "150", "0.9"), ("2024-05-30", "1", "151", "0.9")]))
    with pytest.raises(rates.RateLoadError):
        rates.validated_rates(rate_sheet(spark, [("2024-05-30", "1", "x", "0.9")]))


def quotes(spark, rows):
    return spark.createDataFrame(rows, "file_name string, quote_date string, price string, open string, high string, low string, vol string, change_pct string")


def test_weekend_fill_and_uneven_quotes(spark):
    eur, jpy = "USD_EUR Historical Data.csv", "USD_JPY Historical Data.csv"
    q = quotes(
        spark,
        [
            (eur, "05/27/2024", '"0.9500"', None, None, None, None, None),
            (eur, "05/24/2024", "0.9000", None, None, None, None, None),
            (eur, "05/24/2024", "0.9000", None, None, None, None, None),
            (jpy, "05/27/2024", "150.00", None, None, None, None, None),
        ],
    )
    daily = {r["date"]: (r["usd2eur"], r["usd2jpy"]) for r in rates.daily_rates(q).collect()}
    assert daily[dt.date(2024, 5, 25)] == (Decimal("0.9000"), None)
    assert daily[dt.date(2024, 5, 26)] == (Decimal("0.9000"), None)
    assert daily[dt.date(2024, 5, 27)] == (Decimal("0.9500"), Decimal("150.0000"))
    conflict = quotes(spark, [(eur, "05/27/2024", "0.95", None, None, None, None, None), (eur, "05/27/2024", "0.96", None, None, None, None, None)])
    with pytest.raises(Exception, match="conflicting"):
        rates.daily_rates(conflict).collect()


def test_product_parts_and_pricing(spark):
    df = spark.createDataFrame([("Acme/X 2/Red/64GB",), ("Acme/X",)], "k string")
    got = df.select(*product_parts(F.col("k"))).collect()
    assert tuple(got[0]) == ("Acme", "X 2", "Red", "64GB")
    assert tuple(got[1]) == ("Acme", "X", None, None)
    pc = quality.price_check(frame(spark, [record()])).first()
    assert (pc["expected_total"], pc["expected_amount"], pc["expected_tax"]) == (10000, Decimal("8000.00"), Decimal("1200.00"))
    assert pc["total_ok"] and pc["amount_ok"] and pc["tax_ok"]


def test_keys_do_not_depend_on_partitioning(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).cast("string").alias("a"), F.col("id").alias("b"))
    one = keys.keys_by_order(df.repartition(1), ["a", "b"], 10, "k")
    many = keys.keys_by_order(df.repartition(13), ["a", "b"], 10, "k")
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))
    got = [r["k"] for r in one.collect()]
    assert len(set(got)) == 5000 and min(got) > 10


def test_star_schema_rules(spark, tmp_root):
    # Buyers and phones are made up for the test.
    rows = [
        record(row=1, order_id="A1", mobile="111", promotion_code=None, payment_provider=None, order_date="2024-02-28"),
        record(row=2, order_id="A2", mobile="222", promotion_code=None, payment_provider=None, order_date="2024-03-03"),
    ]
    wh = Warehouse(spark, tmp_root)
    refresh.load_rates(wh, rate_sheet(spark, [("2024-02-28", "1", "150", "0.9"), ("2024-03-03", "1", "150", "0.9")]))
    refresh.load_bronze(wh, frame(spark, rows))
    refresh.build_silver(wh)
    first = gold.refresh(wh, wh.read("silver"))
    assert first["sizes"]["customer_dim"] == 2 and first["sizes"]["sales_fact"] == 2
    assert first["sizes"]["payment_dim"] == 1 and first["sizes"]["date_dim"] == 5
    last = wh.read("date_dim").orderBy(F.col("order_date").desc()).first()
    assert (last["order_dayofweek"], last["order_daycounter"], last["order_dayname"], last["order_weekday"]) == (6, 63, "Sunday", "Weekend")
    fact = wh.read("sales_fact")
    assert fact.filter(F.col("promo_code_id_fk").isNull()).count() == 0
    second = gold.refresh(wh, wh.read("silver"))
    assert all(n == 0 for n, _ in second["added"].values())
    dims = {d.table: wh.read(d.table) for d in gold.DIMENSIONS}
    fact = wh.read("sales_fact")
    assert all(r["violations"] == 0 for r in gold.key_integrity(dims, fact).collect())
    orphan = fact.limit(1).withColumn("product_id_fk", F.lit(999999).cast("bigint"))
    report = {r["column_name"]: r["violations"] for r in gold.key_integrity(dims, fact.unionByName(orphan)).collect()}
    assert report["product_id_fk"] == 1


def test_rerun_loads_nothing(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    raw = frame(spark, [record(row=1), record(row=2, quantity="bad")])
    first = refresh.load_bronze(wh, raw)
    again = refresh.load_bronze(wh, raw)
    assert sum(r.rows_after - r.rows_before for r in first) == 1
    assert sum(r.rows_after - r.rows_before for r in again) == 0
    assert wh.count("bronze_rejects") == 1


def test_landing_round_trip_with_quotes_and_broken_files(spark, tmp_root):
    import gzip
    import os

    from orderlake.sources.landing import read_csv_orders, read_json_orders

    d = os.path.join(tmp_root, "source=CHN/format=csv/date=2024-05-30")
    os.makedirs(d)
    header = "Order ID,Customer Name,Mobile Model,Quantity,Price per Unit,Total Price,Promotion Code,Order Amount,GST,Order Date,Payment Status,Shipping Status,Payment Method,Payment Provider,Mobile,Delivery Address\n"
    good = 'A1,"Doe, ""J""",M,1,1,1,,1,1,2024-05-30 00:00:00,Paid,Delivered,Card,P,1,"1 Road\nTown"\n'
    short = "A2,x,M,1,1,1,,1,1,2024-05-30,Paid,Delivered,Card,P,1\n"
    with open(os.path.join(d, "a.csv"), "w") as fh:
        fh.write(header + good + short + good)
    with open(os.path.join(d, "b.csv.gz"), "wb") as fh:
        fh.write(gzip.compress((header + good).encode()))
    raw = read_csv_orders(spark, tmp_root, "CHN").collect()
    by = {(r["file_path"].split("/")[-1], r["file_row_number"]): r for r in raw}
    assert set(by) == {("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("b.csv.gz", 1)}
    assert by[("a.csv", 1)]["customer_name"] == 'Doe, "J"' and by[("a.csv", 1)]["delivery_address"] == "1 Road\nTown"
    assert by[("a.csv", 2)]["_corrupt_record"] is not None
    j = os.path.join(tmp_root, "source=FR/format=json/date=2024-05-30")
    os.makedirs(j)
    with open(os.path.join(j, "ok.json"), "w") as fh:
        fh.write('[{"Order ID": "F1", "GST": 382.5}]')
    with open(os.path.join(j, "cut.json"), "w") as fh:
        fh.write('[{"Order ID": "F2"')
    rows = {r["file_path"].split("/")[-1]: r for r in read_json_orders(spark, tmp_root, "FR").collect()}
    assert rows["ok.json"]["gst"] == "382.5" and rows["ok.json"]["quantity"] is None
    assert rows["cut.json"]["_corrupt_record"] is not None
    typed = bronze.typed_rows(frame(spark, [record(gst="382.5")]), "FR").first()
    assert typed["tax_amount"] == Decimal("382.50")


def test_composed_product_key_splits_into_its_parts(spark):
    made = spark.createDataFrame([("Acme X 2", "Red", "64GB")], "model string, color string, storage string")
    keyed = made.select(compose_product_key(F.col("model"), F.col("color"), F.col("storage")).alias("key"))
    assert tuple(keyed.select("key", *product_parts(F.col("key"))).first()) == ("Acme/X 2/Red/64GB", "Acme", "X 2", "Red", "64GB")


def test_copies_are_found_without_shuffling_whole_records(spark):
    rows = [record(customer_name="ab", mobile_model="c"), record(customer_name="a", mobile_model="bc"), record(customer_name=None), record(customer_name="-")]
    found = quality.duplicate_deliveries(frame(spark, [*rows, record("again", customer_name=None), record("again", customer_name=None)]))
    assert [(r.copies, r.files) for r in found.collect()] == [(3, 2)]
    grouped = [line for line in found._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line]
    assert grouped and not any("delivery_address" in line for line in grouped)
