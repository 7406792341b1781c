"""Loading landed files, sinks that give back what they took, and loads that broke off."""

from __future__ import annotations

from pathlib import Path

import pytest

from orderlake.config import FIELD_NAMES, FILE_FIELD_NAMES
from orderlake.functions import pricing
from orderlake.operators.identity import identity_groups
from orderlake.plans import bronze, refresh
from orderlake.sinks import landing as sinks
from orderlake.sources import landing
from orderlake.warehouse import Warehouse
from pyspark.sql import functions as F
from tests.rows import frame, record

ODD = [{"customer_name": "  edge \t"}, {"customer_name": 'a "q", b'}, {"delivery_address": "two\nlines"}, {"promotion_code": None}]


@pytest.mark.parametrize(
    ("country", "write"),
    [("CHN", sinks.write_csv_orders), ("FR", sinks.write_json_orders), ("US", sinks.write_parquet_orders)],
)
def test_written_files_read_back_equal(spark, tmp_root, country, write):
    path = f"{landing.prefix(country)}/date=2024-05-30/a"
    rows = frame(spark, [record(path, i + 1, source=country, **fields) for i, fields in enumerate(ODD)])
    write(rows, tmp_root)
    back = landing.read_orders(spark, tmp_root, country)
    assert sorted(map(str, back.select(*FIELD_NAMES).collect())) == sorted(map(str, rows.select(*FIELD_NAMES).collect()))


def test_malformed_files_are_set_aside(spark, tmp_root):
    # Invented files: one short CSV record beside a good one, a cut-off JSON array, an empty one.
    values = record(source="CHN")[4:]
    csv, js = (Path(tmp_root, landing.prefix(c), "date=2024-05-30") for c in ("CHN", "FR"))
    csv.mkdir(parents=True), js.mkdir(parents=True)
    (csv / "a.csv").write_text("\n".join([",".join(FILE_FIELD_NAMES), ",".join(values), ",".join(values[:-1])]) + "\n")
    (js / "cut.json").write_text('[{"Order ID": "X"}, {"Order')
    (js / "none.json").write_text("[]")
    wh = Warehouse(spark, f"{tmp_root}/wh")
    china, france = refresh.load_landed(wh, tmp_root, "CHN"), refresh.load_landed(wh, tmp_root, "FR")
    assert (china.rows_after - china.rows_before, china.rejected) == (1, 1)
    assert (france.rows_after - france.rows_before, france.rejected) == (0, 1)


def test_landed_files_are_parsed_once(spark, tmp_root, monkeypatch):
    sinks.write_csv_orders(frame(spark, [record(f"{landing.prefix('CHN')}/date=2024-05-30/a", source="CHN")]), f"{tmp_root}/in")
    load, inputs = bronze.load_market, []

    def watched(wh, raw, country):
        inputs.extend(raw.inputFiles())
        return load(wh, raw, country)

    monkeypatch.setattr(bronze, "load_market", watched)
    assert refresh.load_landed(Warehouse(spark, f"{tmp_root}/wh"), f"{tmp_root}/in", "CHN").rows_after == 1
    assert inputs and not any(f"{tmp_root}/in/" in file for file in inputs)


def test_unknown_market_stops_the_load(spark, tmp_root):
    with pytest.raises(ValueError, match="ES"):
        refresh.load_bronze(Warehouse(spark, tmp_root), frame(spark, [record(), record(row=2, source="ES")]))


@pytest.mark.parametrize("broken_at", ["bronze_rejects", "load_log"])
def test_load_that_broke_off_is_completed(spark, tmp_root, monkeypatch, broken_at):
    wh, rows = Warehouse(spark, tmp_root), frame(spark, [record(), record(row=2, quantity="three")])
    append = Warehouse.append

    def breaking(self, df, table):
        if table == broken_at:
            raise OSError("disk gone")
        append(self, df, table)

    monkeypatch.setattr(Warehouse, "append", breaking)
    with pytest.raises(OSError):
        bronze.load_market(wh, rows, "US")
    monkeypatch.setattr(Warehouse, "append", append)
    for _ in range(2):
        bronze.load_market(wh, rows, "US")
        assert (wh.count("bronze"), wh.count("bronze_rejects"), wh.count("load_log")) == (1, 1, 1)


def test_merging_a_batch_again_changes_nothing(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    for rows in ([record()], [record()], [record("b.parquet", payment_status="Failed")]):
        refresh.merge_batch(wh, frame(spark, rows))
        assert wh.count("silver") == 1


def test_long_discount_code_does_not_stop_the_job(spark):
    df = spark.createDataFrame([("SALE240530", 10000)], "code string, total long")
    amount = pricing.to_cents(pricing.exact_amount(F.col("total"), pricing.discount_pct(F.col("code"))))
    assert df.select(amount).first()[0] == -24043000


def test_identity_chain_and_separate_columns(spark):
    # Made-up members: neighbours in a chain share a phone or a name and address in turn.
    chain = [(i, f"n{i // 2}", f"p{(i + 1) // 2}", f"a{i // 2}", "US") for i in range(1000)]
    apart = [(2000, "x|y", "q1", "z", "US"), (2001, "x", "q2", "y|z", "US")]
    got = identity_groups(
        spark.createDataFrame(chain + apart, "customer_id_pk long, customer_name string, phone_number string, shipping_address string, country string")
    )
    assert sorted(r.group_size for r in got.collect()) == [1, 1] + [1000] * 1000


def counted(spark, rows):
    """The rows as a frame, and a counter of how many of them were computed."""
    computed = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            computed.add(batch.num_rows)
            yield batch

    df = frame(spark, rows)
    return df.mapInArrow(count, df.schema), computed


def test_a_load_goes_over_its_records_three_times(spark, tmp_root):
    # For the sizes of files, for accepted and for rejected records; the second quantity is no number.
    raw, computed = counted(spark, [record(row=1), record(row=2, quantity="many")])
    report = bronze.load_market(Warehouse(spark, tmp_root), raw, "US")
    assert (report.rows_after, report.rejected) == (1, 1)
    assert computed.value == 3 * 2


def test_records_do_not_move_to_be_compared_with_loaded_files(spark):
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        raw = frame(spark, [record("a"), record("b")])
        left = bronze.unloaded(raw, raw.filter("file_path = 'a'"))
        assert [r.file_path for r in left.collect()] == ["b"]
        assert "hashpartitioning" not in left._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
