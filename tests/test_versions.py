"""Published versions, key ranges, partial rows, strict quote files and as-of values."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from orderlake.ledger import Ledger, Taken, reserve_keys
from orderlake.operators.timeseries import as_of
from orderlake.plans import bronze, gold, rates, silver
from orderlake.versions import Outdated, VersionedWarehouse
from orderlake.warehouse import Warehouse
from tests.rows import frame, record

HEADER = "﻿Date,Price,Open,High,Low,Vol.,Change %"


def test_record_numbers_are_taken_once(spark, tmp_root):
    ledger = Ledger(spark, f"{tmp_root}/numbers")
    assert (ledger.last(), ledger.read(0)) == (0, {})
    for number in range(1, 6):
        ledger.write(number, {"n": number})
        assert ledger.last() == number
    with pytest.raises(Taken):
        ledger.write(3, {"n": 0})
    assert ledger.read(3) == {"n": 3}
    assert len([p for p in Path(tmp_root, "numbers").iterdir() if not p.name.startswith(".")]) == 5


def test_key_ranges_of_jobs_at_once_do_not_overlap(spark, tmp_root, monkeypatch):
    one, two = (Ledger(spark, f"{tmp_root}/keys") for _ in range(2))
    assert reserve_keys(one, 10, above=lambda: 7) == 7
    last = two.last

    def overtaken():
        # Another job reserves keys after this one has looked.
        number = last()
        monkeypatch.setattr(two, "last", last)
        assert reserve_keys(one, 5) == 17
        return number

    monkeypatch.setattr(two, "last", overtaken)
    assert reserve_keys(two, 3, "batch 1") == 22
    assert reserve_keys(one, 3, "batch 1") == 22
    assert reserve_keys(one, 3, "batch 2") == 25


def test_readers_see_whole_versions(spark, tmp_root):
    writer = VersionedWarehouse(spark, tmp_root)
    assert writer.read("rates").columns == ["date", "usd2usd", "usd2eur", "usd2jpy"] and writer.count("rates") == 0

    def days(*given):
        return spark.createDataFrame([(dt.date(2024, 1, d), 1) for d in given], "date date, usd2usd int")

    writer.insert(days(1), "rates")
    assert VersionedWarehouse(spark, tmp_root).count("rates") == 0
    writer.publish()
    reader = VersionedWarehouse(spark, tmp_root)
    writer.insert(days(2, 3), "rates")
    writer.overwrite(writer.read("rates").filter("date > '2024-01-01'"), "rates")
    writer.publish()
    assert (reader.count("rates"), VersionedWarehouse(spark, tmp_root).count("rates")) == (1, 2)
    with pytest.raises(Outdated):
        reader.publish()
    reader.reopen()
    assert reader.count("rates") == 2


def test_partial_rows_fill_absent_columns_with_null(spark, tmp_root):
    wh = Warehouse(spark, tmp_root)
    wh.insert(spark.createDataFrame([("X", "US")], "order_id string, country string"), "bronze")
    row = wh.read("bronze").first()
    assert (row.order_id, row.country, row.sales_order_key, row.order_date) == ("X", "US", None, None)
    with pytest.raises(ValueError, match="colour"):
        wh.insert(spark.createDataFrame([("red",)], "colour string"), "bronze")


def test_star_with_unmatched_keys_is_refused(spark, tmp_root):
    sheet = spark.createDataFrame([("2024-05-30", "1", "150", "0.9")], "rate_date string, usd2usd string, usd2jpy string, usd2eur string")
    wh = VersionedWarehouse(spark, tmp_root)

    def star(*rows):
        gold.refresh(wh, silver.silver_rows(bronze.accepted(frame(spark, rows), None, 0), rates.validated_rates(sheet)))

    star(record())
    assert gold.publish_checked(wh) == []
    star(record(), record(row=2, order_id="B"))
    wh.overwrite(wh.read("payment_dim").limit(0), "payment_dim")
    assert [(r.column_name, r.violations) for r in gold.publish_checked(wh)] == [("payment_id_fk", 2)]
    assert (wh.count("sales_fact"), wh.count("payment_dim")) == (1, 1)


def quote_folder(root, name, *yen):
    """Made-up history files of two currencies."""
    folder = Path(root, name)
    folder.mkdir()
    (folder / "USD_EUR Historical Data.csv").write_text("\n".join([HEADER, '01/04/2024,"0.92",1,1,1,,0.1%', "01/02/2024,0.91,1,1,1,,0.1%"]))
    (folder / "USD_JPY Historical Data.csv").write_text("\n".join([HEADER, *yen]))
    return str(folder)


@pytest.mark.parametrize("line", ["01/03/2024", "01/03/2024,141,1,1,1,,0.1%,more", "2024-01-03,141,1,1,1,,0.1%", "01/03/2024,high,1,1,1,,0.1%", "01/03/2024,,1,1,1,,0.1%"])
def test_one_broken_quote_line_refuses_the_load(spark, tmp_root, line):
    wh = VersionedWarehouse(spark, f"{tmp_root}/wh")
    rates.load_quote_files(wh, quote_folder(tmp_root, "whole", "01/03/2024,141,1,1,1,,0.1%"))
    before = sorted(wh.read("rates").collect())
    assert [(r.date.day, str(r.usd2eur), r.usd2jpy and int(r.usd2jpy)) for r in before] == [(2, "0.9100", None), (3, "0.9100", 141), (4, "0.9200", 141)]
    with pytest.raises(rates.RateLoadError):
        rates.load_quote_files(wh, quote_folder(tmp_root, "broken", "01/02/2024,140,1,1,1,,0.1%", line))
    assert sorted(VersionedWarehouse(spark, wh.root).read("rates").collect()) == before


def test_as_of_values_equal_filled_days(spark):
    day = dt.date(2024, 1, 1).fromordinal
    first = dt.date(2024, 1, 1).toordinal()
    quoted = {3: (1, None), 5: (None, 7), 9: (2, None), 12: (None, 8)}
    wide = spark.createDataFrame([(day(first + d), *v) for d, v in quoted.items()], "date date, a int, b int")
    asked = spark.createDataFrame([(day(first + d),) for d in range(0, 16, 2)] * 2 + [(None,)], "date date")
    got = {r.date.toordinal() - first: (r.a, r.b, r.a_since and r.a_since.toordinal() - first) for r in as_of(asked, wide, ["a", "b"]).collect()}
    assert got == {0: (None, None, None), 2: (None, None, None), 4: (1, None, 3), 6: (1, 7, 3), 8: (1, 7, 3), 10: (2, 7, 9), 12: (2, 8, 9), 14: (None, None, None)}
