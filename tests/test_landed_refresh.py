"""Loading a landing area run by run: only new files, once, also after a crash."""

from __future__ import annotations

import datetime as dt
import gzip
import json
import os
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from orderlake.config import FIELD_NAMES, FILE_FIELD_NAMES
from orderlake.plans import landed, rates, silver
from orderlake.sources.files import landing_files
from orderlake.streaming.ingest import run_available
from orderlake.streaming.landed import file_stream, loader
from orderlake.versions import Outdated, VersionedWarehouse
from tests.rows import BASE

FOLDERS = {"CHN": "source=CHN/format=csv", "FR": "source=FR/format=json", "US": "source=US/format=parquet"}
NUMBERS = {"quantity": int, "price_per_unit": int, "total_price": int, "order_amount": float, "gst": float}


def orders(*ids, **fields):
    return [{**BASE, "order_id": i, **fields} for i in ids]


def typed(rows):
    return [{label: NUMBERS.get(name, str)(r[name]) if r[name] is not None else None for name, label in zip(FIELD_NAMES, FILE_FIELD_NAMES)} for r in rows]


def put(root, country, name, rows, day=1, cut=None):
    """Write a made-up order file as another system would, landed on a day of June 2024."""
    if country == "CHN":
        lines = [",".join(name.upper() for name in FIELD_NAMES)] + [",".join("null" if r[n] is None else r[n] for n in FIELD_NAMES) for r in rows]
        data = "\r\n".join(lines).encode()
        data = gzip.compress(data) if name.endswith(".gz") else data
    elif country == "FR":
        data = json.dumps([{k: v for k, v in r.items() if v is not None} for r in typed(rows)], indent=4).encode()
    else:
        sink = pa.BufferOutputStream()
        columns = {k: [r[k] for r in typed(rows)] for k in FILE_FIELD_NAMES}
        # As in files written from data frames: a column with a gap turns into floating point.
        pq.write_table(pa.table({k: [float(x) if isinstance(x, int) else x for x in v] if None in v else v for k, v in columns.items()}), sink)
        data = sink.getvalue().to_pybytes()
    path = Path(root, FOLDERS[country], "date=2024-05-30", name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(data[:cut])
    at = dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc).timestamp()
    os.utime(path, (at, at))


@pytest.fixture
def area(spark, tmp_root):
    """A landing area with files of every kind, a warehouse beside it, and rates."""
    root = f"{tmp_root}/landing [1]"
    put(root, "CHN", "a.csv", [*orders("C1", "C2"), *orders("C3", quantity="many"), *orders("C4", promotion_code=None)])
    put(root, "CHN", "b c.csv.gz", orders("C5"))
    put(root, "FR", "a+b.json", [*orders("F1", quantity="3"), *orders("F2", mobile=None)])
    put(root, "FR", "cut.json", orders("F3"), cut=-20)
    put(root, "FR", "none.json", [], cut=0)
    put(root, "US", "a.parquet", orders("U1", "U2"))
    put(root, "US", "gap.parquet", orders("U3") + orders("U4", quantity=None))
    put(root, "US", "cut.parquet", orders("U5"), cut=300)
    put(root, "US", "notes.txt", orders("U6"))
    days = [("2024-05-30", "1", "150", "0.9")]
    sheet = spark.createDataFrame(days, "rate_date string, usd2usd string, usd2jpy string, usd2eur string")
    return root, f"{tmp_root}/wh", rates.validated_rates(sheet)


def loaded(spark, path):
    wh = VersionedWarehouse(spark, path)
    rows = wh.read("bronze").collect()
    assert len({r.sales_order_key for r in rows}) == len(rows)
    return wh, Counter(r.order_id for r in rows)


FIRST = Counter(["C1", "C2", "C4", "C5", "F1", "F2", "U1", "U2", "U3", "U4"])


def test_listing_names_every_file(spark, area):
    files = {r.file_name: r for r in landing_files(spark, area[0]).collect()}
    assert set(files) == {"a.csv", "b c.csv.gz", "a+b.json", "cut.json", "none.json", "a.parquet", "gap.parquet", "cut.parquet", "notes.txt"}
    none = files["none.json"]
    assert (none.file_path, none.size_bytes) == ("source=FR/format=json/date=2024-05-30/none.json", 0)
    assert (none.source, none.format, none.part_date, none.modified_at) == ("FR", "json", dt.date(2024, 5, 30), dt.datetime(2024, 6, 1))


def test_runs_read_only_new_and_changed_files(spark, area, monkeypatch):
    root, path, daily = area
    log = landed.refresh(VersionedWarehouse(spark, path), root, daily)
    assert {(r.file_path.split("/")[-1], r.accepted, r.rejected) for r in log} == {
        ("a.csv", 3, 1), ("b c.csv.gz", 1, 0), ("a+b.json", 2, 0), ("cut.json", 0, 1), ("none.json", 0, 0),
        ("a.parquet", 2, 0), ("gap.parquet", 2, 0), ("cut.parquet", 0, 1),
    }
    wh, ids = loaded(spark, path)
    assert ids == FIRST
    assert wh.read("bronze").filter("order_id = 'C4'").select("_metadata_row_number", "promotion_code").collect() == [(4, None)]
    assert wh.count("bronze_rejects") == 3
    put(root, "CHN", "a.csv", orders("C1", payment_status="Failed") + orders("C9"), day=2)
    put(root, "US", "new.parquet", orders("U1", order_amount="1.5"), day=2)
    assert {r.file_path.split("/")[-1] for r in landed.refresh(wh, root, daily)} == {"a.csv", "new.parquet"}
    wh, ids = loaded(spark, path)
    assert ids == FIRST + Counter(["C1", "C9", "U1"])
    want = silver.silver_rows(wh.read("bronze"), daily)
    assert sorted(map(str, wh.read("silver").collect())) == sorted(map(str, want.collect()))
    monkeypatch.setattr(landed, "read_files", lambda *_: pytest.fail("a file was opened"))
    assert landed.refresh(wh, root, daily) == []


@pytest.mark.parametrize("broken_at", ["bronze_rejects", "file_log", "publish"])
def test_run_after_a_crash_leaves_no_duplicates(spark, area, monkeypatch, broken_at):
    root, path, daily = area
    with monkeypatch.context() as broken:
        append = VersionedWarehouse.append

        def fail(self, *args):
            if broken_at in ("publish", *args):
                raise OSError("disk gone")
            append(self, *args)

        broken.setattr(VersionedWarehouse, "publish" if broken_at == "publish" else "append", fail)
        with pytest.raises(OSError):
            landed.refresh(VersionedWarehouse(spark, path), root, daily)
    assert loaded(spark, path)[1] == Counter()
    landed.refresh(VersionedWarehouse(spark, path), root, daily)
    assert loaded(spark, path)[1] == FIRST


def test_merge_rewrites_only_touched_buckets(spark, area, monkeypatch):
    root, path, daily = area
    put(root, "US", "many.parquet", orders(*(f"M{i}" for i in range(300))))
    wh = VersionedWarehouse(spark, path)
    landed.refresh(wh, root, daily)
    before = set(wh.folders["silver"])
    put(root, "US", "one.parquet", orders("M7", payment_method="Cash"), day=2)
    landed.refresh(wh, root, daily)
    assert len(before) == landed.FEWEST_BUCKETS and len(before & set(wh.folders["silver"])) == landed.FEWEST_BUCKETS - 1
    # Buckets double once they hold too many rows, and no row is lost.
    monkeypatch.setattr(landed, "ROWS_PER_BUCKET", 10)
    put(root, "US", "two.parquet", orders("M8", payment_method="Cash"), day=3)
    landed.refresh(wh, root, daily)
    want = silver.silver_rows(wh.read("bronze"), daily)
    assert len(wh.folders["silver"]) > landed.FEWEST_BUCKETS
    assert sorted(map(str, wh.read("silver").collect())) == sorted(map(str, want.collect()))


def test_stream_loads_each_file_once_also_after_a_crash(spark, area):
    root, path, daily = area
    load = loader(VersionedWarehouse(spark, path), root, daily)

    def crash(files, batch):
        load(files, batch)
        raise OSError("stopped before the batch was recorded")

    with pytest.raises(Exception, match="stopped before"):
        run_available(file_stream(spark, root, 4), crash, f"{path}-stream")
    put(root, "FR", "late.json", orders("F9"), day=3)
    for _ in range(2):
        run_available(file_stream(spark, root, 4), load, f"{path}-stream")
        assert loaded(spark, path)[1] == FIRST + Counter(["F9"])


def test_two_runs_at_once(spark, area):
    root, path, daily = area
    one, two = VersionedWarehouse(spark, path), VersionedWarehouse(spark, path)
    ranges = [wh.reserve_keys(10) for wh in (one, two, one)]
    assert ranges == [0, 10, 20]
    landed.refresh(one, root, daily)
    two.insert(two.read("bronze"), "bronze")
    with pytest.raises(Outdated):
        two.publish()
    assert loaded(spark, path)[1] == FIRST
