"""Micro-batches of the streaming ingest."""

from __future__ import annotations

from orderlake.streaming import ingest
from orderlake.warehouse import Warehouse
from tests.rows import frame, record


def test_a_batch_checks_its_records_once_for_keys(spark, tmp_root, monkeypatch):
    # The second quantity is made up and no number, so its record is set aside.
    raw = frame(spark, [record("a", 1), record("a", 2, quantity="many"), record("b", 1)])
    monkeypatch.setattr(ingest.bronze.keys, "spool", None)  # Sizes of files are not computed again.
    stored = ingest.write_batch(Warehouse(spark, tmp_root), raw, "drops-0")
    assert sorted(r.sales_order_key for r in stored.collect()) == [1, 2]
