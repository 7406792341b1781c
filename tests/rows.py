"""Builders of small raw-record frames for tests."""

from __future__ import annotations

import datetime as dt

from orderlake import schemas
from orderlake.config import FIELD_NAMES

BASE = {
    "order_id": "ORDER0000000000000001",
    "customer_name": "Test Buyer",
    "mobile_model": "Acme/X 2/Red/64GB",
    "quantity": "2",
    "price_per_unit": "5000",
    "total_price": "10000",
    "promotion_code": "SAVE20",
    "order_amount": "8000",
    "gst": "1200",
    "order_date": "2024-05-30",
    "payment_status": "Paid",
    "shipping_status": "Delivered",
    "payment_method": "Card",
    "payment_provider": "Prov",
    "mobile": "000-0000",
    "delivery_address": "1 Test Street",
}


def record(path="source=US/format=parquet/date=2024-05-30/a.parquet", row=1, modified=None, source="US", **fields):
    """One raw record; fields default to a settled US order (all values made up for tests)."""
    values = {**BASE, **fields}
    modified = modified or dt.datetime(2024, 5, 31, 1, 0, 0)
    return (path, row, modified, source, *[values[n] for n in FIELD_NAMES])


def frame(spark, rows):
    return spark.createDataFrame(rows, schemas.RAW_RECORDS)
