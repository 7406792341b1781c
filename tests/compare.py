"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

TABLES = ("order_records", "landing_files", "load_log", "rate_quotes", "rate_sheet", "customer")


def duck(tables_dir: Path, sql: str) -> list[dict]:
    """Rows of ``sql`` over the tables of ``tables_dir``, as Python values."""
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"create view {t} as select * from read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if isinstance(v, Decimal):
        return Decimal(v).normalize() + Decimal(0)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _rows(records, columns) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in columns) for r in records)


def assert_same_rows(result: DataFrame, expected: list[dict], columns=None) -> None:
    columns = list(columns or result.columns)
    got = _rows([r.asDict() for r in result.select(*columns).collect()], columns)
    want = _rows(expected, columns)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}"
    )
