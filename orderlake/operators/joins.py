"""Join helpers: size-checked broadcast and NULL-safe key joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a side may have to be broadcast explicitly. Above it the
# join is left to the planner and adaptive execution.
BROADCAST_MAX_ROWS = 2_000_000


def bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check is an action on ``df`` that stops after ``max_rows + 1`` rows,
    so call it only on sides that are cheap to evaluate (dimension tables,
    aggregates, rate tables). Beyond the bound the join stays a shuffle join.
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def null_safe_on(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    """Join condition where NULL equals NULL on every column of ``cols``."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(right[c])
    return cond


def anti_join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows of ``left`` whose ``cols`` match no row of ``right``, NULL equal to NULL."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols])
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"_r_{c}"])
    return left.join(r, cond, "left_anti")


def lookup_null_safe(
    left: DataFrame, right: DataFrame, cols: Sequence[str], value: str, how: str = "left"
) -> DataFrame:
    """Add ``right[value]`` to ``left`` by a NULL-safe match on ``cols``."""
    r = right.select(*[F.col(c).alias(f"_r_{c}") for c in cols], F.col(value))
    cond = F.lit(True)
    for c in cols:
        cond = cond & left[c].eqNullSafe(r[f"_r_{c}"])
    return left.join(r, cond, how).drop(*[f"_r_{c}" for c in cols])
