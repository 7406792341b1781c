"""Order pricing: how total, discounted amount and tax follow from an order line."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.config import TAX_RATE


def discount_pct(code: Column) -> Column:
    """The digits of a promotion code read as a percentage; 0 without digits or code."""
    digits = F.regexp_replace(code, r"[^0-9]", "")
    return F.coalesce(F.when(digits != "", digits.try_cast("int")), F.lit(0))


def expected_total(quantity: Column, unit_price: Column) -> Column:
    return quantity * unit_price


def exact_amount(total: Column, pct: Column) -> Column:
    """Discounted amount, unrounded (exact decimal)."""
    return total.cast("decimal(20,0)") * (F.lit(100) - pct).cast("decimal(11,0)") / F.lit(100).cast("decimal(5,0)")


def to_cents(value: Column) -> Column:
    """Round half up to cents, as decimal(12,2); NULL beyond its range."""
    return F.round(value, 2).try_cast("decimal(12,2)")


def expected_tax(exact_amt: Column) -> Column:
    """Tax on the unrounded amount, rounded half up to cents."""
    return to_cents(exact_amt * F.lit(TAX_RATE).cast("decimal(3,2)"))
