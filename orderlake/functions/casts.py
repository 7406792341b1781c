"""Conversions of raw order text to typed bronze values.

All are built-in column expressions, so they stay inside whole-stage code
generation. A conversion that cannot be made gives NULL; whether that NULL
means "bad record" is decided by :func:`fails`.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO date, optionally followed by the midnight suffix the CSV writer adds.
ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}( 00:00:00)?$"


def whole_number(c: Column) -> Column:
    """Text to bigint: read as an exact decimal, rounded half away from zero.

    ``12.5`` gives 13; text that is not a number, or overflows, gives NULL.
    """
    return c.try_cast("decimal(38,0)").try_cast("bigint")


def money(c: Column) -> Column:
    """Text to decimal(10,2), rounded half up; NULL when not a number or too large."""
    return c.try_cast("decimal(10,2)")


def rate(c: Column) -> Column:
    """Text to a stored exchange rate, decimal(10,4)."""
    return c.try_cast("decimal(10,4)")


def iso_date(c: Column) -> Column:
    """Text ``YYYY-MM-DD`` (optionally `` 00:00:00``) to a date, else NULL."""
    return F.when(c.rlike(ISO_DATE_PATTERN), F.substring(c, 1, 10).try_cast("date"))


# Typed conversion of each checked raw field.
CONVERSIONS = {
    "quantity": whole_number,
    "price_per_unit": whole_number,
    "total_price": whole_number,
    "order_amount": money,
    "gst": money,
    "order_date": iso_date,
}


def fails(raw: Column, typed: Column) -> Column:
    """True when a present raw value did not convert (NULL raw never fails)."""
    return raw.isNotNull() & typed.isNull()


def first_failure(fields: tuple[str, ...]) -> Column:
    """Name of the first raw field of ``fields`` that fails its conversion, else NULL."""
    expr = F.lit(None).cast("string")
    for name in reversed(fields):
        expr = F.when(fails(F.col(name), CONVERSIONS[name](F.col(name))), F.lit(name)).otherwise(expr)
    return expr
