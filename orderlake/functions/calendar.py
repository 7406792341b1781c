"""Calendar attributes of a date, as in the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def calendar_columns(d: Column) -> list[Column]:
    """Year, month, quarter, day, day of week (Monday 0), day of year, names."""
    weekday = F.weekday(d)
    return [
        F.year(d).alias("order_year"),
        F.month(d).alias("order_month"),
        F.quarter(d).alias("order_quarter"),
        F.dayofmonth(d).alias("order_day"),
        weekday.alias("order_dayofweek"),
        F.dayofyear(d).alias("order_daycounter"),
        F.date_format(d, "EEEE").alias("order_dayname"),
        F.dayofmonth(d).alias("order_dayofmonth"),
        F.when(weekday < 5, F.lit("Weekday")).otherwise(F.lit("Weekend")).alias("order_weekday"),
    ]


def date_spine(lo: Column, hi: Column) -> Column:
    """One element per calendar day from ``lo`` to ``hi`` inclusive (explode it)."""
    return F.explode(F.sequence(lo, hi, F.expr("interval 1 day")))
