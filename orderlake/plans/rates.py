"""Exchange rates: raw quote histories to a gap-free daily table, and the rate load."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.functions.casts import rate
from orderlake.operators import timeseries
from orderlake.session import spool
from orderlake.versions import VersionedWarehouse

# Currency code in a quote file name -> column of the daily rate table.
CURRENCIES = ("EUR", "JPY")
RATE_COLUMNS = ("usd2eur", "usd2jpy")

QUOTE_FILE_CURRENCY = r"USD_([A-Z]{3})"


def _unquote(c: str) -> F.Column:
    return F.btrim(F.col(c), F.lit('"'))


def quotes(rate_quotes: DataFrame) -> DataFrame:
    """Date and closing price of every quote line; currency from the file name."""
    return rate_quotes.select(
        F.regexp_extract(F.col("file_name"), QUOTE_FILE_CURRENCY, 1).alias("currency"),
        F.try_to_date(_unquote("quote_date"), "MM/dd/yyyy").alias("quote_date"),
        rate(_unquote("price")).alias("price"),
    )


def aligned(rate_quotes: DataFrame) -> DataFrame:
    """One row per quoted date with each currency's price side by side (no filling)."""
    q = quotes(rate_quotes).withColumnRenamed("quote_date", "date")
    return timeseries.align_by_date(q, "currency", "price", CURRENCIES, RATE_COLUMNS)


def densified(rate_quotes: DataFrame) -> DataFrame:
    """Every calendar day between the first and last quote; added days are empty."""
    return timeseries.densify(aligned(rate_quotes), RATE_COLUMNS)


def filled_long(rate_quotes: DataFrame) -> DataFrame:
    """(currency, date, rate, filled): each currency's last quote carried forward."""
    dense = densified(rate_quotes)
    long = timeseries.to_long(dense.drop("quoted"), RATE_COLUMNS, CURRENCIES, "currency", "rate")
    return timeseries.forward_fill(long, "currency", "rate")


def daily_rates(rate_quotes: DataFrame) -> DataFrame:
    """The daily rate table: one row per day, usd2usd = 1, prices carried forward."""
    dense = densified(rate_quotes)
    # One row per calendar day: a small, bounded series, so one ordered window.
    upto = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    filled = dense.select("date", *[F.last(c, ignorenulls=True).over(upto).alias(c) for c in RATE_COLUMNS])
    return schemas.conform(filled.withColumn("usd2usd", F.lit(1)), schemas.RATES)


def typed_sheet(rate_sheet: DataFrame) -> DataFrame:
    """The prepared rate sheet with columns bound by name and typed; NULL marks bad values."""
    return rate_sheet.select(
        F.col("rate_date").alias("raw_date"),
        F.col("usd2usd").alias("raw_usd"),
        F.col("usd2eur").alias("raw_eur"),
        F.col("usd2jpy").alias("raw_jpy"),
        F.when(F.col("rate_date").rlike(r"^\d{4}-\d{2}-\d{2}$"), F.col("rate_date").try_cast("date")).alias("date"),
        F.col("usd2usd").try_cast("decimal(38,0)").try_cast("int").alias("usd2usd"),
        rate(F.col("usd2eur")).alias("usd2eur"),
        rate(F.col("usd2jpy")).alias("usd2jpy"),
    )


class RateLoadError(ValueError):
    """The rate sheet has a bad value, a non-positive rate or a repeated date."""


def validated_rates(rate_sheet: DataFrame) -> DataFrame:
    """Typed rates, after checking the whole sheet; raises :class:`RateLoadError`.

    The check is one aggregate over the sheet (one row per day, small).
    """
    typed = typed_sheet(rate_sheet)
    bad = (
        F.col("date").isNull()
        | (F.col("raw_usd").isNotNull() & F.col("usd2usd").isNull())
        | (F.col("raw_eur").isNotNull() & F.col("usd2eur").isNull())
        | (F.col("raw_jpy").isNotNull() & F.col("usd2jpy").isNull())
    )
    nonpositive = (F.col("usd2usd") <= 0) | (F.col("usd2eur") <= 0) | (F.col("usd2jpy") <= 0)
    stats = typed.agg(
        F.count_if(bad).alias("bad"),
        F.count_if(nonpositive).alias("nonpositive"),
        (F.count(F.lit(1)) - F.count_distinct("date")).alias("repeated"),
    ).first()
    problems = {k: stats[k] for k in ("bad", "nonpositive", "repeated") if stats[k]}
    if problems:
        raise RateLoadError(f"rate sheet refused: {problems}")
    return schemas.conform(typed, schemas.RATES)


def rates_on(rate_quotes: DataFrame, dates: DataFrame) -> DataFrame:
    """The daily rates of the given dates only, straight from the quotes, with the day each quote is from.

    Values equal those of :func:`daily_rates`; dates outside the quoted period have no row.
    """
    found = timeseries.as_of(dates, aligned(rate_quotes), RATE_COLUMNS)
    quoted = F.coalesce(*RATE_COLUMNS).isNotNull()
    return found.filter(quoted).withColumn("usd2usd", F.lit(1))


# Header of a quote history file, by position.
QUOTE_FILE = "quote_date string, price string, open string, high string, low string, vol string, change_pct string"


def read_quote_files(spark: SparkSession, folder: str) -> DataFrame:
    """Lines of the quote history files in ``folder``; a line without exactly seven fields has its text in ``_corrupt_record``."""
    return (
        spark.read.schema(f"{QUOTE_FILE}, _corrupt_record string")
        .option("header", True)
        .option("pathGlobFilter", "*.csv")
        .option("columnNameOfCorruptRecord", "_corrupt_record")
        .csv(folder)
        .select(F.col("_metadata.file_name").alias("file_name"), "*")
    )


def load_quote_files(wh: VersionedWarehouse, folder: str) -> None:
    """Replace the rate table by the daily rates of the history files in ``folder``.

    Every line is checked first. If one has too few or too many fields, or a date, price
    or currency that does not convert, nothing is written and :class:`RateLoadError`
    names the first such lines.
    """
    lines = spool(read_quote_files(wh.spark, folder), "quotes")
    typed = quotes(lines.filter("_corrupt_record is null"))
    unusable = typed.filter(F.col("quote_date").isNull() | F.col("price").isNull() | ~F.col("currency").isin(*CURRENCIES))
    broken = [r[0] for r in lines.filter("_corrupt_record is not null").select("_corrupt_record").limit(3).collect()]
    broken += [str(r) for r in unusable.limit(3).collect()]
    if broken:
        raise RateLoadError(f"quote files refused: {broken}")
    wh.overwrite(daily_rates(lines), "rates")
    wh.publish()


def gap_report(rate_quotes: DataFrame) -> DataFrame:
    """Per currency: own-quote days, filled days, empty days and the longest unquoted run.

    Runs are found by gaps and islands: a running count of quoted days
    labels each run of unquoted days that follows a quote.
    """
    long = filled_long(rate_quotes)
    own = F.col("rate").isNotNull() & ~F.col("filled")
    upto = Window.partitionBy("currency").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    labelled = long.withColumn("_own", own).withColumn("_island", F.sum(F.col("_own").cast("int")).over(upto))
    runs = (
        labelled.filter(~F.col("_own"))
        .groupBy("currency", "_island")
        .agg(F.count(F.lit(1)).alias("_run"))
        .groupBy("currency")
        .agg(F.max("_run").alias("longest_gap"))
    )
    counts = long.groupBy("currency").agg(
        F.count_if(own).cast("int").alias("quoted_days"),
        F.count_if(F.col("filled")).cast("int").alias("filled_days"),
        F.count_if(F.col("rate").isNull()).cast("int").alias("empty_days"),
    )
    return counts.join(runs, "currency", "left").select(
        "currency", "quoted_days", "filled_days", "empty_days", F.coalesce("longest_gap", F.lit(0)).cast("int").alias("longest_gap")
    )
