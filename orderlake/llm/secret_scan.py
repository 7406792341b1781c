"""Secrets in texts: known forms by pattern, and unlabelled keys by how random they look.

Passwords and keys written as assignments, cloud access keys and long hexadecimal
strings have a form of their own. Any other long run of key characters is a
candidate if its characters point to an encoding (hexadecimal, base 32, base 36 or
base 64). Three tests ask whether the run could be random in that encoding: a
chi-squared test that all characters are equally frequent, a runs test of upper and
lower half of the alphabet, and the correlation of neighbouring characters. Fisher's
method joins their p-values.

Ordinary text fails these tests, more clearly the longer it is. So the level at
which a candidate is dismissed is set for each length class over the whole corpus,
by the Benjamini-Hochberg procedure: at most ``MISSED`` of what is dismissed as not
random is expected to be random after all. The rest is reported.

Everything is a column expression. The only table that covers all documents is one of
counts by length class and p-value, at most a few thousand rows each.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.session import spool

KINDS = ("assign", "access", "hex", "random")

ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
SHORTEST_VALUE = 8
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEXADECIMAL = r"[0-9a-f]{32,}"

SHORTEST_KEY = 20
CANDIDATE = rf"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{{{SHORTEST_KEY},}}+"

DIGITS, UPPER, LOWER = "0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Alphabet of each encoding, and the pattern of texts that point to it; the first that fits counts.
ENCODINGS = (
    (DIGITS + "abcdef", r"^(?=.*[0-9])(?=.*[a-f])[0-9a-f]+$"),
    (DIGITS + "ABCDEF", r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$"),
    (UPPER + "234567", r"^(?=.*[2-7])(?=.*[A-Z])[A-Z2-7]+$"),
    (DIGITS + LOWER, r"^(?=.*[0-9])(?=.*[a-z])[0-9a-z]+$"),
    (UPPER + LOWER + DIGITS + "+/", r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])[A-Za-z0-9+/]+$"),
)

MISSED = 0.01  # expected share of random strings among those dismissed
STEPS = 4  # p-values are told apart by this many steps per factor of two
BLOCK = 512  # numbers summed up in one go


def _sums(numbers: Column) -> Column:
    """The sum of an array up to each element, with a leading 0."""
    return F.aggregate(
        numbers, F.array(F.lit(0).cast("long")), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x))
    )


def running_sums(numbers: Column) -> Column:
    """The sum of an array of longs up to and including each element.

    Sums are built in blocks, because appending to an array copies it.
    """
    starts = F.when(F.size(numbers) > 0, F.sequence(F.lit(1), F.size(numbers), F.lit(BLOCK))).otherwise(F.array().cast("array<int>"))
    blocks = F.transform(starts, lambda start: F.slice(numbers, start, BLOCK))
    before = _sums(F.transform(blocks, lambda b: F.aggregate(b, F.lit(0).cast("long"), lambda s, x: s + x)))
    shifted = F.zip_with(
        blocks,
        F.slice(before, 1, F.size(starts)),
        lambda block, offset: F.transform(F.slice(_sums(block), 2, F.size(block)), lambda x: x + offset),
    )
    return F.flatten(shifted)


def matches(df: DataFrame, text: str, pattern: str, name: str) -> DataFrame:
    """Add ``name``: all matches of ``pattern`` as an array of (start, stop, string).

    Matches are the leftmost ones that do not overlap; positions count code points.
    """
    has = F.col(text).rlike(pattern)
    none = F.array().cast("array<string>")
    cut = df.withColumns(
        {
            "_between": F.when(has, F.split(text, pattern, -1)).otherwise(none),
            "_found": F.when(has, F.regexp_extract_all(text, F.lit(pattern), F.lit(0))).otherwise(none),
        }
    )
    steps = F.zip_with(
        F.slice("_between", 1, F.size("_found")), "_found", lambda gap, found: (F.length(gap) + F.length(found)).cast("long")
    )
    ended = cut.withColumn("_steps", steps).withColumn("_stops", running_sums(F.col("_steps")))
    spans = F.zip_with(
        "_found",
        "_stops",
        lambda found, stop: F.struct((stop - F.length(found)).alias("start"), stop.alias("stop"), found.alias("string")),
    )
    return ended.withColumn(name, spans).drop("_between", "_found", "_steps", "_stops")


def _bound(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is computed once however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _tail(z: Column) -> Column:
    """The chance that a standard normal variable exceeds ``z`` (Chebyshev fit of erfc, relative error 1e-7)."""

    def upper(t: Column) -> Column:
        fit = F.lit(0.17087277)
        for c in (-0.82215223, 1.48851587, -1.13520398, 0.27886807, -0.18628806, 0.09678418, 0.37409196, 1.00002368, -1.26551223):
            fit = fit * t + c
        x = 2 / t - 2
        return t * F.exp(fit - x * x) / 2

    return _bound(z, lambda z: _bound(upper(1 / (1 + F.abs(z) / math.sqrt(8))), lambda p: F.when(z >= 0, p).otherwise(1 - p)))


def randomness(string: Column) -> Column:
    """Surprise at ``string`` if it were random in its encoding: -log2 of the p-value; NULL if no encoding fits."""

    def surprise(body: Column) -> Column:
        alphabet = F.lit(None).cast("string")
        for letters, form in reversed(ENCODINGS):
            alphabet = F.when(body.rlike(form), F.lit(letters)).otherwise(alphabet)
        return _bound(alphabet, lambda letters: F.when(letters.isNotNull(), _surprise(body, letters)))

    # Padding is no part of the code, and both alphabets of base 64 count as one.
    return _bound(F.translate(F.rtrim(string, F.lit("=")), "-_", "+/"), surprise)


def _surprise(body: Column, alphabet: Column) -> Column:
    n, k = F.length(body).cast("double"), F.length(alphabet).cast("double")
    squares = F.aggregate(
        F.split(alphabet, ""), F.lit(0.0), lambda total, c: total + F.pow(n - F.length(F.replace(body, c, F.lit(""))), F.lit(2.0))
    )
    uneven = (squares * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (n - 1) / n)
    half = (k / 2).cast("int")
    halves = F.call_function("translate", body, alphabet, F.concat(F.repeat(F.lit("0"), half), F.repeat(F.lit("1"), half)))
    changes = F.regexp_count(halves, F.lit("01")) + F.regexp_count(halves, F.lit("10"))
    alternation = (changes - (n - 1) / 2) / F.sqrt((n - 1) / 4)
    values = F.transform(F.split(body, ""), lambda c: F.call_function("locate", c, alphabet) - (k + 1) / 2)
    products = _bound(
        values, lambda v: F.zip_with(F.slice(v, 1, F.size(v) - 1), F.slice(v, 2, F.size(v) - 1), lambda a, b: a * b)
    )
    correlation = F.aggregate(products, F.lit(0.0), lambda s, x: s + x) / (F.sqrt(n - 1) * (k * k - 1) / 12)
    tails = (_tail(uneven), 2 * _tail(F.abs(alternation)), 2 * _tail(F.abs(correlation)))
    log = -sum(F.log(F.greatest(p, F.lit(1e-300))) for p in tails)
    return _bound(F.greatest(log, F.lit(0.0)), lambda x: (x - F.log(1 + x + x * x / 2)) / math.log(2))


def dismissal_levels(scored: DataFrame) -> DataFrame:
    """From which ``step`` on a candidate of each length ``class`` counts as not random (rows only where any does).

    ``scored`` has one row per candidate with ``class`` and ``step``, the whole
    steps of its surprise.
    """
    counts = scored.groupBy("class", "step").agg(F.count(F.lit(1)).alias("n"))
    in_class = Window.partitionBy("class")
    at_least = F.sum("n").over(in_class.orderBy(F.col("step").desc()))
    level = F.pow(F.lit(2.0), -F.col("step") / STEPS) <= MISSED * F.col("at_least") / F.col("all")
    ranked = counts.withColumns({"at_least": at_least, "all": F.sum("n").over(in_class)})
    return ranked.filter(level).groupBy("class").agg(F.min("step").alias("from_step"))


def _of_kind(spans: Column, kind: str) -> Column:
    """Spans that sort by start, then by the order of kinds."""
    rank = KINDS.index(kind)
    return F.transform(spans, lambda m: F.struct(m.start.alias("start"), F.lit(rank).alias("kind"), m.stop.alias("stop")))


def secret_spans(documents: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``id`` and ``spans``, an array of (start, stop, kind) in text order.

    Kinds are ``assign`` (a named value of at least 8 characters), ``access``,
    ``hex`` and ``random``. Random spans never overlap one of another kind.
    A NULL or empty text has no spans. Repeated documents get the same spans, and
    NULL ids are kept; other columns are not read.
    """
    df = documents.select(F.col(id).alias("_id"), F.col(text).alias("_text"))
    for name, pattern in zip(KINDS, (ASSIGNMENT, ACCESS_KEY, HEXADECIMAL, CANDIDATE)):
        df = matches(df, "_text", pattern, name)
    long_enough = F.filter(
        "assign", lambda m: F.length(F.regexp_extract(m.string, ASSIGNMENT, 2)) >= SHORTEST_VALUE
    )
    known = F.concat(_of_kind(long_enough, "assign"), _of_kind(F.col("access"), "access"), _of_kind(F.col("hex"), "hex"))
    df = df.select("_id", known.alias("known"), "random")
    free = F.filter("random", lambda m: ~F.exists("known", lambda s: (s.start < m.stop) & (m.start < s.stop)))
    scored = F.transform(
        free,
        lambda m: F.struct(
            m.start.alias("start"),
            m.stop.alias("stop"),
            F.floor(F.log2(m.stop - m.start)).cast("int").alias("class"),
            F.floor(randomness(m.string) * STEPS).cast("int").alias("step"),
        ),
    )
    found = spool(df.select("_id", "known", F.filter(scored, lambda m: m.step.isNotNull()).alias("candidates")), "secrets")
    levels = dismissal_levels(found.select(F.inline("candidates")).select("class", "step"))
    # At most one entry per length class, so fewer than 32.
    by_class = levels.agg(F.map_from_entries(F.collect_list(F.struct("class", "from_step"))).alias("levels"))
    judged = found.join(F.broadcast(by_class))
    kept = F.filter("candidates", lambda m: F.coalesce(m.step < F.try_element_at(F.col("levels"), m["class"]), F.lit(True)))
    names = F.array(*[F.lit(k) for k in KINDS])
    spans = F.transform(
        F.array_sort(F.concat("known", _of_kind(kept, "random"))),
        lambda s: F.struct(s.start.alias("start"), s.stop.alias("stop"), F.get(names, s.kind).alias("kind")),
    )
    return judged.select(F.col("_id").alias(id), spans.alias("spans"))
