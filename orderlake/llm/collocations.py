"""Phrases whose words stand together more often than their parts suggest.

Frequent phrases are mined as relations (SETM; Houtsma and Swami, "Set-Oriented
Mining for Association Rules in Relational Databases", 1995). A table holds every
occurrence of a frequent word: the piece of text, the position in it, and the word's
number. Occurrences of phrases of one length are merge-joined with those that start
one position later in the same piece, which gives the occurrences one word longer.
These are counted, and only those of frequent phrases make up the next table.

All tables are stored in the same buckets of pieces, sorted by position, so that the
joins need no shuffle. A phrase is known by two numbers, those of the shorter
phrases that it starts and ends with; its text is put together only once.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlake.operators.joins import bounded
from orderlake.session import scratch_dir, spool

PIECE_END = r"[.,;:!?\x0A-\x0D]"
BETWEEN_WORDS = r"[\x20\x09]+"
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
UNKNOWN = "und"  # stands for a NULL language
LEAST = 100  # occurrences that make a phrase frequent
LONGEST = 5  # words
TOP_SHARES = 64  # parts of a language in which its best phrases are chosen first


def _pieces(documents: DataFrame, text: str, lang: str) -> DataFrame:
    """Each piece of text that has words, with its language."""
    lower = F.translate(F.col(text), CAPITALS, SMALL)
    return (
        documents.select(F.coalesce(F.col(lang), F.lit(UNKNOWN)).alias("lang"), F.explode(F.split(lower, PIECE_END)).alias("piece"))
        .withColumn("piece", F.btrim("piece", F.lit(" \t")))
        .filter("piece != ''")
    )


def _stored(rows: DataFrame, name: str) -> DataFrame:
    """Occurrences (piece, position, id) written in buckets of pieces, and read back."""
    spark = rows.sparkSession
    table = f"occurrences_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (
        rows.write.bucketBy(buckets, "piece")
        .sortBy("piece", "position")
        .option("path", scratch_dir(spark, name))
        .saveAsTable(table)
    )
    return spark.table(table)


@contextmanager
def joins_within_buckets(spark: SparkSession) -> Iterator[None]:
    """Joins on piece and position take tables in buckets of pieces as they are, without a shuffle."""
    setting = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "false")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def next_to_each_other(occurrences: DataFrame) -> DataFrame:
    """Pairs of occurrences (``left``, ``right``) of which one starts a position after the other, in one piece."""
    right = occurrences.select("piece", (F.col("position") - 1).alias("position"), F.col("id").alias("right"))
    return occurrences.withColumnRenamed("id", "left").join(right.hint("merge"), ["piece", "position"])


def _numbered(phrases: DataFrame, name: str) -> DataFrame:
    """Phrases with an ``id``, fixed by writing them."""
    return spool(phrases.withColumn("id", F.monotonically_increasing_id()), name)


def frequent_phrases(
    documents: DataFrame, text: str = "text", lang: str = "lang", least: int = LEAST, longest: int = LONGEST
) -> tuple[list[DataFrame], DataFrame]:
    """Frequent phrases by length, and the number of words of each language (``lang``, ``total``).

    The first frame holds phrases of one word, the last one those of ``longest``
    words. Columns: ``id``, ``lang``, ``phrase`` (words joined by spaces), ``last``
    (its last word), ``n`` (occurrences, overlapping ones included), and from two words
    on ``left`` and ``right``, the ids of the phrases without the last and the first word.

    Case is ignored for A-Z. Phrases never cross the end of a piece, which any of
    ``.,;:!?`` and line breaks make. NULL texts have no words; a NULL language counts
    as ``und``. Repeated documents count each time.
    """
    pieces = _pieces(documents, text, lang)
    words = F.split("piece", BETWEEN_WORDS)
    counts = spool(pieces.select("lang", F.explode(words).alias("phrase")).groupBy("lang", "phrase").agg(F.count(F.lit(1)).alias("n")), "words")
    found = [_numbered(counts.filter(F.col("n") >= least).withColumn("last", F.col("phrase")), "frequent")]
    numbered = pieces.select("lang", words.alias("words"), F.monotonically_increasing_id().alias("piece"))
    placed = numbered.select("lang", "piece", F.posexplode("words").alias("position", "phrase"))
    known = placed.join(bounded(found[0].select("lang", "phrase", "id")), ["lang", "phrase"]).select("piece", "position", "id")
    buckets = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    occurrences = _stored(known.repartition(buckets, "piece"), "occurrences")
    with joins_within_buckets(documents.sparkSession):
        for length in range(2, longest + 1):
            pairs = next_to_each_other(occurrences)
            counted = pairs.groupBy("left", "right").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)
            starts = found[-1].select(F.col("id").alias("left"), "lang", "phrase")
            ends = found[-1].select(F.col("id").alias("right"), "last")
            spelled = counted.join(starts, "left").join(ends, "right").withColumn("phrase", F.concat_ws(" ", "phrase", "last"))
            found.append(_numbered(spelled, "frequent"))
            if length < longest:
                frequent = pairs.join(bounded(found[-1].select("left", "right", "id")), ["left", "right"])
                occurrences = _stored(frequent.select("piece", "position", "id"), "occurrences")
    return found, counts.groupBy("lang").agg(F.sum("n").alias("total"))


def maximal(found: Sequence[DataFrame]) -> DataFrame:
    """Phrases of two words or more that do not always stand inside the same longer one.

    If any longer phrase is as frequent, so is one that is longer by one word.
    """
    kept = []
    for phrases, longer in zip(found[1:], [*found[2:], None]):
        rows = phrases.select("id", "lang", "phrase", "n")
        if longer is not None:
            inside = longer.select(F.col("left").alias("id"), "n").unionByName(longer.select(F.col("right").alias("id"), "n"))
            always = inside.groupBy("id").agg(F.max("n").alias("most"))
            rows = rows.join(always, "id", "left").filter(F.coalesce(F.col("most") < F.col("n"), F.lit(True)))
        kept.append(rows.select("lang", "phrase", "n"))
    return reduce(DataFrame.unionByName, kept)


def _exact(count: str):
    return F.col(count).cast("decimal(19,0)")


def scored(phrases: DataFrame, found: Sequence[DataFrame], totals: DataFrame) -> DataFrame:
    """Each phrase with its weakest cut: ``l`` and ``r``, how often both parts occur, and the ``score``.

    The score is how many thousandths as often the phrase occurs as its two parts
    would meet by chance. Of cuts that score the same, the first counts.
    """
    words = F.split("phrase", " ")
    cut = phrases.select("lang", "phrase", "n", words.alias("words"), F.explode(F.sequence(F.lit(1), F.size(words) - 1)).alias("k"))
    cut = cut.select(
        "lang", "phrase", "n", "k",
        F.array_join(F.slice("words", 1, F.col("k")), " ").alias("first"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("rest"),
    )
    parts = reduce(DataFrame.unionByName, [f.select("lang", "phrase", "n") for f in found[:-1]])
    both = cut.join(parts.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"]).join(
        parts.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]
    )
    # One row per language.
    both = both.join(F.broadcast(totals), "lang").withColumns({"above": _exact("n") * 1000 * _exact("total"), "below": _exact("l") * _exact("r")})
    weakest = F.min(F.struct(F.expr("above div below").alias("score"), "k", "l", "r", "total"))
    return both.groupBy("lang", "phrase", "n").agg(weakest.alias("cut")).select("lang", "phrase", "n", "cut.l", "cut.r", "cut.total", "cut.score")


def best_phrases(documents: DataFrame, text: str = "text", lang: str = "lang", top: int = 2000, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """The ``top`` phrases of each language by score, then by occurrences, then in byte order, with their ``rank``.

    Columns: lang, rank, phrase, n, l, r, total, score. A language with no frequent
    phrase has no rows. The best are chosen in parts of a language first, so no task
    orders all phrases of a large one.
    """
    found, totals = frequent_phrases(documents, text, lang, least, longest)
    rows = scored(maximal(found), found, totals).withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(TOP_SHARES)))
    order = [F.col("score").desc(), F.col("n").desc(), F.col("phrase")]
    chosen = rows.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))).filter(F.col("rank") <= top)
    ranked = chosen.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "n", "l", "r", "total", "score")
