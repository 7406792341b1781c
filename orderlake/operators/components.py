"""Connected components of a graph given as a table of links.

Alternates two star operations (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every node hands its larger neighbours to the
smallest one it knows, then its smaller neighbours likewise. The number of
rounds grows with the logarithm of a component's diameter, so long chains are
no special case. Every step is a pre-aggregated minimum and an equi-join; no
neighbour list is ever gathered, and each round is written to the shared
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.session import spool


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return both.join(least, "a").filter(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    moved = links.join(least, "a").filter(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """One row (``node``, ``component``) for each node that has a link to another.

    ``left`` and ``right`` name the columns of ``links`` that hold the two ends,
    of one orderable type. ``component`` is the smallest node of the component.
    Rows with a NULL end, loops and repeated links have no effect; nodes without
    a link do not appear.
    """
    current = spool(
        links.select(F.greatest(left, right).alias("a"), F.least(left, right).alias("b"))
        .filter(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("a") != F.col("b")))
        .distinct(),
        "links",
    )
    state = _state(current)
    while state[0]:
        current = spool(_small_star(_large_star(current).distinct()).distinct(), "links")
        before, state = state, _state(current)
        if state == before:
            break
    roots = current.select(F.col("b").alias("node")).distinct().withColumn("component", F.col("node"))
    return current.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
