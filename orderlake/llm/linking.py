"""Groups of linked rows from shared marks, without listing all pairs of a group.

Rows that share a mark are candidates. All of them are first compared with one
row per mark, its most frequent, which takes a step for each row, not for each pair. What this
links is one group; inside it nothing is left to find. As long as many pairs
remain across groups, the rows outside the largest group of a mark are compared
with one more row of that group, drawn at random. In the end they are compared
with all rows of other groups there. Every candidate pair is thus compared, or
its ends are already known to be connected. For that last step a caller can give
outlines, short rows that rule out most pairs before their contents are fetched.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.operators.components import connected_components
from orderlake.session import spool


_BUCKETS = 1 << 20
_FEW_EACH = 10  # pairs across groups, per row, that are compared without further draws
_ABREAST = 1000  # rows outside the largest group of a mark that one task compares with the others
_PROGRESS = 0.8  # draws go on while each leaves at most this share of the pairs


def let(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` applied to ``value``, which is computed once however often ``then`` uses it."""
    return F.get(F.transform(F.array(value), then), F.lit(0))


def joined_few(rows: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """``rows`` joined to ``keys`` on ``on``, for wide rows of which few have a key.

    Most rows without one are dropped before the shuffle by a hash of the key:
    the table of used hashes has at most 2**20 rows, whatever the input, so it
    is broadcast.
    """
    bucket = F.pmod(F.xxhash64(on), F.lit(_BUCKETS)).alias("_bucket")
    used = F.broadcast(keys.select(bucket).distinct())
    return rows.withColumn("_bucket", bucket).join(used, "_bucket", "left_semi").drop("_bucket").join(keys, on)


def linked_groups(
    marks: DataFrame,
    verify: Callable[[DataFrame], DataFrame],
    fit: Callable[[Column, Column], Column] = lambda x, y: F.lit(True),
    outlines: Callable[[DataFrame], DataFrame] | None = None,
    near: Callable[[Column, Column], Column] = lambda x, y: F.lit(True),
) -> DataFrame:
    """Connected components (``node``, ``component``) of the rows that ``verify`` links.

    ``marks`` has distinct rows of ``token`` and ``id``, and ``weight``, how often
    the row occurs in the data: the first comparisons are with the most frequent
    row of a mark, which edited copies are likely to stem from. ``verify`` takes pairs
    (``a``, ``b``) and returns those that are links. Rows without a link do not
    appear; a component is named by its smallest ``id``.

    ``about`` is a column of ``marks`` that ``fit`` compares: two rows are candidates
    only through a mark where ``fit`` of their two values holds. Every link must
    have such a mark.

    ``outlines`` takes a table of ``id`` and returns it with a column ``outline``;
    ``near`` of two outlines must hold for every link.
    """
    marks = marks.repartition("token")
    most = F.max(F.struct("weight", "id", "about")).alias("most")
    hub = marks.groupBy("token").agg(most, F.count(F.lit(1)).alias("n")).filter("n > 1")
    hub = hub.select("token", F.col("most.id").alias("hub"), F.col("most.about").alias("hub_about"))
    marks = spool(marks.join(hub, "token"), "shared-marks")
    first = _pairs(marks.filter("hub <> id").filter(fit(F.col("hub_about"), F.col("about"))), "hub", "id")
    marks = marks.select("token", "id", "about")
    links, left = spool(verify(first), "first-links"), None
    for draw in count(1):
        grouped = spool(
            marks.join(connected_components(links, "a", "b"), F.col("id") == F.col("node"), "left").select(
                "token", "id", "about", F.coalesce("component", "id").alias("component")
            ),
            "grouped-marks",
        )
        main = spool(_largest_groups(grouped), "largest-groups")
        before, left = left, main.agg(F.sum(F.col("outside") * F.col("size")), F.sum("size")).first()
        if not left[0]:
            return connected_components(links, "a", "b")
        x = grouped.join(main.select("token", "main"), "token").filter("component <> main")
        if left[0] <= _FEW_EACH * left[1] or (before and left[0] > before[0] * _PROGRESS):
            break
        drawn = (
            grouped.join(main.select("token", F.col("main").alias("component")), ["token", "component"])
            .groupBy("token")
            .agg(F.min_by(F.struct("id", "about"), F.xxhash64("id", F.lit(draw))).alias("drawn"))
        )
        again = x.join(drawn, "token").filter(fit(F.col("about"), F.col("drawn.about")))
        links = spool(links.unionByName(verify(_pairs(again, "id", "drawn.id"))), "links")
    parts = F.ceil(F.col("outside") / _ABREAST).cast("int").alias("parts")
    rows = grouped.join(main.select("token", "main", parts), "token")
    if outlines:
        rows = rows.join(outlines(rows.select("id").distinct()), "id")
    else:
        rows = rows.withColumn("outline", F.lit(0))
    tasks = int(marks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    x = rows.filter("component <> main").withColumn("part", F.pmod(F.xxhash64("id"), "parts").cast("int"))
    y = rows.withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    x, y = x.repartition(tasks, "token", "part").alias("x"), y.repartition(tasks, "token", "part").alias("y")
    apart = (F.col("x.token") == F.col("y.token")) & (F.col("x.part") == F.col("y.part")) & (F.col("x.component") != F.col("y.component"))
    once = (F.col("y.component") == F.col("y.main")) | (F.col("x.id") < F.col("y.id"))
    able = fit(F.col("x.about"), F.col("y.about")) & near(F.col("x.outline"), F.col("y.outline"))
    across = _pairs(x.join(y, apart & once & able), "x.id", "y.id").join(first, ["a", "b"], "left_anti")
    return connected_components(links.unionByName(verify(across)), "a", "b")


def _pairs(rows: DataFrame, one: str, other: str) -> DataFrame:
    return rows.select(F.least(one, other).alias("a"), F.greatest(one, other).alias("b")).distinct()


def _largest_groups(grouped: DataFrame) -> DataFrame:
    """For each token with rows of several groups: the largest group, the rows outside it, and all rows."""
    sized = grouped.groupBy("token", "component").agg(F.count(F.lit(1)).alias("n"))
    return (
        sized.groupBy("token")
        .agg(F.max(F.struct("n", "component")).alias("most"), F.sum("n").alias("size"), F.count(F.lit(1)).alias("groups"))
        .filter("groups > 1")
        .select("token", F.col("most.component").alias("main"), (F.col("size") - F.col("most.n")).alias("outside"), "size")
    )
