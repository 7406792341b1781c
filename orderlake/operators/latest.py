"""Latest version per group, keeping ties."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def keep_latest(df: DataFrame, group_cols: Sequence[str], version_col: str) -> DataFrame:
    """Rows whose ``version_col`` is the greatest of their group; ties all stay.

    NULL is a group value like any other. The input is read once. Spark applies
    ``rank = 1`` to each task's rows before the shuffle, so of a group that holds
    a large share of all rows only the newest ones of each task move.
    """
    newest_first = Window.partitionBy(*group_cols).orderBy(F.col(version_col).desc())
    return df.withColumn("_rank", F.rank().over(newest_first)).filter("_rank = 1").drop("_rank")
