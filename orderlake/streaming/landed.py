"""Continuous loading of landed CSV, JSON and Parquet files.

A file stream only says which files are new; reading, typing and publishing them is the
same as in a scheduled run (:mod:`orderlake.plans.landed`). The log of files read is
published together with their records, so a batch that is repeated after a crash finds
its files read and adds nothing. Files that are replaced under their old name do not
show up in a file stream; a scheduled run picks them up.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.plans.landed import take
from orderlake.sources.files import exactly, with_folders
from orderlake.sources.landing import relative_path, utc_wall_clock
from orderlake.versions import VersionedWarehouse

LISTED = "path string, modificationTime timestamp, length bigint, content binary"


def file_stream(spark: SparkSession, root: str, max_files: int = 1000) -> DataFrame:
    """Stream of the files that arrive under ``root``, oldest first, without their contents."""
    found = (
        spark.readStream.format("binaryFile")
        .schema(LISTED)
        .option("recursiveFileLookup", True)
        .option("maxFilesPerTrigger", max_files)
        .load(exactly(root))
    )
    return with_folders(
        found.select(
            relative_path(F.col("_metadata.file_path"), root).alias("file_path"),
            F.col("length").alias("size_bytes"),
            utc_wall_clock(F.col("modificationTime")).alias("modified_at"),
        )
    )


def loader(wh: VersionedWarehouse, root: str, rates: DataFrame) -> Callable[[DataFrame, int], None]:
    """The ``foreachBatch`` function that loads the files of each batch."""

    def load(files: DataFrame, _batch: int) -> None:
        take(wh, root, files, rates)

    return load
