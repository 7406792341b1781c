"""A warehouse whose tables change together: readers see all of a run's writes, or none.

Every write makes a new folder. Which folders make up each table is a record in a
ledger, and publishing writes the next one. A reader keeps the version it has opened,
and a run that fails or is refused leaves the published version as it was; run again,
it starts from there. Old folders stay for readers of older versions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from orderlake import schemas
from orderlake.ledger import Ledger, Taken
from orderlake.warehouse import TABLES, Warehouse


class Outdated(RuntimeError):
    """Another run has published since this one opened the warehouse; run again on what it left."""


class VersionedWarehouse(Warehouse):
    """Typed tables under ``root``, as last published, plus this run's own writes."""

    def __init__(self, spark: SparkSession, root: str):
        super().__init__(spark, root.rstrip("/"))
        self._versions = Ledger(spark, f"{self.root}/_versions")
        self.reopen()

    def reopen(self) -> None:
        """Take the last published version, forgetting writes that were not published."""
        self.version = self._versions.last()
        self.folders: dict[str, list[str]] = self._versions.read(self.version) or {table: [] for table in TABLES}

    def publish(self) -> int:
        """Show readers this run's tables; raises :class:`Outdated` if another run came first."""
        try:
            self._versions.write(self.version + 1, self.folders)
        except Taken as err:
            raise Outdated(str(err)) from None
        self.version += 1
        return self.version

    def read(self, table: str) -> DataFrame:
        return self.read_folders(table, self.folders.get(table, []))

    def read_folders(self, table: str, folders: list[str]) -> DataFrame:
        """The rows of ``table`` in some of its folders."""
        ddl = TABLES[table][0]
        if not folders:
            return self.spark.createDataFrame([], ddl)
        return self.spark.read.schema(ddl).parquet(*[f"{self.root}/{folder}" for folder in folders])

    def new_folder(self, table: str) -> str:
        return f"{table}/{uuid.uuid4().hex}"

    def _write(self, df: DataFrame, table: str) -> str:
        folder = self.new_folder(table)
        schemas.conform(df, TABLES[table][0]).write.parquet(f"{self.root}/{folder}")
        return folder

    def append(self, df: DataFrame, table: str) -> None:
        self.folders[table] = [*self.folders.get(table, []), self._write(df, table)]

    def overwrite(self, df: DataFrame, table: str) -> None:
        self.folders[table] = [self._write(df, table)]

    def overwrite_partitions(self, df: DataFrame, table: str) -> None:
        """Replace the rows of ``table`` that share their partition values with a row of ``df``."""
        parts = list(TABLES[table][1])
        kept = self.read(table).join(df.select(*parts).distinct(), parts, "left_anti")
        self.overwrite(schemas.conform(kept, TABLES[table][0]).unionByName(schemas.conform(df, TABLES[table][0])), table)
