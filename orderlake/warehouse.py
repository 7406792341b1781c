"""Path-based Parquet tables of the warehouse layers.

Each table is a Parquet directory under one root. Bronze, rejects and the
dimensions are append-only; rates, silver and the fact are recomputed and
overwritten. Writes never read from their own target.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.ledger import Ledger, reserve_keys

# Table name -> (DDL, partition columns).
TABLES: dict[str, tuple[str, tuple[str, ...]]] = {
    "rates": (schemas.RATES, ()),
    "bronze": (schemas.BRONZE, ("country",)),
    "bronze_rejects": (schemas.REJECTS, ("source",)),
    "load_log": ("batch_id bigint, file_path string, loaded_at timestamp_ntz", ()),
    "file_log": (schemas.FILE_LOG, ()),
    "silver": (schemas.SILVER_STORED, ("country",)),
    "region_dim": (schemas.REGION_DIM, ()),
    "product_dim": (schemas.PRODUCT_DIM, ()),
    "promo_code_dim": (schemas.PROMO_CODE_DIM, ()),
    "customer_dim": (schemas.CUSTOMER_DIM, ()),
    "payment_dim": (schemas.PAYMENT_DIM, ()),
    "date_dim": (schemas.DATE_DIM, ()),
    "sales_fact": (schemas.SALES_FACT, ()),
    "silver_counts": ("country string, settled_rows bigint, latest_rows bigint, distinct_orders bigint", ()),
    "fact_counts": ("fact_rows bigint, undated_rows bigint", ()),
    "daily_revenue": ("country string, order_date date, orders bigint, revenue_usd decimal(20,2)", ("country",)),
}


@dataclass
class Warehouse:
    """All layers of one warehouse, stored under ``root``."""

    spark: SparkSession
    root: str

    def path(self, table: str) -> str:
        return f"{self.root.rstrip('/')}/{table}"

    def read(self, table: str) -> DataFrame:
        """The table's rows; an empty frame of its schema if never written."""
        ddl, _ = TABLES[table]
        try:
            df = self.spark.read.schema(ddl).parquet(self.path(table))
            return df.select(*schemas.columns(ddl))
        except AnalysisException as err:
            if "PATH_NOT_FOUND" not in str(err) and "Path does not exist" not in str(err):
                raise
            return self.spark.createDataFrame([], ddl)

    def count(self, table: str) -> int:
        return self.read(table).count()

    def reserve_keys(self, n: int, owner: str = "") -> int:
        """Reserve ``n`` bronze keys above the returned number, which no other load gets.

        The next free key is on record, so bronze is not searched for its largest one,
        except by the first load into a table that has none on record.
        """

        def largest() -> int:
            return self.read("bronze").agg(F.max("sales_order_key")).first()[0] or 0

        return reserve_keys(Ledger(self.spark, f"{self.root.rstrip('/')}/_keys"), n, owner, largest)

    def append(self, df: DataFrame, table: str) -> None:
        ddl, parts = TABLES[table]
        writer = schemas.conform(df, ddl).write.mode("append")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def insert(self, df: DataFrame, table: str) -> None:
        """Append rows that name only some columns of ``table``; the others are NULL."""
        ddl, _ = TABLES[table]
        unknown = set(df.columns) - set(schemas.columns(ddl))
        if unknown:
            raise ValueError(f"{table} has no column {', '.join(sorted(unknown))}")
        self.append(self.spark.createDataFrame([], ddl).unionByName(df, allowMissingColumns=True), table)

    def overwrite(self, df: DataFrame, table: str) -> None:
        ddl, parts = TABLES[table]
        writer = schemas.conform(df, ddl).write.mode("overwrite")
        if parts:
            writer = writer.partitionBy(*parts)
        writer.parquet(self.path(table))

    def overwrite_partitions(self, df: DataFrame, table: str) -> None:
        """Replace only the partitions present in ``df`` (dynamic overwrite)."""
        ddl, parts = TABLES[table]
        (
            schemas.conform(df, ddl)
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*parts)
            .parquet(self.path(table))
        )
