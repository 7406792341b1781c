"""Gold: six insert-only dimensions and the sales fact.

Each dimension is described as data (natural key, attributes, table), so
one routine extends all six: distinct members of silver, a NULL-safe anti
join against the stored members, keys above the largest issued, append
only when there are new members. The fact looks up the six keys with
NULL-safe joins; the five small dimensions are broadcast after a size
check, the customer dimension joins by shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from orderlake import schemas
from orderlake.config import NO_PROMOTION
from orderlake.functions.calendar import calendar_columns, date_spine
from orderlake.functions.product import product_parts
from orderlake.operators import keys
from orderlake.operators.joins import anti_join_null_safe, bounded, lookup_null_safe
from orderlake.versions import VersionedWarehouse
from orderlake.warehouse import TABLES, Warehouse


def promo_code(c: F.Column) -> F.Column:
    """Promotion code with NULL recorded as NA."""
    return F.coalesce(c, F.lit(NO_PROMOTION))


def _region_members(silver: DataFrame) -> DataFrame:
    return silver.select("country", "region")


def _product_members(silver: DataFrame) -> DataFrame:
    return silver.select("mobile_key", *product_parts(F.col("mobile_key")))


def _promo_members(silver: DataFrame) -> DataFrame:
    return silver.select(promo_code(F.col("promotion_code")).alias("promotion_code"), "country", "region")


def _customer_members(silver: DataFrame) -> DataFrame:
    return silver.select("customer_name", "phone_number", "shipping_address", "country", "region")


def _payment_members(silver: DataFrame) -> DataFrame:
    return silver.select("payment_method", "payment_provider", "country", "region")


def _date_members(silver: DataFrame) -> DataFrame:
    bounds = silver.agg(F.min("order_date").alias("lo"), F.max("order_date").alias("hi"))
    days = bounds.filter(F.col("lo").isNotNull()).select(date_spine(F.col("lo"), F.col("hi")).alias("order_date"))
    return days.select("order_date", *calendar_columns(F.col("order_date")))


@dataclass(frozen=True)
class Dimension:
    table: str
    key: str
    natural: tuple[str, ...]
    members: Callable[[DataFrame], DataFrame]
    ddl: str
    has_active_flag: bool = True


DIMENSIONS: tuple[Dimension, ...] = (
    Dimension("region_dim", "region_id_pk", ("country", "region"), _region_members, schemas.REGION_DIM),
    Dimension("product_dim", "product_id_pk", ("mobile_key",), _product_members, schemas.PRODUCT_DIM),
    Dimension("promo_code_dim", "promo_code_id_pk", ("promotion_code", "country", "region"), _promo_members, schemas.PROMO_CODE_DIM),
    Dimension(
        "customer_dim",
        "customer_id_pk",
        ("customer_name", "phone_number", "shipping_address", "country", "region"),
        _customer_members,
        schemas.CUSTOMER_DIM,
    ),
    Dimension("payment_dim", "payment_id_pk", ("payment_method", "payment_provider", "country", "region"), _payment_members, schemas.PAYMENT_DIM),
    Dimension("date_dim", "date_id_pk", ("order_date",), _date_members, schemas.DATE_DIM, has_active_flag=False),
)

DIMENSION_BY_TABLE = {d.table: d for d in DIMENSIONS}


def new_members(dim: Dimension, silver: DataFrame, existing: DataFrame, start_key: int) -> DataFrame:
    """Members of ``silver`` not yet in ``existing``, keyed above ``start_key``."""
    members = dim.members(silver).dropDuplicates(list(dim.natural))
    fresh = anti_join_null_safe(members, existing, dim.natural)
    keyed = keys.keys_by_order(fresh, dim.natural, start_key, dim.key)
    if dim.has_active_flag:
        keyed = keyed.withColumn("is_active", F.lit("Y"))
    return schemas.conform(keyed, dim.ddl)


def extend_dimension(wh: Warehouse, dim: Dimension, silver: DataFrame) -> tuple[int, bool]:
    """Append the new members of one dimension; returns (rows added, written)."""
    existing = wh.read(dim.table)
    start = keys.max_key(existing, dim.key)
    fresh = new_members(dim, silver, existing, start).persist()
    try:
        n = fresh.count()
        if n:
            wh.append(fresh, dim.table)
        return n, bool(n)
    finally:
        fresh.unpersist()


def fact_rows(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows for silver rows with an order date, natural keys replaced by keys."""
    rows = silver.filter(F.col("order_date").isNotNull()).withColumn(
        "_promo", promo_code(F.col("promotion_code"))
    )
    small = {t: bounded(dims[t]) for t in ("date_dim", "region_dim", "product_dim", "promo_code_dim", "payment_dim")}
    promo = small["promo_code_dim"].withColumnRenamed("promotion_code", "_promo")
    rows = lookup_null_safe(rows, small["date_dim"], ["order_date"], "date_id_pk")
    rows = lookup_null_safe(rows, small["region_dim"], ["country", "region"], "region_id_pk")
    rows = lookup_null_safe(rows, small["product_dim"], ["mobile_key"], "product_id_pk")
    rows = lookup_null_safe(rows, promo, ["_promo", "country", "region"], "promo_code_id_pk")
    rows = lookup_null_safe(rows, small["payment_dim"], ["payment_method", "payment_provider", "country", "region"], "payment_id_pk")
    rows = lookup_null_safe(
        rows, dims["customer_dim"], ["customer_name", "phone_number", "shipping_address", "country", "region"], "customer_id_pk"
    )
    out = rows.select(
        F.col("sales_order_key").alias("order_id_pk"),
        F.col("order_id").alias("order_code"),
        F.col("date_id_pk").alias("date_id_fk"),
        F.col("region_id_pk").alias("region_id_fk"),
        F.col("customer_id_pk").alias("customer_id_fk"),
        F.col("payment_id_pk").alias("payment_id_fk"),
        F.col("product_id_pk").alias("product_id_fk"),
        F.col("promo_code_id_pk").alias("promo_code_id_fk"),
        "order_quantity",
        "local_total_order_amount",
        "local_tax_amount",
        "exchange_rate",
        F.col("us_total_order_amount").cast("decimal(23,8)").alias("us_total_order_amount"),
        F.col("us_tax_amount").cast("decimal(23,8)").alias("us_tax_amount"),
    )
    return schemas.conform(out, schemas.SALES_FACT)


FACT_FOREIGN_KEYS = (
    ("date_id_fk", "date_dim", "date_id_pk"),
    ("region_id_fk", "region_dim", "region_id_pk"),
    ("customer_id_fk", "customer_dim", "customer_id_pk"),
    ("payment_id_fk", "payment_dim", "payment_id_pk"),
    ("product_id_fk", "product_dim", "product_id_pk"),
    ("promo_code_id_fk", "promo_code_dim", "promo_code_id_pk"),
)


def refresh(wh: Warehouse, silver: DataFrame) -> dict:
    """Extend all six dimensions, then rebuild the fact from the stored keys.

    Returns per dimension (rows added, written), the rows left out of the
    fact for lacking an order date, and each gold table's size. The table
    ``fact_counts`` keeps the fact's size and the rows left out.
    """
    silver = silver.persist()
    try:
        added = {d.table: extend_dimension(wh, d, silver) for d in DIMENSIONS}
        dims = {d.table: wh.read(d.table) for d in DIMENSIONS}
        wh.overwrite(fact_rows(silver, dims), "sales_fact")
        undated = silver.filter(F.col("order_date").isNull()).count()
    finally:
        silver.unpersist()
    sizes = {d.table: wh.count(d.table) for d in DIMENSIONS}
    sizes["sales_fact"] = wh.count("sales_fact")
    wh.overwrite(wh.spark.createDataFrame([(sizes["sales_fact"], undated)], TABLES["fact_counts"][0]), "fact_counts")
    return {"added": added, "undated": undated, "sizes": sizes}


def key_integrity(dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """One row per declared key: primary keys of the dimensions, foreign keys of the fact.

    Primary key violations: NULL keys plus rows beyond the first of a repeated
    key. Foreign key violations: fact rows whose key is NULL or unmatched.
    """
    parts = []
    for d in DIMENSIONS:
        t = dims[d.table]
        per_key = t.groupBy(d.key).agg(F.count(F.lit(1)).alias("n"))
        v = per_key.select(
            F.sum(F.when(F.col(d.key).isNull(), F.col("n")).otherwise(F.col("n") - 1)).alias("violations")
        )
        parts.append(
            v.select(F.lit(d.table).alias("table_name"), F.lit(d.key).alias("column_name"), F.lit("primary").alias("kind"), "violations")
        )
    for fk, table, pk in FACT_FOREIGN_KEYS:
        keys_df = dims[table].select(F.col(pk).alias("_k")).distinct()
        orphans = fact.join(keys_df, fact[fk] == keys_df["_k"], "left_anti")
        v = orphans.agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            v.select(F.lit("sales_fact").alias("table_name"), F.lit(fk).alias("column_name"), F.lit("foreign").alias("kind"), "violations")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", "column_name", "kind", F.coalesce(F.col("violations"), F.lit(0)).cast("bigint").alias("violations"))


def publish_checked(wh: VersionedWarehouse) -> list[Row]:
    """Publish this run's star if all its keys hold, else drop it; returns the violated keys.

    The check reads the new tables before anyone else can. After a refusal readers, and
    ``wh`` itself, keep the tables published before.
    """
    dims = {d.table: wh.read(d.table) for d in DIMENSIONS}
    violated = key_integrity(dims, wh.read("sales_fact")).filter("violations > 0").collect()
    if violated:
        wh.reopen()
    else:
        wh.publish()
    return violated
