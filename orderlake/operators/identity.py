"""Identity groups: connected components of customer members.

Members of one country are linked when they share a phone number, or when
their normalised names and normalised addresses are both equal. Each member is
linked to the first one with the same value, so a phone shared by very many
members costs one link each.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import StringType

from orderlake.operators.components import connected_components
from orderlake.session import spool


@pandas_udf(StringType())
def _nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form (no built-in Spark function composes characters)."""
    return s.map(lambda v: unicodedata.normalize("NFC", v) if isinstance(v, str) else v)


def normalise(c: Column) -> Column:
    """NFC, inner white space collapsed to one space, trimmed, lower-cased."""
    return F.lower(F.trim(F.regexp_replace(_nfc(c), r"\s+", " ")))


def _links(members: DataFrame, *same: str) -> DataFrame:
    """Each member with the first one whose ``same`` columns are equal and not NULL."""
    known = members.dropna(subset=list(same))
    first = known.groupBy(*same).agg(F.min("customer_id_pk").alias("first"))
    return known.join(first, list(same)).select("customer_id_pk", "first")


def identity_groups(members: DataFrame) -> DataFrame:
    """One row per member with ``group_key`` and ``group_size`` of its component.

    ``members`` needs customer_id_pk, customer_name, phone_number,
    shipping_address and country. ``group_key`` is the least, by code point,
    of normalised name and address joined by ``|`` over the component.
    """
    m = members.select("customer_id_pk", "customer_name", "phone_number", "shipping_address", "country")
    m = spool(m.withColumn("_n", normalise(F.col("customer_name"))).withColumn("_a", normalise(F.col("shipping_address"))), "members")
    links = _links(m, "country", "phone_number").unionByName(_links(m, "country", "_n", "_a"))
    groups = connected_components(links, "customer_id_pk", "first")
    grouped = m.join(groups, F.col("customer_id_pk") == F.col("node"), "left").withColumn(
        "component", F.coalesce("component", "customer_id_pk")
    )
    text = F.concat(F.coalesce("_n", F.lit("")), F.lit("|"), F.coalesce("_a", F.lit("")))
    sized = grouped.groupBy("component").agg(F.min(text).alias("group_key"), F.count(F.lit(1)).alias("group_size"))
    return grouped.join(sized, "component").select(
        "customer_name", "phone_number", "shipping_address", "country", "group_key", "group_size"
    )
