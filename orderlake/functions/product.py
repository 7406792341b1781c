"""Product key parsing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PRODUCT_PARTS = ("brand", "model", "color", "memory")


def product_parts(key: Column) -> list[Column]:
    """The parts of a ``brand/model/color/memory`` key; a missing part is NULL."""
    parts = F.split(key, "/", -1)
    return [F.get(parts, i).alias(name) for i, name in enumerate(PRODUCT_PARTS)]


def compose_product_key(model: Column, color: Column, storage: Column) -> Column:
    """Key from a model name such as ``Acme X 2``: its first word is the brand."""
    return F.concat_ws("/", F.split(model, " ", 2).getItem(0), F.split(model, " ", 2).getItem(1), color, storage)
