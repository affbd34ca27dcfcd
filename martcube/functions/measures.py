"""Measure and classification expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(quantity: Column | str, unit_price: Column | str) -> Column:
    """Exact quantity x price charged, as decimal(29,2)."""
    q = F.col(quantity) if isinstance(quantity, str) else quantity
    p = F.col(unit_price) if isinstance(unit_price, str) else unit_price
    return (q.cast("decimal(10,0)") * p).cast("decimal(29,2)")


def customer_type(is_postal: Column, is_travel: Column) -> Column:
    """'both', else 'postal', else 'travel', else 'regular'."""
    postal = F.coalesce(is_postal, F.lit(False))
    travel = F.coalesce(is_travel, F.lit(False))
    return (
        F.when(postal & travel, "both")
        .when(postal, "postal")
        .when(travel, "travel")
        .otherwise("regular")
    )


# Display order of customer types in segment lists.
CUSTOMER_TYPE_RANK = {"postal": 1, "both": 2, "travel": 3}


def customer_type_rank(c: Column | str) -> Column:
    col = F.col(c) if isinstance(c, str) else c
    expr = F.lit(None).cast("int")
    for name, rank in CUSTOMER_TYPE_RANK.items():
        expr = F.when(col == name, F.lit(rank)).otherwise(expr)
    return expr
