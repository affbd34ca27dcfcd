"""Join patterns that the loaders and reports share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A broadcast of so many rows of a code and a key takes about 100 MB.
MOST_BROADCAST = 2_000_000


def small_side(lookup: DataFrame) -> DataFrame:
    """A stored table of a code and a key or flag, marked for broadcast if its rows are few enough.

    Spark judges by bytes and would rather move a large table to a
    catalogue of some hundred thousand products.
    """
    return F.broadcast(lookup) if lookup.count() <= MOST_BROADCAST else lookup


def first_match(left: DataFrame, right: DataFrame, on: str, pick: str, alias: str | None = None) -> DataFrame:
    """For each left row, the smallest ``pick`` among right rows sharing ``on``,
    or null (a lateral top-1 written as a grouped min and a left join)."""
    best = right.groupBy(on).agg(F.min(pick).alias(alias or pick))
    return left.join(best, on, "left")


def dense_grid(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Every row of ``rows`` paired with every row of ``columns``.

    The grid is the result itself (for example every product for every store
    of one city), so the pairing is the point.
    """
    return rows.crossJoin(columns)
