"""Stores that moved to another city, and the aggregate cells they leave behind.

City aggregates follow a store's current city.  After a move its earlier sales
are summed in the new city; a merge refresh keeps the old city's cell all the
same if no other store fills it now, and the sales then stand in both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import key_month, key_year
from martcube.plans.warehouse import Warehouse

_CELL = ["city_key", "year", "month"]


def _months(sales: DataFrame) -> DataFrame:
    """Store and month of every line with a store."""
    return sales.where(F.col("store_key").isNotNull()).select(
        "store_key", key_year("date_key").alias("year"), key_month("date_key").alias("month")
    )


def moved_stores(before: DataFrame, after: DataFrame) -> DataFrame:
    """``(store_key, store_code, old_city_key, new_city_key)`` of stores in another city than ``before``."""
    old = before.select("store_key", F.col("city_key").alias("old_city_key"))
    return (
        after.select("store_key", "store_code", F.col("city_key").alias("new_city_key"))
        .join(old, "store_key")
        .where("old_city_key != new_city_key")
    )


def store_moves(wh: Warehouse, stores_before: DataFrame, sales_before: DataFrame) -> DataFrame:
    """Each moved store with every stored city-month cell it leaves behind; one row without a cell if none.

    ``stores_before`` and ``sales_before`` are the store dimension and sales fact
    as they were before the load that moved the stores (tables read from a
    :class:`~martcube.sources.TableStore` keep showing what they were read from).
    A cell is left behind if it holds sales of the store and the facts no longer
    produce it.
    """
    moved = moved_stores(stores_before, wh.dim_store)
    left = moved.select(F.col("old_city_key").alias("city_key")).distinct()
    # Only the cities that a store has left can have such cells.
    now_there = wh.dim_store.join(left, "city_key", "left_semi").select("store_key", "city_key")
    produced = _months(wh.fact_sales).distinct().join(now_there, "store_key").select(*_CELL)
    stale = wh.agg_sales_city_month.join(left, "city_key", "left_semi").join(produced, _CELL, "left_anti")
    held = (
        _months(sales_before)
        .distinct()
        .join(moved.select("store_key", F.col("old_city_key").alias("city_key")), "store_key")
        .join(stale, _CELL)
        .drop("city_key")
    )
    old, new = (
        wh.dim_city.select(F.col("city_key").alias(f"{side}_city_key"), F.col("city_code").alias(f"{side}_city_code"))
        for side in ("old", "new")
    )
    return (
        moved.join(held, "store_key", "left")
        .join(old, "old_city_key")
        .join(new, "new_city_key")
        .select("store_code", "old_city_code", "new_city_code", "year", "month", "total_quantity", "total_sales")
    )
