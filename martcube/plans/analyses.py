"""Time-hierarchy analyses over the day-level cuboids.

Every analysis filters the cuboid first (slice and dice, and an optional
drill path), then aggregates to one time level, then ranks or compares
periods.  Levels come from an operation applied to a starting level
(:func:`martcube.operators.resolve_level`); the default, a roll-up from
month, answers by year.

Winners are picked from full period totals: a city's month is the sum of all
its days, never a re-sum of daily winners.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import text_match
from martcube.operators import LEVEL_COLUMNS, period_change, pivot_long, resolve_level, sum_by, top_per_period
from martcube.plans.aggregates import (
    inventory_by_day,
    inventory_by_store_day,
    sales_by_city_day,
    sales_by_product_day,
    sales_by_product_month,
)
from martcube.plans.warehouse import Warehouse

SALES = ["total_quantity", "total_sales"]


def drill_path(cube: DataFrame, path: Sequence[int] = ()) -> DataFrame:
    """Keep one member of the hierarchy: ``()`` all, ``(y,)`` a year, ``(y, m)`` a month."""
    if len(path) > 2:
        raise ValueError("a drill path is (), (year,) or (year, month)")
    out = cube
    for col, value in zip(("year", "month"), path):
        out = out.where(F.col(col) == int(value))
    return out


def path_level(path: Sequence[int]) -> str:
    """The level one step below a drill path."""
    return ("year", "month", "day")[len(path)]


def _slice(cube: DataFrame, **filters: tuple[str, str, str]) -> DataFrame:
    """Apply optional (column, text, mode) filters; an empty text is no filter."""
    out = cube
    for column, text, mode in filters.values():
        if text:
            out = out.where(F.col(column) == text) if mode == "equals" else out.where(text_match(column, text, mode))
    return out


def sales_trend(
    wh: Warehouse,
    operation: str = "roll_up",
    time_level: str = "month",
    city_name: str = "",
    path: Sequence[int] = (),
    cube: DataFrame | None = None,
) -> DataFrame:
    """Sales totals per period; at year and month level with change from the
    previous period present (gaps skipped, across years)."""
    level = resolve_level(operation, time_level) if not path else path_level(path)
    c = sales_by_city_day(wh) if cube is None else cube
    c = drill_path(_slice(c, city=("city", city_name, "regex")), path)
    cols = LEVEL_COLUMNS[level]
    totals = sum_by(c, cols, SALES)
    if level == "day":
        return totals.select(*cols, *SALES)
    return period_change(totals, cols).select(
        *cols, *SALES, "previous_period_sales", "sales_change", "sales_change_pct"
    )


def top_city_by_sales(
    wh: Warehouse,
    operation: str = "roll_up",
    time_level: str = "month",
    city_name: str = "",
    path: Sequence[int] = (),
) -> DataFrame:
    """Best-selling city per period, grouping cities by name; ties to the smaller name."""
    level = resolve_level(operation, time_level) if not path else path_level(path)
    c = drill_path(_slice(sales_by_city_day(wh), city=("city", city_name, "regex")), path)
    cols = LEVEL_COLUMNS[level]
    totals = sum_by(c, cols + ["city"], SALES)
    best = top_per_period(totals, cols, [F.col("total_sales").desc(), F.col("city").asc()])
    return best.select(*cols, "city", *SALES)


def top_product(
    wh: Warehouse,
    operation: str = "roll_up",
    time_level: str = "month",
    product_code: str = "",
    path: Sequence[int] = (),
) -> DataFrame:
    """Best-selling product per period by quantity, then sales, then code.

    Lines without a store count here.
    """
    level = resolve_level(operation, time_level) if not path else path_level(path)
    cube = sales_by_product_day(wh) if level == "day" else sales_by_product_month(wh)
    c = drill_path(_slice(cube, product=("product_code", product_code, "equals")), path)
    cols = LEVEL_COLUMNS[level]
    totals = sum_by(c, cols + ["product_code"], SALES)
    best = top_per_period(
        totals, cols, [F.col("total_quantity").desc(), F.col("total_sales").desc(), F.col("product_code").asc()]
    )
    names = wh.dim_product.select("product_code", F.col("description").alias("product_description"))
    return best.join(names, "product_code", "left").select(*cols, "product_code", "product_description", *SALES)


def _stock(wh: Warehouse, product_code: str) -> DataFrame:
    """Stock per store and day: of one product, or of all when none is named."""
    if not product_code:
        return inventory_by_store_day(wh)
    return inventory_by_day(wh).where(F.col("product_code") == product_code)


def top_city_by_inventory(
    wh: Warehouse,
    operation: str = "roll_up",
    time_level: str = "month",
    city_name: str = "",
    product_code: str = "",
    path: Sequence[int] = (),
) -> DataFrame:
    """City (by name) holding the most stock per period; stock sums all counts in the period."""
    level = resolve_level(operation, time_level) if not path else path_level(path)
    c = _slice(_stock(wh, product_code), city=("city", city_name, "regex"))
    c = drill_path(c, path)
    cols = LEVEL_COLUMNS[level]
    totals = sum_by(c, cols + ["city"], ["total_inventory"])
    best = top_per_period(totals, cols, [F.col("total_inventory").desc(), F.col("city").asc()])
    return best.select(*cols, "city", "total_inventory")


def top_store_by_inventory(
    wh: Warehouse,
    operation: str = "roll_up",
    time_level: str = "month",
    store_code: str = "",
    product_code: str = "",
    path: Sequence[int] = (),
) -> DataFrame:
    """Store holding the most stock per period, with its current city; ties to the smaller code."""
    level = resolve_level(operation, time_level) if not path else path_level(path)
    c = _slice(_stock(wh, product_code), store=("store_code", store_code, "equals"))
    c = drill_path(c, path)
    cols = LEVEL_COLUMNS[level]
    totals = sum_by(c, cols + ["store_code", "city"], ["total_inventory"])
    best = top_per_period(totals, cols, [F.col("total_inventory").desc(), F.col("store_code").asc()])
    return best.select(*cols, "store_code", "city", "total_inventory")


ANALYSES = {
    "sales_trend": sales_trend,
    "top_city_by_sales": top_city_by_sales,
    "top_product": top_product,
    "top_city_by_inventory": top_city_by_inventory,
    "top_store_by_inventory": top_store_by_inventory,
}


def drill(wh: Warehouse, analysis: str, path: Sequence[int] = (), **filters) -> DataFrame:
    """Drill any analysis into one member: ``()`` years, ``(y,)`` its months,
    ``(y, m)`` its days.  The path filters the cuboid before aggregating, so
    the first period of a drilled trend has no previous value.  A city name
    is matched as plain text without spaces around it, so every name in a
    result can be drilled into."""
    if analysis not in ANALYSES:
        raise ValueError(f"unknown analysis {analysis!r}; use one of {sorted(ANALYSES)}")
    if filters.get("city_name"):
        filters["city_name"] = re.escape(filters["city_name"].strip())
    return ANALYSES[analysis](wh, path=tuple(path), **filters)


# --------------------------------------------------------------------------
# Cross-tabs in long form; those of sales have a row for empty cells too
# --------------------------------------------------------------------------
def pivot_city_month_sales(wh: Warehouse, city_name: str = "") -> DataFrame:
    c = _slice(sales_by_city_day(wh), city=("city", city_name, "regex"))
    return pivot_long(c.select("city", "period_month", "total_sales"), "city", "period_month", "total_sales")


def pivot_product_month_quantity(wh: Warehouse, product_code: str = "") -> DataFrame:
    c = _slice(sales_by_product_month(wh), product=("product_code", product_code, "equals"))
    return pivot_long(
        c.select("product_code", "period_month", "total_quantity"), "product_code", "period_month", "total_quantity"
    )


def pivot_city_product_inventory(wh: Warehouse, city_name: str = "", product_code: str = "") -> DataFrame:
    """City x product stock over all snapshot dates, one row per pair with a count; cities of one name add up."""
    c = wh.agg_inventory_city_product.join(wh.dim_city.select("city_key", F.col("city_name").alias("city")), "city_key")
    c = c.join(wh.dim_product.select("product_key", "product_code"), "product_key")
    c = _slice(c, city=("city", city_name, "regex"), product=("product_code", product_code, "equals"))
    return sum_by(c, ["city", "product_code"], ["total_inventory"])


def pivot_store_product_inventory(wh: Warehouse, store_code: str = "", product_code: str = "") -> DataFrame:
    """Store x product stock over all snapshot dates, one row per pair with a count."""
    c = wh.agg_inventory_store_product.join(wh.dim_store.select("store_key", "store_code"), "store_key")
    c = c.join(wh.dim_product.select("product_key", "product_code"), "product_key")
    c = _slice(c, store=("store_code", store_code, "equals"), product=("product_code", product_code, "equals"))
    return c.select("store_code", "product_code", "total_inventory")
