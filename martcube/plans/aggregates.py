"""Stored aggregate tables and the day-level cuboids that feed the analyses.

Aggregates are keyed by surrogate keys, like the facts.  "City" in a sales
or stock aggregate is always the store's current city, so lines with no store
drop out of the city tables but stay in the product table.  Stock totals sum
every snapshot date, not the latest count.

Year, month and day come from the yyyymmdd date key by arithmetic, so no
aggregate needs to join the calendar.  Small dimensions (stores, cities) are
joined before the partial aggregation, which keeps the shuffle to one row per
group and map task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import key_day, key_month, key_year, period_label
from martcube.operators import upsert
from martcube.plans.warehouse import Warehouse
from martcube.schema import AGGREGATES

SALES_AGGREGATES = ("agg_sales_city_month", "agg_sales_city_day", "agg_sales_product_month")
SUMMARY_SCHEMA = (
    "table_name string, row_count long, total_quantity long, total_sales decimal(38,2), total_inventory long"
)
INVENTORY_AGGREGATES = ("agg_inventory_city_product", "agg_inventory_store_product")


def _sales_measures():
    return [
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales"),
    ]


def _ymd(date_key_col: str = "date_key") -> list:
    return [
        key_year(date_key_col).alias("year"),
        key_month(date_key_col).alias("month"),
        key_day(date_key_col).alias("day"),
    ]


def agg_sales_city_day(wh: Warehouse) -> DataFrame:
    """Sales by store city and day; storeless lines are left out."""
    lines = wh.fact_sales.where(F.col("store_key").isNotNull()).join(
        wh.dim_store.select("store_key", "city_key"), "store_key", "inner"
    )
    return lines.select("city_key", *_ymd(), "quantity", "line_total").groupBy(
        "city_key", "year", "month", "day"
    ).agg(*_sales_measures())


def agg_sales_city_month(wh: Warehouse, city_day: DataFrame | None = None) -> DataFrame:
    """Sales by store city and month, rolled up from the city-day aggregate."""
    day = agg_sales_city_day(wh) if city_day is None else city_day
    return day.groupBy("city_key", "year", "month").agg(
        F.sum("total_quantity").alias("total_quantity"),
        F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
    )


def agg_sales_product_month(wh: Warehouse) -> DataFrame:
    """Sales by product and month, storeless lines included."""
    lines = wh.fact_sales.select("product_key", *_ymd()[:2], "quantity", "line_total")
    return lines.groupBy("product_key", "year", "month").agg(*_sales_measures())


def agg_inventory_store_product(wh: Warehouse) -> DataFrame:
    """Stock summed over all snapshot dates per store and product (0 stays)."""
    return wh.fact_inventory.groupBy("store_key", "product_key").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_inventory")
    )


def agg_inventory_city_product(wh: Warehouse, store_product: DataFrame | None = None) -> DataFrame:
    """Stock per store city and product, rolled up from the store aggregate."""
    sp = agg_inventory_store_product(wh) if store_product is None else store_product
    return (
        sp.join(wh.dim_store.select("store_key", "city_key"), "store_key", "inner")
        .groupBy("city_key", "product_key")
        .agg(F.sum("total_inventory").alias("total_inventory"))
    )


def compute_aggregates(wh: Warehouse) -> dict[str, DataFrame]:
    day = agg_sales_city_day(wh)
    sp = agg_inventory_store_product(wh)
    return {
        "agg_sales_city_day": day,
        "agg_sales_city_month": agg_sales_city_month(wh, day),
        "agg_sales_product_month": agg_sales_product_month(wh),
        "agg_inventory_store_product": sp,
        "agg_inventory_city_product": agg_inventory_city_product(wh, sp),
    }


def refresh_aggregates(wh: Warehouse, mode: str = "rebuild", tables=None) -> None:
    """Recompute the aggregate tables from the full facts.

    ``rebuild`` replaces each table.  ``merge`` upserts the new cells onto the
    stored ones: recomputed cells replace stored cells, new cells are added,
    and stored cells the facts no longer produce are kept (never deleted).
    Each table switches to its new contents only after they are fully written.
    """
    if mode not in ("rebuild", "merge"):
        raise ValueError(f"unknown refresh mode {mode!r}")
    store = wh.store
    fresh = compute_aggregates(wh)
    names = list(tables or AGGREGATES)
    if mode == "rebuild":
        # Write the two base tables first, then roll the others up from the
        # stored copies instead of recomputing from the facts.
        order = [n for n in ("agg_sales_city_day", "agg_inventory_store_product") if n in names]
        for n in order:
            store.write_spec(AGGREGATES[n], fresh[n])
        if "agg_sales_city_month" in names:
            base = store.read("agg_sales_city_day") if "agg_sales_city_day" in order else None
            store.write_spec(AGGREGATES["agg_sales_city_month"], agg_sales_city_month(wh, base))
        if "agg_inventory_city_product" in names:
            base = store.read("agg_inventory_store_product") if "agg_inventory_store_product" in order else None
            store.write_spec(AGGREGATES["agg_inventory_city_product"], agg_inventory_city_product(wh, base))
        if "agg_sales_product_month" in names:
            store.write_spec(AGGREGATES["agg_sales_product_month"], fresh["agg_sales_product_month"])
        return
    for n in names:
        spec = AGGREGATES[n]
        new = fresh[n].select(*spec.names)
        if store.exists(n):
            new = upsert(store.read(n).select(*spec.names), new, list(spec.key))
        store.write_spec(spec, new)


def aggregate_summary(wh: Warehouse, tables=None) -> DataFrame:
    """row_count and measure totals of each stored aggregate table."""
    parts = [wh.store.spark.createDataFrame([], SUMMARY_SCHEMA)]
    for n in AGGREGATES if tables is None else tables:
        df = wh.table(n)
        if n in SALES_AGGREGATES:
            measures = [
                F.sum("total_quantity").cast("long").alias("total_quantity"),
                F.sum("total_sales").cast("decimal(38,2)").alias("total_sales"),
                F.lit(None).cast("long").alias("total_inventory"),
            ]
        else:
            measures = [
                F.lit(None).cast("long").alias("total_quantity"),
                F.lit(None).cast("decimal(38,2)").alias("total_sales"),
                F.sum("total_inventory").cast("long").alias("total_inventory"),
            ]
        parts.append(
            df.agg(F.count(F.lit(1)).alias("row_count"), *measures).select(
                F.lit(n).alias("table_name"), "row_count", "total_quantity", "total_sales", "total_inventory"
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --------------------------------------------------------------------------
# Day-level cuboids
# --------------------------------------------------------------------------
def sales_by_city_day(wh: Warehouse) -> DataFrame:
    """City-day sales with display names; cities sharing a name stay apart."""
    return wh.agg_sales_city_day.join(wh.dim_city.select("city_key", "city_code", F.col("city_name").alias("city")),
                                      "city_key", "inner").select(
        "year",
        "month",
        "day",
        "city_code",
        "city",
        "total_quantity",
        "total_sales",
        period_label("year", "month").alias("period_month"),
    )


def sales_by_product_day(wh: Warehouse) -> DataFrame:
    """Product-day sales (storeless lines included) with the product description."""
    # The year comes from the fact's partition column, so a year filter on
    # the cuboid prunes fact partitions.
    daily = (
        wh.fact_sales.select("product_key", "date_key", "year", "quantity", "line_total")
        .groupBy("product_key", "date_key", "year")
        .agg(*_sales_measures())
    )
    return daily.join(
        wh.dim_product.select("product_key", "product_code", F.col("description").alias("product_description")),
        "product_key",
        "inner",
    ).select(
        "year",
        key_month("date_key").alias("month"),
        key_day("date_key").alias("day"),
        "product_code",
        "product_description",
        "total_quantity",
        "total_sales",
        period_label(key_year("date_key"), key_month("date_key")).alias("period_month"),
    )


def sales_by_product_month(wh: Warehouse) -> DataFrame:
    """Product-month sales (storeless lines included), read from the stored aggregate."""
    return wh.agg_sales_product_month.join(wh.dim_product.select("product_key", "product_code"), "product_key").select(
        "year",
        "month",
        "product_code",
        "total_quantity",
        "total_sales",
        period_label("year", "month").alias("period_month"),
    )


def inventory_by_store_day(wh: Warehouse) -> DataFrame:
    """Stock of all products per store and snapshot date, with the store's code and city."""
    stores = wh.dim_store.select("store_key", "store_code", "city_key").join(
        wh.dim_city.select("city_key", F.col("city_name").alias("city")), "city_key", "inner"
    )
    sums = wh.fact_inventory.groupBy("store_key", "date_key", "year").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_inventory")
    )
    return sums.join(stores, "store_key", "inner").select(
        "year",
        key_month("date_key").alias("month"),
        key_day("date_key").alias("day"),
        "city",
        "store_code",
        "total_inventory",
    )


def inventory_by_day(wh: Warehouse) -> DataFrame:
    """One row per stock fact row with its date parts, city, store and product."""
    stores = wh.dim_store.select("store_key", "store_code", "city_key").join(
        wh.dim_city.select("city_key", "city_code", F.col("city_name").alias("city")), "city_key", "inner"
    )
    return (
        wh.fact_inventory.join(stores, "store_key", "inner")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key", "inner")
        .select(
            "year",
            key_month("date_key").alias("month"),
            key_day("date_key").alias("day"),
            "city_code",
            "city",
            "store_code",
            "product_code",
            F.col("quantity").cast("long").alias("total_inventory"),
        )
    )
