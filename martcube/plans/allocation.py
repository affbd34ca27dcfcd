"""Filling open orders from the latest stock of the customers' cities.

Running demand is matched with running supply: a line asks for the units from
``a`` to ``b`` of its city and product, a store gives those from ``c`` to ``d``,
and where the two overlap the store fills the line.  No unit can be given twice,
and no loop over orders is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import key_to_date
from martcube.operators import running_totals
from martcube.plans.warehouse import Warehouse

_SHELF = ["city_key", "product_key"]


def latest_counts(wh: Warehouse) -> DataFrame:
    """Each store's latest count of a product, with its current city."""
    last = wh.fact_inventory.groupBy("store_key", "product_key").agg(
        F.max("date_key").alias("counted_on"), F.max_by("quantity", "date_key").cast("long").alias("units")
    )
    return last.join(wh.dim_store.select("store_key", "store_code", "city_key"), "store_key").drop("store_key")


def allocate_stock(wh: Warehouse) -> DataFrame:
    """Who fills the lines ordered since their city last counted the product, oldest order first.

    One row per line and store that gives at least one unit, and one without a
    store for the rest that the city can't fill.  Products that no store of the
    city has ever counted are left out.
    """
    stock = latest_counts(wh)
    shelves = stock.groupBy(*_SHELF).agg(F.max("counted_on").alias("counted_on"), F.sum("units").alias("_all"))
    lines = (
        wh.fact_sales.select("order_code", "date_key", "customer_key", "product_key", F.col("quantity").cast("long").alias("asked"))
        .join(wh.dim_customer.select("customer_key", "city_key"), "customer_key")
        .join(shelves, _SHELF)
        .where(F.col("date_key") > F.col("counted_on"))
        .select(*_SHELF, "date_key", "order_code", "asked", "_all")
    )
    asked = running_totals(lines, _SHELF, ["date_key", "order_code"], {"_until": F.col("asked")})
    asked = asked.withColumn("_from", F.col("_until") - F.col("asked"))
    held = running_totals(stock.where("units > 0"), _SHELF, ["store_code"], {"_held": F.col("units")})
    given = held.select(*_SHELF, "store_code", (F.col("_held") - F.col("units")).alias("_held_from"), "_held")
    filled = (
        asked.join(given, _SHELF)
        .where((F.col("_from") < F.col("_held")) & (F.col("_held_from") < F.col("_until")))
        .withColumn("units", F.least("_until", "_held") - F.greatest("_from", "_held_from"))
    )
    short = asked.where(F.col("_until") > F.col("_all")).withColumns(
        {"store_code": F.lit(None).cast("string"), "units": F.col("_until") - F.greatest("_from", "_all")}
    )
    columns = [*_SHELF, "order_code", "date_key", "store_code", "units"]
    return (
        filled.select(*columns)
        .unionByName(short.select(*columns))
        .join(wh.dim_city.select("city_key", "city_code"), "city_key")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key")
        .select(
            "order_code",
            "product_code",
            "store_code",
            "city_code",
            key_to_date("date_key").alias("order_date"),
            F.col("units").cast("int").alias("quantity"),
        )
    )
