"""Sales with history: each line keeps the store, customer type and list price of its order date.

The warehouse's dimensions hold today's values.  Here three histories are built
beside them, one row per version with its first and last valid day, and the lines
are joined to the version in force.  Versions of one code never overlap and leave
no day out, so a line meets exactly one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcube.functions import customer_type, key_to_date
from martcube.plans.insights import list_prices
from martcube.plans.warehouse import Warehouse
from martcube.sources import TableStore

FIRST_DAY, LAST_DAY = "0001-01-01", "9999-12-31"


def _versions(changes: DataFrame, code: str, value: str) -> DataFrame:
    """``(code, value, valid_from, valid_to)`` from values and the days (``valid_from``) on which they begin."""
    later = F.lead("valid_from").over(Window.partitionBy(code).orderBy("valid_from"))
    return changes.select(
        code, value, "valid_from", F.coalesce(F.date_sub(later, 1), F.lit(LAST_DAY).cast("date")).alias("valid_to")
    )


def listing_periods(listings: DataFrame) -> DataFrame:
    """``(listed_on, valid_from, valid_to)``: the days to which each directory of the stores is nearest.

    A day half way between two belongs to the earlier.  There is one row per directory.
    """
    order = Window.orderBy("listed_on")
    before, after = F.lag("listed_on").over(order), F.lead("listed_on").over(order)

    def middle(a: Column, b: Column) -> Column:
        """The last day that is not nearer to ``b`` than to ``a``."""
        return F.date_add(a, F.floor(F.date_diff(b, a) / 2).cast("int"))

    day = F.col("listed_on")
    return listings.select("listed_on").distinct().select(
        "listed_on",
        F.coalesce(F.date_add(middle(before, day), 1), F.lit(FIRST_DAY).cast("date")).alias("valid_from"),
        F.coalesce(middle(day, after), F.lit(LAST_DAY).cast("date")).alias("valid_to"),
    )


def store_cities(wh: Warehouse, listings: DataFrame) -> DataFrame:
    """The city of each store of the warehouse over time; no row for days whose nearest directory leaves it out."""
    known = listings.join(wh.dim_store.select("store_code"), "store_code", "left_semi")
    return known.join(listing_periods(listings), "listed_on").select("store_code", "city_code", "valid_from", "valid_to")


def customer_types(wh: Warehouse, travel: DataFrame, postal: DataFrame) -> DataFrame:
    """The type of each customer over time: a subtype counts from the day it was recorded."""
    since = wh.dim_customer.select("customer_code")
    for name, members in (("_travel", travel), ("_postal", postal)):
        first = members.groupBy("customer_code").agg(F.min(F.to_date("created_at")).alias(name))
        since = since.join(first, "customer_code", "left")
    begins = F.array_distinct(F.array_compact(F.array(F.lit(FIRST_DAY).cast("date"), "_travel", "_postal")))
    days = since.withColumn("valid_from", F.explode(begins))
    member = [F.when(F.col(c) <= F.col("valid_from"), True) for c in ("_postal", "_travel")]
    return _versions(days.withColumn("customer_type", customer_type(*member)), "customer_code", "customer_type")


def product_prices(products: DataFrame) -> DataFrame:
    """The list price of each product over time; before its first version the first price holds."""
    return _versions(
        list_prices(products).select("product_code", "list_price", F.col("from_day").alias("valid_from")),
        "product_code",
        "list_price",
    )


def load_dated_sales(
    store: TableStore, wh: Warehouse, integrated: dict[str, DataFrame], products: DataFrame, listings: DataFrame
) -> DataFrame:
    """Write the three histories and the dated sales fact into ``store``; returns the fact.

    ``products`` are all raw versions of the catalogue, ``listings`` the
    directories of the stores.  An order is filled by the store with the lowest
    code that was in the customer's home city on the order date, or by none.
    """
    histories = {
        "history_store_city": store_cities(wh, listings),
        "history_customer_type": customer_types(wh, integrated["travel_customer"], integrated["postal_customer"]),
        "history_list_price": product_prices(products),
    }
    for name, history in histories.items():
        store.overwrite(name, history)

    def in_force(name: str) -> DataFrame:
        return store.read(name)

    def on_day(df: DataFrame) -> Column:
        return F.col("order_date").between(df["valid_from"], df["valid_to"])

    # One store per city and directory, however many stores and orders there are.
    fillers = in_force("history_store_city").groupBy("city_code", "valid_from", "valid_to").agg(
        F.min("store_code").alias("store_code")
    )
    types = in_force("history_customer_type")
    prices = in_force("history_list_price")
    homes = wh.dim_customer.join(wh.dim_city.select("city_key", "city_code"), "city_key").select(
        "customer_key", "customer_code", "city_code"
    )
    lines = (
        wh.fact_sales.select(
            "order_code", "customer_key", "product_key", key_to_date("date_key").alias("order_date"), "quantity", "line_total"
        )
        .join(homes, "customer_key")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key")
    )
    dated = (
        lines.join(fillers, (lines["city_code"] == fillers["city_code"]) & on_day(fillers), "left")
        .drop("valid_from", "valid_to", "city_code")
        .join(types, (lines["customer_code"] == types["customer_code"]) & on_day(types), "left")
        .drop("valid_from", "valid_to", types["customer_code"])
        .join(prices, (lines["product_code"] == prices["product_code"]) & on_day(prices), "left")
        .drop(prices["product_code"])
        .select(
            "order_code",
            "product_code",
            "customer_code",
            "order_date",
            "store_code",
            "customer_type",
            "list_price",
            "quantity",
            "line_total",
        )
    )
    store.overwrite("fact_sales_dated", dated.withColumn("year", F.year("order_date")), ["year"])
    return store.read("fact_sales_dated").drop("year")
