"""Questions about customers, assortment and prices, answered from the sales fact."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcube.functions import key_month, key_to_date, key_year
from martcube.plans.integrate import normalized, rejection_reason
from martcube.plans.warehouse import Warehouse
from martcube.schema import RAW


def _total(column: str) -> Column:
    return F.sum(F.col(column).cast("decimal(38,2)")).cast("decimal(38,2)")


def customer_retention(wh: Warehouse) -> DataFrame:
    """Customers by the month of their first order: how many order again later, and for how much."""
    month = key_year("date_key") * 12 + key_month("date_key") - 1
    active = wh.fact_sales.groupBy("customer_key", month.alias("_month")).agg(_total("line_total").alias("_sales"))
    first = active.groupBy("customer_key").agg(F.min("_month").alias("_first"))
    sizes = first.groupBy("_first").agg(F.count(F.lit(1)).alias("cohort_size"))
    cells = active.join(first, "customer_key").groupBy("_first", "_month").agg(
        F.count(F.lit(1)).alias("active_customers"), _total("_sales").alias("total_sales")
    )
    return cells.join(sizes, "_first").select(
        F.floor(F.col("_first") / 12).cast("int").alias("cohort_year"),
        (F.col("_first") % 12 + 1).cast("int").alias("cohort_month"),
        (F.col("_month") - F.col("_first")).cast("int").alias("months_later"),
        "cohort_size",
        "active_customers",
        "total_sales",
    )


def demand_not_carried(wh: Warehouse) -> DataFrame:
    """Products that a city's customers order but none of its stores carries."""
    # One row per customer and product first, so a product everybody buys shuffles no lines.
    bought = wh.fact_sales.groupBy("customer_key", "product_key").agg(
        F.sum(F.col("quantity").cast("long")).alias("_quantity"), _total("line_total").alias("_sales")
    )
    cells = bought.join(wh.dim_customer.select("customer_key", "city_key"), "customer_key").groupBy(
        "city_key", "product_key"
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_quantity").alias("total_quantity"),
        _total("_sales").alias("total_sales"),
    )
    carried = wh.agg_inventory_store_product.select("store_key", "product_key")
    in_city = carried.join(wh.dim_store.select("store_key", "city_key"), "store_key").select("city_key", "product_key")
    stores = carried.groupBy("product_key").agg(F.count(F.lit(1)).alias("_stores"))
    return (
        cells.join(in_city, ["city_key", "product_key"], "left_anti")
        .join(stores, "product_key", "left")
        .join(wh.dim_city.select("city_key", "city_code"), "city_key")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key")
        .select(
            "city_code",
            "product_code",
            "customers",
            "total_quantity",
            "total_sales",
            F.coalesce("_stores", F.lit(0)).cast("long").alias("carrying_stores"),
        )
    )


def list_prices(products: DataFrame) -> DataFrame:
    """``(product_code, from_day, until_day, list_price)`` from all valid versions of the source's products.

    The last version of a day counts for that day; of versions recorded at one
    time the lowest price does.  Before the first version its price holds.
    """
    spec = RAW["product"]
    valid = normalized(products, spec).where(rejection_reason(spec).isNull())
    versions = valid.groupBy(F.col("item_code").alias("product_code"), "recorded_at").agg(
        F.min("list_price").alias("list_price")
    )
    daily = versions.groupBy("product_code", F.to_date("recorded_at").alias("from_day")).agg(
        F.max_by("list_price", "recorded_at").alias("list_price")
    )
    earliest = versions.groupBy("product_code").agg(F.min_by("list_price", "recorded_at").alias("list_price"))
    start = earliest.select("product_code", F.lit("0001-01-01").cast("date").alias("from_day"), "list_price")
    until = F.lead("from_day").over(Window.partitionBy("product_code").orderBy("from_day"))
    return daily.unionByName(start).withColumn("until_day", until)


def price_discounts(wh: Warehouse, products: DataFrame) -> DataFrame:
    """What customers paid against the list price of the order date, per product and month."""
    daily = wh.fact_sales.groupBy("product_key", "date_key").agg(
        F.sum(F.col("quantity").cast("long")).alias("_quantity"), _total("line_total").alias("_sales")
    )
    days = daily.join(wh.dim_product.select("product_key", "product_code"), "product_key").withColumn(
        "_day", key_to_date("date_key")
    )
    in_force = (F.col("_day") >= F.col("from_day")) & (F.col("until_day").isNull() | (F.col("_day") < F.col("until_day")))
    priced = days.join(list_prices(products), "product_code").where(in_force)
    listed = F.col("_quantity").cast("decimal(18,0)") * F.col("list_price")
    sums = priced.groupBy("product_code", key_year("date_key").alias("year"), key_month("date_key").alias("month")).agg(
        F.sum("_quantity").alias("total_quantity"),
        _total("_sales").alias("total_sales"),
        F.sum(listed).cast("decimal(38,2)").alias("list_sales"),
    )
    return sums.withColumn("discount", (F.col("list_sales") - F.col("total_sales")).cast("decimal(38,2)"))


def also_bought(wh: Warehouse, top: int = 5) -> DataFrame:
    """For each product the ``top`` products that most orders hold together with it.

    Ties go to the companion found in fewer orders, then to the smaller code.
    Pairs meet by order and are counted before they are shuffled, so a product
    in most orders fills no task of its own.  An order has a product once, so
    its pairs are bounded by the catalogue.
    """
    lines = wh.fact_sales.select("order_code", "product_key")
    others = lines.select("order_code", F.col("product_key").alias("companion_key"))
    pairs = (
        lines.join(others, "order_code")
        .where(F.col("product_key") < F.col("companion_key"))
        .groupBy("product_key", "companion_key")
        .agg(F.count(F.lit(1)).alias("shared_orders"))
    )
    sides = [F.struct(F.col(a).alias("product_key"), F.col(b).alias("companion_key"))
             for a, b in (("product_key", "companion_key"), ("companion_key", "product_key"))]
    both = pairs.select(F.explode(F.array(*sides)).alias("_pair"), "shared_orders").select("_pair.*", "shared_orders")
    orders = lines.groupBy("product_key").agg(F.count(F.lit(1)).alias("_orders")).join(
        wh.dim_product.select("product_key", "product_code"), "product_key"
    )
    companions = orders.toDF("companion_key", "_companion_orders", "companion_code")
    best = Window.partitionBy("product_key").orderBy(F.desc("shared_orders"), "_companion_orders", "companion_code")
    ranked = both.join(companions, "companion_key").withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= top)
    all_orders = lines.select(F.count_distinct("order_code")).scalar()
    shared = F.col("shared_orders").cast("double")
    return ranked.join(orders, "product_key").select(
        "product_code",
        "rank",
        "companion_code",
        "shared_orders",
        (shared / F.col("_orders")).alias("confidence"),
        # Both orders' counts are multiplied first, so that the value is the same from either side.
        (shared * all_orders / (F.col("_orders").cast("double") * F.col("_companion_orders"))).alias("lift"),
    )
