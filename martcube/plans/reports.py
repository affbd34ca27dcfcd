"""Business questions and reports over the warehouse.

Every filter is optional and an empty value means "no filter".  Code filters
are compared after the same normalisation as stored codes (upper case, no
trailing spaces), which keeps them as bare equalities that reach the Parquet
scan.  Name filters are case-insensitive substring matches in which ``%``
matches any run and ``_`` any one character.

A store "carries" a product when it has any stock row for it, even a count
of 0.  Stock totals sum all snapshot dates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import customer_type_rank, key_to_date, text_match
from martcube.operators import LEVEL_COLUMNS, paginate, pivot_long
from martcube.plans.warehouse import Warehouse

SEGMENT_TYPES = ("postal", "both", "travel")


def _code(value: str) -> str:
    return value.rstrip(" ").upper()


def _eq(df: DataFrame, column: str, value: str) -> DataFrame:
    return df.where(F.col(column) == _code(value)) if value else df


def _like(df: DataFrame, column: str, text: str) -> DataFrame:
    return df.where(text_match(column, text, "like")) if text else df


def _stores(wh: Warehouse) -> DataFrame:
    """store_key, store_code, phone, city_key, city_code, city, state, office address."""
    return wh.dim_store.join(wh.dim_city, "city_key", "inner").select(
        "store_key",
        "store_code",
        "phone",
        "city_key",
        "city_code",
        F.col("city_name").alias("city"),
        "state",
        "office_address",
    )


def _products(wh: Warehouse) -> DataFrame:
    return wh.dim_product.select(
        "product_key", "product_code", F.col("description").alias("product_description"), "size", "weight", "list_price"
    )


def _carried(wh: Warehouse, store_code: str = "", product_code: str = "", city_name: str = "") -> DataFrame:
    """agg_inventory_store_product with store, city and product attributes."""
    stores = _like(_eq(_stores(wh), "store_code", store_code), "city", city_name)
    products = _eq(_products(wh), "product_code", product_code)
    return wh.agg_inventory_store_product.join(stores, "store_key", "inner").join(products, "product_key", "inner")


def store_catalog(wh: Warehouse, store_code: str = "", city_name: str = "", product_code: str = "") -> DataFrame:
    """Each store with the products it carries and their catalogue attributes."""
    return _carried(wh, store_code, product_code, city_name).select(
        "store_code", "city", "state", "phone", "product_code", "product_description", "size", "weight", "list_price"
    )


def _lines(wh: Warehouse, customer_code: str = "", order_code: str = "", product_code: str = "") -> DataFrame:
    """Sales fact lines with customer and product codes and names."""
    f = _eq(wh.fact_sales, "order_code", order_code)
    customers = _eq(wh.dim_customer.select("customer_key", "customer_code", "customer_name", "city_key"),
                    "customer_code", customer_code)
    products = _eq(_products(wh), "product_code", product_code)
    return f.join(customers.drop("city_key"), "customer_key", "inner").join(products, "product_key", "inner")


def customer_orders(wh: Warehouse, customer_code: str = "", order_code: str = "") -> DataFrame:
    """One row per order line (an order with n lines gives n identical rows)."""
    return _lines(wh, customer_code, order_code).select(
        "order_code", "customer_code", "customer_name", key_to_date("date_key").alias("order_date")
    )


def stores_for_customer(wh: Warehouse, customer_code: str = "", product_code: str = "") -> DataFrame:
    """Stores carrying a product the customer ordered, each combination once."""
    lines = _lines(wh, customer_code, product_code=product_code).select(
        "customer_code", "customer_name", "product_key", "product_code", "date_key"
    ).distinct()
    carriers = wh.agg_inventory_store_product.select("store_key", "product_key").join(
        _stores(wh).select("store_key", "store_code", "city", "phone"), "store_key", "inner"
    )
    return lines.join(carriers, "product_key", "inner").select(
        "customer_code",
        "customer_name",
        "product_code",
        key_to_date("date_key").alias("order_date"),
        "store_code",
        "city",
        "phone",
    )


def offices_with_stock(wh: Warehouse, min_inventory: int = 0, product_code: str = "") -> DataFrame:
    """Stores with at least ``min_inventory`` of a product, with their city's office."""
    if min_inventory < 0:
        raise ValueError("min_inventory must be at least 0")
    return (
        _carried(wh, product_code=product_code)
        .where(F.col("total_inventory") >= min_inventory)
        .select(
            F.col("office_address").alias("representative_office_address"),
            "city",
            "state",
            "store_code",
            "product_code",
            "product_description",
            "total_inventory",
        )
    )


def order_sourcing(
    wh: Warehouse, customer_code: str = "", order_code: str = "", product_code: str = ""
) -> DataFrame:
    """Each order line of the selection with every store carrying its product."""
    lines = _lines(wh, customer_code, order_code, product_code).select(
        "order_code", "customer_code", "customer_name", "product_key", "product_code", "product_description"
    )
    carriers = wh.agg_inventory_store_product.join(
        _stores(wh).select("store_key", "store_code", "city"), "store_key", "inner"
    )
    return lines.join(carriers, "product_key", "inner").select(
        "order_code",
        "customer_code",
        "customer_name",
        "product_code",
        "product_description",
        "store_code",
        "city",
        F.col("total_inventory").alias("inventory_available"),
    )


def customer_location(wh: Warehouse, customer_code: str = "") -> DataFrame:
    """Each customer's home city and state (a placeholder city shows its code)."""
    customers = _eq(wh.dim_customer, "customer_code", customer_code)
    return customers.join(wh.dim_city, "city_key", "inner").select(
        "customer_code", "customer_name", F.col("city_name").alias("city"), "state"
    )


def city_stock(wh: Warehouse, city_name: str = "", product_code: str = "") -> DataFrame:
    """Stock of each product by city and store."""
    return _carried(wh, product_code=product_code, city_name=city_name).select(
        "city", "product_code", "product_description", "store_code", "total_inventory"
    )


def order_details(wh: Warehouse, customer_code: str = "", order_code: str = "", product_code: str = "") -> DataFrame:
    """Order lines with customer, product, fulfilling store (null when none) and amounts."""
    stores = _stores(wh).select("store_key", "store_code", "city")
    return _lines(wh, customer_code, order_code, product_code).join(stores, "store_key", "left").select(
        "order_code",
        "customer_code",
        "customer_name",
        "product_code",
        "product_description",
        "store_code",
        "city",
        F.col("quantity").alias("ordered_quantity"),
        F.col("unit_price").alias("ordered_price"),
        F.col("line_total").alias("total_sales"),
    )


def customer_segments(wh: Warehouse, customer_type: str = "") -> DataFrame:
    """Travel, postal and dual-type customers; a type filter matches exactly."""
    if customer_type and customer_type not in SEGMENT_TYPES:
        raise ValueError(f"customer_type must be one of {SEGMENT_TYPES}")
    c = wh.dim_customer.where(F.col("customer_type").isin(*SEGMENT_TYPES))
    if customer_type:
        c = c.where(F.col("customer_type") == customer_type)
    return c.select("customer_code", "customer_name", "customer_type")


def customer_segments_page(wh: Warehouse, customer_type: str = "", page: int = 1, page_size: int = 100) -> DataFrame:
    """One page of the segment list ordered by type (postal, both, travel), then code."""
    seg = customer_segments(wh, customer_type)
    order = [customer_type_rank("customer_type").asc(), F.col("customer_code").asc()]
    return paginate(seg, order, page, page_size)


# --------------------------------------------------------------------------
# Sales and inventory reports, grouped by display names
# --------------------------------------------------------------------------
def labelled_sales(wh: Warehouse) -> DataFrame:
    """Lines with a store, labelled by city name, product description and customer name."""
    stores = _stores(wh).select("store_key", "city")
    products = wh.dim_product.select("product_key", F.col("description").alias("product"))
    customers = wh.dim_customer.select("customer_key", F.col("customer_name").alias("customer"))
    f = wh.fact_sales.where(F.col("store_key").isNotNull())
    return (
        f.join(stores, "store_key", "inner")
        .join(products, "product_key", "inner")
        .join(customers, "customer_key", "inner")
        .select(
            (F.col("date_key") / 10000).cast("int").alias("year"),
            ((F.col("date_key") / 100).cast("int") % 100).cast("int").alias("month"),
            (F.col("date_key") % 100).cast("int").alias("day"),
            "city",
            "product",
            "customer",
            "quantity",
            "line_total",
        )
    )


def sales_report(
    wh: Warehouse, level: str = "year", city: str = "", product: str = "", customer: str = "", names: str = "like"
) -> DataFrame:
    """Sales by time level, city, product and customer names (equal names merge).

    ``names`` is the dialect of the name filters; ``literal`` takes them as plain text.
    """
    if level not in LEVEL_COLUMNS:
        raise ValueError(f"unknown level {level!r}")
    cols = LEVEL_COLUMNS[level]
    lines = labelled_sales(wh)
    for column, text in (("city", city), ("product", product), ("customer", customer)):
        if text:
            lines = lines.where(text_match(column, text, names))
    return lines.groupBy(*cols, "city", "product", "customer").agg(
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales"),
    )


def sales_report_pivot(wh: Warehouse, city: str = "", product: str = "", customer: str = "") -> DataFrame:
    """Product description x city name -> sales, long form with empty cells 0."""
    lines = wh.fact_sales.where(F.col("store_key").isNotNull())
    if customer:
        chosen = _like(wh.dim_customer, "customer_name", customer)
        lines = lines.join(chosen.select("customer_key"), "customer_key", "left_semi")
    # Summed by key first, so the names join one row per store and product.
    sums = lines.groupBy("store_key", "product_key").agg(
        F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales")
    )
    stores = _like(_stores(wh), "city", city).select("store_key", "city")
    products = _like(wh.dim_product, "description", product).select("product_key", F.col("description").alias("product"))
    cells = sums.join(stores, "store_key", "inner").join(products, "product_key", "inner")
    return pivot_long(cells.select("product", "city", "total_sales"), "product", "city", "total_sales")


def labelled_inventory(wh: Warehouse) -> DataFrame:
    """Stock of all snapshot dates per store and product, labelled by city, store code and product description."""
    stores = _stores(wh).select("store_key", "store_code", "city")
    products = wh.dim_product.select("product_key", F.col("description").alias("product"))
    sums = wh.agg_inventory_store_product
    return sums.join(stores, "store_key", "inner").join(products, "product_key", "inner").select(
        "city", F.col("store_code").alias("store"), "product", "total_inventory"
    )


def inventory_report(wh: Warehouse, city: str = "", product: str = "", level: str = "", customer: str = "") -> DataFrame:
    """Stock by city, store and product description over all snapshot dates.

    ``level`` and ``customer`` are accepted for symmetry with the sales
    report and ignored: stock has no customer and is always totalled.
    """
    del level, customer
    rows = _like(_like(labelled_inventory(wh), "city", city), "product", product)
    return rows.groupBy("city", "store", "product").agg(F.sum("total_inventory").alias("total_inventory"))


def inventory_report_pivot(wh: Warehouse, city: str = "", product: str = "") -> DataFrame:
    """Product description x city name -> stock, long form with empty cells 0."""
    rows = _like(_like(labelled_inventory(wh), "city", city), "product", product)
    return pivot_long(rows, "product", "city", "total_inventory")


def latest_stock(wh: Warehouse) -> DataFrame:
    """Each store's latest count of each product it carries, with its snapshot date.

    Complements the stock aggregates, which sum every snapshot date.  The pick
    is a grouped max of (date, quantity), reduced map-side like any aggregate.
    """
    latest = wh.fact_inventory.groupBy("store_key", "product_key").agg(
        F.max(F.struct("date_key", "quantity")).alias("_last")
    )
    return (
        latest.join(wh.dim_store.select("store_key", "store_code"), "store_key")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key")
        .select(
            "store_code",
            "product_code",
            key_to_date(F.col("_last.date_key")).alias("snapshot_date"),
            F.col("_last.quantity").alias("quantity"),
        )
    )


def sales_by_customer_type(wh: Warehouse) -> DataFrame:
    """Monthly sales per customer type (travel, postal, both, regular), storeless lines included."""
    lines = wh.fact_sales.join(wh.dim_customer.select("customer_key", "customer_type"), "customer_key")
    return lines.groupBy(
        "customer_type",
        (F.col("date_key") / 10000).cast("int").alias("year"),
        ((F.col("date_key") / 100).cast("int") % 100).cast("int").alias("month"),
    ).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales"),
    )
