"""Load the star schema from the integrated layer.

Dimensions are upserted by business code (type 1: the latest values win) and
keep their surrogate keys across loads; new codes get the next keys in code
order.  Facts are insert-only: a line or stock count whose natural key is
already loaded is never changed, so a rerun on the same input changes nothing.

Each order is fulfilled by the store with the smallest code among the stores
currently in the customer's home city, or by no store when the city has none;
such storeless lines stay in the sales fact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import customer_type, date_key, date_parts, key_to_date, line_total
from martcube.operators import assign_keys, first_match, missing_rows, small_side, upsert
from martcube.schema import PLACEHOLDER_ADDRESS, WAREHOUSE
from martcube.session import run_together
from martcube.sources.storage import TableStore

DIMENSIONS = ("dim_date", "dim_city", "dim_store", "dim_product", "dim_customer")
FACTS = ("fact_sales", "fact_inventory")


class Warehouse:
    """Read access to the warehouse and aggregate tables of one store."""

    def __init__(self, store: TableStore):
        self.store = store

    def table(self, name: str) -> DataFrame:
        return self.store.read(name)

    def has(self, name: str) -> bool:
        return self.store.exists(name)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith(("dim_", "fact_", "agg_")):
            return self.table(name)
        raise AttributeError(name)


def _existing(wh: Warehouse | None, name: str) -> DataFrame | None:
    if wh is None or not wh.has(name):
        return None
    return wh.table(name)


def _keyed(source: DataFrame, code: str, key: str, existing: DataFrame | None) -> DataFrame:
    """Attach surrogate keys to ``source`` rows, keeping known codes' keys."""
    prior = None if existing is None else existing.select(code, key)
    keys = assign_keys(source.select(code), code, key, prior)
    return source.join(keys, code, "inner")


def _upsert_dim(source: DataFrame, spec_name: str, code: str, key: str, existing: DataFrame | None) -> DataFrame:
    cols = WAREHOUSE[spec_name].names
    incoming = _keyed(source, code, key, existing).select(*cols)
    if existing is None:
        return incoming
    return upsert(existing.select(*cols), incoming, [code])


def load_dim_city(office: DataFrame, existing: DataFrame | None = None, customer: DataFrame | None = None) -> DataFrame:
    """Cities from the integrated offices (placeholders included).

    A home city of ``customer`` whose office was rejected is named by its code,
    so that its customers and their orders stay in the warehouse.
    """
    source = office.select("city_code", "city_name", "state", "office_address")
    if customer is not None:
        homes = customer.select("city_code").where("city_code IS NOT NULL").distinct()
        source = source.unionByName(
            missing_rows(source, homes, ["city_code"]).select(
                "city_code",
                F.col("city_code").alias("city_name"),
                F.lit(None).cast("string").alias("state"),
                F.lit(PLACEHOLDER_ADDRESS).alias("office_address"),
            )
        )
    return _upsert_dim(source, "dim_city", "city_code", "city_key", existing)


def load_dim_store(store: DataFrame, dim_city: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Stores with the key of their current city."""
    source = store.join(dim_city.select("city_code", "city_key"), "city_code", "inner").select(
        "store_code", "phone", "city_key"
    )
    return _upsert_dim(source, "dim_store", "store_code", "store_key", existing)


def load_dim_product(product: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    source = product.select("product_code", "description", "size", "weight", "list_price")
    return _upsert_dim(source, "dim_product", "product_code", "product_key", existing)


def classify_customers(customer: DataFrame, travel: DataFrame, postal: DataFrame) -> DataFrame:
    """customer_code and customer_type from membership in the two subtype tables."""
    t = travel.select("customer_code", F.lit(True).alias("_travel")).distinct()
    p = postal.select("customer_code", F.lit(True).alias("_postal")).distinct()
    return (
        customer.join(t, "customer_code", "left")
        .join(p, "customer_code", "left")
        .withColumn("customer_type", customer_type(F.col("_postal"), F.col("_travel")))
        .drop("_travel", "_postal")
    )


def load_dim_customer(
    customer: DataFrame,
    travel: DataFrame,
    postal: DataFrame,
    dim_city: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    typed = classify_customers(customer.select("customer_code", "customer_name", "city_code", "first_order_date"),
                               travel, postal)
    source = typed.join(dim_city.select("city_code", "city_key"), "city_code", "inner").select(
        "customer_code", "customer_name", "city_key", "first_order_date", "customer_type"
    )
    return _upsert_dim(source, "dim_customer", "customer_code", "customer_key", existing)


def load_dim_date(order: DataFrame, stock: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Sparse calendar: the dates of orders and stock snapshots, each once."""
    dates = (
        order.select(F.col("order_date").alias("d"))
        .unionByName(stock.select(F.col("snapshot_date").alias("d")))
        .where("d IS NOT NULL")
        .distinct()
    )
    rows = dates.select(*date_parts("d"))
    if existing is None:
        return rows
    return existing.unionByName(missing_rows(existing, rows, ["date_key"]).select(*existing.columns))


def dense_calendar(spark, start, end, existing: DataFrame | None = None) -> DataFrame:
    """Every day from ``start`` to ``end`` inclusive, minus dates already present."""
    days = spark.range(1).select(
        F.explode(F.sequence(F.lit(start).cast("date"), F.lit(end).cast("date"))).alias("d")
    )
    rows = days.select(*date_parts("d"))
    if existing is None:
        return rows
    return missing_rows(existing, rows, ["date_key"]).select(*existing.columns)


def customer_stores(dim_customer: DataFrame, dim_store: DataFrame) -> DataFrame:
    """Per customer: customer key, home city key and the store that fulfils their orders.

    The fulfilling store is the smallest store code among the stores whose
    current city is the customer's home city; the per-city pick has one row
    per city, so it is small whatever the number of customers.
    """
    best = first_match(
        dim_store.select("city_key").distinct(), dim_store, "city_key", "store_code", alias="_store_code"
    ).join(dim_store.select(F.col("store_code").alias("_store_code"), "store_key"), "_store_code", "inner")
    return (
        dim_customer.select("customer_code", "customer_key", "city_key")
        .join(best.select("city_key", "store_key", "_store_code"), "city_key", "left")
        .withColumnRenamed("_store_code", "store_code")
    )


def order_stores(order: DataFrame, dim_customer: DataFrame, dim_store: DataFrame, how: str = "inner") -> DataFrame:
    """Per order: customer key, home city key and the fulfilling store.

    Orders of customers that are not in ``dim_customer`` are left out, or with
    ``how`` "left" stay without keys.
    """
    customers = customer_stores(dim_customer, dim_store)
    return order.select("order_code", "order_date", "customer_code").join(customers, "customer_code", how)


def sales_fact_rows(
    integrated: dict[str, DataFrame], dims: dict[str, DataFrame], loaded: DataFrame | None = None
) -> DataFrame:
    """fact_sales rows (without row ids) of the kept order lines whose order and product are not in ``loaded``."""
    lines = integrated["order_line"].withColumnRenamed("created_at", "recorded_at")
    # Keys are shorter than codes, so the lines get them before they move.
    products = small_side(dims["dim_product"].select("product_code", "product_key"))
    lines = lines.join(products, "product_code", "inner").drop("product_code")
    if loaded is not None:
        # Loaded lines never change, so they go before the others get their customers.
        lines = missing_rows(loaded, lines, ["order_code", "product_key"])
    customers = customer_stores(dims["dim_customer"], dims["dim_store"])
    customers = small_side(customers.select("customer_code", "customer_key", "store_key"))
    return (
        lines.join(customers, "customer_code", "inner")
        .select(
            date_key("order_date").alias("date_key"),
            "customer_key",
            "product_key",
            "store_key",
            "order_code",
            "quantity",
            "unit_price",
            line_total("quantity", "unit_price").alias("line_total"),
            "recorded_at",
            F.year("order_date").alias("year"),
        )
    )


def inventory_fact_rows(integrated: dict[str, DataFrame], dims: dict[str, DataFrame]) -> DataFrame:
    stock = integrated["stock"]
    return (
        stock.join(small_side(dims["dim_store"].select("store_code", "store_key")), "store_code", "inner")
        .join(small_side(dims["dim_product"].select("product_code", "product_key")), "product_code", "inner")
        .select(
            date_key("snapshot_date").alias("date_key"),
            "store_key",
            "product_key",
            "quantity",
            F.col("created_at").alias("recorded_at"),
            F.year("snapshot_date").alias("year"),
        )
    )


SALES_NATURAL_KEY = ["year", "order_code", "product_key"]
FACT_ORDER = ["year", "date_key", "store_key", "product_key"]
INVENTORY_NATURAL_KEY = ["year", "date_key", "store_key", "product_key"]


def _with_ids(rows: DataFrame, id_col: str, existing: DataFrame | None) -> DataFrame:
    base = 0
    if existing is not None:
        base = existing.agg(F.max(id_col)).first()[0] or 0
    return rows.withColumn(id_col, F.monotonically_increasing_id() + F.lit(base + 1))


def new_fact_rows(
    candidates: DataFrame,
    existing: DataFrame | None,
    keys: list[str],
    id_col: str,
    id_base: DataFrame | None = None,
) -> DataFrame:
    """Candidate rows whose natural key is not yet loaded, with fresh row ids
    above those of ``id_base`` (by default the existing rows).

    The year is part of the natural key (an order's year never changes), so the
    anti join only reads the partitions of the years being loaded.
    """
    new = candidates if existing is None else missing_rows(existing, candidates, keys)
    return _with_ids(new, id_col, existing if id_base is None else id_base)


def load_warehouse(store: TableStore, integrated: dict[str, DataFrame]) -> Warehouse:
    """Load dimensions, then facts, into ``store``; a rerun changes nothing.

    Each table is committed only after its data is fully written, and every
    table write is idempotent (dimensions are rewritten with the same keys,
    facts append only keys not yet present), so a load that stopped part way
    is finished by running it again.  Each step continues from the stored
    copy of the tables it refers to, so facts carry exactly the stored keys.
    """
    wh = Warehouse(store)

    def put(name: str, df: DataFrame) -> DataFrame:
        store.write_spec(WAREHOUSE[name], df)
        return store.read(name)

    def put_customers() -> DataFrame:
        names = ("customer", "travel_customer", "postal_customer")
        return put(
            "dim_customer",
            load_dim_customer(*[integrated[n] for n in names], dim_city, _existing(wh, "dim_customer")),
        )

    dim_date, dim_city, dim_product = run_together(store.spark, [
        lambda: put("dim_date", load_dim_date(integrated["sales_order"], integrated["stock"], _existing(wh, "dim_date"))),
        lambda: put("dim_city", load_dim_city(integrated["office"], _existing(wh, "dim_city"), integrated["customer"])),
        lambda: put("dim_product", load_dim_product(integrated["product"], _existing(wh, "dim_product"))),
    ])
    dim_store, dim_customer = run_together(store.spark, [
        lambda: put("dim_store", load_dim_store(integrated["store"], dim_city, _existing(wh, "dim_store"))),
        put_customers,
    ])
    dims = {
        "dim_date": dim_date,
        "dim_city": dim_city,
        "dim_store": dim_store,
        "dim_product": dim_product,
        "dim_customer": dim_customer,
    }

    sales, stock = _existing(wh, "fact_sales"), _existing(wh, "fact_inventory")

    def add_facts(name: str, new: DataFrame) -> None:
        # Rows sorted by date, store and product inside each year partition keep
        # Parquet min/max statistics tight for date and store filters.
        store.write_spec(WAREHOUSE[name], new.sortWithinPartitions(*FACT_ORDER), mode="append")

    run_together(store.spark, [
        lambda: add_facts("fact_sales", _with_ids(sales_fact_rows(integrated, dims, sales), "fact_order_id", sales)),
        lambda: add_facts(
            "fact_inventory",
            new_fact_rows(inventory_fact_rows(integrated, dims), stock, INVENTORY_NATURAL_KEY, "fact_inventory_id"),
        ),
    ])
    return wh


def sales_fact_by_code(wh: Warehouse) -> DataFrame:
    """The sales fact with business codes instead of surrogate keys."""
    f = wh.fact_sales
    return (
        f.join(wh.dim_customer.select("customer_key", "customer_code"), "customer_key", "inner")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key", "inner")
        .join(wh.dim_store.select("store_key", "store_code"), "store_key", "left")
        .select(
            "order_code",
            "product_code",
            "customer_code",
            "store_code",
            key_to_date("date_key").alias("order_date"),
            "quantity",
            "unit_price",
            "line_total",
        )
    )


def inventory_fact_by_code(wh: Warehouse) -> DataFrame:
    f = wh.fact_inventory
    return (
        f.join(wh.dim_store.select("store_key", "store_code"), "store_key", "inner")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key", "inner")
        .select(key_to_date("date_key").alias("snapshot_date"), "store_code", "product_code", "quantity")
    )
