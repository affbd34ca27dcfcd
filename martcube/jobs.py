"""Named jobs: each takes a SparkSession and the folder of source extracts and
returns its result as a DataFrame.

Jobs that only read the warehouse share one build of the batch chain per
Spark application (:func:`martcube.plans.build.shared_build`).  Jobs that
change tables (loads, refreshes, migrations, streams) work in a folder of
their own so they never disturb the shared build.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcube.functions import key_month, key_year, normalize_code
from martcube.plans import aggregates as agg
from martcube.plans import allocation, corrections, forecast, history, repairs, spread
from martcube.plans import analyses as an
from martcube.plans import checks
from martcube.plans import cube
from martcube.plans import dictionary
from martcube.plans import insights
from martcube.plans import maintenance as mt
from martcube.plans import pages
from martcube.plans import reports as rp
from martcube.plans.build import SHARED_LOAD_TIME, shared_build
from martcube.plans.integrate import integration_stats, normalized, placeholder_cities
from martcube.plans.warehouse import (
    Warehouse,
    classify_customers,
    inventory_fact_by_code,
    sales_fact_by_code,
)
from martcube.plans.warehouse import load_warehouse as load_warehouse_into
from martcube.schema import DIM_DATE, RAW
from martcube.session import scratch_path
from martcube.sources import TableStore, read_sources, read_store_listings


def _wh(spark: SparkSession, source_dir: str):
    return shared_build(spark, source_dir).wh


def _city_codes(wh) -> DataFrame:
    return wh.dim_city.select("city_key", "city_code")


def _product_codes(wh) -> DataFrame:
    return wh.dim_product.select("product_key", "product_code")


def _store_codes(wh) -> DataFrame:
    return wh.dim_store.select("store_key", "store_code")


# --------------------------------------------------------------------------
# Stored aggregates and cuboids
# --------------------------------------------------------------------------
def agg_sales_city_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by store city and day (storeless lines left out)."""
    wh = _wh(spark, source_dir)
    return wh.agg_sales_city_day.join(_city_codes(wh), "city_key").select(
        "city_code", "year", "month", "day", "total_quantity", "total_sales"
    )


def agg_sales_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by store city and month (storeless lines left out)."""
    wh = _wh(spark, source_dir)
    return wh.agg_sales_city_month.join(_city_codes(wh), "city_key").select(
        "city_code", "year", "month", "total_quantity", "total_sales"
    )


def agg_sales_product_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales by product and month, storeless lines included."""
    wh = _wh(spark, source_dir)
    return wh.agg_sales_product_month.join(_product_codes(wh), "product_key").select(
        "product_code", "year", "month", "total_quantity", "total_sales"
    )


def agg_inventory_store_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per store and product summed over all snapshot dates."""
    wh = _wh(spark, source_dir)
    return (
        wh.agg_inventory_store_product.join(_store_codes(wh), "store_key")
        .join(_product_codes(wh), "product_key")
        .select("store_code", "product_code", "total_inventory")
    )


def agg_inventory_city_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stock per store city and product summed over all snapshot dates."""
    wh = _wh(spark, source_dir)
    return (
        wh.agg_inventory_city_product.join(_city_codes(wh), "city_key")
        .join(_product_codes(wh), "product_key")
        .select("city_code", "product_code", "total_inventory")
    )


def sales_by_city_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-level sales cuboid by city with display names."""
    return agg.sales_by_city_day(_wh(spark, source_dir))


def sales_by_product_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-level sales cuboid by product, storeless lines included."""
    return agg.sales_by_product_day(_wh(spark, source_dir))


def inventory_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Day-level stock cuboid by city, store and product."""
    return agg.inventory_by_day(_wh(spark, source_dir))


def reconcile_sales_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per month: city sales + storeless sales = product sales."""
    wh = _wh(spark, source_dir)
    zero = F.lit(0).cast("decimal(38,2)")
    city = wh.agg_sales_city_month.groupBy("year", "month").agg(F.sum("total_sales").alias("city_sales"))
    product = wh.agg_sales_product_month.groupBy("year", "month").agg(F.sum("total_sales").alias("product_sales"))
    storeless = (
        wh.fact_sales.where(F.col("store_key").isNull())
        .select(key_year("date_key").alias("year"), key_month("date_key").alias("month"), "line_total")
        .groupBy("year", "month")
        .agg(F.sum("line_total").alias("storeless_sales"))
    )
    months = city.join(product, ["year", "month"], "full").join(storeless, ["year", "month"], "full")
    c = F.coalesce(F.col("city_sales"), zero).cast("decimal(38,2)")
    s = F.coalesce(F.col("storeless_sales"), zero).cast("decimal(38,2)")
    p = F.coalesce(F.col("product_sales"), zero).cast("decimal(38,2)")
    return months.select(
        "year",
        "month",
        c.alias("city_sales"),
        s.alias("storeless_sales"),
        p.alias("product_sales"),
        ((c + s) == p).alias("balanced"),
    )


def storeless_demand_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sales no store could fulfil, by the customer's home city and month."""
    wh = _wh(spark, source_dir)
    lines = wh.fact_sales.where(F.col("store_key").isNull()).join(
        wh.dim_customer.select("customer_key", "city_key"), "customer_key"
    )
    cells = lines.groupBy("city_key", key_year("date_key").alias("year"), key_month("date_key").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum(F.col("quantity").cast("long")).alias("total_quantity"),
        F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("total_sales"),
    )
    return cells.join(wh.dim_city.select("city_key", "city_code", F.col("city_name").alias("city")), "city_key").select(
        "city_code", "year", "month", "city", "lines", "total_quantity", "total_sales"
    )


def approx_customers_by_city_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct buying customers per store city and month.

    One HyperLogLog sketch per cell (lgConfigK 14, about 0.8 % standard
    error); small cells stay in the sketch's exact list mode.  Sketches merge,
    so months and cities can be rolled up without revisiting the lines.
    """
    wh = _wh(spark, source_dir)
    lines = wh.fact_sales.where(F.col("store_key").isNotNull()).join(
        wh.dim_store.select("store_key", "city_key"), "store_key"
    )
    sketches = lines.groupBy("city_key", key_year("date_key").alias("year"), key_month("date_key").alias("month")).agg(
        F.hll_sketch_agg("customer_key", 14).alias("sketch")
    )
    return sketches.join(_city_codes(wh), "city_key").select(
        "city_code", "year", "month", F.hll_sketch_estimate("sketch").cast("double").alias("customers")
    )


def build_sales_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store every subtotal over time, city and product, with distinct orders; all cells with business codes."""
    return cube.refresh_cube(_wh(spark, source_dir))


# --------------------------------------------------------------------------
# Raw quality reports
# --------------------------------------------------------------------------
def check_unique_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Primary-key values held by more than one raw row."""
    return checks.check_unique_keys(read_sources(spark, source_dir))


def check_foreign_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Child codes with no parent row, per source relation."""
    return checks.check_foreign_keys(read_sources(spark, source_dir))


def check_row_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw rows breaking each not-null, length and range rule."""
    return checks.check_row_rules(read_sources(spark, source_dir))


def suggest_code_repairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Existing codes one typing slip away from each code that points to no row."""
    return repairs.suggest_code_repairs(read_sources(spark, source_dir))


# --------------------------------------------------------------------------
# Integration and load results
# --------------------------------------------------------------------------
def integrate_with_quarantine(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw table: rows read, kept in the integrated layer and quarantined."""
    b = shared_build(spark, source_dir)
    return integration_stats(b.raw, b.integrated, b.quarantine)


def rejected_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every quarantined raw row with its table, key and reason."""
    return shared_build(spark, source_dir).quarantine.select("table_name", "row_key", "reason", "recorded_at")


def infer_missing_cities(spark: SparkSession, source_dir: str) -> DataFrame:
    """Placeholder cities for customer home cities without an office."""
    raw = read_sources(spark, source_dir)
    return placeholder_cities(raw["office"], raw["customer_master"], SHARED_LOAD_TIME).select(
        "city_code", "city_name", "office_address", "state"
    )


def classify_customer_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer type of every distinct raw customer code from subtype membership."""
    raw = read_sources(spark, source_dir)
    customers = normalized(raw["customer_master"], RAW["customer_master"]).select(
        F.col("cust_code").alias("customer_code")
    ).where("customer_code IS NOT NULL").distinct()

    def members(name: str) -> DataFrame:
        return raw[name].select(normalize_code("cust_code").alias("customer_code")).where(
            "customer_code IS NOT NULL"
        )

    return classify_customers(customers, members("travel_customer"), members("postal_customer")).select(
        "customer_code", "customer_type"
    )


def load_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact of the full first load, with business codes."""
    return sales_fact_by_code(_wh(spark, source_dir))


def load_fact_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """The stock snapshot fact with business codes."""
    return inventory_fact_by_code(_wh(spark, source_dir))


def load_dim_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_city.select("city_key", "city_code", "city_name", "state", "office_address")


def load_dim_store(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return wh.dim_store.join(_city_codes(wh), "city_key").select("store_key", "store_code", "city_code", "phone")


def load_dim_product(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_product.select(
        "product_key", "product_code", "description", "size", "weight", "list_price"
    )


def load_dim_customer(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = _wh(spark, source_dir)
    return wh.dim_customer.join(_city_codes(wh), "city_key").select(
        "customer_key", "customer_code", "customer_name", "city_code", "first_order_date", "customer_type"
    )


def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    return _wh(spark, source_dir).dim_date


def assign_order_store(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fulfilling store of each kept order: the smallest store code in the customer's city."""
    b = shared_build(spark, source_dir)
    wh = b.wh
    orders = b.integrated["sales_order"].select("order_code", "customer_code")
    customers = wh.dim_customer.select("customer_code", "city_key").join(_city_codes(wh), "city_key")
    best = wh.dim_store.groupBy("city_key").agg(F.min("store_code").alias("store_code"))
    return orders.join(customers, "customer_code").join(best, "city_key", "left").select(
        "order_code", "customer_code", "city_code", "store_code"
    )


# --------------------------------------------------------------------------
# Time-hierarchy analyses
# --------------------------------------------------------------------------
def sales_trend_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly sales with change from the previous year (the default roll-up)."""
    return an.sales_trend(_wh(spark, source_dir), "roll_up", "month")


def sales_trend_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales with month-over-month change."""
    return an.sales_trend(_wh(spark, source_dir), "slice_dice", "month")


def sales_trend_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily sales across all cities, without change columns."""
    return an.sales_trend(_wh(spark, source_dir), "slice_dice", "day")


def _first_store_city(wh) -> str:
    """City name of the current city of the store with the smallest code."""
    row = (
        wh.dim_store.join(wh.dim_city.select("city_key", "city_name"), "city_key")
        .orderBy("store_code")
        .select("city_name")
        .first()
    )
    return "" if row is None else row[0]


def sales_trend_for_city(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly trend for cities whose name matches the first store's city name."""
    wh = _wh(spark, source_dir)
    return an.sales_trend(wh, "slice_dice", "month", city_name=_first_store_city(wh))


def drill_sales_trend(spark: SparkSession, source_dir: str, year: int = 2024) -> DataFrame:
    """The monthly trend inside one year; the year's first month has no previous value."""
    return an.drill(_wh(spark, source_dir), "sales_trend", (year,))


def top_city_by_sales_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_city_by_sales(_wh(spark, source_dir), "roll_up", "month")


def top_city_by_sales_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_city_by_sales(_wh(spark, source_dir), "slice_dice", "month")


def top_city_by_sales_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_city_by_sales(_wh(spark, source_dir), "slice_dice", "day")


def drill_top_city(spark: SparkSession, source_dir: str, year: int = 2024, month: int = 12) -> DataFrame:
    """Best-selling city of each day of one month."""
    return an.drill(_wh(spark, source_dir), "top_city_by_sales", (year, month))


def top_product_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_product(_wh(spark, source_dir), "roll_up", "month")


def top_product_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_product(_wh(spark, source_dir), "slice_dice", "month")


def drill_top_product(spark: SparkSession, source_dir: str, year: int = 2023) -> DataFrame:
    """Best-selling product of each month of one year."""
    return an.drill(_wh(spark, source_dir), "top_product", (year,))


def top_city_by_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_city_by_inventory(_wh(spark, source_dir), "roll_up", "month")


def top_city_by_inventory_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_city_by_inventory(_wh(spark, source_dir), "slice_dice", "month")


def top_store_by_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_store_by_inventory(_wh(spark, source_dir), "roll_up", "month")


def top_store_by_inventory_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.top_store_by_inventory(_wh(spark, source_dir), "slice_dice", "month")


def pivot_city_month_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.pivot_city_month_sales(_wh(spark, source_dir))


def pivot_product_month_quantity(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.pivot_product_month_quantity(_wh(spark, source_dir))


def pivot_city_product_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.pivot_city_product_inventory(_wh(spark, source_dir))


def pivot_store_product_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    return an.pivot_store_product_inventory(_wh(spark, source_dir))


# --------------------------------------------------------------------------
# Questions and reports
# --------------------------------------------------------------------------
def store_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.store_catalog(_wh(spark, source_dir))


def customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customer_orders(_wh(spark, source_dir))


def stores_for_customer(spark: SparkSession, source_dir: str, customer_code: str = "CU000000001") -> DataFrame:
    return rp.stores_for_customer(_wh(spark, source_dir), customer_code)


def offices_with_stock(spark: SparkSession, source_dir: str, min_inventory: int = 500) -> DataFrame:
    return rp.offices_with_stock(_wh(spark, source_dir), min_inventory)


def order_sourcing(spark: SparkSession, source_dir: str, customer_code: str = "CU000000001") -> DataFrame:
    return rp.order_sourcing(_wh(spark, source_dir), customer_code)


def customer_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customer_location(_wh(spark, source_dir))


def city_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.city_stock(_wh(spark, source_dir))


def order_details(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.order_details(_wh(spark, source_dir))


def customer_segments(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.customer_segments(_wh(spark, source_dir))


def customer_segments_page(spark: SparkSession, source_dir: str, page: int = 2, page_size: int = 100) -> DataFrame:
    return rp.customer_segments_page(_wh(spark, source_dir), page=page, page_size=page_size)


def sales_report_yearly(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.sales_report(_wh(spark, source_dir), "year")


def sales_report_monthly(spark: SparkSession, source_dir: str, product: str = "bamboo") -> DataFrame:
    return rp.sales_report(_wh(spark, source_dir), "month", product=product)


def sales_report_daily(spark: SparkSession, source_dir: str) -> DataFrame:
    """Daily report for the city of the store with the smallest code."""
    wh = _wh(spark, source_dir)
    return rp.sales_report(wh, "day", city=_first_store_city(wh), names="literal")


def sales_report_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.sales_report_pivot(_wh(spark, source_dir))


def inventory_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.inventory_report(_wh(spark, source_dir))


def inventory_report_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    return rp.inventory_report_pivot(_wh(spark, source_dir))


def publish_question_pages(
    spark: SparkSession, source_dir: str, customer_code: str = "CU000000001", min_inventory: int = 500
) -> DataFrame:
    """Store the answers to all nine questions as ordered pages of 100 rows; one row per page."""
    asked = pages.questions(customer_code, min_inventory)
    return pages.publish_all(_job_store(spark, "pages"), _wh(spark, source_dir), asked)


# --------------------------------------------------------------------------
# Jobs that write tables of their own
# --------------------------------------------------------------------------
def _job_store(spark: SparkSession, label: str) -> TableStore:
    return TableStore(spark, scratch_path(spark, label))


def extract_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Land the nine source tables unchanged; rows and columns per table."""
    return mt.land_sources(spark, source_dir, _job_store(spark, "landing"))


def integrate_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """Strict integration: rejected rows per table and reason, or an empty
    result after writing the integrated layer when nothing is rejected."""
    return mt.integrate_strict(_job_store(spark, "integrated"), read_sources(spark, source_dir), SHARED_LOAD_TIME)


def refresh_aggregates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the five aggregate tables; row count and measure totals of each."""
    wh = _wh(spark, source_dir)
    agg.refresh_aggregates(wh, "rebuild")
    return agg.aggregate_summary(wh)


def full_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """The whole batch chain into a new folder; the aggregate summary."""
    return mt.full_refresh(spark, source_dir, _job_store(spark, "refresh"), loaded_at=SHARED_LOAD_TIME)


def ensure_warehouse_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """After a warehouse load, create the missing aggregate and dictionary tables."""
    store = _job_store(spark, "ensure")
    load_warehouse_into(store, shared_build(spark, source_dir).integrated)
    return mt.ensure_tables(store)


def build_data_dictionary(spark: SparkSession, source_dir: str) -> DataFrame:
    """One row per column of the dimensions and facts with measured counts."""
    return dictionary.build_data_dictionary(_wh(spark, source_dir))


def rerun_order_slice(spark: SparkSession, source_dir: str, prefix: str = "OR000000001") -> DataFrame:
    """Reload the sales fact rows of orders whose code starts with ``prefix``."""
    b = shared_build(spark, source_dir)
    store = _job_store(spark, "rerun")
    load_warehouse_into(store, b.integrated)
    mt.rerun_order_slice(store, b.integrated, prefix)
    return sales_fact_by_code(Warehouse(store))


def build_dense_calendar(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fill dim_date with every day from the first to the last order date."""
    b = shared_build(spark, source_dir)
    orders = read_sources(spark, source_dir)["sales_order"]
    start, end = orders.agg(F.min("order_date"), F.max("order_date")).first()
    store = _job_store(spark, "calendar")
    store.write_spec(DIM_DATE, b.wh.dim_date)
    return mt.fill_calendar(store, start, end)


def stock_grid_for_city(spark: SparkSession, source_dir: str, snapshot_date: str = "2024-12-31") -> DataFrame:
    """Every store of the first office city with a store, crossed with every product."""
    b = shared_build(spark, source_dir)
    wh = b.wh
    offices = b.raw["office"].select(normalize_code("city_code").alias("city_code"))
    city = (
        wh.dim_store.join(_city_codes(wh), "city_key")
        .join(offices, "city_code", "left_semi")
        .agg(F.min("city_code"))
        .first()[0]
    )
    return mt.stock_grid(wh, city, snapshot_date)


def migrate_customer_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rename the legacy customer code column, twice, and return the table."""
    store = _job_store(spark, "migrate")
    store.overwrite("customer_master", read_sources(spark, source_dir)["customer_master"])
    mt.migrate_table(store, "customer_master", {"cust_code": "customer_code"})
    mt.migrate_table(store, "customer_master", {"cust_code": "customer_code"})
    return store.read("customer_master")


def latest_stock_by_store_product(spark: SparkSession, source_dir: str) -> DataFrame:
    """Latest snapshot count of each product in each store."""
    return rp.latest_stock(_wh(spark, source_dir))


def sales_by_customer_type_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales per customer type."""
    return rp.sales_by_customer_type(_wh(spark, source_dir))


# --------------------------------------------------------------------------
# Customers, assortment and prices
# --------------------------------------------------------------------------
def customer_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many customers of each first-order month order again in later months."""
    return insights.customer_retention(_wh(spark, source_dir))


def demand_not_carried(spark: SparkSession, source_dir: str) -> DataFrame:
    """Products ordered from a city in which no store carries them."""
    return insights.demand_not_carried(_wh(spark, source_dir))


def price_discounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Monthly sales of each product against its list price of the order date."""
    built = shared_build(spark, source_dir)
    return insights.price_discounts(built.wh, built.raw["product"])


def drill_top_stock_city(spark: SparkSession, source_dir: str, year: int = 2023, city_name: str = "NG") -> DataFrame:
    """City with the most stock in each month of a year, among those whose name contains a text."""
    return an.drill(_wh(spark, source_dir), "top_city_by_inventory", (year,), city_name=city_name)


def also_bought(spark: SparkSession, source_dir: str) -> DataFrame:
    """The five products most often bought in the same order as each product."""
    return insights.also_bought(_wh(spark, source_dir))


def order_value_spread(spark: SparkSession, source_dir: str) -> DataFrame:
    """How order values spread by home city and month, year and in all, from stored daily summaries."""
    return spread.order_value_spread(_wh(spark, source_dir), _job_store(spark, "spread"))


def allocate_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which stores fill the orders placed since the last stock count, and what stays unfilled."""
    return allocation.allocate_stock(_wh(spark, source_dir))


def load_dated_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """The sales fact with the store, customer type and list price of each order date."""
    built = shared_build(spark, source_dir)
    listings = read_store_listings(spark, source_dir)
    return history.load_dated_sales(
        _job_store(spark, "dated"), built.wh, built.integrated, built.raw["product"], listings
    )


def post_line_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later versions of loaded order lines, as adjustments to the sales fact."""
    built = shared_build(spark, source_dir)
    return corrections.post_corrections(_job_store(spark, "corrections"), built.wh, built.raw["order_line"])


def forecast_demand(spark: SparkSession, source_dir: str, first_month: dt.date = dt.date(2024, 1, 1)) -> DataFrame:
    """Expected and actual quantity of each product in the year from ``first_month`` on."""
    return forecast.forecast_demand(_wh(spark, source_dir), first_month)
