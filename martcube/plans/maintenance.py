"""Table maintenance jobs: landing, strict integration, table creation,
the full refresh chain, slice reruns, calendar fill and dense stock grids.

Every job writes through :class:`martcube.sources.TableStore`, so a table
changes only when its new contents are completely written.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martcube.functions import date_key
from martcube.operators import dense_grid, migrate_columns, replace_where
from martcube.plans.aggregates import aggregate_summary, refresh_aggregates
from martcube.plans.integrate import (
    Staging,
    integrate,
    read_integration,
    rejection_summary,
    run_integration,
    write_integration,
)
from martcube.plans.warehouse import (
    DIMENSIONS,
    FACTS,
    Warehouse,
    dense_calendar,
    load_warehouse,
    new_fact_rows,
    sales_fact_rows,
)
from martcube.schema import AGGREGATES, ALL_TABLES, DIM_DATE, FACT_SALES, INTEGRATED, RAW, WAREHOUSE
from martcube.sources import TableStore, read_sources

REJECTION_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("reason", T.StringType()),
        T.StructField("rejected_rows", T.LongType()),
    ]
)


def land_sources(spark: SparkSession, source_dir: str | dict[str, DataFrame], landing: TableStore) -> DataFrame:
    """Copy the nine source tables, unchanged, into ``landing``.

    Each table is read with its declared schema (Spark splits the files into
    parallel ranges) and written as a new folder; a rerun replaces the landed
    copy atomically.  Returns table_name, rows_landed and columns.
    """
    parts = []
    for name, df in read_sources(spark, source_dir).items():
        landing.overwrite(name, df)
        landed = landing.read(name)
        parts.append(
            landed.agg(F.count(F.lit(1)).alias("rows_landed")).select(
                F.lit(name).alias("table_name"),
                F.col("rows_landed").cast("long"),
                F.lit(len(RAW[name].columns)).cast("int").alias("columns"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def integrate_strict(
    store: TableStore, raw: dict[str, DataFrame], loaded_at: dt.datetime | None = None
) -> DataFrame:
    """Validate all nine tables first; write the integrated layer only if no
    row is rejected.  Returns rejected raw rows per (table_name, reason),
    empty when the layer was written."""
    stage = Staging(store)
    try:
        result = integrate(raw, loaded_at, stage)
        # At most nine tables x five reasons: a bounded summary decides the write.
        summary = rejection_summary(result.quarantine).collect()
        if not summary:
            write_integration(store, result)
    finally:
        stage.cleanup()
    rows = [tuple(r) for r in summary]
    return store.spark.createDataFrame(rows, REJECTION_SCHEMA)


def ensure_tables(store: TableStore, names=None) -> DataFrame:
    """Create missing warehouse, aggregate and dictionary tables empty with
    their declared schemas; existing tables are left untouched.
    Returns table_name, created and row_count."""
    names = list(names or ALL_TABLES)
    created = {n: store.create_empty(ALL_TABLES[n]) for n in names}
    parts = [
        store.read(n).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(n).alias("table_name"), F.lit(created[n]).alias("created"), F.col("row_count").cast("long")
        )
        for n in names
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


STAGES = ("merge", "build", "load", "cubes")


def full_refresh(
    spark: SparkSession,
    source_dir: str | dict[str, DataFrame],
    store: TableStore,
    merge: bool = True,
    build: bool = True,
    load: bool = True,
    cubes: bool = True,
    loaded_at: dt.datetime | None = None,
) -> DataFrame:
    """Run the selected stages in order: integrate (with quarantine), ensure
    warehouse tables, load dimensions and facts, rebuild aggregates.

    A stage whose upstream layer is missing fails before writing anything.
    Every stage is idempotent, so running the chain again (also after a stop)
    ends with the same tables.  Returns the summary of the aggregates there are.
    """
    if merge:
        run_integration(store, read_sources(spark, source_dir), loaded_at)
    if build:
        _require(store, INTEGRATED, "integrated layer")
        ensure_tables(store)
    if load:
        _require(store, INTEGRATED, "integrated layer")
        load_warehouse(store, read_integration(store))
    if cubes:
        _require(store, WAREHOUSE, "warehouse")
        refresh_aggregates(Warehouse(store), "rebuild")
    return aggregate_summary(Warehouse(store), [n for n in AGGREGATES if store.exists(n)])


def load_batch(store: TableStore, raw: dict[str, DataFrame], loaded_at: dt.datetime | None = None) -> Warehouse:
    """Load one extract into an existing warehouse: integrate it (replacing
    the integrated layer), upsert dimensions and append only new facts."""
    run_integration(store, raw, loaded_at)
    return load_warehouse(store, read_integration(store))


def _require(store: TableStore, names, layer: str) -> None:
    missing = [n for n in names if not store.exists(n)]
    if missing:
        raise FileNotFoundError(f"{layer} is missing {missing}; run the upstream stage first")


def warehouse_row_counts(wh: Warehouse) -> DataFrame:
    """row_count of each dimension and fact table."""
    parts = [
        wh.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
        for n in (*DIMENSIONS, *FACTS)
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("table_name", F.col("row_count").cast("long"))


def rerun_order_slice(store: TableStore, integrated: dict[str, DataFrame], prefix: str) -> None:
    """Replace the sales fact rows of orders whose code starts with ``prefix``
    by the rows the load produces for them from ``integrated``.

    Only the data folders (one for each load and year) that hold rows of the
    slice are rewritten.  The fact switches to the new contents in one commit,
    so a rerun gives the same rows again.
    """
    wh = Warehouse(store)
    dims = {n: wh.table(n) for n in DIMENSIONS}
    in_slice = F.col("order_code").startswith(prefix)
    sliced = {**integrated, "order_line": integrated["order_line"].where(in_slice)}
    held = store.read("fact_sales", with_folder=True).where(in_slice).select("_folder").distinct()
    touched = [r[0] for r in held.collect()]  # names of folders
    rows = new_fact_rows(sales_fact_rows(sliced, dims), None, [], "fact_order_id", id_base=wh.fact_sales)
    changed = replace_where(store.read("fact_sales", touched), rows.select(*FACT_SALES.names), in_slice)
    store.write_spec(FACT_SALES, changed, mode="append", instead_of=touched)


def fill_calendar(store: TableStore, start, end) -> DataFrame:
    """Insert every missing day from ``start`` to ``end`` (inclusive) into dim_date; returns those days."""
    existing = store.read("dim_date") if store.exists("dim_date") else None
    rows = dense_calendar(store.spark, start, end, existing)
    store.write_spec(DIM_DATE, rows, mode="append")
    span = [date_key(F.lit(day).cast("date")) for day in (start, end)]
    return store.read("dim_date").where(F.col("date_key").between(*span))


def stock_grid(wh: Warehouse, city_code: str, snapshot_date: str | dt.date) -> DataFrame:
    """Every store currently in ``city_code`` paired with every product, with
    the stock counted on ``snapshot_date`` (0 and counted=false when none)."""
    day = F.lit(snapshot_date).cast("date")
    stores = wh.dim_store.join(wh.dim_city.where(F.col("city_code") == city_code).select("city_key"), "city_key")
    stores = stores.select("store_key", "store_code")
    products = wh.dim_product.select("product_key", "product_code")
    counts = wh.fact_inventory.where((F.col("year") == F.year(day)) & (F.col("date_key") == date_key(day))).select(
        "store_key", "product_key", F.col("quantity").alias("_q")
    )
    grid = dense_grid(products, stores)
    return grid.join(counts, ["store_key", "product_key"], "left").select(
        "store_code",
        "product_code",
        day.alias("snapshot_date"),
        F.col("_q").isNotNull().alias("counted"),
        F.coalesce(F.col("_q"), F.lit(0)).cast("int").alias("quantity"),
    )


def migrate_table(store: TableStore, name: str, renames: dict[str, str]) -> bool:
    """Rename columns of a stored table; True when it was rewritten.

    The column state is checked before anything is written: all old names
    -> renamed and rewritten; all new names -> left as it is; anything else,
    or a missing table, raises and writes nothing.
    """
    if not store.exists(name):
        raise FileNotFoundError(f"table {name} does not exist under {store.root}")
    migrated, changed = migrate_columns(store.read(name), renames)
    if changed:
        store.overwrite(name, migrated)
    return changed
