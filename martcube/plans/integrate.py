"""Merge the sales and customer sources into one validated integrated layer.

Rules, applied in this order:

1. Codes are normalised (upper case, trailing spaces removed).  Each customer
   home city without a representative office gets a placeholder office
   (name = code, address ``chua_cap_nhat`` - "not yet updated" - and no state).
2. A row breaking a column rule is rejected as ``too_long`` (length),
   ``missing_value`` (null) or ``bad_value`` (range), the first in that order.
3. Exact repeats count once.  Stores, products and offices keep their latest
   ``recorded_at`` version (older versions are superseded, not rejected); a
   stock count keeps its latest row per snapshot date.  Other tables keep the
   first row per key (earliest ``recorded_at`` for order lines) and reject
   the others as ``duplicate_key``.
4. A row referencing a code that no kept parent row has is rejected as
   ``orphan``.  Parents are checked before children (office -> store -> stock,
   product -> stock and lines, customer -> order -> line, customer ->
   subtypes), so one pass reaches the fixed point: lines fall with their
   order.

Small tables are carried as distinct rows with a copy count, so every raw copy
of a rejected row is counted and listed.  Stock counts, orders and order lines
are dealt out by key once: versions, copies and missing parents are all told
apart in that one pass, and the judged rows are stored for the layer and the
quarantine to read.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcube.functions import key_string, normalize_code, ntz_literal
from martcube.operators import (
    has_parent,
    latest_per_key,
    ranked_versions,
    small_side,
    split_by_parent,
    split_first_per_key,
    with_copies,
)
from martcube.schema import INTEGRATED, INTEGRATED_NAME, PLACEHOLDER_ADDRESS, QUARANTINE, RAW, TableSpec
from martcube.session import run_together
from martcube.sources.storage import TableStore

REASONS = ("too_long", "missing_value", "bad_value", "orphan", "duplicate_key")

# Range rules per raw table: (rule name, violation).
RANGE_RULES = {
    "stock": [("stock_negative", lambda: F.col("quantity") < 0)],
    "order_line": [
        ("quantity_not_positive", lambda: F.col("quantity") <= 0),
        ("price_negative", lambda: F.col("unit_price") < 0),
    ],
}

# Tables that grow with the business; the others describe it.
LARGE = ("stock", "sales_order", "order_line")

# Normalised key parts that identify a raw row in the quarantine.
ROW_KEY = {
    "office": ["city_code"],
    "store": ["store_code"],
    "product": ["item_code"],
    "stock": ["store_code", "product_code", "_snapshot"],
    "customer_master": ["cust_code"],
    "travel_customer": ["cust_code"],
    "postal_customer": ["cust_code"],
    "sales_order": ["order_code"],
    "order_line": ["order_code", "product_code"],
}


def normalized(df: DataFrame, spec: TableSpec) -> DataFrame:
    """``df`` with every code column of ``spec`` normalised."""
    return df.select(*[normalize_code(c.name).alias(c.name) if c.is_code else F.col(c.name) for c in spec.columns])


def row_rules(spec: TableSpec) -> list[tuple[str, str, Column]]:
    """(rule, reason, violation) for every column rule of a raw table.

    Nulls break only null rules; lengths are in characters, of the normalised
    value for codes.
    """
    rules = []
    for c in spec.columns:
        if not c.nullable:
            rules.append((f"null_{c.name}", "missing_value", F.col(c.name).isNull()))
    for c in spec.columns:
        if c.max_length is not None:
            rules.append((f"length_{c.name}", "too_long", F.length(c.name) > c.max_length))
    for name, expr in RANGE_RULES.get(spec.name, []):
        rules.append((name, "bad_value", expr()))
    return rules


def rejection_reason(spec: TableSpec) -> Column:
    """The first failing reason of a row (too_long, missing_value, bad_value), or null."""
    rules = row_rules(spec)
    expr = F.lit(None).cast("string")
    for reason in reversed(("too_long", "missing_value", "bad_value")):
        broken = [F.coalesce(v, F.lit(False)) for _, r, v in rules if r == reason]
        if broken:
            any_broken = broken[0]
            for b in broken[1:]:
                any_broken = any_broken | b
            expr = F.when(any_broken, F.lit(reason)).otherwise(expr)
    return expr


def placeholder_cities(office: DataFrame, customer: DataFrame, loaded_at: dt.datetime) -> DataFrame:
    """Placeholder offices for customer home cities without an office.

    Both inputs are raw; every customer row counts (also rejected ones) and
    codes are compared normalised.
    """
    office_codes = office.select(normalize_code("city_code").alias("city_code"))
    cities = customer.select(normalize_code("city_code").alias("city_code")).where("city_code IS NOT NULL")
    missing = cities.distinct().join(office_codes, "city_code", "left_anti")
    return missing.select(
        "city_code",
        F.col("city_code").alias("city_name"),
        F.lit(PLACEHOLDER_ADDRESS).alias("office_address"),
        F.lit(None).cast("string").alias("state"),
        ntz_literal(loaded_at).alias("created_at"),
    )


@dataclass
class Integration:
    """The integrated layer as DataFrames, before or after writing."""

    tables: dict[str, DataFrame]  # integrated name -> kept rows
    quarantine: DataFrame  # rejected distinct rows with _copies


def quarantine_rows(table: str, rows: DataFrame, reason: Column | str) -> DataFrame:
    """Rejected distinct rows -> quarantine rows, one per raw copy."""
    spec = RAW[table]
    reason_col = F.lit(reason) if isinstance(reason, str) else reason
    recorded = F.col("recorded_at") if "recorded_at" in spec.names else F.lit(None).cast("timestamp_ntz")
    keyed = rows
    if table == "stock":
        keyed = rows.withColumn("_snapshot", F.date_format(F.to_date("recorded_at"), "yyyy-MM-dd"))
    return keyed.select(
        F.lit(table).alias("table_name"),
        key_string(*ROW_KEY[table]).alias("row_key"),
        reason_col.alias("reason"),
        recorded.alias("recorded_at"),
        F.to_json(F.struct(*spec.names)).alias("payload"),
        F.col("_copies"),
    )


def expand_copies(q: DataFrame) -> DataFrame:
    """One row per raw copy."""
    return q.withColumn("_copy", F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int")))).drop(
        "_copy", "_copies"
    )


def _semi(df: DataFrame, parent_codes: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose ``col`` is a parent code and orphans."""
    return split_by_parent(df, parent_codes, col)


def integrate(
    raw: dict[str, DataFrame],
    loaded_at: dt.datetime | None = None,
    stage: Callable[[str, DataFrame], DataFrame] | None = None,
) -> Integration:
    """Build the integrated layer and the quarantine from the nine raw tables.

    ``stage(label, df)`` may write an intermediate result and return it read
    back: the distinct or judged rows and the kept parent tables are each used
    by several later steps, so staging them cuts the lineage and computes them
    once.  Without it each use computes them again.
    """
    loaded_at = loaded_at or dt.datetime.now().replace(microsecond=0)
    keep = stage or (lambda _label, df: df)
    passing: dict[str, DataFrame] = {}
    rejected: list[DataFrame] = []

    def flagged(name: str) -> DataFrame:
        return normalized(raw[name], RAW[name]).withColumn("_reason", rejection_reason(RAW[name]))

    def distinct(name: str) -> DataFrame:
        return keep(f"distinct_{name}", with_copies(flagged(name)))

    spark = raw["office"].sparkSession
    small = [n for n in RAW if n not in LARGE]
    rows = dict(zip(small, run_together(spark, [partial(distinct, n) for n in small])))
    rows |= {n: flagged(n).withColumn("_copies", F.lit(1).cast("long")) for n in LARGE}
    for name in RAW:
        passing[name] = rows[name].where("_reason IS NULL").drop("_reason")
        rejected.append(quarantine_rows(name, rows[name].where("_reason IS NOT NULL"), F.col("_reason")))

    def latest(name: str, keys: list[str]) -> DataFrame:
        # The copy count rides along with the chosen version.
        return latest_per_key(passing[name], keys, ["recorded_at"])

    def first(name: str, keys: list[str], order: list[str]) -> DataFrame:
        kept, later = split_first_per_key(passing[name], keys, order, ignore=["_copies"])
        rejected.append(quarantine_rows(name, later, "duplicate_key"))
        return kept

    office = latest("office", ["city_code"])
    store = latest("store", ["store_code"])
    product = latest("product", ["item_code"])
    customer = first("customer_master", ["cust_code"], ["customer_name", "city_code", "first_order_date"])
    travel = first("travel_customer", ["cust_code"], ["recorded_at"])
    postal = first("postal_customer", ["cust_code"], ["recorded_at"])

    def judged(name: str, versions: DataFrame, parents: dict[str, DataFrame], older: str | None) -> DataFrame:
        """The first of ``versions`` if its parents are kept; others are rejected as ``older``, or dropped without it.

        Columns of the parents after their codes come along.
        """
        found, carried = F.lit(True), [c for codes in parents.values() for c in codes.columns[1:]]
        for column, codes in parents.items():
            versions = has_parent(versions, codes, column, f"_in_{column}")
            found = found & F.col(f"_in_{column}").isNotNull()
        reason = F.when(F.col("_version") > 1, F.lit(older)).when(~found, F.lit("orphan"))
        chosen = (F.col("_version") == 1) & (F.col("_copy") == 1)
        told = versions.withColumn("_reason", reason).where(F.col("_reason").isNotNull() | chosen)
        told = keep(f"judged_{name}", told.select(*passing[name].columns, *carried, "_reason"))
        rejected.append(quarantine_rows(name, told.where("_reason IS NOT NULL"), F.col("_reason")))
        return told.where("_reason IS NULL").drop("_reason", "_copies")

    # Orphans, parents before children.
    def orphans(name: str, rows: DataFrame) -> None:
        rejected.append(quarantine_rows(name, rows, "orphan"))

    placeholders = placeholder_cities(raw["office"], raw["customer_master"], loaded_at)
    city_codes = office.select("city_code").unionByName(placeholders.select("city_code"))
    store, bad = _semi(store, city_codes, "city_code")
    orphans("store", bad)
    parents = {"kept_store": store, "kept_product": product, "kept_customer": customer}
    store, product, customer = run_together(spark, [partial(keep, label, df) for label, df in parents.items()])

    store_codes, product_codes = small_side(store.select("store_code")), small_side(product.select("item_code"))

    def judge_stock() -> DataFrame:
        days = passing["stock"].withColumn("_day", F.to_date("recorded_at"))
        counts = ranked_versions(days, ["store_code", "product_code", "_day"], ["recorded_at", "quantity"], latest=True)
        parents = {"store_code": store_codes, "product_code": product_codes}
        return judged("stock", counts, parents, None)

    def judge_orders() -> tuple[DataFrame, DataFrame]:
        orders = ranked_versions(passing["sales_order"], ["order_code"], ["order_date", "customer_code"])
        order = judged("sales_order", orders, {"customer_code": customer.select("cust_code")}, "duplicate_key")
        # Dealt out by order, the lines stay where they are for their versions and for their order.
        lines = ranked_versions(
            passing["order_line"].repartition("order_code"),
            ["order_code", "product_code"],
            ["recorded_at", "quantity", "unit_price"],
        )
        # They take along what the warehouse needs of it, so that they need not meet again.
        order_columns = order.select("order_code", "order_date", "customer_code")
        parents = {"order_code": order_columns, "product_code": product_codes}
        return order, judged("order_line", lines, parents, "duplicate_key")

    stock, (order, line) = run_together(spark, [judge_stock, judge_orders])
    travel, bad = _semi(travel, customer.select("cust_code"), "cust_code")
    orphans("travel_customer", bad)
    postal, bad = _semi(postal, customer.select("cust_code"), "cust_code")
    orphans("postal_customer", bad)

    at = ntz_literal(loaded_at)
    tables = {
        "office": office.select(
            "city_code", "city_name", "office_address", "state", F.col("recorded_at").alias("created_at")
        ).unionByName(placeholders),
        "store": store.select("store_code", "city_code", "phone", F.col("recorded_at").alias("created_at")),
        "product": product.select(
            F.col("item_code").alias("product_code"),
            "description",
            F.col("item_size").alias("size"),
            "weight",
            "list_price",
            F.col("recorded_at").alias("created_at"),
        ),
        "stock": stock.select(
            "store_code",
            "product_code",
            F.to_date("recorded_at").alias("snapshot_date"),
            "quantity",
            F.col("recorded_at").alias("created_at"),
        ),
        "customer": customer.select(
            F.col("cust_code").alias("customer_code"),
            "customer_name",
            "city_code",
            "first_order_date",
            at.alias("created_at"),
        ),
        "travel_customer": travel.select(
            F.col("cust_code").alias("customer_code"), "tour_guide", F.col("recorded_at").alias("created_at")
        ),
        "postal_customer": postal.select(
            F.col("cust_code").alias("customer_code"), "postal_address", F.col("recorded_at").alias("created_at")
        ),
        "sales_order": order.select("order_code", "order_date", "customer_code", at.alias("created_at")),
        "order_line": line.select(
            "order_code",
            "product_code",
            "quantity",
            "unit_price",
            "order_date",
            "customer_code",
            F.col("recorded_at").alias("created_at"),
        ),
    }
    quarantine = rejected[0]
    for q in rejected[1:]:
        quarantine = quarantine.unionByName(q)
    return Integration(tables=tables, quarantine=quarantine)


def integration_stats(
    raw: dict[str, DataFrame], integrated: dict[str, DataFrame], quarantine: DataFrame
) -> DataFrame:
    """rows_read, rows_kept and rows_rejected per raw table.

    ``quarantine`` has one row per rejected raw row (as stored).
    """
    counts = None
    for name in RAW:
        read = raw[name].agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("rows_read").alias("k"), "v"
        )
        kept = integrated[INTEGRATED_NAME[name]].agg(F.count(F.lit(1)).alias("v")).select(
            F.lit(name).alias("table_name"), F.lit("rows_kept").alias("k"), "v"
        )
        part = read.unionByName(kept)
        counts = part if counts is None else counts.unionByName(part)
    counts = counts.groupBy("table_name").pivot("k", ["rows_read", "rows_kept"]).agg(F.first("v"))
    rejected = quarantine.groupBy("table_name").agg(F.count(F.lit(1)).alias("rows_rejected"))
    return counts.join(rejected, "table_name", "left").select(
        "table_name",
        F.col("rows_read").cast("long"),
        F.col("rows_kept").cast("long"),
        F.coalesce(F.col("rows_rejected"), F.lit(0)).cast("long").alias("rows_rejected"),
    )


def rejection_summary(quarantine: DataFrame) -> DataFrame:
    """Rejected raw rows per (table_name, reason)."""
    return quarantine.groupBy("table_name", "reason").agg(F.sum("_copies").cast("long").alias("rejected_rows"))


class Staging:
    """A ``stage`` callback for :func:`integrate`: writes intermediates as
    uncommitted folders of ``store``, reads them back, and removes exactly
    those folders when the run is done."""

    def __init__(self, store: TableStore):
        self.store = store
        self.paths: list[str] = []

    def __call__(self, label: str, df: DataFrame) -> DataFrame:
        name = f"_staging_{label}"
        folder = self.store.stage_folder(name, df)
        path = f"{self.store.root}/{name}/{folder}"
        self.paths.append(path)
        return self.store.spark.read.schema(df.schema).parquet(path)

    def cleanup(self) -> None:
        for path in self.paths:
            self.store.remove_own_folder(path)
        self.paths = []


def run_integration(store: TableStore, raw: dict[str, DataFrame], loaded_at: dt.datetime | None = None) -> Integration:
    """Integrate ``raw`` with staged intermediates and write the layer."""
    stage = Staging(store)
    try:
        result = integrate(raw, loaded_at, stage)
        write_integration(store, result)
    finally:
        stage.cleanup()
    return result


def write_integration(store: TableStore, result: Integration) -> None:
    """Write the nine integrated tables and the quarantine.

    Every table is written to a new folder first; the layer switches to the
    new folders only after all writes have succeeded.
    """

    def staged(name: str, spec: TableSpec, df: DataFrame) -> tuple:
        conformed = df.select(*[F.col(c.name).cast(c.dtype).alias(c.name) for c in spec.columns])
        return name, store.stage_folder(name, conformed, spec.partition_by), conformed.schema, spec.partition_by

    writes = [partial(staged, name, INTEGRATED[name], df) for name, df in result.tables.items()]
    writes.append(partial(staged, "quarantine", QUARANTINE, expand_copies(result.quarantine)))
    for name, folder, schema, part in run_together(store.spark, writes):
        store.commit_folder(name, folder, schema, part)


def read_integration(store: TableStore) -> dict[str, DataFrame]:
    missing = [n for n in INTEGRATED if not store.exists(n)]
    if missing:
        raise FileNotFoundError(f"integrated layer is missing {missing} under {store.root}")
    return {n: store.read(n) for n in INTEGRATED}
