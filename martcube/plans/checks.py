"""Quality reports over the raw sources, before anything is integrated.

All three reports count raw rows (each repeated copy counts) and compare
codes after normalisation, so case and trailing spaces never make a finding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import key_string, normalize_code
from martcube.operators import check_references, check_rows, check_unique
from martcube.plans.integrate import normalized, row_rules
from martcube.schema import RAW

# Primary key of each raw table (stock is keyed by snapshot date, the date of recorded_at).
RAW_KEYS = {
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

# (child table, child column, parent table, parent column)
RELATIONS = (
    ("store", "city_code", "office", "city_code"),
    ("customer_master", "city_code", "office", "city_code"),
    ("stock", "store_code", "store", "store_code"),
    ("stock", "product_code", "product", "item_code"),
    ("order_line", "order_code", "sales_order", "order_code"),
    ("order_line", "product_code", "product", "item_code"),
    ("sales_order", "customer_code", "customer_master", "cust_code"),
    ("travel_customer", "cust_code", "customer_master", "cust_code"),
    ("postal_customer", "cust_code", "customer_master", "cust_code"),
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_unique_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Key values held by two or more raw rows: table_name, key_value, occurrences."""
    parts = []
    for name, keys in RAW_KEYS.items():
        df = normalized(raw[name], RAW[name])
        if name == "stock":
            df = df.withColumn("_snapshot", F.date_format(F.to_date("recorded_at"), "yyyy-MM-dd"))
        keyed = df.select(key_string(*keys).alias("key_value"))
        parts.append(
            check_unique(keyed, ["key_value"]).select(
                F.lit(name).alias("table_name"), "key_value", F.col("occurrences").cast("long")
            )
        )
    return _union(parts)


def check_foreign_keys(raw: dict[str, DataFrame]) -> DataFrame:
    """Normalised child codes with no parent row: relation, missing_code, child_rows."""
    parts = []
    for child, col, parent, pcol in RELATIONS:
        c = raw[child].select(normalize_code(col).alias(col))
        p = raw[parent].select(normalize_code(pcol).alias(pcol))
        # Counted before the join, a code held by many rows is a single row in it.
        counts = c.groupBy(col).agg(F.count(F.lit(1)).alias("child_rows"))
        parts.append(
            check_references(counts, p, {col: pcol}).select(
                F.lit(f"{child}.{col}").alias("relation"), F.col(col).alias("missing_code"), "child_rows"
            )
        )
    return _union(parts)


def check_row_rules(raw: dict[str, DataFrame]) -> DataFrame:
    """Raw rows breaking each column rule: table_name, rule, violations (> 0 only)."""
    parts = []
    for name, spec in RAW.items():
        rules = {rule: expr for rule, _, expr in row_rules(spec)}
        counts = check_rows(normalized(raw[name], spec), rules)
        parts.append(
            counts.where("violations > 0").select(
                F.lit(name).alias("table_name"), "rule", F.col("violations").cast("long")
            )
        )
    return _union(parts)
