"""Later corrections of order lines, posted as adjustments beside the sales fact.

Loaded facts never change, so a line keeps its first version.  Each valid later
version becomes one adjustment, the difference to the version before it; a line
plus its adjustments is its latest version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcube.functions import key_to_date, line_total
from martcube.operators import missing_rows
from martcube.plans.integrate import normalized, rejection_reason
from martcube.plans.warehouse import Warehouse
from martcube.schema import RAW
from martcube.sources import TableStore

ADJUSTMENTS = "sales_adjustments"
_KEY = ["order_code", "product_code", "recorded_at"]


def line_corrections(wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Every correction in the raw order ``lines``: versions recorded after the fact's that break no rule.

    Repeats count once; of unlike rows recorded at one moment the one with the
    lowest quantity, then the lowest price, does.
    """
    spec = RAW["order_line"]
    valid = normalized(lines, spec).where(rejection_reason(spec).isNull())
    versions = valid.groupBy(*_KEY).agg(F.min(F.struct("quantity", "unit_price")).alias("_v"))
    loaded = (
        wh.fact_sales.withColumnRenamed("recorded_at", "_loaded_at")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key")
        .join(wh.dim_customer.select("customer_key", "customer_code"), "customer_key")
        .join(wh.dim_store.select("store_key", "store_code"), "store_key", "left")
        .select(
            "order_code", "product_code", "customer_code", "store_code", "date_key", "_loaded_at",
            F.col("quantity").alias("_first_quantity"), F.col("line_total").alias("_first_total"),
        )
    )
    later = versions.join(loaded, ["order_code", "product_code"]).where(F.col("recorded_at") > F.col("_loaded_at"))
    total = line_total("_v.quantity", "_v.unit_price")
    before = Window.partitionBy("order_code", "product_code").orderBy("recorded_at")
    return later.select(
        *_KEY,
        "customer_code",
        "store_code",
        key_to_date("date_key").alias("order_date"),
        (F.col("_v.quantity") - F.coalesce(F.lag("_v.quantity").over(before), "_first_quantity"))
        .cast("long")
        .alias("quantity_change"),
        (total - F.coalesce(F.lag(total).over(before), "_first_total")).cast("decimal(38,2)").alias("sales_change"),
    )


def post_corrections(store: TableStore, wh: Warehouse, lines: DataFrame) -> DataFrame:
    """Add the corrections not yet posted to the adjustments in ``store``; returns them all."""
    found = line_corrections(wh, lines)
    if store.exists(ADJUSTMENTS):
        found = missing_rows(store.read(ADJUSTMENTS), found, _KEY)
    store.append(ADJUSTMENTS, found)
    return store.read(ADJUSTMENTS)
