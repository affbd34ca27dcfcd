"""How order values spread, from one stored summary per city and day.

Quantiles of days don't add up to those of a month, but quantile sketches merge:
each day's sketch is stored once, and months, years and the whole period are made
from the sketches without reading a line again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.functions import key_month, key_year
from martcube.plans.warehouse import Warehouse
from martcube.sources import TableStore

#: Size of a sketch: ranks are off by about 0.2 % with this one, and not at all up to as many orders.
SKETCH = 1600
SHARES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_SUMMARY = "order_values_city_day"


def _merged(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy("city_key", *keys).agg(
        F.sum("orders").alias("orders"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        F.kll_merge_agg_double("sketch", SKETCH).alias("sketch"),
    )


def summarize_orders(wh: Warehouse, store: TableStore) -> DataFrame:
    """Store, for each home city and day, the orders' number, least and greatest value and quantile sketch."""
    orders = wh.fact_sales.groupBy("order_code", "customer_key", "date_key").agg(
        F.sum(F.col("line_total").cast("decimal(38,2)")).cast("decimal(38,2)").alias("value")
    )
    days = (
        orders.join(wh.dim_customer.select("customer_key", "city_key"), "customer_key")
        .groupBy("city_key", "date_key")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.kll_sketch_agg_double(F.col("value").cast("double"), SKETCH).alias("sketch"),
        )
    )
    store.overwrite(_SUMMARY, days)
    return store.read(_SUMMARY)


def order_value_spread(wh: Warehouse, store: TableStore) -> DataFrame:
    """Number, least, greatest and 10, 50 and 90 % values of orders by home city and month, year and in all."""
    days = summarize_orders(wh, store).withColumns({"year": key_year("date_key"), "month": key_month("date_key")})
    levels = {"month": ["year", "month"], "year": ["year"], "all": []}
    out = None
    for level, keys in levels.items():
        rows = _merged(days, *keys).withColumns(
            {"time_level": F.lit(level), **{c: F.lit(None).cast("int") for c in ("year", "month") if c not in keys}}
        )
        out = rows if out is None else out.unionByName(rows)
    least, most = F.col("min_value").cast("double"), F.col("max_value").cast("double")
    shares = [
        F.least(F.greatest(F.kll_sketch_get_quantile_double("sketch", F.lit(p)), least), most).alias(name)
        for name, p in SHARES.items()
    ]
    return out.join(wh.dim_city.select("city_key", "city_code"), "city_key").select(
        "time_level", "year", "month", "city_code", "orders", "min_value", *shares, "max_value"
    )
