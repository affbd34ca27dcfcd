"""Monthly demand of each product for the coming year.

A product's own months are too few and too uneven to repeat: one bulk order would
be forecast again.  So three figures are taken from the past years instead, each
from as many lines as it can be: the product's share of all units, averaged over
years; each calendar month's share of a year, over all products; and the latest
year's total.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.plans.warehouse import Warehouse

YEARS = 3


def forecast_demand(wh: Warehouse, first_month: dt.date, years: int = YEARS) -> DataFrame:
    """Expected and actual quantity of each product in the twelve months from ``first_month`` on.

    Only sales before ``first_month`` bear on a forecast.  Products without any
    are left out; one not sold in the last ``years`` years is expected to stay so.
    """
    start = first_month.year * 12 + first_month.month - 1
    month = (F.col("year") * 12 + F.col("month") - 1).alias("_month")
    sales = wh.agg_sales_product_month.select("product_key", month, "total_quantity")
    past = sales.where(F.col("_month") < start)
    recent = past.where(F.col("_month") >= start - 12 * years).withColumn(
        "_ago", F.floor((start - 1 - F.col("_month")) / 12)
    )
    totals = recent.groupBy("_ago").agg(F.sum("total_quantity").alias("_total"))
    # One row per year, month or product: totals and profile hold a handful of rows.
    profile = recent.groupBy((F.col("_month") % 12).alias("_of_year")).agg(F.sum("total_quantity").alias("_units"))
    level = totals.agg(
        F.min_by("_total", "_ago").alias("_latest"), F.sum("_total").alias("_all"), F.count(F.lit(1)).alias("_years")
    )
    shares = (
        recent.groupBy("product_key", "_ago")
        .agg(F.sum("total_quantity").alias("_units"))
        .join(totals, "_ago")
        .groupBy("product_key")
        .agg(F.sum(F.col("_units") / F.col("_total")).alias("_share"))
    )
    months = profile.crossJoin(level).select("_of_year", (F.col("_units") / F.col("_all") * F.col("_latest") / F.col("_years")).alias("_each"))
    coming = past.select("product_key").distinct().withColumn(
        "_month", F.explode(F.sequence(F.lit(start), F.lit(start + 11)))
    )
    return (
        coming.withColumn("_of_year", F.col("_month") % 12)
        .join(months, "_of_year", "left")
        .join(shares, "product_key", "left")
        .join(sales.withColumnRenamed("total_quantity", "_actual"), ["product_key", "_month"], "left")
        .join(wh.dim_product.select("product_key", "product_code"), "product_key")
        .select(
            "product_code",
            F.floor(F.col("_month") / 12).cast("int").alias("year"),
            (F.col("_month") % 12 + 1).cast("int").alias("month"),
            F.coalesce(F.col("_each") * F.col("_share"), F.lit(0.0)).alias("forecast_quantity"),
            F.coalesce("_actual", F.lit(0)).cast("long").alias("actual_quantity"),
        )
    )
