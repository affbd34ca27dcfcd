"""The data dictionary: one row per table and per column of the warehouse,
with row and null counts measured from the data.

Descriptions, key flags and references come from the declared table specs;
counts come from one aggregation per table (a row count and a null count per
column in a single scan), unpivoted to one row per column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcube.plans.warehouse import DIMENSIONS, FACTS, Warehouse
from martcube.schema import METADATA_COLUMNS, METADATA_TABLES, WAREHOUSE


def _spec_rows(spark: SparkSession, names) -> tuple[DataFrame, DataFrame]:
    tables, columns = [], []
    cid = 0
    for tid, name in enumerate(names, start=1):
        spec = WAREHOUSE[name]
        tables.append((tid, name, spec.table_type, spec.description))
        for c in spec.columns:
            cid += 1
            columns.append((cid, tid, name, c.name, c.name in spec.key, c.name in spec.references, c.description))
    t = spark.createDataFrame(tables, "id long, table_name string, table_type string, description string")
    c = spark.createDataFrame(
        columns,
        "id long, table_id long, table_name string, column_name string, is_primary_key boolean, "
        "is_foreign_key boolean, description string",
    )
    return t, c


def _counts(wh: Warehouse, name: str) -> DataFrame:
    df = wh.table(name)
    cols = WAREHOUSE[name].names
    wide = df.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull()).alias(c) for c in cols],
    )
    return wide.unpivot(["_rows"], cols, "column_name", "null_count").select(
        F.lit(name).alias("table_name"),
        "column_name",
        F.col("_rows").cast("long").alias("row_count"),
        F.col("null_count").cast("long"),
    )


def build_data_dictionary(wh: Warehouse, names=(*DIMENSIONS, *FACTS)) -> DataFrame:
    """Write metadata_tables and metadata_columns and return the joined view:
    table_name, table_type, column_name, is_primary_key, is_foreign_key,
    description, row_count, null_count."""
    spark = wh.store.spark
    tables, columns = _spec_rows(spark, names)
    counts = None
    for n in names:
        part = _counts(wh, n)
        counts = part if counts is None else counts.unionByName(part)
    row_counts = counts.select("table_name", "row_count").distinct()
    meta_tables = tables.join(row_counts, "table_name", "left").select(*METADATA_TABLES.names)
    meta_columns = columns.join(counts.select("table_name", "column_name", "null_count"),
                                ["table_name", "column_name"], "left")
    wh.store.write_spec(METADATA_TABLES, meta_tables)
    wh.store.write_spec(METADATA_COLUMNS, meta_columns.select(*METADATA_COLUMNS.names))
    t = wh.store.read("metadata_tables").select(
        F.col("id").alias("table_id"), "table_name", "table_type", "row_count"
    )
    c = wh.store.read("metadata_columns")
    return c.join(t, "table_id").select(
        "table_name", "table_type", "column_name", "is_primary_key", "is_foreign_key", "description",
        "row_count", "null_count",
    )
