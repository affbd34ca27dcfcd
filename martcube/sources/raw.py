"""Reading the operational source tables with their declared schemas.

Each source table is read whole with the types declared in
:mod:`martcube.schema`, never inferred, so an empty or partly written extract
still has all its columns.  Parquet extracts are split by Spark into file
ranges; a database source is read over JDBC in parallel key ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from martcube.functions import normalize_code
from martcube.schema import RAW, STORE_LISTING, TableSpec


def source_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def scan_source(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read one source table stored as ``<location>/<name>.parquet``."""
    df = spark.read.schema(spec.schema).parquet(source_path(location, spec.name))
    return df.select(*spec.names)


def scan_jdbc(
    spark: SparkSession,
    url: str,
    spec: TableSpec,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int = 1,
    properties: dict[str, str] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Read one source table from a database in ``num_partitions`` parallel ranges.

    ``partition_column`` must be numeric, date or timestamp; the bounds only
    decide the range width, no row is filtered out by them.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table or spec.name)
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if partition_column is not None:
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    df = reader.load()
    return df.select(*[df[c.name].cast(c.dtype).alias(c.name) for c in spec.columns])


def read_sources(spark: SparkSession, location: str | dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All nine raw source tables, keyed by their source names.

    ``location`` is a folder of Parquet extracts, or the tables themselves, for
    example read from a database with :func:`scan_jdbc`.
    """
    if isinstance(location, dict):
        return {name: location[name].select(*spec.names) for name, spec in RAW.items()}
    return {name: scan_source(spark, location, spec) for name, spec in RAW.items()}


def read_store_listings(spark: SparkSession, location: str) -> DataFrame:
    """``(store_code, city_code, listed_on)``: where each directory of the offices puts each store.

    Codes are normalised; if two rows of a directory then name one store, the
    smaller city code counts.
    """
    listed = scan_source(spark, location, STORE_LISTING)
    return listed.groupBy(normalize_code("store_code").alias("store_code"), "listed_on").agg(
        F.min(normalize_code("city_code")).alias("city_code")
    ).select("store_code", "city_code", "listed_on")
