"""Intermediate tables of the operators, written to the folder all executors share."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from martcube.session import scratch_path


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once and read it back: later steps start from the files, not its lineage."""
    path = scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, label: str, key: str) -> Iterator[DataFrame]:
    """Like ``stored``, but in buckets of ``key``: a join on it moves only the other side.

    The table has a name in the session's catalogue until the block ends; its files stay.
    """
    spark = df.sparkSession
    path = scratch_path(spark, label)
    name = path.rsplit("/", 1)[-1].replace("-", "_")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    df.write.format("parquet").bucketBy(buckets, key).option("path", path).saveAsTable(name)
    try:
        yield spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")
