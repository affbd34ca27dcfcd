"""Positions and running totals over a whole distributed order.

A window without a partition key puts every row into one task, and one with a
key puts a hot key there.  Here the rows are range partitioned by the order
itself; each partition is numbered or summed on its own, and the totals of the
partitions before it (one number per partition and group) are added.  The
partitioned rows are written to the shared scratch folder, because the ranges come
from a sample and a recomputed partition could otherwise hold other rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcube.session import scratch_path

_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in the low 33 bits


def _in_ranges(df: DataFrame, order: Sequence[Column], partitions: int | None) -> DataFrame:
    """``df`` split into sorted ranges, with ``_part`` and the row number ``_row`` (from 0) in it."""
    spread = df.repartitionByRange(partitions, *order) if partitions else df.repartitionByRange(*order)
    ranged = spread.sortWithinPartitions(*order).withColumns(
        {
            "_part": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1),
        }
    )
    path = scratch_path(df.sparkSession, "ranges")
    ranged.write.parquet(path)
    return df.sparkSession.read.schema(ranged.schema).parquet(path)


def _before(sizes: DataFrame, within: Sequence[str], names: Sequence[str]) -> DataFrame:
    """For each partition (and group), the sums of ``names`` over the partitions before it, as ``_before_<name>``."""
    earlier = Window.partitionBy(*within).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = [F.coalesce(F.sum(n).over(earlier), F.lit(0)).alias(f"_before_{n}") for n in names]
    return sizes.select(*within, "_part", *sums)


def numbered(df: DataFrame, order: Sequence[Column], name: str = "position", partitions: int | None = None) -> DataFrame:
    """``df`` with each row's position (long, from 1) in ``order``, which should break all ties between unlike rows."""
    ranged = _in_ranges(df, order, partitions)
    # One row per partition, so the offsets are bounded by the partition count.
    offsets = _before(ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("size")), [], ["size"])
    return ranged.join(F.broadcast(offsets), "_part").select(
        *df.columns, (F.col("_before_size") + F.col("_row") + 1).cast("long").alias(name)
    )


def running_totals(df: DataFrame, within: Sequence[str], order: Sequence[str], totals: dict[str, Column]) -> DataFrame:
    """``df`` with the sum of each measure in ``totals`` over every row and all before it in its ``within`` group.

    A group may be of any size: it is summed in as many pieces as it has
    partitions.  ``order`` must break all ties within a group, and the
    ``within`` columns hold no nulls.
    """
    ranged = _in_ranges(df, [F.col(c) for c in (*within, *order)], None)
    sizes = ranged.groupBy("_part", *within).agg(*[F.sum(m).alias(n) for n, m in totals.items()])
    piece = Window.partitionBy("_part", *within).orderBy("_row")
    sums = ranged.select("*", *[F.sum(m).over(piece).alias(f"_sum_{n}") for n, m in totals.items()])
    return sums.join(_before(sizes, within, list(totals)), ["_part", *within]).select(
        *df.columns, *[(F.col(f"_before_{n}") + F.col(f"_sum_{n}")).alias(n) for n in totals]
    )
