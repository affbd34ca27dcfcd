"""Stable surrogate keys assigned in parallel.

Known codes keep their key.  New codes get the next integers in ascending
binary code order, numbered over range partitions without a single-task global
sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.operators.ranges import numbered


def assign_keys(
    codes: DataFrame,
    code: str,
    key: str,
    existing: DataFrame | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Return ``(code, key)`` for every existing code and every code in ``codes``.

    ``existing`` holds the codes and keys already assigned; new codes are
    numbered from ``max(existing key) + 1``, or from 1 without existing keys.
    """
    incoming = codes.select(code).where(F.col(code).isNotNull()).distinct()
    base = 0
    if existing is not None:
        existing = existing.select(code, F.col(key).cast("long").alias(key))
        incoming = incoming.join(existing.select(code), code, "left_anti")
        base = existing.agg(F.max(key)).first()[0] or 0
    numbers = numbered(incoming, [F.col(code).asc()], key, num_partitions)
    keyed = numbers.select(code, (F.lit(base) + F.col(key)).cast("long").alias(key))
    return keyed if existing is None else existing.unionByName(keyed)
