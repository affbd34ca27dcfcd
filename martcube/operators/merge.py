"""Row-set maintenance on immutable tables: versions, upserts and inserts.

Each operator returns the new state (or the rows to add) as a DataFrame; the
caller writes it through :class:`martcube.sources.TableStore`.  Most per-key picks
use a grouped ``min``/``max`` of a struct instead of a window, so a hot key is
reduced map-side (partial aggregation) instead of landing whole in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def with_copies(df: DataFrame, name: str = "_copies") -> DataFrame:
    """Distinct rows of ``df`` with the number of identical rows each stands for."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], pick) -> DataFrame:
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordered = list(order) + [c for c in rest if c not in order]
    picked = df.groupBy(*keys).agg(pick(F.struct(*ordered)).alias("_row"))
    return picked.select(*[F.col(c) if c in keys else F.col("_row")[c].alias(c) for c in df.columns])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("recorded_at",)) -> DataFrame:
    """One row per key: the largest ``order`` value (remaining columns break ties)."""
    return _pick_per_key(df, keys, order, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ("recorded_at",)) -> DataFrame:
    """One row per key: the smallest ``order`` value (remaining columns break ties)."""
    return _pick_per_key(df, keys, order, F.min)


def split_first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], ignore: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Split distinct rows into (kept, later): the first row per key and all others.

    ``ignore`` columns (such as a copy count) ride along but do not take part
    in choosing or comparing rows.  The kept rows come straight out of one
    grouped aggregate; only keys held by more than one row (usually few) are
    joined back to find the later rows.
    """
    keys = list(keys)
    values = [c for c in df.columns if c not in ignore and c not in keys]
    ordered = list(order) + [c for c in values if c not in order] + list(ignore)
    grouped = df.groupBy(*keys).agg(
        F.min(F.struct(*ordered)).alias("_first"), F.count(F.lit(1)).alias("_rows")
    )
    kept = grouped.select(*[F.col(c) if c in keys else F.col("_first")[c].alias(c) for c in df.columns])
    repeated = grouped.where("_rows > 1").select(
        *keys, F.struct(*[F.col("_first")[c] for c in values]).alias("_kept")
    )
    joined = df.join(repeated, keys, "inner")
    later = joined.where(~F.struct(*[joined[c] for c in values]).eqNullSafe(F.col("_kept"))).select(*df.columns)
    return kept, later


def ranked_versions(df: DataFrame, keys: Sequence[str], order: Sequence[str], latest: bool = False) -> DataFrame:
    """``df`` with ``_version`` (1: the first row per key, or the latest) and ``_copy``, a number within the key.

    Rows equal in ``order`` share a version; the chosen row is the one with both
    numbers 1.  Every row moves once and none is joined back, which suits large
    tables whose keys have few rows each.
    """
    by = Window.partitionBy(*keys).orderBy(*[F.col(c).desc() if latest else F.col(c).asc() for c in order])
    return df.withColumns({"_version": F.rank().over(by), "_copy": F.row_number().over(by)})


def has_parent(df: DataFrame, parent_keys: DataFrame, col: str, name: str) -> DataFrame:
    """``df`` with ``name``: true if the first column of ``parent_keys``, which repeats no key, has ``col``, else null.

    Further columns of ``parent_keys`` come along.
    """
    key, *carried = parent_keys.columns
    parents = parent_keys.select(F.col(key).alias(col), *carried, F.lit(True).alias(name))
    return df.join(parents, col, "left")


def split_by_parent(df: DataFrame, parent_keys: DataFrame, col: str) -> tuple[DataFrame, DataFrame]:
    """Split rows into (with a parent, orphans) on ``col`` with one join.

    ``parent_keys`` holds the parent codes in its first column.
    """
    parents = parent_keys.select(F.col(parent_keys.columns[0]).alias(col)).distinct().withColumn(
        "_has_parent", F.lit(True)
    )
    flagged = df.join(parents, col, "left")
    found = F.col("_has_parent").isNotNull()
    return flagged.where(found).select(*df.columns), flagged.where(~found).select(*df.columns)


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Matched keys take every source value (nulls included); new keys are
    inserted; keys only in the target stay unchanged."""
    keys = list(keys)
    source = source.select(*target.columns)
    untouched = target.join(source.select(*keys), keys, "left_anti")
    return source.unionByName(untouched)


def missing_rows(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Source rows whose key is not yet in the target (never updates)."""
    return source.join(target.select(*keys), list(keys), "left_anti")


def insert_missing(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The target plus the source rows with a new key."""
    return target.unionByName(missing_rows(target, source, keys).select(*target.columns))


def replace_where(target: DataFrame, rows: DataFrame, predicate: Column) -> DataFrame:
    """Delete the slice matching ``predicate`` and insert ``rows`` in its place."""
    return target.where(~F.coalesce(predicate, F.lit(False))).unionByName(rows.select(*target.columns))
