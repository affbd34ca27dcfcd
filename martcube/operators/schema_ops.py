"""Guarded column renames for schema migrations."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame


class MigrationStateError(RuntimeError):
    """The table is neither fully old nor fully new."""


def migrate_columns(df: DataFrame, renames: Mapping[str, str]) -> tuple[DataFrame, bool]:
    """Rename old columns to new ones, keeping column order and every row.

    Returns ``(table, changed)``.  All old names present and no new name:
    renamed.  All new names present and no old one: unchanged.  Anything else
    raises :class:`MigrationStateError`.
    """
    cols = set(df.columns)
    old = [o for o in renames if o in cols]
    new = [n for n in renames.values() if n in cols]
    if len(old) == len(renames) and not new:
        return df.withColumnsRenamed(dict(renames)), True
    if len(new) == len(renames) and not old:
        return df, False
    raise MigrationStateError(f"mixed column state: old {old}, new {new}")
