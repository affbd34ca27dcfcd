"""Reusable DataFrame operators."""

from martcube.operators.joins import dense_grid, first_match, small_side
from martcube.operators.keys import assign_keys
from martcube.operators.merge import (
    earliest_per_key,
    has_parent,
    insert_missing,
    latest_per_key,
    missing_rows,
    ranked_versions,
    replace_where,
    split_by_parent,
    split_first_per_key,
    upsert,
    with_copies,
)
from martcube.operators.paging import paginate
from martcube.operators.quality import check_references, check_rows, check_unique
from martcube.operators.ranges import numbered, running_totals
from martcube.operators.schema_ops import MigrationStateError, migrate_columns

__all__ = [
    "MigrationStateError",
    "assign_keys",
    "check_references",
    "check_rows",
    "check_unique",
    "dense_grid",
    "earliest_per_key",
    "first_match",
    "has_parent",
    "insert_missing",
    "latest_per_key",
    "migrate_columns",
    "missing_rows",
    "numbered",
    "paginate",
    "ranked_versions",
    "replace_where",
    "running_totals",
    "small_side",
    "split_by_parent",
    "split_first_per_key",
    "upsert",
    "with_copies",
]
