"""Data-quality checks: unique keys, references and per-row rules."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_unique(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("occurrences")).where("occurrences > 1")


def check_references(child: DataFrame, parent: DataFrame, on: Mapping[str, str]) -> DataFrame:
    """Child rows whose reference has no parent row; a null reference passes."""
    child_cols = list(on.keys())
    parent_keys = parent.select(*[F.col(p).alias(c) for c, p in on.items()]).distinct()
    present = child
    for c in child_cols:
        present = present.where(F.col(c).isNotNull())
    return present.join(parent_keys, child_cols, "left_anti")


def check_rows(df: DataFrame, rules: Mapping[str, Column]) -> DataFrame:
    """Number of rows breaking each rule, as (rule, violations) rows."""
    counts = df.agg(*[F.count_if(expr).alias(name) for name, expr in rules.items()])
    return counts.unpivot([], list(rules.keys()), "rule", "violations")
