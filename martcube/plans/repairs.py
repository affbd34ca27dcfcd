"""Existing codes that a missing one was probably meant to be.

Two codes are one slip apart if a character was replaced, inserted or left out,
or two neighbours were swapped.  Such codes have a spelling in common once at
most one character is taken out of each, so they meet in a join on these
spellings instead of being compared all with all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcube.functions import normalize_code
from martcube.plans.checks import RELATIONS, check_foreign_keys


def _spellings(df: DataFrame, code: str, side: str) -> DataFrame:
    """``df`` with every spelling of a code less one character, its place and the character; the code itself at place 0."""
    c = F.col(code)
    without = F.transform(
        F.sequence(F.lit(1), F.length(c)),
        lambda i: F.struct(
            F.concat(F.substr(c, F.lit(1), i - 1), F.substr(c, i + 1)).alias("spelling"),
            i.alias(f"{side}_at"),
            F.substr(c, i, F.lit(1)).alias(f"{side}_char"),
        ),
    )
    whole = F.array(F.struct(c.alias("spelling"), F.lit(0).alias(f"{side}_at"), F.lit("").alias(f"{side}_char")))
    every = F.when(F.length(c) > 0, F.concat(whole, without)).otherwise(whole)
    return df.select("*", F.explode(every).alias("_s")).select(*df.columns, "_s.*")


def _one_slip() -> Column:
    """Whether two codes that share a spelling are one slip apart."""
    a, b = F.col("missing_at"), F.col("parent_at")
    added = (a == 0) != (b == 0)
    replaced = (a == b) & (a > 0) & (F.col("missing_char") != F.col("parent_char"))
    swapped = (a > 0) & (b > 0) & (F.abs(a - b) == 1) & (F.col("missing_char") == F.col("parent_char"))
    return added | replaced | swapped


def suggest_code_repairs(raw: dict[str, DataFrame]) -> DataFrame:
    """For every code without a parent row, the existing codes one slip away; one row without a suggestion if none."""
    parents = None
    for child, column, parent, key in RELATIONS:
        codes = raw[parent].select(
            F.lit(f"{child}.{column}").alias("relation"), normalize_code(key).alias("suggested_code")
        )
        codes = codes.where("suggested_code IS NOT NULL").distinct()
        parents = codes if parents is None else parents.unionByName(codes)
    missing = check_foreign_keys(raw)
    near = (
        _spellings(missing.select("relation", "missing_code"), "missing_code", "missing")
        .join(_spellings(parents, "suggested_code", "parent"), ["relation", "spelling"])
        .where(_one_slip() & (F.col("missing_code") != F.col("suggested_code")))
        .select("relation", "missing_code", "suggested_code")
        .distinct()
    )
    counts = near.groupBy("relation", "missing_code").agg(F.count(F.lit(1)).alias("suggestions"))
    keys = ["relation", "missing_code"]
    return (
        missing.join(counts, keys, "left")
        .join(near, keys, "left")
        .select(*keys, "suggested_code", "child_rows", F.coalesce("suggestions", F.lit(0)).cast("long").alias("suggestions"))
    )
