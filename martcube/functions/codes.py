"""Column expressions for business codes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def normalize_code(c: Column | str) -> Column:
    """Upper case with trailing spaces removed: the form codes are compared in."""
    col = F.col(c) if isinstance(c, str) else c
    return F.upper(F.rtrim(col))


def key_string(*parts: Column | str) -> Column:
    """Key parts joined by '|' (a null part shows as an empty string)."""
    cols = [F.coalesce(F.col(p) if isinstance(p, str) else p, F.lit("")) for p in parts]
    return F.concat_ws("|", *cols)
