"""Column expressions shared by operators over documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def content(text: str) -> Column:
    """The text, null counting as empty."""
    return F.coalesce(F.col(text), F.lit(""))


def document_key(id: str, text: str) -> Column:
    """The id as a long; a row without one gets a negative number made from its text."""
    return F.coalesce(F.col(id).cast("long"), -F.abs(F.xxhash64(content(text)) % (1 << 62)) - 1)
