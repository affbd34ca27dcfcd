"""Optional text filters in three dialects.

``like``    - case-insensitive substring where ``%`` matches any run and ``_``
              any one character (SQL LIKE semantics).
``regex``   - case-insensitive (Unicode) regular expression searched anywhere.
``literal`` - case-insensitive plain substring.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def contains_like(c: Column | str, text: str) -> Column:
    pattern = "%" + text.lower().replace("\\", "\\\\") + "%"
    return F.lower(_c(c)).like(pattern)


def contains_regex(c: Column | str, text: str) -> Column:
    return _c(c).rlike("(?iu)" + text)


def contains_literal(c: Column | str, text: str) -> Column:
    return F.lower(_c(c)).contains(text.lower())


MODES = {"like": contains_like, "regex": contains_regex, "literal": contains_literal}


def text_match(c: Column | str, text: str, mode: str = "like") -> Column:
    if mode not in MODES:
        raise ValueError(f"unknown text filter mode {mode!r}")
    return MODES[mode](c, text)
