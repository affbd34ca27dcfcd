"""Calendar expressions: date keys, date parts and period labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: Column | str) -> Column:
    """Date or timestamp as the integer yyyymmdd."""
    d = F.to_date(_c(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def key_year(k: Column | str) -> Column:
    """Year of a yyyymmdd key, without a calendar lookup."""
    return (_c(k) / 10000).cast("int")


def key_month(k: Column | str) -> Column:
    return ((_c(k) / 100).cast("int") % 100).cast("int")


def key_day(k: Column | str) -> Column:
    return (_c(k) % 100).cast("int")


def key_to_date(k: Column | str) -> Column:
    return F.make_date(key_year(k), key_month(k), key_day(k))


def date_parts(c: Column | str) -> list[Column]:
    """The calendar columns of a date dimension row for ``c``.

    day_of_week counts Sunday = 1 through Saturday = 7; weekend is Saturday or Sunday.
    """
    d = F.to_date(_c(c))
    dow = F.dayofweek(d)
    return [
        date_key(d).alias("date_key"),
        d.alias("full_date"),
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.alias("day_of_week"),
        dow.isin(1, 7).alias("is_weekend"),
    ]


def period_label(year: Column | str, month: Column | str) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.format_string("%04d-%02d", _c(year), _c(month))


def ntz_literal(value) -> Column:
    """A timestamp without zone built from its text, so the session time zone
    plays no part (a Python datetime literal would be shifted by it)."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
