"""Column expressions: codes, calendar, measures and text filters."""

from martcube.functions.codes import key_string, normalize_code
from martcube.functions.dates import (
    date_key,
    date_parts,
    key_day,
    key_month,
    key_to_date,
    key_year,
    ntz_literal,
    period_label,
)
from martcube.functions.measures import (
    CUSTOMER_TYPE_RANK,
    customer_type,
    customer_type_rank,
    line_total,
)
from martcube.functions.text import text_match

__all__ = [
    "CUSTOMER_TYPE_RANK",
    "customer_type",
    "customer_type_rank",
    "date_key",
    "date_parts",
    "key_day",
    "key_month",
    "key_string",
    "key_to_date",
    "key_year",
    "line_total",
    "normalize_code",
    "ntz_literal",
    "period_label",
    "text_match",
]
