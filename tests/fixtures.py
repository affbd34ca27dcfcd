"""A small made-up extract that touches every integration rule.

Codes, names and amounts are invented for the tests.  Odd rows on purpose:
lower case codes and trailing spaces, exact repeats, an over-long address
and code, nulls, a negative count, a zero quantity, a later version of an
order line, orphans at every level, a store that moved city and a customer
city without an office.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from martcube.schema import RAW

T0 = dt.datetime(2023, 1, 10, 9, 0, 0)
T1 = dt.datetime(2024, 1, 6, 8, 0, 0)
T2 = dt.datetime(2024, 2, 1, 8, 0, 0)
SNAP = dt.datetime(2024, 1, 31, 20, 0, 0)
D1 = dt.date(2024, 1, 5)
D2 = dt.date(2024, 1, 6)
D3 = dt.date(2024, 3, 1)
LONG_CODE = "PR3" + "X" * 20

RAW_ROWS = {
    "office": [
        ("A", "Alpha", "1 Alpha Street", "North", T0),
        ("b ", "Beta", "2 Beta Street", None, T0),
        ("L", "Longville", "x" * 301, None, T0),
    ],
    "store": [
        ("ST1", "A", "111", T0),
        ("st2", "a", None, T0),
        ("ST3", "B", "333", T0),
        ("ST3", "A", "333", T1),
        ("ST4", "Q", "444", T0),
        ("ST5", "Z", "555", T0),
    ],
    "product": [
        ("PR1", "Bag", None, None, D("10.00"), T0),
        ("PR2", "Box", "L", D("1.50"), D("20.00"), T0),
        ("PR2", "Box", "L", D("1.50"), D("25.00"), T1),
        (LONG_CODE, "Cup", None, None, D("5.00"), T0),
    ],
    "stock": [
        ("ST1", "PR1", 0, SNAP),
        ("ST1", "PR1", 0, SNAP),
        ("ST2", "PR1", -1, SNAP),
        ("ST2", "PR9", 5, SNAP),
        ("ST4", "PR1", 5, SNAP),
    ],
    "customer_master": [
        ("CU1", "Ann", "A", D1),
        ("CU1", "Ann", "A", D1),
        ("cu2 ", "Bob", "z", D1),
        ("CU3", None, "A", D1),
        ("CU4", "Dee", "B", D1),
    ],
    "travel_customer": [("CU1", "Guide 1", T0), ("CU2", "Guide 2", T0), ("CU9", "Guide 9", T0)],
    "postal_customer": [("CU1", "Box 1", T0), ("CU4", "Box 4", T0)],
    "sales_order": [
        ("OR1", D1, "CU1"),
        ("OR1", D1, "CU1"),
        ("OR2", D2, "cu2"),
        ("OR3", D2, "CU3"),
        ("OR4", D3, "CU4"),
    ],
    "order_line": [
        ("OR1", "PR1", 2, D("10.00"), T1),
        ("OR1", "pr1 ", 3, D("10.00"), T2),
        ("OR1", "PR2", 1, D("20.00"), T1),
        ("OR2", "PR2", 0, D("20.00"), T1),
        ("OR3", "PR1", 1, D("10.00"), T1),
        ("OR4", "PR2", 4, D("5.00"), T1),
        ("OR4", "PR2", 4, D("5.00"), T1),
        ("OR9", "PR1", 1, D("1.00"), T1),
    ],
}

EXPECTED_QUARANTINE = sorted(
    [
        ("office", "L", "too_long"),
        ("store", "ST4", "orphan"),
        ("product", LONG_CODE, "too_long"),
        ("stock", "ST2|PR1|2024-01-31", "bad_value"),
        ("stock", "ST2|PR9|2024-01-31", "orphan"),
        ("stock", "ST4|PR1|2024-01-31", "orphan"),
        ("customer_master", "CU3", "missing_value"),
        ("travel_customer", "CU9", "orphan"),
        ("sales_order", "OR3", "orphan"),
        ("order_line", "OR1|PR1", "duplicate_key"),
        ("order_line", "OR2|PR2", "bad_value"),
        ("order_line", "OR3|PR1", "orphan"),
        ("order_line", "OR9|PR1", "orphan"),
    ]
)

# table -> (rows_read, rows_kept, rows_rejected)
EXPECTED_STATS = {
    "office": (3, 3, 1),
    "store": (6, 4, 1),
    "product": (4, 2, 1),
    "stock": (5, 1, 3),
    "customer_master": (5, 3, 1),
    "travel_customer": (3, 2, 1),
    "postal_customer": (2, 2, 0),
    "sales_order": (5, 3, 1),
    "order_line": (8, 3, 4),
}


def raw_frames(spark) -> dict:
    return {n: spark.createDataFrame(rows, RAW[n].schema) for n, rows in RAW_ROWS.items()}


def write_extract(spark, folder: str) -> str:
    """Write the made-up extract as ``<folder>/<table>.parquet``."""
    for name, df in raw_frames(spark).items():
        df.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder
