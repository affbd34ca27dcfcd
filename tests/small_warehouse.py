"""A made-up warehouse small enough to work out answers by hand.

Three cities (A, B, C), three stores, four products and four customers; the
store in B has no sales and C has no store.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

from martcube.plans.warehouse import Warehouse
from martcube.schema import AGGREGATES, WAREHOUSE
from martcube.sources import TableStore

CITIES = {"A": 1, "B": 2, "C": 3}
STORES = {"ST1": (1, "A"), "ST2": (2, "A"), "ST3": (3, "B")}
PRODUCTS = {"PR1": 1, "PR2": 2, "PR3": 3, "PR4": 4}
CUSTOMERS = {"CU1": (1, "A", "both"), "CU2": (2, "A", "travel"), "CU3": (3, "C", "regular"), "CU4": (4, "B", "postal")}
T0 = dt.datetime(2024, 1, 1)

# (order, product, day, customer, store or None, quantity, price)
LINES = [
    ("OR1", "PR1", 20240105, "CU1", "ST1", 2, 10),
    ("OR1", "PR2", 20240105, "CU1", "ST1", 1, 5),
    ("OR2", "PR1", 20240106, "CU2", "ST1", 1, 10),
    ("OR2", "PR2", 20240106, "CU2", "ST1", 1, 5),
    ("OR2", "PR3", 20240106, "CU2", "ST1", 4, 1),
    ("OR3", "PR1", 20240210, "CU3", None, 3, 10),
    ("OR4", "PR4", 20230301, "CU1", "ST1", 1, 7),
]
# (store, product, day, count)
COUNTS = [("ST1", "PR1", 20240131, 5), ("ST1", "PR1", 20231231, 2), ("ST3", "PR2", 20240131, 0)]


def small_warehouse(spark, root: str, lines=LINES, counts=COUNTS, stores=STORES) -> Warehouse:
    """The tables stored under ``root``, with the rows given."""
    store = TableStore(spark, root)

    def put(name, rows):
        spec = {**WAREHOUSE, **AGGREGATES}[name]
        store.write_spec(spec, spark.createDataFrame(rows, spec.schema))

    put("dim_city", [(k, c, f"City {c}", None, f"1 {c} Street") for c, k in CITIES.items()])
    put("dim_store", [(k, s, None, CITIES[c]) for s, (k, c) in stores.items()])
    put("dim_product", [(k, p, f"Product {p}", None, None, D("10.00")) for p, k in PRODUCTS.items()])
    put("dim_customer", [(k, c, f"Name {c}", CITIES[city], None, kind) for c, (k, city, kind) in CUSTOMERS.items()])
    put(
        "fact_sales",
        [
            (i, day, CUSTOMERS[c][0], PRODUCTS[p], s and stores[s][0], o, n, D(price), D(n * price), T0, day // 10000)
            for i, (o, p, day, c, s, n, price) in enumerate(lines, 1)
        ],
    )
    put(
        "fact_inventory",
        [(i, day, stores[s][0], PRODUCTS[p], n, T0, day // 10000) for i, (s, p, day, n) in enumerate(counts, 1)],
    )
    return Warehouse(store)
