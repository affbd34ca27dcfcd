"""Aggregates, reports and analyses against answers worked out by hand from the small warehouse."""

import datetime as dt
from decimal import Decimal

import pytest

from martcube.operators import dense_grid
from martcube.plans import aggregates as agg
from martcube.plans import analyses as an
from martcube.plans import insights, moves
from martcube.plans import reports as rp
from martcube.plans.warehouse import dense_calendar
from tests.small_warehouse import LINES, STORES, small_warehouse

JAN5, JAN6 = dt.date(2024, 1, 5), dt.date(2024, 1, 6)


@pytest.fixture(scope="module")
def wh(spark, tmp_path_factory):
    built = small_warehouse(spark, str(tmp_path_factory.mktemp("small")))
    agg.refresh_aggregates(built)
    return built


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


ANSWERS = {
    "agg_sales_city_month": (lambda w: w.agg_sales_city_month, [(1, 2023, 3, 1, 7), (1, 2024, 1, 9, 44)]),
    "agg_sales_product_month": (
        lambda w: w.agg_sales_product_month,
        [(1, 2024, 1, 3, 30), (1, 2024, 2, 3, 30), (2, 2024, 1, 2, 10), (3, 2024, 1, 4, 4), (4, 2023, 3, 1, 7)],
    ),
    "agg_inventory_city_product": (lambda w: w.agg_inventory_city_product, [(1, 1, 7), (2, 2, 0)]),
    "agg_inventory_store_product": (lambda w: w.agg_inventory_store_product, [(1, 1, 7), (3, 2, 0)]),
    "sales_by_city_day": (
        agg.sales_by_city_day,
        [
            (2023, 3, 1, "A", "City A", 1, 7, "2023-03"),
            (2024, 1, 5, "A", "City A", 3, 25, "2024-01"),
            (2024, 1, 6, "A", "City A", 6, 19, "2024-01"),
        ],
    ),
    "sales_by_product_day": (
        lambda w: agg.sales_by_product_day(w).where("product_code = 'PR1'"),
        [
            (2024, 1, 5, "PR1", "Product PR1", 2, 20, "2024-01"),
            (2024, 1, 6, "PR1", "Product PR1", 1, 10, "2024-01"),
            (2024, 2, 10, "PR1", "Product PR1", 3, 30, "2024-02"),
        ],
    ),
    "inventory_by_day": (
        agg.inventory_by_day,
        [
            (2023, 12, 31, "A", "City A", "ST1", "PR1", 2),
            (2024, 1, 31, "A", "City A", "ST1", "PR1", 5),
            (2024, 1, 31, "B", "City B", "ST3", "PR2", 0),
        ],
    ),
    "store_catalog": (
        rp.store_catalog,
        [
            ("ST1", "City A", None, None, "PR1", "Product PR1", None, None, 10),
            ("ST3", "City B", None, None, "PR2", "Product PR2", None, None, 10),
        ],
    ),
    "customer_orders": (
        lambda w: rp.customer_orders(w, "CU2"),
        [("OR2", "CU2", "Name CU2", JAN6)] * 3,
    ),
    "offices_with_stock": (
        lambda w: rp.offices_with_stock(w, 7),
        [("1 A Street", "City A", None, "ST1", "PR1", "Product PR1", 7)],
    ),
    "order_sourcing": (
        lambda w: rp.order_sourcing(w, "CU2"),
        [
            ("OR2", "CU2", "Name CU2", "PR1", "Product PR1", "ST1", "City A", 7),
            ("OR2", "CU2", "Name CU2", "PR2", "Product PR2", "ST3", "City B", 0),
        ],
    ),
    "customer_location": (lambda w: rp.customer_location(w, "CU3"), [("CU3", "Name CU3", "City C", None)]),
    "city_stock": (
        rp.city_stock,
        [("City A", "PR1", "Product PR1", "ST1", 7), ("City B", "PR2", "Product PR2", "ST3", 0)],
    ),
    "order_details": (
        lambda w: rp.order_details(w, order_code="or3"),
        [("OR3", "CU3", "Name CU3", "PR1", "Product PR1", None, None, 3, 10, 30)],
    ),
    "customer_segments": (
        rp.customer_segments,
        [("CU1", "Name CU1", "both"), ("CU2", "Name CU2", "travel"), ("CU4", "Name CU4", "postal")],
    ),
    "sales_report": (
        lambda w: rp.sales_report(w, "month", customer="cu1"),
        [
            (2023, 3, "City A", "Product PR4", "Name CU1", 1, 7),
            (2024, 1, "City A", "Product PR1", "Name CU1", 2, 20),
            (2024, 1, "City A", "Product PR2", "Name CU1", 1, 5),
        ],
    ),
    "inventory_report_pivot": (
        rp.inventory_report_pivot,
        [
            ("Product PR1", "City A", 7),
            ("Product PR1", "City B", 0),
            ("Product PR2", "City A", 0),
            ("Product PR2", "City B", 0),
        ],
    ),
    "sales_trend": (
        lambda w: an.sales_trend(w, "slice_dice", "month"),
        [(2023, 3, 1, 7, None, 7, None), (2024, 1, 9, 44, 7, 37, Decimal("528.57"))],
    ),
    "top_city_by_sales": (
        lambda w: an.top_city_by_sales(w, "roll_up", "month"),
        [(2023, "City A", 1, 7), (2024, "City A", 9, 44)],
    ),
    "top_city_by_inventory": (
        lambda w: an.top_city_by_inventory(w, "slice_dice", "month"),
        [(2023, 12, "City A", 2), (2024, 1, "City A", 5)],
    ),
    "top_store_by_inventory": (
        lambda w: an.top_store_by_inventory(w, "roll_up", "month"),
        [(2023, "ST1", "City A", 2), (2024, "ST1", "City A", 5)],
    ),
    "pivot_city_month_sales": (
        an.pivot_city_month_sales,
        [("City A", "2023-03", 7), ("City A", "2024-01", 44)],
    ),
    "pivot_product_month_quantity": (
        lambda w: an.pivot_product_month_quantity(w, "PR1"),
        [("PR1", "2024-01", 3), ("PR1", "2024-02", 3)],
    ),
    "pivot_city_product_inventory": (an.pivot_city_product_inventory, [("City A", "PR1", 7), ("City B", "PR2", 0)]),
    "pivot_store_product_inventory": (an.pivot_store_product_inventory, [("ST1", "PR1", 7), ("ST3", "PR2", 0)]),
}


@pytest.mark.parametrize("name", ANSWERS)
def test_answer(wh, name):
    ask, expected = ANSWERS[name]
    assert rows(ask(wh)) == expected


def test_calendar_and_grid(spark):
    days = dense_calendar(spark, dt.date(2024, 2, 28), dt.date(2024, 3, 1)).select("date_key", "day_of_week", "is_weekend")
    assert rows(days) == [(20240228, 4, False), (20240229, 5, False), (20240301, 6, False)]
    left, right = spark.createDataFrame([(1,), (2,)], "a int"), spark.createDataFrame([("x",), ("y",)], "b string")
    assert rows(dense_grid(left, right)) == [(1, "x"), (1, "y"), (2, "x"), (2, "y")]


def test_also_bought(wh, spark, tmp_path):
    found = {tuple(r)[:3]: tuple(r)[3:] for r in insights.also_bought(wh).collect()}
    # PR1 is in three of four orders, PR2 in two of them, PR3 in one; PR4 is bought alone.
    assert found == {
        ("PR1", 1, "PR2"): (2, 2 / 3, pytest.approx(4 / 3)),
        ("PR1", 2, "PR3"): (1, 1 / 3, pytest.approx(4 / 3)),
        ("PR2", 1, "PR1"): (2, 1.0, pytest.approx(4 / 3)),
        ("PR2", 2, "PR3"): (1, 0.5, 2.0),
        ("PR3", 1, "PR2"): (1, 1.0, 2.0),  # a tie: PR2 is in fewer orders than PR1
        ("PR3", 2, "PR1"): (1, 1.0, pytest.approx(4 / 3)),
    }
    lift = {(k[0], k[2]): v[2] for k, v in found.items()}
    assert all(lift[a, b] == lift[b, a] for a, b in lift)
    assert [r.rank for r in insights.also_bought(wh, top=1).collect()] == [1, 1, 1]
    assert insights.also_bought(small_warehouse(spark, str(tmp_path), [])).count() == 0


def test_moved_stores_and_the_cells_they_leave(spark, tmp_path):
    before = small_warehouse(spark, str(tmp_path), LINES + [("OR5", "PR2", 20240307, "CU4", "ST3", 1, 9)])
    agg.refresh_aggregates(before, tables=["agg_sales_city_month"])
    stores, sales = before.dim_store, before.fact_sales
    # ST1 goes to B, where ST3 stays; a line of March then comes in for ST2, which is still in A.
    lines = LINES + [("OR5", "PR2", 20240307, "CU4", "ST3", 1, 9), ("OR6", "PR1", 20230302, "CU1", "ST2", 1, 1)]
    after = small_warehouse(spark, str(tmp_path), lines, stores={**STORES, "ST1": (1, "B")})
    agg.refresh_aggregates(after, "merge", ["agg_sales_city_month"])
    assert rows(moves.store_moves(after, stores, sales)) == [("ST1", "A", "B", 2024, 1, 9, 44)]
    again = small_warehouse(spark, str(tmp_path), lines, stores={**STORES, "ST1": (1, "B"), "ST2": (2, "C")})
    agg.refresh_aggregates(again, "merge", ["agg_sales_city_month"])
    moved = rows(moves.store_moves(again, after.dim_store.where("store_code != 'ST2'").unionByName(stores.where("store_code = 'ST2'")), sales))
    assert moved == [("ST2", "A", "C", None, None, None, None)]  # it had no sales before it moved
