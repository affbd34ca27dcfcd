"""Physical plans: no Python UDF anywhere, no cartesian product outside the
dense stock grid, code filters reach the Parquet scan, and the approximate
distinct count stays within its error bound."""

import datetime as dt
import os
from decimal import Decimal as D

import pytest

from martcube import jobs
from martcube.plans import analyses, checks, reports
from martcube.plans.build import build, shared_build
from tests.fixtures import raw_frames
from tests.helpers import duck_rows


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


READ_ONLY = [
    "top_city_by_sales_monthly",
    "sales_trend_monthly",
    "top_product_yearly",
    "top_store_by_inventory_monthly",
    "pivot_city_month_sales",
    "sales_report_yearly",
    "sales_report_pivot",
    "inventory_report",
    "order_details",
    "order_sourcing",
    "stores_for_customer",
    "customer_segments_page",
    "approx_customers_by_city_month",
    "check_unique_keys",
    "check_foreign_keys",
    "check_row_rules",
]


@pytest.mark.parametrize("name", READ_ONLY)
def test_no_python_udf_or_cartesian(spark, data_root, name):
    plan = _plan(getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "CartesianProduct",
                   "BroadcastNestedLoopJoin"):
        assert marker not in plan, f"{name}: {marker}"


def test_code_filter_is_pushed_to_the_scan(spark, data_root):
    wh = shared_build(spark, os.path.join(data_root, "sf0.001")).wh
    df = reports.order_details(wh, customer_code="cu000000001 ")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(customer_code,CU000000001)" in plan


@pytest.mark.parametrize(
    "name, unread",
    [
        ("inventory_report", "fact_inventory"),
        ("inventory_report_pivot", "fact_inventory"),
        ("top_product_monthly", "fact_sales"),
        ("pivot_product_month_quantity", "fact_sales"),
        ("sales_report_pivot", "dim_customer"),
        ("top_store_by_inventory_monthly", "dim_product"),
    ],
)
def test_answers_come_from_the_smallest_tables(spark, data_root, name, unread):
    df = getattr(jobs, name)(spark, os.path.join(data_root, "sf0.001"))
    assert not [f for f in df.inputFiles() if f"/{unread}/" in f]


def test_made_up_extract_as_dataframes(spark):
    """Hand-worked answers over the made-up extract, which is passed as DataFrames."""
    wh = build(spark, raw_frames(spark)).wh
    rows = [tuple(r) for r in reports.inventory_report(wh).collect()]
    assert rows == [("Alpha", "ST1", "Bag", 0)]
    rows = {tuple(r) for r in analyses.top_product(wh, "slice_dice", "month").collect()}
    assert rows == {(2024, 1, "PR1", "Bag", 2, D("20.00")), (2024, 3, "PR2", "Box", 4, D("20.00"))}
    rows = {tuple(r) for r in reports.stores_for_customer(wh).collect()}
    assert rows == {("CU1", "Ann", "PR1", dt.date(2024, 1, 5), "ST1", "Alpha", "111")}
    rows = {tuple(r) for r in reports.sales_report_pivot(wh, customer="ann").collect()}
    assert rows == {("Bag", "Alpha", D("20.00")), ("Box", "Alpha", D("20.00"))}
    missing = {tuple(r) for r in checks.check_foreign_keys(raw_frames(spark)).where("relation like 'order_line%'").collect()}
    assert missing == {("order_line.order_code", "OR9", 1)}


def test_drilling_takes_a_city_name_as_plain_text(spark):
    wh = build(spark, raw_frames(spark)).wh
    assert analyses.drill(wh, "top_city_by_sales", city_name="Alpha").count() == 1
    assert analyses.drill(wh, "top_city_by_sales", city_name="Al(.*").count() == 0


def test_approximate_customers_within_bound(spark, data_root):
    source_dir = os.path.join(data_root, "sf0.01")
    got = {(r.city_code, r.year, r.month): r.customers for r in jobs.approx_customers_by_city_month(spark, source_dir).collect()}
    views = (reports.__file__.rsplit("/", 1)[0] + "/sql/warehouse_views.sql")
    sql = "WITH " + open(views).read() + (
        " SELECT store_city_code, year, month, count(DISTINCT customer_code) FROM w_sales_store GROUP BY ALL"
    )
    _, rows = duck_rows(source_dir, sql)
    exact = {(a, b, c): n for a, b, c, n in rows}
    assert got.keys() == exact.keys()
    for k, n in exact.items():
        if n < 100:
            assert got[k] == n
        assert abs(got[k] - n) <= 0.05 * n
