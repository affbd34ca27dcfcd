"""Integration rules on a made-up extract with every kind of odd row."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martcube.plans.build import build
from martcube.plans.integrate import integrate, integration_stats, read_integration
from martcube.plans.maintenance import integrate_strict
from martcube.plans.warehouse import load_warehouse, sales_fact_by_code
from martcube.sources import TableStore
from tests.fixtures import EXPECTED_QUARANTINE, EXPECTED_STATS, raw_frames, write_extract

LOAD = dt.datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("extract"))
    write_extract(spark, folder)
    return build(spark, folder, root=str(tmp_path_factory.mktemp("warehouse")), loaded_at=LOAD)


def test_quarantine_lists_every_rejected_raw_row(built):
    got = sorted(tuple(r) for r in built.quarantine.select("table_name", "row_key", "reason").collect())
    assert got == EXPECTED_QUARANTINE


def test_counts_per_table(built):
    stats = integration_stats(built.raw, built.integrated, built.quarantine).collect()
    got = {r.table_name: (r.rows_read, r.rows_kept, r.rows_rejected) for r in stats}
    assert got == EXPECTED_STATS


def test_placeholder_city_and_latest_versions(built):
    cities = {r.city_code: (r.city_name, r.office_address, r.state) for r in built.integrated["office"].collect()}
    assert cities["Z"] == ("Z", "chua_cap_nhat", None)
    assert "L" not in cities and cities["B"][0] == "Beta"
    stores = {r.store_code: r.city_code for r in built.integrated["store"].collect()}
    assert stores == {"ST1": "A", "ST2": "A", "ST3": "A", "ST5": "Z"}
    prices = {r.product_code: r.list_price for r in built.integrated["product"].collect()}
    assert prices == {"PR1": D("10.00"), "PR2": D("25.00")}


def test_lines_carry_date_and_customer_of_their_order(built):
    orders = {r.order_code: (r.order_date, r.customer_code) for r in built.integrated["sales_order"].collect()}
    lines = built.integrated["order_line"].collect()
    assert lines and all((r.order_date, r.customer_code) == orders[r.order_code] for r in lines)


def test_customer_types_and_keys(built):
    rows = {r.customer_code: (r.customer_key, r.customer_type) for r in built.wh.dim_customer.collect()}
    assert rows == {"CU1": (1, "both"), "CU2": (2, "travel"), "CU4": (3, "postal")}


def test_sales_fact_assigns_lowest_store_of_home_city(built):
    got = sorted(
        (r.order_code, r.product_code, r.store_code, r.line_total) for r in sales_fact_by_code(built.wh).collect()
    )
    assert got == [
        ("OR1", "PR1", "ST1", D("20.00")),
        ("OR1", "PR2", "ST1", D("20.00")),
        ("OR4", "PR2", None, D("20.00")),
    ]


def test_rerun_changes_nothing(spark, built):
    from martcube.plans.integrate import read_integration
    from martcube.plans.warehouse import load_warehouse

    before = {n: sorted(map(tuple, built.wh.table(n).collect())) for n in ("dim_city", "dim_store", "fact_sales")}
    load_warehouse(built.store, read_integration(built.store))
    after = {n: sorted(map(tuple, built.wh.table(n).collect())) for n in ("dim_city", "dim_store", "fact_sales")}
    assert before == after


def test_strict_integration_writes_nothing_when_rows_break_rules(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    out = {(r.table_name, r.reason): r.rejected_rows for r in integrate_strict(store, raw_frames(spark), LOAD).collect()}
    assert out[("order_line", "orphan")] == 2 and out[("stock", "orphan")] == 2
    assert not store.exists("order_line") and not store.exists("office")


def test_strict_integration_writes_clean_extract(spark, tmp_path):
    raw = raw_frames(spark)
    clean = integrate(raw, LOAD)
    kept_lines = clean.tables["order_line"].count()
    store = TableStore(spark, str(tmp_path))
    # Keep only rows the quarantine does not name: a clean extract.
    good = {n: df for n, df in raw.items()}
    good["office"] = raw["office"].where("city_code <> 'L'")
    good["store"] = raw["store"].where("store_code <> 'ST4'")
    good["product"] = raw["product"].where("length(item_code) <= 20")
    good["stock"] = raw["stock"].where("store_code = 'ST1'")
    good["customer_master"] = raw["customer_master"].where("customer_name IS NOT NULL")
    good["travel_customer"] = raw["travel_customer"].where("cust_code <> 'CU9'")
    good["sales_order"] = raw["sales_order"].where("order_code <> 'OR3'")
    good["order_line"] = raw["order_line"].where(
        "order_code IN ('OR1', 'OR4') AND NOT (order_code = 'OR1' AND quantity = 3)"
    )
    assert integrate_strict(store, good, LOAD).count() == 0
    assert store.read("order_line").count() == kept_lines


def test_customers_of_a_rejected_office_keep_their_orders(spark, tmp_path):
    # Office L is rejected for its long address; customer CU7 and order OR7 are made up to live there.
    more = {
        "customer_master": [("CU7", "Lou", "L", dt.date(2024, 1, 5))],
        "sales_order": [("OR7", dt.date(2024, 1, 5), "CU7")],
        "order_line": [("OR7", "PR1", 1, D("10.00"), dt.datetime(2024, 1, 6, 8))],
    }
    for name, df in raw_frames(spark).items():
        extra = spark.createDataFrame(more.get(name, []), df.schema)
        df.union(extra).coalesce(1).write.parquet(f"{tmp_path}/in/{name}.parquet")
    wh = build(spark, f"{tmp_path}/in", root=f"{tmp_path}/out", loaded_at=LOAD).wh
    home = wh.dim_customer.join(wh.dim_city, "city_key").where("customer_code = 'CU7'").first()
    assert (home["city_code"], home["city_name"]) == ("L", "L")
    line = sales_fact_by_code(wh).where("order_code = 'OR7'").first()
    assert line["customer_code"] == "CU7" and line["store_code"] is None


def test_loaded_lines_stay_when_their_order_moves_to_another_year(spark, tmp_path):
    wh = build(spark, raw_frames(spark), root=str(tmp_path), loaded_at=LOAD, stages=("merge", "load")).wh
    before = sorted(tuple(r) for r in sales_fact_by_code(wh).collect())
    later = read_integration(wh.store)
    later["sales_order"] = later["sales_order"].withColumn("order_date", F.add_months("order_date", 12))
    load_warehouse(wh.store, later)
    assert before and sorted(tuple(r) for r in sales_fact_by_code(wh).collect()) == before
