"""Dated sales, corrections, stock allocation, forecasts, order values and code repairs on made-up rows."""

import datetime as dt
import random
from decimal import Decimal as D

from pyspark.sql import functions as F

from martcube.plans.aggregates import refresh_aggregates
from martcube.plans.allocation import allocate_stock
from martcube.plans.build import shared_build
from martcube.plans.corrections import post_corrections
from martcube.plans.forecast import forecast_demand
from martcube.plans.history import load_dated_sales
from martcube.plans.repairs import suggest_code_repairs
from martcube.plans.spread import order_value_spread
from martcube.schema import RAW
from martcube.sources import TableStore
from tests.fixtures import RAW_ROWS, raw_frames
from tests.small_warehouse import small_warehouse


def test_no_unit_is_given_twice(spark, tmp_path):
    counts = [
        ("ST1", "PR1", 20231231, 9),  # replaced by the later count
        ("ST1", "PR1", 20240131, 5),
        ("ST2", "PR1", 20240115, 4),
        ("ST1", "PR2", 20240131, 0),
    ]
    lines = [
        ("OR0", "PR1", 20240131, "CU1", "ST1", 9, 1),  # not after the last count
        ("OR1", "PR1", 20240201, "CU1", "ST1", 3, 1),
        ("OR2", "PR1", 20240202, "CU2", "ST1", 4, 1),
        ("OR3", "PR1", 20240203, "CU1", "ST1", 6, 1),
        ("OR4", "PR2", 20240203, "CU1", "ST1", 2, 1),
        ("OR5", "PR3", 20240203, "CU1", "ST1", 1, 1),  # never counted in the city
        ("OR6", "PR1", 20240203, "CU4", "ST3", 1, 1),  # its city has not counted the product
    ]
    found = allocate_stock(small_warehouse(spark, str(tmp_path), lines, counts)).collect()
    assert {(r.order_code, r.product_code, r.store_code, r.city_code, r.quantity) for r in found} == {
        ("OR1", "PR1", "ST1", "A", 3),
        ("OR2", "PR1", "ST1", "A", 2),
        ("OR2", "PR1", "ST2", "A", 2),
        ("OR3", "PR1", "ST2", "A", 2),
        ("OR3", "PR1", None, "A", 4),
        ("OR4", "PR2", None, "A", 2),
    }
    assert len(found) == 6


def test_lines_keep_what_held_on_their_day(spark, tmp_path):
    wh = small_warehouse(spark, str(tmp_path / "warehouse"))
    listings = spark.createDataFrame(
        [
            ("ST1", "B", dt.date(2023, 12, 31)),
            ("ST2", "A", dt.date(2023, 12, 31)),
            ("ST0", "A", dt.date(2023, 12, 31)),  # unknown to the warehouse
            ("ST1", "A", dt.date(2024, 1, 10)),
            ("ST2", "A", dt.date(2024, 1, 10)),
        ],
        "store_code string, city_code string, listed_on date",
    )
    members = "customer_code string, created_at timestamp_ntz"
    subtypes = {
        "travel_customer": spark.createDataFrame(
            [("CU1", dt.datetime(2024, 1, 5, 23)), ("CU2", dt.datetime(2024, 1, 7))], members
        ),
        "postal_customer": spark.createDataFrame([("CU1", dt.datetime(2023, 6, 1))], members),
    }
    versions = [
        ("pr1", "Bag", None, None, D(price), dt.datetime(2024, month, 6)) for month, price in ((1, 10), (2, 12), (3, 15))
    ]
    store = TableStore(spark, str(tmp_path / "dated"))
    dated = load_dated_sales(store, wh, subtypes, spark.createDataFrame(versions, RAW["product"].schema), listings)
    found = {(r.order_code, r.product_code): (r.store_code, r.customer_type, r.list_price) for r in dated.collect()}
    assert len(found) == 7
    assert found["OR1", "PR1"] == ("ST2", "both", 10)  # half way between the directories: the earlier counts
    assert found["OR2", "PR1"] == ("ST1", "regular", 10)
    assert found["OR3", "PR1"] == (None, "regular", 12)
    assert found["OR4", "PR4"] == ("ST2", "regular", None)
    for name, code in (
        ("history_store_city", "store_code"),
        ("history_customer_type", "customer_code"),
        ("history_list_price", "product_code"),
    ):
        versions = sorted((r[code], r.valid_from, r.valid_to) for r in store.read(name).collect())
        for (a, _, until), (b, since, _) in zip(versions, versions[1:]):
            assert a != b or since == until + dt.timedelta(days=1), name


def test_spread_of_order_values(spark, tmp_path):
    rng = random.Random(2)
    lines, values = [], {}
    for i in range(6000):
        order, day = f"OR{i:05}", rng.choice([20230105, 20230106, 20230208, 20240101])
        customer = rng.choice(["CU1", "CU1", "CU3"])
        prices = [int(rng.lognormvariate(4, 2)) for _ in range(rng.randint(1, 2))]
        lines += [(order, f"PR{n}", day, customer, None, 1, price) for n, price in enumerate(prices, 1)]
        for key in (("month", day // 10000, day // 100 % 100), ("year", day // 10000, None), ("all", None, None)):
            values.setdefault((*key, {"CU1": "A", "CU3": "C"}[customer]), []).append(sum(prices))
    wh = small_warehouse(spark, str(tmp_path / "warehouse"), lines)
    found = order_value_spread(wh, TableStore(spark, str(tmp_path / "spread"))).collect()
    assert {(r.time_level, r.year, r.month, r.city_code) for r in found} == values.keys()
    for r in found:
        own = values[r.time_level, r.year, r.month, r.city_code]
        assert (r.orders, r.min_value, r.max_value) == (len(own), min(own), max(own))
        assert r.min_value <= r.p10 <= r.p50 <= r.p90 <= r.max_value
        for share, value in ((0.1, r.p10), (0.5, r.p50), (0.9, r.p90)):
            assert sum(v <= value for v in own) >= (share - 0.01) * len(own)
            assert sum(v < value for v in own) <= (share + 0.01) * len(own)


def one_slip(a, b):
    """Whether one character replaced, inserted, left out or swapped with its neighbour turns a into b."""
    changed = {a[:i] + a[i + 1 :] for i in range(len(a))}
    changed |= {a[:i] + a[i + 1] + a[i] + a[i + 2 :] for i in range(len(a) - 1)}
    for c in set(b):
        changed |= {a[:i] + c + a[i:] for i in range(len(a) + 1)} | {a[:i] + c + a[i + 1 :] for i in range(len(a))}
    return a != b and b in changed


def test_repairs_are_all_codes_one_slip_away(spark):
    rng = random.Random(5)
    codes = sorted({"".join(rng.choice("AB1É") for _ in range(rng.randint(1, 5))) for _ in range(150)})
    existing, missing = codes[::2], codes[1::2] + ["QQQQQQ"]
    raw = raw_frames(spark)
    office, store = RAW_ROWS["office"][0], RAW_ROWS["store"][0]
    raw["office"] = spark.createDataFrame([(c.lower() + " ", *office[1:]) for c in existing], RAW["office"].schema)
    raw["store"] = spark.createDataFrame([(store[0], c, *store[2:]) for c in missing * 2], RAW["store"].schema)
    found = suggest_code_repairs(raw).where("relation = 'store.city_code'").collect()
    expected = set()
    for m in missing:
        near = [e for e in existing if one_slip(m, e)]
        expected |= {(m, e, 2, len(near)) for e in near or [None]}
    assert {(r.missing_code, r.suggested_code, r.child_rows, r.suggestions) for r in found} == expected
    assert len(found) == len(expected)


def test_corrections_add_up_to_the_latest_version(spark, tmp_path):
    wh = small_warehouse(spark, str(tmp_path / "warehouse"))
    t = [dt.datetime(2024, 3, day) for day in range(1, 5)]
    lines = [
        ("or1 ", "pr1", 2, D("10.00"), dt.datetime(2024, 1, 1)),  # the version that was loaded
        ("OR1", "PR1", 5, D("10.00"), t[0]),
        ("OR1", "PR1", 5, D("10.00"), t[0]),
        ("OR1", "PR1", 6, D("1.00"), t[0]),
        ("OR1", "PR1", 0, D("10.00"), t[1]),  # breaks a rule
        ("OR1", "PR1", 4, D("9.00"), t[2]),
        ("OR3", "PR1", 3, D("10.00"), t[3]),  # changes nothing
        ("OR8", "PR1", 3, D("10.00"), t[3]),  # not in the fact
    ]
    raw = spark.createDataFrame(lines, RAW["order_line"].schema)
    store = TableStore(spark, str(tmp_path / "posted"))
    expected = [
        ("OR1", "PR1", t[0], "CU1", "ST1", dt.date(2024, 1, 5), 3, D("30.00")),
        ("OR1", "PR1", t[2], "CU1", "ST1", dt.date(2024, 1, 5), -1, D("-14.00")),
        ("OR3", "PR1", t[3], "CU3", None, dt.date(2024, 2, 10), 0, D("0.00")),
    ]
    post_corrections(store, wh, raw.where(F.col("recorded_at") < F.lit("2024-03-02").cast("timestamp_ntz")))
    for _ in range(2):
        assert sorted(tuple(r) for r in post_corrections(store, wh, raw).collect()) == expected


def test_forecast_learns_from_the_past_only(spark, tmp_path):
    lines = [
        (f"OR{year}{month}", product, year * 10000 + month * 100 + 1, "CU1", "ST1", units * (2 if month == 12 else 1), 1)
        for year in (2022, 2023)
        for month in (6, 12)
        for product, units in (("PR1", 30), ("PR2", 10))
    ] + [("OR19", "PR3", 20190101, "CU1", "ST1", 50, 1)]
    later = [("OR24", "PR1", 20240601, "CU1", "ST1", 99, 1), ("OR25", "PR4", 20240601, "CU1", "ST1", 9, 1)]
    wh = small_warehouse(spark, str(tmp_path), lines + later)
    refresh_aggregates(wh, tables=["agg_sales_product_month"])
    found = {(r.product_code, r.month): (round(r.forecast_quantity, 6), r.actual_quantity)
             for r in forecast_demand(wh, dt.date(2024, 1, 1)).collect()}
    assert len(found) == 36
    assert found["PR1", 6] == (30, 99) and found["PR1", 12] == (60, 0) and found["PR2", 12] == (20, 0)
    assert found["PR1", 1] == (0, 0) and found["PR3", 6] == (0, 0)


def test_forecast_beats_repeating_last_year(spark, data_root):
    wh = shared_build(spark, f"{data_root}/sf0.001").wh
    rows = forecast_demand(wh, dt.date(2024, 1, 1)).collect()
    sales = {(r.product_code, r.month): r.total_quantity for r in
             wh.agg_sales_product_month.where("year = 2023").join(wh.dim_product, "product_key").collect()}
    missed = sum(abs(r.forecast_quantity - r.actual_quantity) for r in rows)
    assert missed < 0.9 * sum(abs(sales.get((r.product_code, r.month), 0) - r.actual_quantity) for r in rows)
    assert 0.6 < sum(r.forecast_quantity for r in rows) / sum(r.actual_quantity for r in rows) < 1.4
