"""Stream loads: out-of-order versions, repeats and a restart end with the
same facts as the batch load of the same rows."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from martcube.plans.integrate import read_integration, run_integration
from martcube.plans.warehouse import Warehouse, inventory_fact_by_code, load_warehouse, sales_fact_by_code
from martcube.schema import RAW
from martcube.sources import TableStore
from martcube.streaming.loaders import OrderLineBatches, StockBatches, read_stream, run_stream
from tests.fixtures import RAW_ROWS, T1, T2, raw_frames

LOAD = dt.datetime(2025, 1, 1)


def _warehouse_without(spark, root, table):
    raw = raw_frames(spark)
    raw[table] = raw[table].limit(0)
    store = TableStore(spark, root)
    run_integration(store, raw, LOAD)
    load_warehouse(store, read_integration(store))
    return store


def _arrive(spark, folder, table, rows, n):
    spark.createDataFrame(rows, RAW[table].schema).coalesce(1).write.parquet(f"{folder}/arrival{n}")


def test_order_lines_any_arrival_order_and_restart(spark, tmp_path):
    store = _warehouse_without(spark, str(tmp_path / "wh"), "order_line")
    folder, checkpoint = str(tmp_path / "in"), str(tmp_path / "ck")
    handler = OrderLineBatches(store, update_city_day=True)
    lines = RAW_ROWS["order_line"]
    # First run: the later version of OR1/PR1 arrives before the earlier one.
    _arrive(spark, folder, "order_line", [lines[1], lines[2], lines[3]], 0)
    _arrive(spark, folder, "order_line", [lines[5]], 1)
    run_stream(read_stream(spark, f"{folder}/arrival*/*.parquet", "order_line", 1), handler, checkpoint).awaitTermination()
    # Restart: the earlier version, an exact repeat and two orphans arrive.
    _arrive(spark, folder, "order_line", [lines[0], lines[4], lines[6], lines[7]], 2)
    run_stream(read_stream(spark, f"{folder}/arrival*/*.parquet", "order_line", 1), handler, checkpoint).awaitTermination()

    wh = Warehouse(store)
    got = sorted((r.order_code, r.product_code, r.quantity, r.store_code) for r in sales_fact_by_code(wh).collect())
    assert got == [("OR1", "PR1", 2, "ST1"), ("OR1", "PR2", 1, "ST1"), ("OR4", "PR2", 4, None)]
    reasons = sorted(
        (r.row_key, r.reason, r.recorded_at)
        for r in store.read("quarantine").where("table_name = 'order_line'").collect()
    )
    assert reasons == [
        ("OR1|PR1", "duplicate_key", T2),
        ("OR2|PR2", "bad_value", T1),
        ("OR3|PR1", "orphan", T1),
        ("OR9|PR1", "orphan", T1),
    ]
    cells = [(r.year, r.month, r.day, r.total_quantity, r.total_sales) for r in wh.agg_sales_city_day.collect()]
    assert cells == [(2024, 1, 5, 3, D("40.00"))]


def test_stock_counts_stream(spark, tmp_path):
    store = _warehouse_without(spark, str(tmp_path / "wh"), "stock")
    folder, checkpoint = str(tmp_path / "in"), str(tmp_path / "ck")
    rows = RAW_ROWS["stock"]
    _arrive(spark, folder, "stock", rows[:3], 0)
    _arrive(spark, folder, "stock", rows[3:] + rows[:1], 1)
    run_stream(read_stream(spark, f"{folder}/arrival*/*.parquet", "stock", 1), StockBatches(store), checkpoint).awaitTermination()
    got = [tuple(r) for r in inventory_fact_by_code(Warehouse(store)).collect()]
    assert got == [(dt.date(2024, 1, 31), "ST1", "PR1", 0)]
    assert store.read("dim_date").where("date_key = 20240131").count() == 1
    reasons = sorted(r.reason for r in store.read("quarantine").where("table_name = 'stock'").collect())
    assert reasons == ["bad_value", "orphan", "orphan"]


def _line(order, product, quantity, recorded_at):
    return (order, product, quantity, D("10.00"), recorded_at)


def test_orphan_versions_in_separate_batches(spark, tmp_path):
    """Only the earliest version of a pair without an order is an orphan, as in the batch load."""
    store = _warehouse_without(spark, str(tmp_path / "wh"), "order_line")
    handler = OrderLineBatches(store)
    schema = RAW["order_line"].schema
    handler(spark.createDataFrame([_line("OR9", "PR1", 1, T2), _line("OR9", "PR2", 1, T1)], schema), 0)
    handler(spark.createDataFrame([_line("OR9", "PR1", 2, T1), _line("OR9", "PR2", 2, T2)], schema), 1)
    rows = store.read("quarantine").where("table_name = 'order_line'").collect()
    assert sorted((r.row_key, r.recorded_at, r.reason) for r in rows) == [
        ("OR9|PR1", T1, "orphan"),
        ("OR9|PR1", T2, "duplicate_key"),
        ("OR9|PR2", T1, "orphan"),
        ("OR9|PR2", T2, "duplicate_key"),
    ]


def test_latest_count_of_a_day_stays_and_replays_change_nothing(spark, tmp_path):
    store = _warehouse_without(spark, str(tmp_path / "wh"), "stock")
    counts, lines = StockBatches(store), OrderLineBatches(store)
    morning, noon, evening = (dt.datetime(2024, 1, 31, hour) for hour in (8, 12, 20))
    batches = [
        spark.createDataFrame([("ST1", "PR1", quantity, at), ("ST9", "PR1", 1, at)], RAW["stock"].schema)
        for quantity, at in ((5, noon), (7, evening), (3, morning))
    ]
    orphan = spark.createDataFrame([_line("OR9", "PR1", 1, T1)], RAW["order_line"].schema)
    for number, batch in enumerate(batches):
        counts(batch, number)
        lines(orphan.where(F.lit(number == 0)), number)
    counts(batches[2], 2)
    lines(orphan, 0)
    assert [r.quantity for r in inventory_fact_by_code(Warehouse(store)).collect()] == [7]
    reasons = store.read("quarantine").where("row_key LIKE 'ST9%' OR row_key = 'OR9|PR1'").groupBy("table_name").count()
    # One row each for the orphan that the warehouse load had and the one that the stream brought.
    assert {r[0]: r[1] for r in reasons.collect()} == {"stock": 3, "order_line": 2}
    ids = [r[0] for r in Warehouse(store).fact_sales.select("fact_order_id").collect()]
    assert len(ids) == len(set(ids))


def test_a_batch_of_lines_is_read_for_its_lines_and_its_broken_rows_only(spark, tmp_path):
    store = _warehouse_without(spark, str(tmp_path / "wh"), "order_line")
    read = spark.sparkContext.accumulator(0)

    def seen(batches):
        for rows in batches:
            read.add(rows.num_rows)
            yield rows

    lines = RAW_ROWS["order_line"]
    batch = spark.createDataFrame(lines, RAW["order_line"].schema)
    OrderLineBatches(store)(batch.mapInArrow(seen, RAW["order_line"].schema), 0)
    assert len(lines) <= read.value <= 2 * len(lines)


def test_a_batch_reads_the_loaded_lines_of_its_years_once_to_compare_them(spark, tmp_path, monkeypatch):
    store = _warehouse_without(spark, str(tmp_path / "wh"), "order_line")
    schema = RAW["order_line"].schema
    handler = OrderLineBatches(store)
    handler(spark.createDataFrame([_line("OR1", "PR1", 2, T2), _line("OR1", "PR2", 1, T1)], schema), 0)
    wanted = []
    read = TableStore.read
    monkeypatch.setattr(
        TableStore, "read", lambda self, name, *a, **b: wanted.append((name, a, b)) or read(self, name, *a, **b)
    )
    handler(spark.createDataFrame([_line("OR1", "PR1", 3, T1)], schema), 1)
    whole = [1 for name, folders, _ in wanted if name == "fact_sales" and not folders]
    assert len(whole) == 1
    got = sorted((r.product_code, r.quantity) for r in sales_fact_by_code(Warehouse(store)).collect())
    assert got == [("PR1", 3), ("PR2", 1)]
