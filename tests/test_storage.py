"""Atomic table commits: readers never see a half-written table."""

import pytest

from martcube.schema import AGG_SALES_CITY_MONTH, FACT_SALES
from martcube.sources import TableStore


def test_overwrite_append_and_uncommitted_folders(spark, scratch):
    store = TableStore(spark, scratch)
    assert not store.exists("t")
    store.overwrite("t", spark.createDataFrame([(1,), (2,)], "x int"))
    store.stage_folder("t", spark.createDataFrame([(99,)], "x int"))  # written, never committed
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2]
    store.append("t", spark.createDataFrame([(3,)], "x int"))
    assert sorted(r.x for r in store.read("t").collect()) == [1, 2, 3]
    store.overwrite("t", spark.createDataFrame([(7,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [7]


def test_empty_tables_keep_their_columns(spark, scratch):
    store = TableStore(spark, scratch)
    assert store.create_empty(AGG_SALES_CITY_MONTH)
    assert not store.create_empty(AGG_SALES_CITY_MONTH)
    df = store.read("agg_sales_city_month")
    assert df.count() == 0 and df.columns == AGG_SALES_CITY_MONTH.names


def test_partitioned_appends_read_back(spark, scratch):
    store = TableStore(spark, scratch)
    rows = [(i, 20240101, 1, 1, None, f"O{i}", 1, None, None, None, 2024 + i % 2) for i in range(4)]
    df = spark.createDataFrame(rows, FACT_SALES.schema)
    store.write_spec(FACT_SALES, df.where("fact_order_id < 2"), mode="append")
    store.write_spec(FACT_SALES, df.where("fact_order_id >= 2"), mode="append")
    assert sorted(r.fact_order_id for r in store.read("fact_sales").collect()) == [0, 1, 2, 3]


def test_missing_table_raises(spark, scratch):
    with pytest.raises(FileNotFoundError):
        TableStore(spark, scratch).read("nope")


def test_removes_only_its_own_staging_folders(spark, scratch):
    store = TableStore(spark, scratch)
    with pytest.raises(ValueError):
        store.remove_own_folder(scratch + "/t")


def test_a_stopped_commit_leaves_the_old_table(spark, scratch):
    store = TableStore(spark, scratch)
    store.overwrite("t", spark.createDataFrame([(1,)], "x int"))
    with open(f"{scratch}/t/_commits/{2:020d}-stopped.tmp", "w"):
        pass  # a writer that was stopped before it wrote its commit
    assert [r.x for r in store.read("t").collect()] == [1]
    store.overwrite("t", spark.createDataFrame([(2,)], "x int"))
    assert [r.x for r in store.read("t").collect()] == [2]


def test_a_write_can_replace_single_partitions(spark, scratch):
    store = TableStore(spark, scratch)
    rows = spark.createDataFrame([(1, 2023), (2, 2024), (3, 2024)], "x int, year int")
    store.overwrite("t", rows, ["year"])
    before = store.folders("t")
    folder = store.read("t", with_folder=True).where("x = 2").first()._folder
    store.append("t", store.read("t", [folder]).where("x != 2"), ["year"], instead_of=[folder])
    assert sorted(r.x for r in store.read("t").collect()) == [1, 3]
    assert set(before) - set(store.folders("t")) == {folder}
