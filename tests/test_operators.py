"""Operators on small frames built in the tests, with odd rows."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from martcube.functions import customer_type, date_parts, period_label, text_match
from martcube.operators import (
    MigrationStateError,
    assign_keys,
    earliest_per_key,
    insert_missing,
    latest_per_key,
    migrate_columns,
    paginate,
    replace_where,
    has_parent,
    ranked_versions,
    split_first_per_key,
    upsert,
)


def test_assign_keys_laws(spark):
    codes = spark.createDataFrame([(c,) for c in ["C", "A", "B", "A", None]], "code string")
    first = assign_keys(codes, "code", "key", num_partitions=3)
    assert sorted(map(tuple, first.collect())) == [("A", 1), ("B", 2), ("C", 3)]
    more = spark.createDataFrame([(c,) for c in ["D", "AA", "B", "Z", "E"]], "code string")
    second = dict(map(tuple, assign_keys(more, "code", "key", existing=first, num_partitions=4).collect()))
    assert {k: second[k] for k in "ABC"} == {"A": 1, "B": 2, "C": 3}
    assert sorted(second.values()) == list(range(1, 8))
    assert [c for c, _ in sorted(second.items(), key=lambda kv: kv[1])][3:] == ["AA", "D", "E", "Z"]
    again = assign_keys(more, "code", "key", existing=spark.createDataFrame(list(second.items()), "code string, key long"))
    assert dict(map(tuple, again.collect())) == second


def test_latest_and_earliest_per_key(spark):
    df = spark.createDataFrame(
        [("a", 1, "x"), ("a", 3, "y"), ("b", 2, "z"), ("a", 3, "y")], "k string, recorded_at int, v string"
    )
    assert sorted(map(tuple, latest_per_key(df, ["k"]).collect())) == [("a", 3, "y"), ("b", 2, "z")]
    assert sorted(map(tuple, earliest_per_key(df, ["k"]).collect())) == [("a", 1, "x"), ("b", 2, "z")]


def test_split_first_per_key_keeps_nulls_apart(spark):
    df = spark.createDataFrame(
        [("a", 1, None, 2), ("a", 2, "y", 1), ("b", 1, None, 1)], "k string, recorded_at int, v string, n long"
    )
    kept, later = split_first_per_key(df, ["k"], ["recorded_at"], ignore=["n"])
    assert sorted(map(tuple, kept.collect())) == [("a", 1, None, 2), ("b", 1, None, 1)]
    assert [tuple(r) for r in later.collect()] == [("a", 2, "y", 1)]


def test_upsert_insert_and_replace(spark):
    target = spark.createDataFrame([("a", 1, "old"), ("b", 2, "keep")], "k string, v int, s string")
    source = spark.createDataFrame([("a", None, "new"), ("c", 3, "add")], "k string, v int, s string")
    assert sorted(map(tuple, upsert(target, source, ["k"]).collect())) == [
        ("a", None, "new"), ("b", 2, "keep"), ("c", 3, "add")
    ]
    assert sorted(map(tuple, insert_missing(target, source, ["k"]).collect())) == [
        ("a", 1, "old"), ("b", 2, "keep"), ("c", 3, "add")
    ]
    rows = spark.createDataFrame([("a9", 9, "slice")], "k string, v int, s string")
    replaced = replace_where(target, rows, F.col("k").startswith("a"))
    assert sorted(map(tuple, replaced.collect())) == [("a9", 9, "slice"), ("b", 2, "keep")]


def test_paginate_clamps_to_last_page(spark):
    df = spark.createDataFrame([(i, f"c{i:03d}") for i in range(1, 251)], "n int, code string")
    page = paginate(df, [F.col("code")], page=9, page_size=100).collect()
    assert [r.position for r in page] == list(range(201, 251))
    assert {(r.total_rows, r.total_pages) for r in page} == {(250, 3)}
    empty = paginate(df.limit(0), [F.col("code")], page=1, page_size=10)
    assert empty.count() == 0 and "total_pages" in empty.columns
    with pytest.raises(ValueError):
        paginate(df, [F.col("code")], page=0)


def test_migrate_columns_states(spark):
    old = spark.createDataFrame([("a", 1), ("a", 1)], "cust_code string, n int")
    new, changed = migrate_columns(old, {"cust_code": "customer_code"})
    assert changed and new.columns == ["customer_code", "n"] and new.count() == 2
    same, changed = migrate_columns(new, {"cust_code": "customer_code"})
    assert not changed and same.columns == ["customer_code", "n"]
    mixed = spark.createDataFrame([("a", "a")], "cust_code string, customer_code string")
    with pytest.raises(MigrationStateError):
        migrate_columns(mixed, {"cust_code": "customer_code"})


def test_expressions(spark):
    df = spark.createDataFrame(
        [(dt.date(2024, 1, 7), "Ha Noi 50% off", True, None), (dt.date(2024, 1, 8), "HA_NOI", None, True)],
        "d date, name string, postal boolean, travel boolean",
    )
    parts = df.select(*date_parts("d")).orderBy("date_key").collect()
    assert [(p.date_key, p.day_of_week, p.is_weekend, p.quarter) for p in parts] == [
        (20240107, 1, True, 1), (20240108, 2, False, 1)
    ]
    assert df.select(period_label(F.lit(2024), F.lit(3))).first()[0] == "2024-03"
    types = [r[0] for r in df.select(customer_type(F.col("postal"), F.col("travel"))).collect()]
    assert types == ["postal", "travel"]
    like = [r[0] for r in df.select(text_match("name", "ha_noi", "like")).collect()]
    assert like == [True, True]  # "_" matches any one character
    literal = [r[0] for r in df.select(text_match("name", "ha_noi", "literal")).collect()]
    assert literal == [False, True]
    regex = [r[0] for r in df.select(text_match("name", "^ha.noi", "regex")).collect()]
    assert regex == [True, True]


def test_ranked_versions_move_dealt_rows_once(spark, capsys):
    rows = [("a", 1, 5), ("a", 1, 5), ("a", 2, 4), ("b", 3, 3)]
    df = spark.createDataFrame(rows, "k string, recorded_at int, v int")
    ranked = ranked_versions(df.repartition("k"), ["k", "v"], ["recorded_at"])
    joined = has_parent(ranked, spark.createDataFrame([("a",)], "k string").hint("merge"), "k", "_found")
    joined.explain()
    assert capsys.readouterr().out.count("Exchange hashpartitioning") == 2  # the rows once, the parents once
    assert {(r.k, r._found) for r in joined.collect()} == {("a", True), ("b", None)}
    first = ranked_versions(df, ["k"], ["recorded_at", "v"]).where("_version = 1").collect()
    assert sorted((r.k, r.v, r._copy) for r in first) == [("a", 5, 1), ("a", 5, 2), ("b", 3, 1)]
    last = ranked_versions(df, ["k"], ["recorded_at", "v"], latest=True).where("_version = 1").collect()
    assert sorted((r.k, r.v, r._copy) for r in last) == [("a", 4, 1), ("b", 3, 1)]
