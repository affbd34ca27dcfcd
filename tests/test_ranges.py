"""Positions and running totals over range partitions, with one group holding most rows."""

import random
from itertools import accumulate

from pyspark.sql import functions as F

from martcube.operators import numbered, running_totals


def test_numbered_over_many_partitions(spark):
    values = [(random.Random(3).randrange(50) if i % 3 else 7, i) for i in range(500)]
    df = spark.createDataFrame(values, "a int, b int").repartition(6)
    found = numbered(df, [F.col("a").desc(), F.col("b").asc()], partitions=5).orderBy("position").collect()
    assert [(r.a, r.b) for r in found] == sorted(values, key=lambda v: (-v[0], v[1]))
    assert [r.position for r in found] == list(range(1, 501))
    assert numbered(df.where("a < 0"), [F.col("a")]).count() == 0


def test_running_total_of_a_hot_group(spark):
    rng = random.Random(4)
    values = [("hot" if i % 4 else f"g{i % 12}", i, rng.randrange(9)) for i in range(800)]
    df = spark.createDataFrame(values, "g string, at int, n int").repartition(7)
    found = {(r.g, r.at): r.so_far for r in running_totals(df, ["g"], ["at"], {"so_far": F.col("n")}).collect()}
    for group in {v[0] for v in values}:
        own = [v for v in values if v[0] == group]
        assert [found[group, at] for _, at, _ in own] == list(accumulate(n for _, _, n in own))
