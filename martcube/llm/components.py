"""Connected components of a link table, by spreading the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """``(node, label)`` for every node of ``links`` (columns a, b: long ids).

    ``label`` is the smallest id that the node reaches.  Each round takes the
    smallest label among the neighbours and then the label of that label, so
    long chains close in a logarithmic number of rounds.  Every round is written
    to the shared folder.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).where("a != b").distinct(), "edges")
    labels = stored(
        edges.groupBy(F.col("a").alias("node")).agg(F.least(F.first("a"), F.min("b")).alias("label")), "labels"
    )
    while True:
        near = (
            edges.join(labels.withColumnRenamed("node", "b"), "b")
            .groupBy(F.col("a").alias("node"))
            .agg(F.min("label").alias("near"))
        )
        lower = stored(
            labels.join(near, "node").select("node", F.least("label", "near").alias("label"), F.col("label").alias("old")),
            "spread",
        )
        if lower.where("label < old").isEmpty():
            return lower.select("node", "label")
        target = lower.select(F.col("node").alias("label"), F.col("label").alias("further"))
        labels = stored(lower.join(target, "label").select("node", F.col("further").alias("label")), "labels")
