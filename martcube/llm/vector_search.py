"""Exact top-k search by inner product: a Voronoi join of queries and vectors.

Vectors are grouped by their nearest pivot.  By Cauchy and Schwarz, no vector of
a cell has a higher inner product with a query q than

    q.pivot + |q| * distance of the vector to the pivot

Each query is first solved in the cells whose pivots suit it best.  The k-th
score found there is one that its result reaches at least, so it then goes only
to further cells whose radius lets them reach it too, and of those cells only
vectors that are far enough from the pivot take part.  Queries and vectors meet
in blocks of limited size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martcube.llm.tables import stored

#: Fewest pivots; their number grows with the cube root of the table.
PIVOTS = 48
#: Most vectors and queries that meet in one block; a block's scores take 32 MB.
CHUNK, BLOCK = 8192, 512


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), np.int64).reshape(-1, width)


def _assign(pivots: np.ndarray, width: int):
    """Each vector as bytes, with its nearest pivot and the distance to it."""
    half = (pivots.astype(np.float64) ** 2).sum(axis=1) / 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column(1).to_pylist()
            vectors = np.zeros((len(rows), width), np.int64)
            for i, row in enumerate(rows):
                vectors[i, : len(row)] = row
            # Half the squared distance to each pivot, but for what is the same for all of them.
            cell = (half - vectors.astype(np.float64) @ pivots.T).argmin(axis=1).astype(np.int32)
            distance = np.sqrt(((vectors - pivots[cell]).astype(np.float64) ** 2).sum(axis=1))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([v.tobytes() for v in vectors]), pa.array(cell), pa.array(distance)],
                ["id", "vector", "cell", "distance"],
            )

    return run


def _cells_to_search(pivots: np.ndarray, cells: pd.DataFrame, k: int, width: int, further: bool):
    """Pairs of a query and a cell, with the least distance to the pivot at which a vector matters.

    First the cells with the best pivots that hold more than ``k`` vectors
    together; with ``further``, all others that can reach the score ``reached``.
    """
    which, radius, size = (cells[c].to_numpy() for c in ("cell", "radius", "size"))
    centre = pivots[which].astype(np.float64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            queries = _matrix(batch.column(1), width).astype(np.float64)
            length = np.sqrt((queries**2).sum(axis=1))[:, None]
            middle = queries @ centre.T
            order = np.argsort(-middle, axis=1, kind="stable")
            before = np.cumsum(size[order], axis=1) - size[order]
            chosen = np.zeros(middle.shape, bool)
            np.put_along_axis(chosen, order, before <= k, axis=1)
            least = np.zeros(middle.shape)
            if further:
                reached = batch.column(2).to_numpy(zero_copy_only=False).astype(np.float64)[:, None]
                margin = 1e-9 * (np.abs(middle) + length * radius) + 1e-6
                # A query without length scores 0 everywhere, so distances tell nothing.
                gap = reached - middle - margin
                least = np.where(length > 0, gap / np.where(length > 0, length, 1), np.where(gap > 0, np.inf, 0))
                chosen = ~chosen & (least <= radius)
            row, cell = np.nonzero(chosen)
            at = pa.array(row)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(at), batch.column(1).take(at), pa.array(which[cell]), pa.array(least[row, cell])],
                ["query", "asked", "cell", "least"],
            )

    return run


def best_in_block(
    query: np.ndarray, asked: np.ndarray, id: np.ndarray, vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best (query, id, score) of each query among the vectors; ties go to smaller ids."""
    order = np.argsort(id, kind="stable")
    id, vectors = id[order], vectors[order]
    largest = float(np.abs(asked.astype(np.float64)).max()) * float(np.abs(vectors.astype(np.float64)).max())
    if largest * asked.shape[1] < 2**53:
        scores = (asked.astype(np.float64) @ vectors.T.astype(np.float64)).astype(np.int64)
    else:
        scores = asked @ vectors.T
    lowest = np.iinfo(np.int64).min
    scores[query[:, None] == id[None, :]] = lowest
    k = min(k, len(id))
    edge = np.partition(scores, len(id) - k, axis=1)[:, len(id) - k]
    out = []
    for i, row in enumerate(scores):
        hit = np.flatnonzero((row >= edge[i]) & (row != lowest))
        hit = hit[np.argsort(-row[hit], kind="stable")][:k]
        out.append((np.full(len(hit), query[i]), id[hit], row[hit]))
    return tuple(np.concatenate(x) for x in zip(*out))


def _best(cells: DataFrame, asked: DataFrame, k: int, width: int) -> DataFrame:
    """``(query_id, id, score, rank)``: the ``k`` best vectors of the cells that each query is sent to."""
    # One row for each pivot.
    blocks = asked.groupBy("cell").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.min("least").alias("least")
    )
    chunks = cells.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / CHUNK).cast("int").alias("chunks"))
    split = F.broadcast(blocks.join(chunks, "cell"))
    left = asked.join(split, "cell").select(
        "cell",
        F.explode(F.expr("sequence(0, chunks - 1)")).alias("chunk"),
        F.expr("pmod(hash(query), blocks)").alias("block"),
        "query",
        "asked",
    )
    right = cells.join(split, "cell").where("distance >= least").select(
        "cell",
        F.expr("pmod(hash(id), chunks)").alias("chunk"),
        F.explode(F.expr("sequence(0, blocks - 1)")).alias("block"),
        "id",
        "vector",
    )
    key = ["cell", "chunk", "block"]

    def solve(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        if not len(a) or not len(b):
            return pd.DataFrame({"query_id": [], "id": [], "score": []}, dtype="int64")
        found = best_in_block(
            a["query"].to_numpy(),
            np.frombuffer(b"".join(a["asked"]), np.int64).reshape(-1, width),
            b["id"].to_numpy(),
            np.frombuffer(b"".join(b["vector"]), np.int64).reshape(-1, width),
            k,
        )
        return pd.DataFrame(dict(zip(("query_id", "id", "score"), found)))

    found = left.groupBy(*key).cogroup(right.groupBy(*key)).applyInPandas(solve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def nearest_by_product(
    vectors: DataFrame, is_query: Column, k: int = 10, id: str = "vec_id", vector: str = "embedding", scale: int = 1024
) -> DataFrame:
    """The ``k`` rows with the highest inner product for each query row.

    Returns ``(query_id, rank, <id>, score)``.  Components are scaled and rounded
    down to integers first, so scores are exact.  ``is_query`` picks the queries
    among the rows; a row is no result of its own.  Equal scores rank by id.

    Rows without an id or vector, and vectors with a null, infinite or undefined
    component, take no part.  Shorter vectors count as followed by zeros.  A
    repeated candidate row counts each time, a repeated query once.  An empty
    table gives an empty result; further columns are ignored.
    """
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    rows = vectors.where(F.col(id).isNotNull() & F.col(vector).isNotNull() & sound).select(
        F.col(id).cast("long").alias("id"), whole.alias("vector")
    )
    n, width = rows.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    width = max(width or 0, 1)
    wanted = max(PIVOTS, round(n ** (1 / 3)))
    # Any pivots give exact results.
    chosen = [r[0] for r in rows.orderBy(F.xxhash64("vector")).select("vector").limit(2 * wanted).collect()]
    pivots = np.unique(np.array([v + [0] * (width - len(v)) for v in chosen] or [[0] * width], np.int64), axis=0)
    pivots = pivots[:: max(1, len(pivots) // wanted)]

    cells = stored(
        rows.mapInArrow(_assign(pivots, width), "id long, vector binary, cell int, distance double"), "cells"
    )
    # One row for each pivot.
    summary = cells.groupBy("cell").agg(F.max("distance").alias("radius"), F.count(F.lit(1)).alias("size")).toPandas()
    ids = vectors.select(F.col(id).cast("long").alias("id")).where(is_query).distinct()
    queries = cells.join(ids, "id", "left_semi").groupBy("id").agg(F.min("vector").alias("vector"))
    pairs = "query long, asked binary, cell int, least double"
    near = stored(queries.mapInArrow(_cells_to_search(pivots, summary, k, width, False), pairs), "near-cells")
    first = stored(_best(cells, near, k, width), "first-results")
    reached = first.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").alias("reached"))
    bounded = queries.join(reached, "id", "left").select(
        "id", "vector", F.coalesce(F.col("reached").cast("double"), F.lit(float("-inf"))).alias("reached")
    )
    far = stored(bounded.mapInArrow(_cells_to_search(pivots, summary, k, width, True), pairs), "further-cells")
    best = first.drop("rank").union(_best(cells, far, k, width).drop("rank"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id), "score")
