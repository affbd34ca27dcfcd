"""Pack documents into training sequences of several permitted lengths, best fit first.

Documents go in from the longest to the shortest, each into the open sequence
that it fills best.  Where none has room, the permitted length with the least
cost for each token that it is going to hold is opened.  At the end, every
sequence shrinks to the shortest permitted length that holds its contents.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right, insort
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcube.llm.tables import stored

LENGTHS = (2048, 4096, 8192, 16384)
#: Pieces packed together in one task; at most one sequence of each batch is left nearly empty.
BATCH = 20_000
#: The same for documents that come in an order: a sequence draws on so many neighbours.
WINDOW = 2_000


def _cost(length: int, longest: int) -> float:
    """Computing cost of a sequence: linear layers, and attention that grows with the square."""
    return length + length * length / (8 * longest)


def _filled(room: int, sizes: list[int], left: dict[int, int]) -> int:
    """How many tokens of the remaining pieces a sequence with ``room`` would take, largest first."""
    taken, at = 0, bisect_right(sizes, room) - 1
    while at >= 0 and room > 0:
        size = sizes[at]
        n = min(left[size], room // size)
        taken, room = taken + n * size, room - n * size
        at = min(at - 1, bisect_right(sizes, room) - 1)
    return taken


def pack(sizes: Sequence[int], lengths: Sequence[int] = LENGTHS) -> tuple[list[int], list[int], list[int]]:
    """The sequence, offset and final sequence length of each piece (sizes from 1 to the longest length)."""
    lengths = sorted(lengths)
    longest = lengths[-1]
    distinct, counts = np.unique(np.asarray(sizes, dtype=np.int64), return_counts=True)
    kinds, left = distinct.tolist(), dict(zip(distinct.tolist(), counts.tolist()))
    rooms: list[int] = []  # distinct free space of open sequences, ascending
    open_by_room: dict[int, list[int]] = {}
    free: list[int] = []
    length: list[int] = []
    bins, offsets = [0] * len(sizes), [0] * len(sizes)
    used: list[int] = []
    for piece in np.argsort(-np.asarray(sizes, dtype=np.int64), kind="stable").tolist():
        size = int(sizes[piece])
        left[size] -= 1
        if not left[size]:
            kinds.pop(bisect_left(kinds, size))
        at = bisect_left(rooms, size)
        if at < len(rooms):
            room = rooms[at]
            k = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
        else:
            fitting = [c for c in lengths if c >= size]
            chosen = min(fitting, key=lambda c: (_cost(c, longest) / (size + _filled(c - size, kinds, left)), c))
            k = len(free)
            free.append(chosen)
            used.append(0)
            room = chosen
        bins[piece], offsets[piece] = k, used[k]
        used[k] += size
        free[k] = room - size
        if free[k]:
            here = open_by_room.setdefault(free[k], [])
            if not here:
                insort(rooms, free[k])
            here.append(k)
    length = [lengths[bisect_left(lengths, u)] for u in used]
    return bins, offsets, [length[k] for k in bins]


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """``rows`` with their ``number`` in the order, counted from 0 in parallel."""
    ranged = stored(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("row")),
        "ordered",
    )
    # One row for each range.
    ranges = ranged.groupBy("range").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("n"))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    shifts = ranges.select("range", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first")).alias("shift"))
    return ranged.join(F.broadcast(shifts), "range").withColumn("number", F.col("row") + F.col("shift"))


def pack_documents(
    docs: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lengths: Sequence[int] = LENGTHS,
    batch: int = BATCH,
    order: str | None = None,
    window: int = WINDOW,
) -> DataFrame:
    """Where each document goes: ``(<id>, piece, start, tokens, sequence, offset, sequence_length)``.

    Tokens are UTF-8 bytes, as for a byte-level model, and one closing token for
    each document.  A document longer than the longest permitted length is cut
    into pieces, numbered from 0; ``start`` is the piece's first token in the
    document.  ``sequence`` names the training sequence, ``offset`` the place in it.

    With an ``order`` column, every ``window`` consecutive pieces are packed
    together, so the sequences keep the mix of the documents.  They are then named
    ``<window>-<number>``, both counted from 0 in the order of their first documents.

    Null and empty texts take their closing token only.  Repeated rows and rows
    without an id are packed like any other.  An empty table gives an empty
    result; further columns are ignored.
    """
    longest = max(lengths)
    tokens = F.coalesce(F.octet_length(text), F.lit(0)) + 1
    sized = docs.select(
        F.col(id).alias("id"),
        tokens.alias("total"),
        F.xxhash64(id, text).alias("draw"),
        (F.col(order) if order else F.lit(0)).alias("place"),
    )
    pieces = sized.select(
        "id", "total", "draw", "place", F.explode(F.expr(f"sequence(0, (total - 1) div {longest})")).alias("piece")
    )
    size = F.least(F.col("total") - F.col("piece") * longest, F.lit(longest))
    if order:
        numbered = _numbered(pieces, ["place", "draw", "piece"])
        dealt = numbered.select(
            "id", "piece", size.alias("tokens"), F.expr(f"number div {window}").alias("part"), F.col("number").alias("place")
        )
    else:
        groups = max(1, -(-pieces.count() // batch))
        # Copies of a text are spread over the groups by their ids, and repeated rows by their piece.
        part = F.expr(f"pmod(hash(draw, piece), {groups})")
        dealt = pieces.select("id", "piece", size.alias("tokens"), part.alias("part"), "place")

    def run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        part = part.sort_values(["tokens", "id", "piece"], ascending=[False, True, True], kind="stable")
        bins, offsets, length = pack(part["tokens"].tolist(), lengths)
        if order:
            by_place = np.asarray(bins)[np.argsort(part["place"].to_numpy())]
            number = {k: i for i, k in enumerate(pd.unique(by_place).tolist())}
            bins = [number[k] for k in bins]
        return pd.DataFrame(
            {
                "id": part["id"],
                "piece": part["piece"],
                "start": part["piece"].astype("int64") * longest,
                "tokens": part["tokens"],
                "sequence": [f"{key[0]}-{k}" for k in bins],
                "offset": offsets,
                "sequence_length": length,
            }
        )

    kind = docs.schema[id].dataType.simpleString()
    return (
        dealt.groupBy("part")
        .applyInPandas(
            run, f"id {kind}, piece int, start long, tokens int, sequence string, offset int, sequence_length int"
        )
        .withColumnRenamed("id", id)
    )
