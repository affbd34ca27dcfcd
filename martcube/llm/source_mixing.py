"""Interleave sources to target weights by Pfair scheduling.

Time runs in slots of one document.  Document i (from 0) of a source with
weight w may not come before slot floor(i / w), its release, and must come
before slot ceil((i + 1) / w), its deadline.  Taking the released document with
the earliest deadline in each slot meets every deadline, so after any number of
slots each source is less than one document away from its exact share.

Weights are whole numbers of slots in a cycle, and the schedule repeats from
cycle to cycle.  One cycle is planned on the driver; each document then looks up
its slot from its number within its source.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcube.llm.tables import stored

CYCLE = 10_000
#: Longest cycle that is planned for the sake of sources with a small weight.
LONGEST_CYCLE = 1_000_000


def whole_shares(weights: Mapping[str | None, float], cycle: int = CYCLE) -> dict[str | None, int]:
    """Slots for each source in a cycle: at least one each, and the sum is the cycle's length.

    The cycle is lengthened until the smallest weight is worth a slot, at most to
    ``LONGEST_CYCLE``.  Sources with a still smaller weight get one slot, and the
    others share the rest by weight.
    """
    if any(not w > 0 for w in weights.values()):
        raise ValueError("weights must be positive")
    needed = math.ceil(min(sum(weights.values()) / min(weights.values()), LONGEST_CYCLE))
    cycle = max(cycle, len(weights), needed)
    exact, rest, room = dict.fromkeys(weights, 1.0), dict(weights), cycle
    while rest:
        total = sum(rest.values())
        large = {s: w for s, w in rest.items() if room * w / total >= 1}
        if len(large) == len(rest):
            exact |= {s: room * w / total for s, w in rest.items()}
            break
        room -= len(rest) - len(large)
        rest = large
    shares = {s: int(x) for s, x in exact.items()}
    by_gap = sorted(weights, key=lambda s: (shares[s] - exact[s], str(s)))
    for k in range(cycle - sum(shares.values())):
        shares[by_gap[k % len(by_gap)]] += 1
    return shares


def cycle_slots(shares: Mapping[str | None, int]) -> list[tuple[str | None, int, int]]:
    """The schedule of one cycle: (source, number within the source, slot)."""
    cycle = sum(shares.values())
    waiting = [(0, k, 0) for k in range(len(shares))]  # release, source, number
    names, ready, out = list(shares), [], []
    for slot in range(cycle):
        while waiting and waiting[0][0] <= slot:
            _, k, i = heapq.heappop(waiting)
            share = shares[names[k]]
            # Ceiling of (i + 1) / w; of equal deadlines, the next release that comes sooner goes first.
            heapq.heappush(ready, (-(-(i + 1) * cycle // share), (i + 1) * cycle // share, k, i))
        _, release, k, i = heapq.heappop(ready)
        out.append((names[k], i, slot))
        if i + 1 < shares[names[k]]:
            heapq.heappush(waiting, (release, k, i + 1))
    return out


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    source: str = "source",
    id: str = "doc_id",
    cycle: int = CYCLE,
) -> DataFrame:
    """``docs`` with a ``slot`` (long): in slot order, every stretch holds the sources by weight.

    Without ``weights``, a source's weight is the square root of its number of
    documents, so small sources come up more often early on.  Sources missing
    from ``weights`` share the smallest weight given, each.  Within a source the
    order is a fixed shuffle.

    Every row is kept once.  When a source has no documents left, its slots stay
    free and the others keep their proportions.  A null source is a source of
    its own.  The number of distinct sources is taken to be small (they are
    listed on the driver).  An empty table gives an empty result; a column named
    ``slot`` is replaced.
    """
    docs = docs.drop("slot")
    counts = {r[0]: r[1] for r in docs.groupBy(source).count().toLocalIterator()}
    if weights is None:
        weights = {s: n**0.5 for s, n in counts.items()}
    else:
        weights = {s: weights.get(s, min(weights.values())) for s in counts}
    shares = whole_shares(weights, cycle) if counts else {}
    spark = docs.sparkSession

    # Documents are numbered in parallel: a part's rows by their order, parts by a running sum of their sizes.
    parts = F.pmod(F.xxhash64(id), F.lit(1 << 30))
    own = docs.select("*", parts.alias("_draw"))
    order = [F.col(source), F.col("_draw"), F.col(id)]
    sorted_docs = stored(
        own.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("*", F.spark_partition_id().alias("_part"), F.monotonically_increasing_id().alias("_row")),
        "shuffled",
    )
    first = sorted_docs.groupBy("_part", F.col(source).alias("_source")).agg(
        F.min("_row").alias("_first"), F.count(F.lit(1)).alias("_n")
    )
    before = Window.partitionBy("_source").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = first.select(
        "_part", "_source", (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_shift")
    )
    slots = spark.createDataFrame(
        [(s, i, slot, shares[s]) for s, i, slot in cycle_slots(shares)],
        f"_source {docs.schema[source].dataType.simpleString()}, _i long, _slot long, _share long",
    )
    per_cycle = slots.select("_source", "_share").distinct()
    length = sum(shares.values())
    # At most one row for each part and source, and for each slot of a cycle.
    numbered = (
        sorted_docs.join(
            F.broadcast(starts), (sorted_docs["_part"] == starts["_part"]) & F.col(source).eqNullSafe(F.col("_source"))
        )
        .drop("_source")
        .withColumn("_number", F.col("_row") + F.col("_shift"))
        .join(F.broadcast(per_cycle), F.col(source).eqNullSafe(F.col("_source")))
        .drop("_source")
        .withColumn("_turn", F.expr("_number % _share"))
        .withColumn("_cycle", F.expr("_number div _share"))
    )
    return numbered.join(
        F.broadcast(slots.drop("_share")),
        F.col(source).eqNullSafe(F.col("_source")) & (F.col("_turn") == F.col("_i")),
    ).select(*docs.columns, (F.col("_cycle") * length + F.col("_slot")).alias("slot"))
