"""Near-duplicate documents by consistent weighted sampling of TF-IDF word shingles.

Every text becomes a weighted set: its runs of five words, each weighted by its
count times its inverse document frequency among distinct texts.  Improved consistent weighted
sampling (Ioffe, 2010) draws ``SAMPLES`` shingles from each set such that two
sets draw the same one with a probability equal to their weighted Jaccard
similarity.  The draws are banded, and texts that agree on a whole band share a
bucket.  Two steps link them, both by exact weighted Jaccard similarity:

* Each bucket's texts are sorted by all other draws.  Neighbours form groups, and
  each text is compared with the first of its group.  That links most copies.
* Buckets that still hold unlinked texts are compared in full, in blocks of
  limited size, so every two texts of a bucket are compared or already linked.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martcube.llm.components import components
from martcube.llm.documents import content, document_key
from martcube.llm.neighbours import compare_sorted
from martcube.llm.tables import bucketed, stored
from martcube.llm.word_hashes import mix, shingles, words_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_DRAWS = 10, 4
SAMPLES = BANDS * BAND_DRAWS
#: Shingles in fewer than this share of the documents all get the same, highest weight.
RARE = 0.01
#: Texts, and bytes of text, in one of the two sides of a block that is compared in full.
BLOCK, BLOCK_BYTES = 1024, 16 << 20

_HASH_BITS = np.uint64(44)
_LOW = np.uint64((1 << 44) - 1)
_FLUSH = 8_000_000
_COLUMNS = 4096
_ROWS = 1 << 16


def _gamma_quantiles() -> np.ndarray:
    """Quantiles of the Gamma(2, 1) distribution at 2^16 evenly spaced levels."""
    x = np.concatenate([np.geomspace(1e-4, 1, 20_000), np.linspace(1.0005, 25, 50_000)])
    return np.interp((np.arange(1 << 16) + 0.5) / (1 << 16), 1 - np.exp(-x) * (1 + x), x).astype(np.float32)


_GAMMA = _gamma_quantiles()
_LOG_GAMMA = np.log(_GAMMA)


def _weighted_sets(column: pa.Array, words: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, sorted distinct shingles, their rows and counts."""
    for part in words_of(column):
        h, row = shingles(part, words)
        keys = np.sort((row.astype(np.uint64) << _HASH_BITS) | (h >> np.uint64(20)))
        new = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, np.int64)
        counts = np.diff(np.append(new, len(keys)))
        yield part.row0, keys[new] & _LOW, (keys[new] >> _HASH_BITS).astype(np.int64), counts


class ShingleWeights:
    """Logarithms of the inverse document frequency, relative to that of a rare shingle."""

    def __init__(self, documents: int, shingle: np.ndarray, frequency: np.ndarray, rare: float):
        order = np.argsort(shingle)
        self.shingle = shingle[order]
        # In a small table even a shingle of one document is in more than ``rare`` of them.
        highest = 1 + math.log(min(1 / rare, documents))
        weight = (1 + np.log(documents / np.maximum(frequency[order], 1))) / highest
        self.log = np.log(np.clip(weight, 0.01, 1)).astype(np.float32)

    def of(self, shingle: np.ndarray, counts: np.ndarray) -> np.ndarray:
        out = np.log(counts.astype(np.float32))
        if len(self.shingle):
            at = np.minimum(np.searchsorted(self.shingle, shingle), len(self.shingle) - 1)
            out += np.where(self.shingle[at] == shingle, self.log[at], np.float32(0))
        return out


def shingle_weights(texts: DataFrame, words: int = SHINGLE_WORDS, rare: float = RARE) -> ShingleWeights:
    """Document frequencies of all shingles found in several and at least ``rare`` of the documents.

    One pass counts the shingles that reach half of that share in a part of the
    table.  A shingle left out of a part is below half the share there, which
    bounds its count in the whole table from above.  A second pass counts
    exactly those whose bound reaches the share.  At most 2 * (mean shingles of a
    text) / ``rare`` shingles come to the driver, however the table is parted.
    """
    half = rare / 2

    def common_here(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, size, docs = [], 0, 0

        def flush() -> Iterator[pa.RecordBatch]:
            values, counts = np.unique(np.concatenate([*seen, np.zeros(0, np.uint64)]), return_counts=True)
            hit = counts >= half * docs
            values, over = np.append(values[hit].astype(np.int64), -1), np.append(counts[hit] - half * docs, docs)
            for at in range(0, len(values), _ROWS):
                part = [pa.array(values[at : at + _ROWS]), pa.array(over[at : at + _ROWS].astype(np.float64))]
                yield pa.RecordBatch.from_arrays(part, ["shingle", "over"])

        for batch in batches:
            docs += batch.num_rows
            for _, shingle, _, _ in _weighted_sets(batch.column(0), words):
                seen.append(shingle)
                size += len(shingle)
                if size >= _FLUSH:
                    yield from flush()
                    seen, size, docs = [], 0, 0
        yield from flush()

    bounds = stored(
        texts.mapInArrow(common_here, "shingle long, over double").groupBy("shingle").agg(F.sum("over").alias("over")),
        "shingle-bounds",
    )
    total = bounds.where("shingle = -1").first()
    documents = round(total["over"]) if total else 0
    # A shingle of one document has the highest weight in any case.
    least = max(rare * documents, 2)
    possible = bounds.where((F.col("shingle") >= 0) & (F.col("over") + half * documents >= least - 1e-3))
    wanted = np.sort(possible.select("shingle").toPandas()["shingle"].to_numpy(np.uint64))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(len(wanted), np.int64)
        for batch in batches:
            for _, shingle, _, _ in _weighted_sets(batch.column(0), words):
                at = np.minimum(np.searchsorted(wanted, shingle), len(wanted) - 1)
                found += np.bincount(at[wanted[at] == shingle], minlength=len(wanted))
        hit = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(wanted[hit].astype(np.int64)), pa.array(found[hit])], ["shingle", "n"])

    if not len(wanted):
        return ShingleWeights(max(documents, 1), wanted, np.zeros(0, np.int64), rare)
    sums = texts.mapInArrow(count, "shingle long, n long").groupBy("shingle").agg(F.sum("n").alias("n"))
    common = sums.where(F.col("n") >= least).toPandas()
    return ShingleWeights(documents, common["shingle"].to_numpy(np.uint64), common["n"].to_numpy(np.int64), rare)


def consistent_samples(shingle: np.ndarray, log_weight: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """``SAMPLES`` draws (16-bit marks) from each weighted set; set i begins at ``starts[i]``."""
    out = np.empty((len(starts), SAMPLES), dtype=">u2")
    for k in range(SAMPLES):
        lanes = mix(shingle + np.uint64((k + 1) * 0x9E3779B97F4A7C15 & (2**64 - 1))).view(np.uint16).reshape(-1, 4)
        r = _GAMMA[lanes[:, 0]]
        beta = lanes[:, 1] * np.float32(2**-16)
        log_a = _LOG_GAMMA[lanes[:, 2]] - r * (np.floor(log_weight / r + beta) - beta + 1)
        lowest = np.minimum.reduceat(log_a, starts)
        out[:, k] = mix(lowest.view(np.uint32).astype(np.uint64)) >> np.uint64(48)
    return out


def _signatures(weights: ShingleWeights, words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row0, shingle, row, counts in _weighted_sets(batch.column(2), words):
                if not len(row):
                    continue
                starts = np.flatnonzero(np.append(True, row[1:] != row[:-1]))
                draws = consistent_samples(shingle, weights.of(shingle, counts), starts)
                rows = pa.array(row[starts] + row0)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array([d.tobytes() for d in draws]),
                        pc.binary_length(batch.column(2).take(rows)).cast(pa.int64()),
                    ],
                    ["node", "text_hash", "draws", "bytes"],
                )

    return run


def _alike(table: pa.Table, least: float) -> pa.RecordBatch:
    """Neighbours that agree on a whole band and, over all draws, about as often as duplicates do."""
    width = 1 + 2 * SAMPLES
    keys = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint8).reshape(-1, width)
    same_band = (keys[1:, : 1 + 2 * BAND_DRAWS] == keys[:-1, : 1 + 2 * BAND_DRAWS]).all(axis=1)
    draws = np.ascontiguousarray(keys[:, 1:]).view(np.uint16)
    same = (draws[1:] == draws[:-1]).mean(axis=1)
    node = table["node"].to_numpy()
    hit = np.flatnonzero(same_band & (same >= least) & (node[1:] != node[:-1]))
    pair = np.sort(np.stack([node[hit], node[hit + 1]]), axis=0)
    return pa.RecordBatch.from_arrays([pa.array(pair[0]), pa.array(pair[1])], ["a", "b"])


def _verified(weights: ShingleWeights, words: int, similarity: float):
    def sets(column: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
        out = [(np.zeros(0, np.uint64), np.zeros(0, np.float32))] * len(column)
        for row0, shingle, row, counts in _weighted_sets(column, words):
            weight = np.exp(weights.of(shingle, counts))
            edge = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else []
            for i, j in zip(edge, [*edge[1:], len(row)]):
                out[row0 + row[i]] = (shingle[i:j], weight[i:j])
        return out

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                keep = [
                    weighted_jaccard(*x, *y) >= similarity for x, y in zip(sets(part.column(2)), sets(part.column(3)))
                ]
                yield pa.RecordBatch.from_arrays(part.columns[:2], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return run


def weighted_jaccard(a: np.ndarray, wa: np.ndarray, b: np.ndarray, wb: np.ndarray) -> float:
    """Sum of the smaller over the sum of the larger weights of two sorted weighted sets."""
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = float(np.minimum(wa[i], wb[j]).sum())
    total = float(wa.sum() + wb.sum()) - shared
    return shared / total if total else 1.0


def similarities(column: pa.Array, weights: ShingleWeights, words: int) -> np.ndarray:
    """The weighted Jaccard similarity of every two texts of a column."""
    n = len(column)
    sets = [(row + row0, shingle, counts) for row0, shingle, row, counts in _weighted_sets(column, words)]
    row, shingle, counts = (np.concatenate(x) for x in zip(*sets))
    # A shingle found several times is as many features, so the smaller count is the number of shared ones.
    weight = np.exp(weights.of(shingle, np.ones(len(shingle))))
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    row, weight = np.repeat(row, counts), np.repeat(weight, counts)
    feature = np.repeat(shingle, counts) | (nth.astype(np.uint64) << _HASH_BITS)
    total = np.bincount(row, weight, minlength=n)
    order = np.argsort(feature, kind="stable")
    row, weight, feature = row[order], weight[order], feature[order]
    new = np.append(True, feature[1:] != feature[:-1])
    several = ~(new & np.append(new[1:], True))
    row, weight, feature = row[several], weight[several], np.cumsum(new[several]) - 1
    shared = np.zeros((n, n), np.float32)
    for at in range(0, int(feature[-1]) + 1 if len(feature) else 0, _COLUMNS):
        i, j = np.searchsorted(feature, [at, at + _COLUMNS])
        has = np.zeros((n, int(feature[j - 1]) - at + 1), np.float32)
        has[row[i:j], feature[i:j] - at] = np.sqrt(weight[i:j])
        shared += has @ has.T
    return shared / np.maximum(total[:, None] + total[None, :] - shared, 1e-9)


def _links_in_block(weights: ShingleWeights, words: int, similarity: float):
    """Links every text of a block to the first one that it reaches over similar texts."""

    def run(block: pa.Table) -> pa.Table:
        node = block["node"].to_numpy()
        # The similarities are sums in single precision.
        alike = similarities(block["text"].combine_chunks(), weights, words) >= similarity - 1e-6
        np.fill_diagonal(alike, True)
        first, before = np.arange(len(node), dtype=np.int32), None
        while before is None or (first != before).any():
            before = first
            first = np.where(alike, before, np.int32(len(node))).min(axis=1)
        hit = np.flatnonzero(node[first] != node)
        return pa.table({"a": node[first[hit]], "b": node[hit]})

    return run


def _unlinked_blocks(texts: DataFrame, linked: DataFrame) -> DataFrame:
    """``(bucket, low, high, node, text_hash)``: blocks in which all unlinked texts of each bucket meet.

    ``texts`` has node, text_hash, draws and bytes, ``linked`` a label for each
    text linked so far.  In a large bucket, the texts of its largest linked
    group need not meet each other, only the others.
    """
    sizes = linked.groupBy("label").agg(F.count(F.lit(1)).alias("linked"))
    members = (
        texts.join(linked.join(sizes, "label"), "node", "left")
        .select(
            "node",
            "text_hash",
            "draws",
            F.coalesce("label", "node").alias("label"),
            F.coalesce("linked", F.lit(0)).alias("linked"),
            (F.lit(1 / BLOCK) + F.col("bytes") / BLOCK_BYTES).alias("room"),
            F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1))).alias("band"),
        )
        .withColumn("bucket", F.expr(f"xxhash64(band, substring(draws, band * {2 * BAND_DRAWS} + 1, {2 * BAND_DRAWS}))"))
        .drop("draws", "band")
    )
    unlinked = (
        members.groupBy("bucket")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.bit_xor(F.xxhash64("text_hash")).alias("mark"),
            F.max(F.struct("linked", "label"))["label"].alias("largest"),
            (F.sum("room") > 1).alias("split"),
            (F.min("label") != F.max("label")).alias("unlinked"),
        )
        .where("unlinked")
        # Texts that agree on several bands meet once.
        .groupBy("n", "mark")
        .agg(F.min(F.struct("bucket", "largest", "split")).alias("one"))
        .select("one.*")
    )
    placed = stored(
        members.join(unlinked, "bucket").select(
            "bucket", "node", "text_hash", "room", F.expr("split and label = largest").alias("same")
        ),
        "unlinked",
    )
    parts = placed.groupBy("bucket").agg(
        F.expr("cast(ceil(sum(if(same, 0, room))) as int)").alias("others"),
        F.expr("cast(ceil(sum(if(same, room, 0))) as int)").alias("sames"),
    )
    own = "if(same, others + pmod(xxhash64(text_hash), greatest(sames, 1)), pmod(xxhash64(text_hash), others))"
    met = "explode(sequence(0, if(same, others, others + sames) - 1))"
    return (
        placed.join(parts, "bucket")
        .select("bucket", "node", "text_hash", F.expr(own).alias("own"), F.expr(met).alias("met"))
        .select("bucket", F.least("own", "met").alias("low"), F.greatest("own", "met").alias("high"), "node", "text_hash")
    )


def _classified(docs: DataFrame, id: str, text: str, similarity: float, words: int) -> DataFrame:
    """``(node, text_hash, class_id, texts)`` for every row; ``node`` is its document key."""
    text_hash = F.unhex(F.md5(content(text)))
    rows = docs.select(
        document_key(id, text).alias("node"), text_hash.alias("text_hash"), F.lower(content(text)).alias("text")
    )
    # Copies of a text have equal draws: one of them stands for all.
    distinct = (
        rows.groupBy("text_hash")
        .agg(F.min("node").alias("node"), F.first("text").alias("text"))
        .select("node", "text_hash", "text")
    )
    # The texts are shuffled once, here; later steps look them up in their buckets.
    with bucketed(distinct, "distinct-texts", "text_hash") as once:
        classes = _classes_of_texts(once, similarity, words)
    return rows.select("node", "text_hash").join(classes, "text_hash")


def _classes_of_texts(once: DataFrame, similarity: float, words: int) -> DataFrame:
    """``(text_hash, class_id, texts)`` for distinct texts, bucketed by ``text_hash``."""
    weights = shingle_weights(once.select("text"), words)
    texts = stored(
        once.mapInArrow(_signatures(weights, words), "node long, text_hash binary, draws binary, bytes long"), "draws"
    )

    band = F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))
    turned = texts.select("node", "draws", band.alias("band")).select(
        F.expr(
            "concat(unhex(lpad(hex(band), 2, '0')),"
            f" substring(draws, band * {2 * BAND_DRAWS} + 1), substring(draws, 1, band * {2 * BAND_DRAWS}))"
        ).alias("key"),
        "node",
    )
    least = similarity - 4 * math.sqrt(similarity * (1 - similarity) / SAMPLES)
    found = compare_sorted(turned, lambda t: _alike(t, least), "a long, b long", "neighbours")
    groups = components(stored(found.distinct(), "pairs"))

    # Most members of a group match its first document.
    members = texts.select("node", "text_hash").join(groups.select("node"), "node")
    wanted = stored(once.join(members.select("text_hash"), "text_hash").select("node", "text"), "wanted")
    both = (
        groups.where("node != label")
        .select(F.col("label").alias("a"), F.col("node").alias("b"))
        .join(wanted.toDF("a", "text_a"), "a")
        .join(wanted.toDF("b", "text_b"), "b")
        .select("a", "b", "text_a", "text_b")
    )
    to_first = stored(both.mapInArrow(_verified(weights, words, similarity), "a long, b long").distinct(), "stars")

    # The others meet all texts that they share a bucket with.
    linked = to_first.select(F.col("b").alias("node"), F.col("a").alias("label"))
    linked = linked.union(linked.select(F.col("label").alias("node"), "label").distinct())
    blocks = _unlinked_blocks(texts, linked).join(once.select("text_hash", "text"), "text_hash")
    more = (
        blocks.select("bucket", "low", "high", "node", "text")
        .groupBy("bucket", "low", "high")
        .applyInArrow(_links_in_block(weights, words, similarity), "a long, b long")
    )
    links = stored(to_first.union(more), "links")

    # Copies join through their text's first document.
    heads = once.select("text_hash", F.col("node").alias("first"))
    linked = components(links)
    sizes = linked.groupBy("label").agg(F.count(F.lit(1)).alias("texts"))
    return stored(
        heads.join(linked.withColumnRenamed("node", "first"), "first", "left")
        .join(sizes, "label", "left")
        .select("text_hash", F.coalesce("label", "first").alias("class_id"), F.coalesce("texts", F.lit(1)).alias("texts")),
        "classes",
    )


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, words: int = SHINGLE_WORDS
) -> DataFrame:
    """The duplicate class of every row: ``(<id>, class_id, texts)``.

    ``class_id`` is the smallest id of the class and ``texts`` the number of
    distinct texts linked in it.  A text alone in its class has its own (or its
    copies' smallest) id.  Letter case and punctuation do not count.

    Null text counts as empty; texts without a word are duplicates only of equal
    texts.  Rows that repeat an id each get the class of their text.  A row
    without an id counts in a class as a negative number made from its text.  An
    empty table gives an empty result; further columns are ignored.
    """
    found = _classified(docs, id, text, similarity, words)
    given = F.when(F.col("node") >= 0, F.col("node")) if docs.where(F.col(id) < 0).isEmpty() else F.col("node")
    return found.select(given.cast(docs.schema[id].dataType).alias(id), "class_id", "texts")


def without_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", similarity: float = SIMILARITY, words: int = SHINGLE_WORDS
) -> DataFrame:
    """``docs`` with one row of each duplicate class, that with the smallest id; columns stay as they are."""
    first = (
        _classified(docs, id, text, similarity, words)
        .where("node = class_id")
        .groupBy(F.col("node").alias("_node"))
        .agg(F.min("text_hash").alias("_hash"))
    )
    keyed = docs.withColumns({"_node": document_key(id, text), "_hash": F.unhex(F.md5(content(text)))})
    # Only repeated rows are left to drop, and the join has brought those together.
    return keyed.join(first, ["_node", "_hash"], "left_semi").dropDuplicates(["_node", "_hash"]).select(docs.columns)
