"""Passages that occur word for word in several documents, by a sparse suffix array.

Only suffixes that start at a content-selected position are kept: the smallest
of every ``WINDOW`` consecutive ``GRAM``-word hashes.  Two copies of a passage
select the same positions inside it, so a common passage of ``GRAM + WINDOW - 1``
words always holds a kept suffix.  The suffixes are sorted by what follows them,
neighbours from different documents are compared, and each match is extended
word by word to the right and to the left.  Suffixes with a match are then
sorted and compared once more by what precedes them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martcube.llm.documents import content, document_key
from martcube.llm.neighbours import compare_sorted
from martcube.llm.word_hashes import Words, shingles, words_of

MIN_WORDS = 50
GRAM = 10
WINDOW = MIN_WORDS - GRAM + 1
_KEY = 8 + 2 * WINDOW


def _minimisers(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the selected suffixes in the slice, and the hashes of all grams."""
    counts = np.diff(words.first)
    n = len(words.hashes)
    left = np.repeat(words.first[1:], counts) - np.arange(n)
    full = left >= GRAM
    grams = np.full(n, np.iinfo(np.uint64).max)
    hashes, row = shingles(words, GRAM)
    grams[full] = hashes[counts[row] >= GRAM]
    # Ranks instead of hashes: each leads back to its position, however long the text is.
    order = np.argsort(grams, kind="stable")
    lowest = np.empty(n, np.int64)
    lowest[order] = np.arange(n)
    span = 1
    while span < WINDOW:
        step = min(span, WINDOW - span)
        lowest[: n - step] = np.minimum(lowest[: n - step], lowest[step:])
        span += step
    return np.sort(order[np.unique(lowest[left >= MIN_WORDS])]), grams


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each kept suffix: its gram's hash, one byte for each following and preceding word."""
    around = np.arange(WINDOW)
    for batch in batches:
        for words in words_of(batch.column(1)):
            if not len(words.hashes):
                continue
            at, grams = _minimisers(words)
            row = np.searchsorted(words.first, at, side="right") - 1
            # Zero stands for the end of the text and matches nothing.
            marks = np.append((words.hashes % np.uint64(255)).astype(np.uint8) + np.uint8(1), np.uint8(0))
            after, before = at[:, None] + GRAM + around, at[:, None] - 1 - around
            after = np.where(after < words.first[row + 1][:, None], after, len(marks) - 1)
            before = np.where(before >= words.first[row][:, None], before, len(marks) - 1)
            key = np.empty((len(at), _KEY), np.uint8)
            key[:, :8] = grams[at].astype(">u8").view(np.uint8).reshape(-1, 8)
            key[:, 8 : 8 + WINDOW] = marks[after]
            key[:, 8 + WINDOW :] = marks[before]
            ids = batch.column(0).take(pa.array(row + words.row0))
            place = pa.array((at - words.first[row]).astype(np.int32))
            yield pa.RecordBatch.from_arrays([pa.array(map(bytes, key), pa.binary()), ids, place], ["key", "doc", "place"])


def _reach(mine: np.ndarray, other: np.ndarray) -> np.ndarray:
    """How many leading marks are equal in each row."""
    differ = (mine != other) | (mine == 0)
    return np.where(differ.any(axis=1), differ.argmax(axis=1), mine.shape[1])


def _common(table: pa.Table, backwards: bool) -> pa.RecordBatch:
    """Matches of every row with the nearest rows before and after it that are from another document.

    Forwards, every row that shares its gram is also returned with its key
    turned round, to be sorted by what precedes it.
    """
    keys = np.frombuffer(b"".join(table["key"].to_pylist()), np.uint8).reshape(-1, _KEY)
    gram, near, far = np.split(keys, [8, 8 + WINDOW], axis=1)
    gram = np.ascontiguousarray(gram).view(np.uint64).ravel()
    doc, place = table["doc"].to_numpy(), table["place"].to_numpy()
    n = len(doc)
    begins = np.flatnonzero(np.append(True, doc[1:] != doc[:-1]))
    run = np.repeat(np.arange(len(begins)), np.diff(np.append(begins, n)))
    shared = np.zeros(n, bool)
    out = []
    for partner in (begins[run] - 1, np.append(begins[1:], n)[run]):
        i = np.flatnonzero((partner >= 0) & (partner < n))
        i = i[gram[i] == gram[partner[i]]]
        j = partner[i]
        shared[i] = True
        right, left = _reach(near[i], near[j]), _reach(far[i], far[j])
        if backwards:
            left, right = right, left
        long = left + GRAM + right >= MIN_WORDS
        start, stop = place[i] - left, place[i] + GRAM + right
        out.append([x[long] for x in (doc[i], start, stop, doc[j])])
    found = pa.table([pa.array(np.concatenate(x)) for x in zip(*out)], ["doc", "start", "stop", "other"])
    if not backwards:
        turned = np.concatenate([keys[shared, :8], far[shared], near[shared]], axis=1)
        again = {"key": pa.array(map(bytes, turned), pa.binary()), "doc": doc[shared], "place": place[shared]}
        found = pa.concat_tables([found, pa.table(again)], promote_options="default")
    return found.combine_chunks().to_batches()[0] if len(found) else pa.RecordBatch.from_pylist([], found.schema)


def repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every passage of ``MIN_WORDS`` or more words that another document holds too.

    Returns ``(<id>, start_word, end_word, also_in)``: the passage covers words
    start_word to end_word - 1 of the document, counted from 0, and also_in is
    the smallest id seen with a part of it.  Overlapping matches are merged.
    Letter case and punctuation do not count.  Words are compared by one byte
    beyond the first ten, so one end in 255 takes in a further word.

    Null and short texts have no passages.  Rows that repeat an id are one
    document, so what only they share is not reported.  A row without an id gets
    a negative number made from its text in its place.  An empty table gives an
    empty result; further columns are ignored.
    """
    rows = docs.select(document_key(id, text).alias("doc"), F.lower(content(text)).alias("text"))
    suffixes = rows.mapInArrow(_suffixes, "key binary, doc long, place int")
    match = "doc long, start long, stop long, other long"
    found = compare_sorted(
        suffixes, lambda t: _common(t, backwards=False), f"{match}, key binary, place int", "suffixes"
    )
    # The neighbour with the longest common text after a gram need not have the longest before it.
    shared = found.where("key is not null").select("key", "doc", "place")
    matches = (
        found.where("key is null")
        .select("doc", "start", "stop", "other")
        .union(compare_sorted(shared, lambda t: _common(t, backwards=True), match, "prefixes"))
    )
    in_order = Window.partitionBy("doc").orderBy("start", "stop")
    reached = F.max("stop").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (
        matches.groupBy("doc", "start", "stop")
        .agg(F.min("other").alias("other"))
        .withColumn("opens", F.when(F.col("start") <= reached, 0).otherwise(1))
        .withColumn("passage", F.sum("opens").over(in_order))
        .groupBy(F.col("doc").alias(id), "passage")
        .agg(F.min("start").alias("start_word"), F.max("stop").alias("end_word"), F.min("other").alias("also_in"))
        .drop("passage")
    )
