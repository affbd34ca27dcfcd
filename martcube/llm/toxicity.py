"""Toxicity scores from a linear classifier over character n-grams.

After Wang and Manning (2012): a text is the set of its character n-grams, each
scaled by its naive Bayes log-count ratio between toxic and other texts, and a
logistic regression weighs them.  N-grams are hashed to ``FEATURES`` numbers;
those whose ratio may be chance are left out, so that long texts do not gather
noise.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martcube.llm.documents import content
from martcube.llm.word_hashes import SLICE_BYTES, text_buffers

SIZES = (3, 4, 5, 6)
FEATURES = 1 << 20
#: The model is fitted on about so many labelled rows, chosen by a hash of their ids.
TRAINING_ROWS = 20_000
#: A ratio counts if it is so many standard errors from that of an unrelated n-gram.
LEAST_ERRORS = 4.0
#: ... and if the n-gram is at least three times as frequent in texts of one label.
LEAST_RATIO = 3.0
PENALTY = 1.0


@dataclass
class Model:
    weights: np.ndarray  # float32, one for each hashed n-gram
    bias: float


def _ngrams(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For slices of a text column: first row, number of rows, hashed n-grams and their rows."""
    data, at = text_buffers(column)
    row = 0
    while row < len(column):
        end = max(row + 1, int(np.searchsorted(at, at[row] + SLICE_BYTES, side="right")) - 1)
        raw = data[at[row] : at[end]]
        chars = np.frombuffer(raw.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
        place = np.append(0, np.cumsum((raw & 0xC0) != 0x80))[at[row : end + 1] - at[row]]
        rows = np.repeat(np.arange(end - row, dtype=np.int32), np.diff(place))
        h = chars
        for n in range(1, max(SIZES) + 1):
            if n > 1:
                h = h[:-1] * np.uint32(0x01000193) + chars[n - 1 :] if len(h) > 1 else h[:0]
            if n in SIZES and len(h):
                same = rows[: len(h)] == rows[n - 1 :]
                mixed = (h ^ (h >> np.uint32(15))) * np.uint32(0x85EBCA6B + 2 * n)
                yield row, end - row, (mixed >> np.uint32(12))[same], rows[: len(h)][same]
        row = end


def _distinct(row: np.ndarray, feature: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    keys = np.unique(row.astype(np.int64) << 20 | feature)
    return keys >> 20, keys & (FEATURES - 1)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many texts of each label hold each n-gram."""
    sums = np.zeros((2, FEATURES), np.int64)
    for batch in batches:
        label = batch.column(1).to_numpy()
        for row0, _, feature, row in _ngrams(batch.column(0)):
            row, feature = _distinct(row, feature)
            toxic = label[row + row0] == 1
            sums[0] += np.bincount(feature[~toxic], minlength=FEATURES)
            sums[1] += np.bincount(feature[toxic], minlength=FEATURES)
    hit = np.flatnonzero(sums.any(axis=0))
    yield pa.RecordBatch.from_arrays([pa.array(hit), pa.array(sums[0][hit]), pa.array(sums[1][hit])], ["feature", "other", "toxic"])


def _present(known: np.ndarray):
    """The known n-grams of each text, with its label."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held: list[list[np.ndarray]] = [[] for _ in range(batch.num_rows)]
            for row0, _, feature, row in _ngrams(batch.column(0)):
                keep = known[feature]
                row, feature = _distinct(row[keep], feature[keep])
                first = np.flatnonzero(np.append(True, row[1:] != row[:-1])) if len(row) else []
                for i, part in zip(first, np.split(feature, first[1:]) if len(row) else []):
                    held[row0 + row[i]].append(part)
            lists = [np.unique(np.concatenate(x)) if x else np.zeros(0, np.int64) for x in held]
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists, pa.list_(pa.int32())), batch.column(1)], ["features", "label"]
            )

    return run


def _fit(features: list[np.ndarray], label: np.ndarray, ratio: np.ndarray) -> Model:
    """Logistic regression on ratio-scaled n-grams, by accelerated gradient steps."""
    used, column = np.unique(np.concatenate([*features, np.zeros(0)]).astype(np.int32), return_inverse=True)
    row = np.repeat(np.arange(len(features)), [len(x) for x in features])
    value = ratio[used][column]
    weight, bias = np.zeros(len(used)), float(np.log((label.sum() + 0.5) / (len(label) - label.sum() + 0.5)))
    # A bound on the curvature: the longest row times the fullest column.
    size = np.bincount(row, np.abs(value), minlength=len(features)).max(initial=0)
    fullest = np.bincount(column, np.abs(value), minlength=len(used)).max(initial=0)
    step, bias_step = 1 / (PENALTY + 0.25 * size * fullest + 1), 4 / (len(label) + 1) / 2
    ahead, last = weight.copy(), weight
    for k in range(400):
        score = bias + np.bincount(row, value * ahead[column], minlength=len(features))
        error = 1 / (1 + np.exp(-np.clip(score, -50, 50))) - label
        last, weight = weight, ahead - step * (np.bincount(column, value * error[row], minlength=len(used)) + PENALTY * ahead)
        bias -= bias_step * error.sum()
        ahead = weight + k / (k + 3) * (weight - last)
    weights = np.zeros(FEATURES, np.float32)
    weights[used] = weight * ratio[used]
    return Model(weights, bias)


def train(labelled: DataFrame, text: str = "text", label: str = "toxic") -> Model:
    """Fit the classifier on all rows of ``labelled``; label 1 is toxic.

    The rows' known n-grams come to the driver, so pass a sample of limited size.
    With rows of one label only, every score is near that label.
    """
    rows = labelled.select(F.lower(content(text)).alias("text"), F.col(label).cast("int").alias("label"))
    totals = {r[0]: r[1] for r in rows.groupBy("label").count().collect()}
    other, toxic = totals.get(0, 0) + 1.0, totals.get(1, 0) + 1.0
    counted = rows.mapInArrow(_count, "feature long, other long, toxic long").groupBy("feature")
    ratio = F.log((F.col("toxic") + 0.5) / toxic) - F.log((F.col("other") + 0.5) / other)
    errors = F.abs("ratio") / F.sqrt(1 / (F.col("toxic") + 0.5) + 1 / (F.col("other") + 0.5))
    chosen = (
        counted.agg(F.sum("other").alias("other"), F.sum("toxic").alias("toxic"))
        .withColumn("ratio", ratio)
        .where((errors >= LEAST_ERRORS) & (F.abs("ratio") >= math.log(LEAST_RATIO)))
        .select("feature", "ratio")
        .toPandas()
    )
    ratios = np.zeros(FEATURES)
    ratios[chosen["feature"].to_numpy(np.int64)] = chosen["ratio"]
    held = rows.mapInArrow(_present(ratios != 0), "features array<int>, label int").toPandas()
    if not len(held):
        return Model(np.zeros(FEATURES, np.float32), -50.0)
    return _fit(list(held["features"]), held["label"].to_numpy(np.float64), ratios)


def with_score(docs: DataFrame, model: Model, text: str = "text", score: str = "score") -> DataFrame:
    """``docs`` with the probability that each text is toxic; null text counts as empty."""
    docs = docs.drop(score)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = np.full(batch.num_rows, model.bias)
            slices: dict[int, list] = {}
            size: dict[int, int] = {}
            for row0, n, feature, row in _ngrams(batch.column(batch.num_columns - 1)):
                keep = np.flatnonzero(model.weights[feature])
                slices.setdefault(row0, []).append((row[keep], feature[keep]))
                size[row0] = n
            for row0, parts in slices.items():
                row, feature = _distinct(*map(np.concatenate, zip(*parts)))
                total[row0 : row0 + size[row0]] += np.bincount(row, model.weights[feature], minlength=size[row0])
            value = pa.array(1 / (1 + np.exp(-np.clip(total, -50, 50))))
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], value], [*batch.schema.names[:-1], score])

    schema = docs.schema.add(score, "double")
    return docs.withColumn("_lower", F.lower(content(text))).mapInArrow(run, schema)


def held_out(id: str) -> Column:
    """Whether a row is kept from training: a fifth of all ids."""
    return F.coalesce(F.crc32(F.col(id).cast("string").cast("binary")) % 5 == 0, F.lit(False))


def training_sample(
    docs: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "toxic", rows: int = TRAINING_ROWS
) -> DataFrame:
    """About ``rows`` labelled documents that are not held out."""
    known = labels.where(F.col(id).isNotNull() & F.col(label).isin(0, 1) & ~held_out(id)).groupBy(id).agg(F.max(label).alias("_label"))
    share = min(1.0, rows / max(known.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(id), F.lit(1_000_000)) < int(share * 1_000_000))
    # At most about ``rows`` ids and labels.
    return docs.drop("_label").join(F.broadcast(chosen), id).withColumn(label, F.col("_label")).drop("_label")


def score_documents(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(<id>, held_out, score, predicted)`` for every row, from a model fitted on ``labels``.

    ``predicted`` is 1 from a score of 0.5.  Null and empty texts get the score of
    a text without any known n-gram.  Without labels all scores are 0.  Rows that
    repeat an id are scored each by its text; further columns are ignored.
    """
    model = train(training_sample(docs, labels, id), text)
    return with_score(docs.select(id, text), model, text).select(
        id, held_out(id).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def without_toxic(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` without the texts that the classifier finds toxic; columns stay as they are."""
    model = train(training_sample(docs, labels, id), text)
    return with_score(docs, model, text, "_score").where("_score < 0.5").select(docs.columns)
