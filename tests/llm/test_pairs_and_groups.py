"""Near duplicates, repeated passages and exact search against brute force on made-up rows."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from martcube.llm import near_duplicates as nd
from martcube.llm import vector_search
from martcube.llm.near_duplicates import near_duplicates, without_near_duplicates
from martcube.llm.repeated_passages import _minimisers, repeated_passages
from martcube.llm.tables import stored
from martcube.llm.vector_search import nearest_by_product
from martcube.llm.word_hashes import Words

DOCS = "doc_id long, text string, class_id string"


def words(rng, n):
    return [f"w{rng.randrange(10**6)}" for _ in range(n)]


def changed(rng, text, times):
    text = list(text)
    for at in rng.sample(range(len(text)), times):
        text[at] = "changed"
    return text


@pytest.fixture(scope="module")
def docs(spark):
    """Texts 0 to 9 with a copy each and a near copy each, unlike texts, and odd rows; an extra column clashes."""
    rng = random.Random(5)
    base = [words(rng, 300) for _ in range(10)]
    rows = [(i, " ".join(t)) for i, t in enumerate(base)]
    rows += [(100 + i, " ".join(t)) for i, t in enumerate(base)]
    rows += [(200 + i, " ".join(changed(rng, t, 2))) for i, t in enumerate(base)]
    rows += [(300 + i, " ".join(words(rng, 200))) for i in range(10)]
    rows += [(400, None), (401, ""), (402, "two words"), (402, "two words"), (None, "no id here"), (403, " ".join(base[0]).upper())]
    return spark.createDataFrame([(*r, "x") for r in rows], DOCS)


def test_copies_and_near_copies_share_a_class(docs):
    found = {r[0]: r[1] for r in near_duplicates(docs).collect() if r[0] is not None}
    assert near_duplicates(docs).count() == docs.count()
    for i in range(10):
        assert found[i] == found[100 + i] == found[200 + i] == i
        assert found[300 + i] == 300 + i
    assert found[403] == 0
    assert found[400] == found[401] == 400
    assert found[402] == 402


def test_one_document_of_each_class_stays(docs):
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    ids = sorted(r[0] for r in kept.collect() if r[0] is not None)
    assert ids == [*range(10), *range(300, 310), 400, 402]
    assert kept.where("doc_id is null").count() == 1


def test_no_rows_no_classes(spark):
    assert near_duplicates(spark.createDataFrame([], DOCS)).count() == 0
    assert without_near_duplicates(spark.createDataFrame([], DOCS)).count() == 0


def test_shared_passages_are_found(spark):
    rng = random.Random(6)
    passage, short = words(rng, 60), words(rng, 49)
    rows = [(i, " ".join(words(rng, 30 + i) + passage + words(rng, 40))) for i in range(20)]
    rows += [(50 + i, " ".join(words(rng, 30) + short + words(rng, 40))) for i in range(5)]
    rows += [(90, None), (91, "short"), (92, " ".join(words(rng, 400)))]
    found = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(20))
    # One end in 255 may take in a further word.
    beyond = [(30 + r["doc_id"] - r["start_word"], r["end_word"] - 90 - r["doc_id"]) for r in found]
    assert all(0 <= x <= 2 for pair in beyond for x in pair)
    assert sum(pair == (0, 0) for pair in beyond) >= 18
    assert repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_search_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    vectors = rng.normal(size=(600, 8)).astype(np.float32)
    vectors[100:300] = vectors[100]  # many ties
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None]), (1002, [float("nan")] * 8), (None, [9.0] * 8), (1100, [0.0] * 8)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")
    got = nearest_by_product(frame, F.col("vec_id") % 100 == 0, k=5)
    whole = {i: np.floor(1024 * v.astype(float)).astype(int) for i, v in enumerate(vectors)} | {1100: np.zeros(8, int)}
    want = set()
    for q in (0, 100, 200, 300, 400, 500, 1100):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got.collect()} == want
    assert nearest_by_product(frame.limit(0), F.col("vec_id") % 100 == 0).count() == 0


def test_near_copies_join_through_an_original_that_is_not_first(spark):
    rng = random.Random(8)
    original = words(rng, 300)
    rows = [(9000, " ".join(original))]
    for i in range(60):
        copy = list(original)
        for at in range(10 + rng.randrange(40), 300, 58):
            copy[at] = f"edit{i}x{at}"
        rows.append((i, " ".join(copy)))
    # Enough other texts that the family's shingles are rare.
    rows += [(10_000 + i, " ".join(words(rng, 6))) for i in range(8000)]
    found = {r[0]: r[1] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert {found[i] for i in [*range(60), 9000]} == {0}
    assert all(found[i] == i for i in range(10_000, 18_000))


def test_large_buckets_meet_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 4)
    texts = [(i, bytes([i]), bytes(2 * nd.SAMPLES), 10) for i in range(30)]
    texts = spark.createDataFrame(texts, "node long, text_hash binary, draws binary, bytes long")
    linked = spark.createDataFrame([(i, 0) for i in range(20)], "node long, label long")
    met = set()
    for block in nd._unlinked_blocks(texts, linked).groupBy("bucket", "low", "high").agg(F.collect_list("node")).collect():
        met |= {(a, b) for a in block[3] for b in block[3] if a < b}
    assert met >= {(a, b) for b in range(20, 30) for a in range(b)}


def test_copies_of_a_text_do_not_change_its_similarity(spark):
    rng = random.Random(9)
    text = words(rng, 300)
    near = list(text)
    for at in range(20, 300, 60):
        near[at] = f"edit{at}"
    rows = [(i, " ".join(text)) for i in range(200)] + [(200, " ".join(near))]
    rows += [(1000 + i, " ".join(words(rng, 6))) for i in range(400)]
    found = {r[0]: r[1] for r in near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[200] == found[199] == 0


def test_only_common_shingles_are_listed(spark):
    rng = random.Random(10)
    shared = words(rng, 10)
    rows = [(" ".join(words(rng, 200) + (shared if i % 2 else [])),) for i in range(60)]
    weights = nd.shingle_weights(spark.createDataFrame(rows, "text string").repartition(6))
    assert len(weights.shingle) == 6
    assert np.allclose(weights.log, np.log((1 + np.log(2)) / (1 + np.log(60))))


def test_passages_late_in_a_long_text_are_found():
    rng = np.random.default_rng(11)
    hashes = rng.integers(0, 2**63, (1 << 21) + 5000).astype(np.uint64)
    at, _ = _minimisers(Words(0, np.array([0, len(hashes)]), hashes))
    alone, _ = _minimisers(Words(0, np.array([0, 4000]), hashes[-4000:]))
    assert set(alone + len(hashes) - 4000) <= set(at)


def test_copies_of_a_query_do_not_hide_its_results(spark):
    rng = np.random.default_rng(12)
    vectors = rng.normal(size=(40, 8))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, (3 * vectors[0]).tolist())] * 30
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_by_product(frame, F.col("vec_id") == 1000, k=10).orderBy("rank").collect()
    whole = np.floor(1024 * vectors).astype(int)
    scores = whole @ np.floor(1024 * 3 * vectors[0]).astype(int)
    assert [r["vec_id"] for r in got] == np.argsort(-scores, kind="stable")[:10].tolist()


def test_search_skips_cells_out_of_reach(spark, monkeypatch):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(20, 16))
    vectors = (np.repeat(centres, 60, axis=0) + rng.normal(size=(1200, 16)) * 0.02).astype(np.float32)
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<float>")
    tables = {}

    def kept(df, label):
        tables[label] = stored(df, label)
        return tables[label]

    monkeypatch.setattr(vector_search, "stored", kept)
    got = nearest_by_product(frame, F.col("vec_id") % 100 == 0, k=5).collect()
    whole = np.floor(1024 * vectors.astype(float)).astype(int)
    want = set()
    for q in range(0, 1200, 100):
        best = sorted((-int(whole[q] @ v), i) for i, v in enumerate(whole) if i != q)[:5]
        want |= {(q, n + 1, i, -s) for n, (s, i) in enumerate(best)}
    assert {tuple(r) for r in got} == want
    cells = tables["cells"].select("cell").distinct().count()
    searched = tables["near-cells"].count() + tables["further-cells"].count()
    assert searched < 12 * cells / 2
