"""Whitening against numpy's own decomposition on made-up vectors."""

import numpy as np
import pytest

from martcube.llm.whitening import describe_whitening, fit, identity_error, with_whitened


def frame(spark, rows, kind="long"):
    return spark.createDataFrame(
        [(i, None if r is None else [None if v is None else v for v in r], "x") for i, r in enumerate(rows)],
        f"vec_id int, embedding array<{kind}>, whitened string",
    ).repartition(5)


def test_components_of_integers_far_from_zero(spark):
    rng = np.random.default_rng(2)
    x = (rng.normal(size=(400, 6)) @ rng.normal(size=(6, 6)) * 40).astype(int) + 10**6
    found = describe_whitening(frame(spark, x.tolist()), most=4).toPandas()
    centred = x - x.mean(axis=0)
    values, vectors = np.linalg.eigh(centred.T @ centred / len(x))
    assert len(found) == 1600 and (found["n"] == 400).all() and (found["identity_error"] < 1e-9).all()
    deviation = ((400 * x.astype(object) - x.astype(object).sum(axis=0)) ** 2).sum(axis=1)
    for component, part in found.groupby("component"):
        part = part.sort_values("vec_id")
        expected = centred @ vectors[:, -component] / np.sqrt(values[-component])
        sign = np.sign(expected @ part["whitened"].to_numpy())
        assert np.allclose(part["whitened"] * sign, expected, atol=1e-9)
        assert part["explained"].to_numpy() == pytest.approx(values[-component] / values.sum(), rel=1e-9)
        assert part["deviation"].tolist() == deviation.tolist()


def test_dependent_dimensions_and_small_variances(spark):
    rng = np.random.default_rng(3)
    a = rng.normal(size=(300, 3)) * [1e3, 1, 1e-2]
    x = np.column_stack([a, a[:, 0] + a[:, 1], np.full(300, 7.0)])
    df = frame(spark, x.tolist(), "double")
    model = fit(df)
    assert len(model.variance) == 3
    singular = np.linalg.svd(x - x.mean(axis=0), compute_uv=False)
    assert model.variance == pytest.approx(singular[:3] ** 2 / 300, rel=1e-8)
    assert identity_error(df, model) < 1e-6


def test_odd_rows(spark):
    rows = [[1.0, 2.0], [2.0, 1.0], None, [1.0, None], [float("nan"), 1.0], [float("inf"), 1.0], [], [1.0], [4.0, 4.0]]
    df = frame(spark, rows, "double")
    model = fit(df)
    assert model.rows == 3 and model.mean.tolist() == pytest.approx([7 / 3, 7 / 3])
    found = {r.vec_id: r.whitened for r in with_whitened(df, model).collect()}
    assert {i for i, w in found.items() if w is not None} == {0, 1, 8} and len(found) == 9
    assert len(fit(df.where("vec_id = 2")).variance) == 0
    same = frame(spark, [[3, 3]] * 5)
    assert len(fit(same).variance) == 0 and describe_whitening(same).count() == 0
    assert describe_whitening(same.limit(0)).count() == 0
