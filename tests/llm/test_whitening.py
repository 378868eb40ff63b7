"""Whitening against a plain eigenvalue decomposition, with odd vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tagflow.llm import whitening

DDL = "id long, embedding array<double>, whitened string"


def table(spark, rows):
    return spark.createDataFrame([(i, None if r is None else [None if x is None else float(x) for x in r], "w") for i, r in enumerate(rows)], DDL)


def test_components_match_eigenvectors(spark):
    rng = np.random.default_rng(4)
    x = rng.normal(size=(500, 12)) * np.logspace(0, -4, 12) + 1000
    odd = [None, [], [1.0] * 11 + [None], [float("nan")] * 12, [float("inf")] * 12]
    vectors = whitening.usable(table(spark, [*x, *x[:20], *odd]), "embedding")
    fit = whitening.learn_whitening(vectors, components=5)
    data = np.vstack([x, x[:20]])
    centred = data - data.mean(axis=0)
    values, directions = np.linalg.eigh(centred.T @ centred / len(data))
    assert fit.count == 520
    assert fit.variances == pytest.approx(values[::-1][:5], rel=1e-6)
    assert fit.total == pytest.approx(values.sum())
    assert np.abs(np.sum(fit.directions * directions[:, ::-1][:, :5].T, axis=1)) == pytest.approx(np.ones(5), abs=1e-6)
    whitened = whitening.whiten(vectors, fit)
    assert whitened.columns == ["id", "embedding", "whitened", "whitened_"]
    assert whitening.identity_error(whitened, "whitened_", 5) < 1e-9
    assert len(whitened.collect()) == 520


@pytest.mark.parametrize("rows", [[], [None], [[1, 2]], [[3, 3]] * 4])
def test_no_directions_without_variance(spark, rows):
    vectors = whitening.usable(table(spark, rows), "embedding")
    fit = whitening.learn_whitening(vectors)
    assert len(fit.variances) == 0
    whitened = whitening.whiten(vectors, fit).collect()
    assert [r.whitened_ for r in whitened] == [[]] * fit.count
    assert whitening.identity_error(whitening.whiten(vectors, fit), "whitened_", 0) == 0


def test_short_vectors_end_in_zeros(spark):
    fit = whitening.learn_whitening(table(spark, [[1], [1, 4], [1, 8]]))
    assert fit.sums.tolist() == [3, 12] and fit.variances == pytest.approx([32 / 3])


@pytest.mark.parametrize("kind", ["plain", "graded", "equal", "low rank", "few rows"])
def test_singular_values_and_vectors(kind):
    rng = np.random.default_rng(9)
    x = {
        "plain": rng.normal(size=(200, 40)),
        "graded": rng.normal(size=(200, 40)) * np.logspace(0, -7, 40),
        "equal": np.linalg.qr(rng.normal(size=(40, 40)))[0],
        "low rank": rng.normal(size=(200, 3)) @ rng.normal(size=(3, 40)),
        "few rows": rng.normal(size=(5, 40)),
    }[kind]
    factor = np.zeros((40, 40))
    r = np.linalg.qr(x, mode="r")
    factor[: len(r)] = r
    values, directions = whitening.principal_directions(factor, 8)
    true = np.append(np.linalg.svd(x, compute_uv=False) ** 2, np.zeros(40))[:40]
    assert values == pytest.approx(true, rel=1e-12 if kind in ("plain", "graded") else 1e-9, abs=1e-13 * true[0] if kind not in ("plain", "graded") else 0)
    assert len(directions) == {"low rank": 3, "few rows": 5}.get(kind, 8)
    assert directions @ directions.T == pytest.approx(np.eye(len(directions)), abs=1e-12)
    assert x.T @ (x @ directions.T) == pytest.approx(directions.T * values[: len(directions)], abs=1e-12 * true[0])
