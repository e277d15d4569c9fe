"""Whitening against NumPy's eigenvectors and exact arithmetic, over vectors made up for the test."""

from __future__ import annotations

import math

import numpy as np
import pytest

from unirecord.llm import whitening

SCHEMA = "vec_id long, embedding array<float>, id int, x int"


def covariances():
    rng = np.random.default_rng(1)
    wide = rng.standard_normal((40, 300))
    yield wide @ wide.T
    flat = rng.standard_normal((40, 5)) @ rng.standard_normal((5, 300))
    yield flat @ flat.T
    yield np.diag(10.0 ** -np.arange(0, 24, 2))
    yield np.diag([5.0, 5, 5, 1, 1, 0, 0])
    yield np.zeros((3, 3))
    yield np.array([[2.0]])


@pytest.mark.parametrize("matrix", list(covariances()))
def test_divide_and_conquer_finds_all_eigenvectors(matrix):
    values, x = whitening.eigenvectors(matrix)
    scale = max(np.linalg.norm(matrix), 1e-300)
    assert np.abs(values - np.linalg.eigvalsh(matrix)[::-1]).max() < 1e-14 * scale
    assert np.abs(x.T @ x - np.eye(len(x))).max() < 1e-12
    assert np.abs(matrix @ x - x * values).max() < 1e-13 * scale


def test_whitened_vectors_of_odd_rows(spark):
    rng = np.random.default_rng(2)
    vectors = rng.standard_normal((300, 6)) * [5, 3, 2, 1, 0.5, 0.2] + 40
    rows = [(i, v.tolist(), 0, 0) for i, v in enumerate(vectors)]
    rows += [(5, rows[5][1], 0, 0), (300, rows[7][1], 0, 0), (None, rows[8][1], 0, 0)]  # copies
    bad = [(900, None, 0, 0), (901, [1.0, None, 1.0], 0, 0), (902, [math.nan] * 6, 0, 0), (903, [math.inf] * 6, 0, 0)]
    table = spark.createDataFrame(rows + bad, SCHEMA).repartition(4)
    model = whitening.fit(table, 4)
    x = np.floor(256 * np.float32(vectors).astype(float)).astype(int)
    sums = x.sum(axis=0)
    spread = np.cov(x.T, bias=True)
    values, directions = np.linalg.eigh(spread)
    want = (x - sums / 300) @ directions[:, :-5:-1] / np.sqrt(values[:-5:-1])
    assert model.n == 300 and model.sums.tolist() == sums.tolist() and model.identity_error < 1e-10
    assert np.allclose(model.explained, values[:-5:-1] / values.sum(), rtol=1e-12)
    got = whitening.whiten(table, model).collect()
    assert len(got) == len(rows)
    signs = np.sign((want[0] * np.array(next(r.whitened for r in got if r.vec_id == 0))))
    for row in got:
        i = {300: 7, None: 8}.get(row.vec_id, row.vec_id)
        assert np.allclose(row.whitened, want[i] * signs, atol=1e-9)
        assert int(row.deviation) == int(((300 * x[i] - sums) ** 2).sum())


def test_tables_without_variance_or_rows(spark):
    one = spark.createDataFrame([(1, [1.0, 2.0], 0, 0), (2, [1.0, 2.0], 0, 0)], SCHEMA)
    model = whitening.fit(one, 4)
    assert [(r.whitened, int(r.deviation)) for r in whitening.whiten(one, model).collect()] == [([None, None], 0)] * 2
    line = spark.createDataFrame([(i, [float(i), 1.0], 0, 0) for i in range(9)], SCHEMA)
    assert all(r.whitened[0] is not None and r.whitened[1] is None for r in whitening.whiten(line, whitening.fit(line, 4)).collect())
    assert whitening.fit(one.where("false"), 4) is None
    huge = spark.createDataFrame([(1, [3e38, 1.0], 0, 0), (2, [3e38, 2.0], 0, 0), (3, [-3e38, 0.0], 0, 0)], SCHEMA)
    assert whitening.whiten(huge, whitening.fit(huge, 2)).count() == 3
    with pytest.raises(ValueError, match="equal lengths"):
        whitening.fit(spark.createDataFrame([(1, [1.0], 0, 0), (2, [1.0, 2.0], 0, 0)], SCHEMA), 2)
