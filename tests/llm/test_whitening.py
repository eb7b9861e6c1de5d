"""Whitening against double-precision eigenvectors, and what it does with odd vectors."""

import math

import numpy as np
import pytest

from releasegate.llm import whitening

COLUMNS = "vec_id long, embedding array<float>, component int"


def _vectors(count: int, dims: int = 12) -> list[tuple]:
    rng = np.random.default_rng(5)
    values = (rng.normal(size=(count, dims)) * np.linspace(0.05, 0.4, dims)).astype(np.float32)
    return [(i, row.tolist(), 0) for i, row in enumerate(values)]


def test_equals_numpy_and_leaves_out_unusable_vectors(spark):
    good = _vectors(300)
    rows = [*good, good[7], (900, None, 1), (901, [math.nan] * 12, 1), (902, [0.1] * 11 + [None], 1), (903, [], 1), (904, [0.5] * 3, 1), (905, [math.inf] * 12, 1)]
    found = whitening.whitened_components(spark.createDataFrame(rows, COLUMNS)).toPandas()
    ids = [row[0] for row in [*good, good[7]]]
    assert sorted(found.vec_id) == sorted(ids * 8)
    x = np.floor(1024 * np.array([row[1] for row in [*good, good[7]]])).astype(np.int64) + 100_000
    n, sums = len(x), x.sum(axis=0)
    centred = x - sums / n
    values, axes = np.linalg.eigh(centred.T @ centred / n)
    deviation = dict(zip(ids, ((n * x - sums) ** 2).sum(axis=1).tolist(), strict=True))
    assert all(deviation[i] == int(d) for i, d in zip(found.vec_id, found.deviation, strict=True))
    for k in range(1, 9):
        got = found[found.component == k].set_index("vec_id").whitened
        expected = dict(zip(ids, centred @ axes[:, -k] / math.sqrt(values[-k]), strict=True))
        sign = np.sign(got.iloc[0] * expected[got.index[0]])
        assert max(abs(w - sign * expected[i]) for i, w in got.items()) < 1e-10
        assert found[found.component == k].explained.iloc[0] == pytest.approx(values[-k] / values.sum(), rel=1e-12)
    assert found.identity_error.nunique() == 1 and found.identity_error.iloc[0] < 1e-10
    assert set(found.n) == {n}


def test_equal_and_close_eigenvalues():
    rng = np.random.default_rng(1)
    basis = np.linalg.qr(rng.normal(size=(40, 40)))[0]
    values = np.concatenate([[5, 5 + 1e-8, 5 + 1e-5, 5], np.linspace(1, 3, 30), [1e-3] * 6])
    matrix = (basis * values) @ basis.T
    found, axes = whitening.eigenvectors((matrix + matrix.T) / 2)
    assert np.abs(axes.T @ axes - np.eye(40)).max() < 1e-13
    assert np.abs(matrix @ axes - axes * found).max() < 1e-13
    assert np.abs(found - np.sort(values)[::-1]).max() < 1e-13


def test_tables_without_variance(spark):
    assert whitening.whitened_components(spark.createDataFrame([], COLUMNS)).collect() == []
    same = spark.createDataFrame([(1, [0.5, 0.25], 0), (2, [0.5, 0.25], 0)], COLUMNS)
    assert whitening.whitened_components(same).collect() == []
    assert [row["whitened"] for row in whitening.whiten(same, whitening.fit(same)).collect()] == [[], []]


def test_deviation_beyond_a_long_is_exact(spark):
    rows = spark.createDataFrame([(i, [4e5 * i, 1.0], 0) for i in range(200)], COLUMNS)
    found = {row["vec_id"]: int(row["deviation"]) for row in whitening.whiten(rows, whitening.fit(rows)).collect()}
    x = [math.floor(1024 * float(np.float32(4e5 * i))) + 100_000 for i in range(200)]
    assert found == {i: (200 * v - sum(x)) ** 2 for i, v in enumerate(x)}
