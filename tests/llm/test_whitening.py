"""Whitening, compared with numpy's own eigenvectors on exact sums."""

import math

import numpy as np
import pytest

from storyloom.llm.whitening import characteristic_polynomial, fit_whitening, identity_error, largest_roots, null_space, whiten

SCHEMA = "vec_id long, embedding array<float>, deviation string"


def made_up_vectors(n, width, seed=3):
    draw = np.random.default_rng(seed)
    return (draw.normal(size=(n, width)) @ draw.normal(size=(width, width))).astype(np.float32)


def test_directions_and_values_equal_numpys(spark):
    vectors = made_up_vectors(500, 6)
    odd = [None, [], [1.0] * 5, [None] * 6, [math.nan] * 6, [math.inf] + [0.0] * 5, [0.0] * 6]
    rows = [(i, v, "x") for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, SCHEMA).repartition(5)
    by = fit_whitening(table, most=4)
    steps = np.floor(np.vstack([vectors, np.zeros(6)]).astype(float) * 64).astype(int)
    n, sums = len(steps), steps.sum(axis=0)
    values, directions = np.linalg.eigh((steps - sums / n).T @ (steps - sums / n) / n)
    assert by.n == n and by.sums.tolist() == sums.tolist()
    assert np.allclose(by.variances, values[::-1][:4], rtol=1e-12)
    assert np.allclose(by.explained, values[::-1][:4] / values.sum(), rtol=1e-12)
    assert np.allclose(np.abs((by.directions * directions.T[::-1][:4]).sum(axis=1)), 1, atol=1e-12)
    white = whiten(table, by)
    found = {r.vec_id: r for r in white.collect()}
    assert sorted(found) == [*range(500), 506]
    for i, row in zip([*range(500), 506], steps.tolist()):
        assert found[i].deviation == sum((n * x - s) ** 2 for x, s in zip(row, sums.tolist()))
        assert np.allclose(found[i].whitened, (np.array(row) - sums / n) @ by.directions.T / np.sqrt(by.variances))
    assert identity_error(white, 4) < 1e-9


@pytest.mark.parametrize("values", [[5, 5, 5, 2, 2, 0], [7], [4, 0], [10**9, 10**9 - 1, 1]])
def test_repeated_and_close_roots(spark, values):
    turn = np.eye(len(values), dtype=object)
    matrix = turn @ np.diag(np.array(values, object)) @ turn.T
    roots = largest_roots(characteristic_polynomial(spark, matrix), 10)
    assert [round(float(root), 6) for root, times in roots for _ in range(times)] == [v for v in values if v]
    spaces = np.vstack([null_space(matrix, *root) for root in roots])
    assert np.allclose(spaces @ spaces.T, np.eye(len(spaces)), atol=1e-12)


def test_large_entries_are_added_exactly(spark):
    vectors = [[float(2**33), 0.0], [0.0, 1.0], [float(-(2**33)), 3.0]]
    by = fit_whitening(spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA))
    assert np.isclose(by.variances[0], 2 * 2.0**78 / 3)
    assert [r.deviation for r in whiten(spark.createDataFrame([(1, vectors[0], None)], SCHEMA), by).collect()] == [None]


@pytest.mark.parametrize("vectors", [[], [None], [[]], [[1.0, 2.0]], [[1.0, 2.0], [1.0, 2.0]]])
def test_tables_without_variance(spark, vectors):
    table = spark.createDataFrame([(i, v, None) for i, v in enumerate(vectors)], SCHEMA)
    by = fit_whitening(table)
    assert by is None or not len(by.variances) and whiten(table, by).count() == len(vectors)
