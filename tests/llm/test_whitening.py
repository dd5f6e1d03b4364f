"""Whitening against a dense eigenvalue solver. All vectors are made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from ridelake.llm import whitening


@pytest.mark.parametrize(("size", "rank", "wanted"), [(64, 64, 4), (3, 3, 4), (30, 2, 4), (1, 1, 4), (120, 120, 10)])
def test_components_equal_dense_solver(size, rank, wanted):
    factor = np.random.default_rng(size).standard_normal((rank, size))
    matrix = factor.T @ factor
    values, vectors = whitening.largest_components(matrix, wanted)
    expected = np.linalg.eigvalsh(matrix)[::-1][: min(wanted, rank)]
    assert np.allclose(values, expected, rtol=1e-12)
    assert np.allclose(matrix @ vectors, vectors * values, atol=1e-12 * expected[0])


def test_equal_eigenvalues_and_no_variance():
    values, vectors = whitening.largest_components(np.diag([3.0, 2, 2, 2, 1, 0]), 3)
    assert np.allclose(values, [3, 2, 2]) and np.allclose(vectors.T @ vectors, np.eye(3))
    assert len(whitening.largest_components(np.zeros((3, 3)), 2)[0]) == 0


def test_inertia_counts_eigenvalues():
    factor = np.random.default_rng(1).standard_normal((20, 20))
    matrix = factor + factor.T
    values = np.linalg.eigvalsh(matrix)
    for shift in (values[1:] + values[:-1]) / 2:
        assert whitening.count_above(*whitening.tridiagonal(matrix), shift) == (values > shift).sum()


def test_rows_equal_whitening_by_hand(spark):
    random = np.random.default_rng(7)
    vectors = (random.standard_normal((60, 6)) * [5, 4, 3, 2, 1, 0.5]).tolist()
    vectors += [vectors[0], [0.0] * 6, [-0.0] * 6]
    odd = [None, [], [1.0, None, 0.0, 0.0, 0.0, 0.0], [float("nan")] * 6, [float("inf")] * 6]
    rows = [(i, v) for i, v in enumerate(vectors + odd)] + [(None, vectors[3]), (3, vectors[3]), (900, [1.0, 2.0]), (901, [2.0, 2.0]), (902, [7.0])]
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<double>, x int").repartition(3)
    found = whitening.whiten(table).collect()
    grid = np.floor(256 * np.array(vectors)).astype(int)
    fit = np.unique(grid, axis=0)
    n, sums = len(fit), fit.sum(axis=0)
    values, axes = np.linalg.eigh(np.cov(fit.T, bias=True))
    axes = (axes / np.sqrt(values))[:, ::-1][:, :4]
    own = {r.vec_id: r for r in found if r.vec_id is not None and r.vec_id < 900}
    assert sorted(own) == list(range(len(vectors))) and len(found) == len(vectors) + 5
    white = np.array([own[i].whitened for i in range(len(vectors))])
    expected = (grid - sums / n) @ axes
    assert np.allclose(white * np.sign((white * expected).sum(axis=0)), expected, atol=1e-10)
    assert [own[i].deviation for i in range(len(vectors))] == np.square(n * grid - sums).sum(axis=1).tolist()
    assert np.allclose(own[0].explained, values[::-1][:4] / values.sum()) and own[0].n == n and own[0].identity_error < 1e-12
    others = {r.vec_id: (r.n, len(r.whitened)) for r in found if (r.vec_id or 0) >= 900}
    assert others == {900: (2, 1), 901: (2, 1), 902: (1, 0)}


def test_deviation_is_exact_up_to_64_bits_and_empty_table(spark):
    rows = [(0, [2.0**20, 0.0]), (1, [0.0, 1.0]), (2, [2.0**45, 0.0])]
    found = whitening.whiten(spark.createDataFrame(rows, "vec_id long, embedding array<double>")).collect()
    exact = {i: sum((3 * int(256 * c) - s) ** 2 for c, s in zip(v, (256 * (2**20 + 2**45), 256))) for i, v in rows}
    assert {r.vec_id: r.deviation for r in found} == {i: d if d < 2**63 else None for i, d in exact.items()}
    assert whitening.whiten(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0
