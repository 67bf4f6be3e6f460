"""Whitened components against a plain computation with exact fractions, and the refined eigenvectors alone."""

from __future__ import annotations

import math
from fractions import Fraction

import numpy as np
import pytest

from probelake.llm.whitening import eigenvectors, whiten

SCHEMA = "vec_id long, embedding array<float>, component int, n long"


def spectrum(values: list[float], seed: int = 0) -> np.ndarray:
    """A symmetric matrix with the given eigenvalues."""
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(len(values), len(values))))[0]
    matrix = basis @ np.diag(values) @ basis.T
    return (matrix + matrix.T) / 2


@pytest.mark.parametrize(
    "values",
    [
        list(range(1, 31)),
        [1.0] * 12,
        [5, 5, 5, 3, 3 + 1e-9, 3 + 2e-9, 1, 1e-3, 0, 0],
        [1e12, 1e12 + 1, 7, 7 + 1e-6],
        [1 + 1e-7 * i for i in range(20)],
        [4.0],
    ],
)
def test_eigenvectors_reach_double_precision(values):
    matrix = spectrum(values)
    found, axes = eigenvectors(matrix)
    size = max(values)
    assert np.all(np.diff(found) <= 0)
    assert np.abs(axes.T @ axes - np.eye(len(values))).max() < 1e-15 * 4
    assert np.abs(matrix @ axes - axes * found).max() < 1e-15 * 4 * size * math.sqrt(len(values))


def test_whitened_rows_equal_plain_computation(spark):
    """Made-up vectors with copies, and rows that take no part."""
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(150, 5)) @ np.diag([9, 3, 1, 0.5, 0]) + 2).astype(np.float32).tolist()
    odd = [None, [], [1.0, None, 1.0, 1.0, 1.0], [float("nan")] * 5, [float("inf")] * 5, [1.0, 2.0]]
    rows = [(i, x, 7, 7) for i, x in enumerate(vectors + vectors[:40] + [vectors[0]] * 100 + odd)] + [(None, vectors[1], 7, 7)]
    got = whiten(spark.createDataFrame(rows, SCHEMA).repartition(4)).collect()
    levels = {i: tuple(math.floor(64 * c) + 1_000_000 for c in x) for i, x, *_ in rows if x in vectors}
    fit = sorted(set(levels.values()))
    n, sums = len(fit), [sum(x) for x in zip(*fit, strict=True)]
    near = np.array([[float(Fraction(n * v - s, n)) for v, s in zip(x, sums, strict=True)] for x in fit])
    values, axes = np.linalg.eigh(near.T @ near / n)
    kept = [i for i in range(4, -1, -1) if values[i] > 1e-9]
    assert len(got) == len(levels) * len(kept) and {r.vec_id for r in got} == set(levels)
    place = {x: i for i, x in enumerate(fit)}
    signs: dict[int, set] = {}
    for r in got:
        x, axis = levels[r.vec_id], kept[r.component - 1]
        assert r.n == n and int(r.deviation) == sum((n * v - s) ** 2 for v, s in zip(x, sums, strict=True))
        want = near[place[x]] @ axes[:, axis] / math.sqrt(values[axis])
        assert abs(abs(want) - abs(r.whitened)) < 1e-9
        assert math.isclose(r.explained, values[axis] / values.sum(), rel_tol=1e-9) and r.identity_error < 1e-9
        if abs(want) > 1e-6:
            signs.setdefault(axis, set()).add(want * r.whitened > 0)
    assert all(len(x) == 1 for x in signs.values())


def test_tables_without_variance_give_no_rows(spark):
    assert whiten(spark.createDataFrame([], SCHEMA)).count() == 0
    assert whiten(spark.createDataFrame([(1, [1.0, 2.0], 0, 0), (2, [1.0, 2.0], 0, 0)], SCHEMA)).count() == 0


def test_large_deviations_stay_exact(spark):
    got = whiten(spark.createDataFrame([(1, [2.0**39, 0.0], 0, 0), (2, [-(2.0**39), 1.0], 0, 0)], SCHEMA)).collect()
    assert {int(r.deviation) for r in got} == {(2**46) ** 2 + 64**2}
