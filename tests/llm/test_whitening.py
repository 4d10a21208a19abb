"""Exact polynomials and whitening, compared with integer arithmetic and numpy."""

import numpy as np
import pytest

from ledgerloom.llm import whitening


def determinant(matrix):
    """By expansion along the first row."""
    if not len(matrix):
        return 1
    rest = [row[1:] for row in matrix[1:]]
    total = 0
    for k, value in enumerate(matrix[0]):
        rest = [[*row[:k], *row[k + 1 :]] for row in matrix[1:]]
        total += (-1) ** k * value * determinant(rest)
    return total


@pytest.mark.parametrize("kind", ["random", "blocks", "repeated", "low rank", "zero"])
def test_the_polynomial_is_exact(spark, kind):
    rng = np.random.default_rng(3)
    cells = rng.integers(-(10**6), 10**6, (9, 5)).astype(object)
    matrix = cells.T @ cells
    if kind == "blocks":
        matrix[:2, 2:] = matrix[2:, :2] = 0
    if kind == "repeated":
        matrix = np.diag(np.array([7, 7, 7, 2, 0], dtype=object))
    if kind == "low rank":
        matrix = np.outer(cells[0], cells[0]) + np.outer(cells[1], cells[1])
    if kind == "zero":
        matrix = matrix * 0
    polynomial = whitening.characteristic_polynomial(spark, matrix)
    for point in (-3, 0, 1, 10**7):
        value = sum(c * point ** (5 - k) for k, c in enumerate(polynomial))
        assert value == determinant((np.eye(5, dtype=int).astype(object) * point - matrix).tolist())
    roots = [r / 2.0**whitening.PLACES for r in whitening.largest_roots(polynomial, 5)]
    expected = np.linalg.eigvalsh(matrix.astype(float))[::-1]
    assert np.allclose(roots, expected, rtol=1e-9, atol=1e-3)


def expected(rows, components=4):
    cells = {k: np.floor(256 * np.array(v, dtype=float)).astype(int) for k, v in rows}
    distinct = np.array(sorted({tuple(c) for c in cells.values()}))
    count, total = len(distinct), distinct.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(distinct.T.astype(float), bias=True))
    for key, x in cells.items():
        for c in range(1, components + 1):
            made = (x - total / count) @ vectors[:, -c] / np.sqrt(values[-c])
            yield (key, c), (count, int(((count * x - total) ** 2).sum()), abs(made), values[-c] / values.sum())


def test_whitened_vectors_equal_numpy(spark):
    rng = np.random.default_rng(5)
    points = rng.standard_normal((300, 6)) * [3, 2.5, 1, 0.7, 0.4, 0.1] + 5
    good = [(i, p.tolist()) for i, p in enumerate(points)]
    good += [(400, good[0][1]), (401, good[0][1])]  # repeated vectors are fitted once
    odd = [(500, None), (501, []), (502, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (503, [float("nan")] * 6), (504, [1e300] * 6), (505, [1.0])]
    frame = spark.createDataFrame([(k, v, "x") for k, v in good + odd], "vec_id long, embedding array<double>, cells string")
    rows = whitening.whiten(frame).collect()
    wanted = dict(expected(good))
    assert {(r.vec_id, r.component) for r in rows} == set(wanted) and len(rows) == len(wanted)
    for r in rows:
        count, deviation, whitened, explained = wanted[r.vec_id, r.component]
        assert (r.n, r.deviation) == (count, deviation)
        assert abs(r.whitened) == pytest.approx(whitened, abs=1e-9)
        assert r.explained == pytest.approx(explained, rel=1e-9) and r.identity_error < 1e-9


def test_repeated_eigenvalues_give_components_at_right_angles(spark):
    corners = [[a, b, c] for a in (-1.0, 1.0) for b in (-1.0, 1.0) for c in (-1.0, 1.0)]
    frame = spark.createDataFrame(list(enumerate(corners)), "vec_id long, embedding array<double>")
    rows = whitening.whiten(frame).collect()
    assert len(rows) == 24 and rows[0].identity_error < 1e-9
    assert {round(r.explained, 9) for r in rows} == {round(1 / 3, 9)}


def test_tables_without_variance(spark):
    frame = spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], "vec_id long, embedding array<double>")
    assert whitening.whiten(frame).count() == 0
    assert whitening.whiten(frame.limit(0)).count() == 0
    line = spark.createDataFrame([(k, [1.0, k / 2]) for k in range(9)], "vec_id long, embedding array<double>")
    assert {r.component for r in whitening.whiten(line).collect()} == {1}


def test_sums_stay_exact_for_large_entries():
    cells = np.random.default_rng(1).integers(-(1 << 61), 1 << 61, (50, 3))
    assert (whitening.products(cells) == cells.astype(object).T @ cells.astype(object)).all()
    assert (whitening.unpack([whitening.pack(row) for row in cells]) == cells).all()
