"""Whitening of embeddings through their exact characteristic polynomial.

Vector entries are rounded down to multiples of 1/256, so the scatter matrix of the
distinct vectors is a matrix of integers, which Spark sums without error.  Its
characteristic polynomial is found modulo many primes, by reduction to Hessenberg form in
tasks of their own, and put together with the Chinese remainder theorem.  A symmetric
matrix has real eigenvalues only, so the sign changes of the shifted polynomial count
exactly how many of them lie above a point; halving intervals isolates the largest ones.
Inverse iteration on the almost singular matrix then gives the components.

What comes to the driver depends on the number of dimensions, never on the number of rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.llm.stored import stored
from ledgerloom.llm.text_units import map_batches

#: Steps that entries are rounded to, per unit.
SCALE = 256
#: Binary places kept of eigenvalues and in inverse iteration.
PLACES = 192
#: Entry updates of a Hessenberg reduction that one task does at most.
TASK_WORK = 2e9


def pack(row: np.ndarray) -> bytes:
    """Integers in the smallest width that holds them, after a byte that names the width."""
    low, high = (int(row.min()), int(row.max())) if len(row) else (0, 0)
    width = next(w for w in (1, 2, 4, 8) if -(1 << 8 * w - 1) <= low and high < 1 << 8 * w - 1)
    return bytes([width]) + row.astype(f"<i{width}").tobytes()


def unpack(rows: list[bytes]) -> np.ndarray:
    """Packed rows of equal length as a matrix of 64-bit integers."""
    return np.array([np.frombuffer(r, dtype=f"<i{r[0]}", offset=1) for r in rows], dtype=np.int64)


def rounded(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """``key``, ``cells`` (the packed integers) and ``size``; null cells where an entry is null or not finite.

    Entries too large for 64-bit integers count as not finite.
    """

    def task():
        def batch(rows: pa.RecordBatch) -> dict:
            lists = rows.column(1)
            sizes = pc.fill_null(pc.list_value_length(lists), 0).to_numpy(zero_copy_only=False).astype(np.int64)
            flat = pc.list_flatten(lists).cast(pa.float64()).to_numpy(zero_copy_only=False)
            with np.errstate(over="ignore", invalid="ignore"):
                cells = np.floor(flat * SCALE)
                good = np.abs(cells) < 2.0**62
            cells = np.where(good, cells, 0).astype(np.int64)
            ends = np.cumsum(sizes)
            bad = np.concatenate([[0], np.cumsum(~good)])
            usable = (bad[ends] == bad[ends - sizes]) & (sizes > 0)
            packed = [pack(cells[e - s : e]) if u else None for e, s, u in zip(ends, sizes, usable, strict=True)]
            return {key: rows.column(0), "cells": packed, "size": sizes}

        return batch

    kind = vectors.schema[key].dataType.simpleString()
    return map_batches(vectors, [key, vector], f"`{key}` {kind}, cells binary, size bigint", task)


def _limbs(cells: np.ndarray) -> list[np.ndarray]:
    """Parts of at most 15 bits and a sign, lowest first, as doubles."""
    parts = []
    while True:
        low = ((cells + (1 << 15)) & 0xFFFF) - (1 << 15)
        parts.append(low.astype(np.float64))
        cells = (cells - low) >> 16
        if not cells.any():
            return parts


def products(cells: np.ndarray) -> np.ndarray:
    """``cells.T @ cells`` as Python integers; the parts' products are exact in doubles."""
    limbs = _limbs(cells)
    total = 0
    for i, left in enumerate(limbs):
        for j, right in enumerate(limbs):
            total = total + ((left.T @ right).astype(np.int64).astype(object) << 16 * (i + j))
    return total


def scatter(distinct: DataFrame, size: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, their sum S and ``n * sum(x x') - S S'``, all exact."""
    half = 1 << 60

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1, size + 1), dtype=object)
        for batch in batches:
            cells = unpack(batch.column(0).to_pylist()).reshape(-1, size)
            # A column of ones adds the count and the plain sums.
            total = total + products(np.hstack([np.ones((len(cells), 1), dtype=np.int64), cells]))
        rows, columns = np.triu_indices(size + 1)
        values = total[rows, columns]
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(rows, pa.int32()),
                pa.array(columns, pa.int32()),
                *(pa.array([Decimal(int(v)) for v in part], pa.decimal128(38, 0)) for part in (values // half, values % half)),
            ],
            names=["i", "j", "high", "low"],
        )

    parts = distinct.select("cells").mapInArrow(sums, "i int, j int, high decimal(38,0), low decimal(38,0)")
    summed = parts.groupBy("i", "j").agg(F.sum("high"), F.sum("low")).collect()  # one row per cell of the matrix
    full = np.zeros((size + 1, size + 1), dtype=object)
    for i, j, high, low in summed:
        full[i, j] = full[j, i] = int(high) * half + int(low)
    count, total = full[0, 0], full[0, 1:]
    return count, total, count * full[1:, 1:] - np.outer(total, total)


def primes(count: int) -> list[int]:
    """The largest primes below 2**31."""
    found, candidate = [], (1 << 31) - 1
    while len(found) < count:
        # Strong tests to these bases are passed by primes alone below 2**32.
        if all(_strong(candidate, base) for base in (2, 7, 61)):
            found.append(candidate)
        candidate -= 2
    return found


def _strong(number: int, base: int) -> bool:
    odd, twos = number - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    power = pow(base, odd, number)
    return power in (1, number - 1) or any((power := power * power % number) == number - 1 for _ in range(twos - 1))


def polynomials(residues: np.ndarray, moduli: np.ndarray) -> np.ndarray:
    """Characteristic polynomials of one matrix per modulus, highest power first.

    All matrices are brought to Hessenberg form together by similarity steps.
    """
    a, p = residues.copy(), moduli[:, None]
    count, size, _ = a.shape
    every = np.arange(count)
    for k in range(size - 2):
        # Swap a row with an entry below the diagonal into place, and the same columns.
        pivot = k + 1 + (a[:, k + 1 :, k] != 0).argmax(axis=1)
        a[every, k + 1], a[every, pivot] = a[every, pivot], a[every, k + 1]
        a[every, :, k + 1], a[every, :, pivot] = a[every, :, pivot], a[every, :, k + 1]
        inverse = np.array([pow(int(v), -1, int(m)) if v else 0 for v, m in zip(a[:, k + 1, k], moduli, strict=True)])
        factors = a[:, k + 2 :, k] * inverse[:, None] % p
        a[:, k + 2 :] = (a[:, k + 2 :] - factors[:, :, None] * a[:, None, k + 1] % p[:, :, None]) % p[:, :, None]
        added = a[:, :, k + 2 :] * factors[:, None, :] % p[:, :, None]
        a[:, :, k + 1] = (a[:, :, k + 1] + added.sum(axis=2)) % p
    made = np.zeros((count, size + 1, size + 1), dtype=np.int64)  # by leading part and power
    made[:, 0, 0] = 1
    for k in range(size):
        made[:, k + 1, 1:] = made[:, k, :-1]
        weights = np.zeros((count, k + 1), dtype=np.int64)
        below = np.ones(count, dtype=np.int64)
        for i in range(k, -1, -1):
            weights[:, i] = a[:, i, k] * below % moduli
            below = below * a[:, i, i - 1] % moduli if i else below
        taken = weights[:, :, None] * made[:, : k + 1] % p[:, :, None]
        made[:, k + 1] = (made[:, k + 1] - taken.sum(axis=1)) % p
    return made[:, size, ::-1]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Coefficients of the characteristic polynomial of a positive semidefinite integer matrix, highest power first."""
    size = len(matrix)
    mean = -(-int(np.trace(matrix)) // size)
    # Coefficients are largest when all eigenvalues are equal.
    bound = max(math.comb(size, k) * mean**k for k in range(size + 1))
    moduli = primes(bound.bit_length() // 30 + 1)
    tasks = min(len(moduli), math.ceil(len(moduli) * size**3 / TASK_WORK))
    shared = spark.sparkContext.broadcast(matrix)

    def reduce_matrix(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = np.array([moduli[i] for i in batch.column(0).to_pylist()], dtype=np.int64)
            for part in np.array_split(own, math.ceil(len(own) * size**2 / 1e6)):
                residues = np.array([(shared.value % int(m)).astype(np.int64) for m in part])
                found = polynomials(residues, part)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(part), pa.array(list(found), pa.list_(pa.int64()))], names=["modulus", "residues"]
                )

    numbers = spark.range(0, len(moduli), 1, tasks)
    rows = numbers.mapInArrow(reduce_matrix, "modulus bigint, residues array<bigint>").collect()
    whole = math.prod(m for m, _ in rows)
    totals = [0] * (size + 1)
    for modulus, residues in rows:
        others = whole // modulus
        others *= pow(others, -1, modulus)
        totals = [t + r * others for t, r in zip(totals, residues, strict=True)]
    # The signs alternate, as no eigenvalue is negative.
    return [t % whole if k % 2 == 0 else -(-t % whole) for k, t in enumerate(totals)]


def roots_above(polynomial: list[int], point: int) -> int:
    """How many roots lie above a point, if all roots are real: the sign changes of the shifted polynomial."""
    shifted = list(polynomial)
    for last in range(len(shifted) - 1, 0, -1):
        for k in range(1, last + 1):
            shifted[k] += point * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The ``count`` largest roots times ``2**PLACES``, rounded up, with repeated ones.

    All roots are real and none is negative.
    """
    scaled = [c << PLACES * k for k, c in enumerate(polynomial)]
    found: list[int] = []
    for rank in range(count):
        low, high = -1, found[-1] if found else max(1, -scaled[1])
        above_high, above_low = (roots_above(scaled, high) if found else 0), len(polynomial) - 1
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:
                # One root left inside: the sign tells on which side of it a point lies.
                value = 0
                for c in scaled:
                    value = value * middle + c
                inside = value != 0 and (value > 0) == (above_low % 2 == 0)
            else:
                above = roots_above(scaled, middle)
                inside = above > rank
                above_low, above_high = (above, above_high) if inside else (above_low, above)
            low, high = (middle, high) if inside else (low, middle)
        found.append(high)
    return found


def _solve(matrix: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Solve by elimination in fixed-point integers; a pivot of zero counts as the smallest number."""
    rows = np.hstack([matrix, right[:, None]])
    size = len(matrix)
    for k in range(size):
        best = max(range(k, size), key=lambda i: abs(rows[i, k]))
        rows[[k, best]] = rows[[best, k]]
        rows[k, k] = rows[k, k] or 1
        factors = (rows[k + 1 :, k] << PLACES) // rows[k, k]
        rows[k + 1 :, k:] -= np.outer(factors, rows[k, k:]) >> PLACES
    out = np.zeros(size, dtype=object)
    for k in range(size - 1, -1, -1):
        known = int((rows[k, k + 1 : size] * out[k + 1 :]).sum()) >> PLACES
        out[k] = ((rows[k, size] - known) << PLACES) // rows[k, k]
    return out


def eigenvector(matrix: np.ndarray, root: int, others: list[np.ndarray]) -> np.ndarray:
    """The unit eigenvector of a root from :func:`largest_roots`, at right angles to ``others``."""
    shifted = matrix * (1 << PLACES)
    shifted[np.diag_indices(len(matrix))] -= root
    rng = np.random.default_rng(len(others))
    start = rng.integers(1 << 40, 1 << 50, len(matrix)).astype(object) << PLACES
    for _ in range(2):
        start = _solve(shifted, start)
        largest = max(map(abs, start))
        start = np.array([(v << PLACES) // largest for v in start], dtype=object)
        for other in others:
            # Only needed for repeated eigenvalues; tiny otherwise.
            along = float(np.array([v / (1 << PLACES) for v in start]) @ other)
            start = start - np.array([int(x * 2.0**60) << PLACES - 60 for x in along * other], dtype=object)
    found = np.array([v / (1 << PLACES) for v in start])
    for other in others:
        found -= (found @ other) * other
    return found / np.sqrt(found @ found)


@dataclass
class Whitening:
    """What is needed to whiten a vector: components are rows, ``scales`` their standard deviations times ``count``."""

    count: int
    total: np.ndarray
    components: np.ndarray
    scales: np.ndarray
    explained: list[float]

    def centred(self, cells: np.ndarray) -> np.ndarray:
        """``count * x - total``, exact before it is rounded to doubles."""
        if self.count * int(np.abs(cells).max(initial=0)) + max(map(abs, self.total), default=0) < 1 << 62:
            return (self.count * cells - self.total.astype(np.int64)).astype(np.float64)
        return (self.count * cells.astype(object) - self.total).astype(np.float64)

    def whiten(self, cells: np.ndarray) -> np.ndarray:
        return self.centred(cells) @ self.components.T / self.scales

    def deviations(self, cells: np.ndarray) -> list[int]:
        """The exact squared length of ``count * x - total`` for each row."""
        largest = int(np.abs(cells).max(initial=0))
        reach = max(largest, max(map(abs, self.total), default=0))
        fits = reach * largest * cells.shape[1] < 1 << 62
        cells, total = (cells, self.total.astype(np.int64)) if fits else (cells.astype(object), self.total)
        squares, along = (cells * cells).sum(axis=1), cells @ total
        constant = int((self.total * self.total).sum())
        return [self.count * (self.count * int(q) - 2 * int(t)) + constant for q, t in zip(squares, along, strict=True)]


def fit(distinct: DataFrame, size: int, components: int) -> Whitening:
    """Fit on distinct packed vectors of ``size`` entries; directions without variance give no component."""
    count, total, matrix = scatter(distinct, size)
    trace = int(np.trace(matrix))
    roots: list[int] = []
    if trace:
        polynomial = characteristic_polynomial(distinct.sparkSession, matrix)
        rank = max(k for k, c in enumerate(polynomial) if c)
        roots = largest_roots(polynomial, min(components, rank))
    found: list[np.ndarray] = []
    for root in roots:
        found.append(eigenvector(matrix, root, found))
    values = [root / (1 << PLACES) for root in roots]
    return Whitening(
        count,
        total,
        np.array(found).reshape(len(found), size),
        np.sqrt(np.array(values, dtype=np.float64)),
        [value / trace for value in values],
    )


def identity_error(distinct: DataFrame, model: Whitening) -> float | None:
    """The largest difference between the whitened vectors' covariance and the identity."""
    width = len(model.scales)
    if not width:
        return None

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1, width + 1))
        for batch in batches:
            made = model.whiten(unpack(batch.column(0).to_pylist()).reshape(-1, len(model.total)))
            made = np.hstack([np.ones((len(made), 1)), made])
            total += made.T @ made
        at = pa.array(range(total.size), pa.int32())
        yield pa.RecordBatch.from_arrays([at, pa.array(total.ravel())], names=["at", "part"])

    rows = distinct.select("cells").mapInArrow(sums, "at int, part double").groupBy("at").agg(F.sum("part")).collect()
    total = np.array([value for _, value in sorted(map(tuple, rows))]).reshape(width + 1, width + 1) / model.count
    mean = total[0, 1:]
    return float(np.abs(total[1:, 1:] - np.outer(mean, mean) - np.eye(width)).max())


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 4) -> DataFrame:
    """Per vector and component: ``key``, ``component``, ``n``, ``deviation``, ``whitened``, ``explained``, ``identity_error``.

    Vectors that are null, empty or hold a null or non-finite entry are left out.  So are
    vectors of another length than most have (of two equally frequent lengths, the larger
    counts), as no covariance links them.  The fit uses each distinct vector once; repeated
    rows and keys are returned each.  ``deviation`` is the exact squared length of
    ``n * x - S``, null beyond 38 digits.  There are fewer components where the vectors vary
    in fewer directions, so none if all are equal.
    """
    spark = vectors.sparkSession
    cells = stored(rounded(vectors, key, vector).where("cells is not null"), "rounded-vectors")
    schema = (
        f"`{key}` {vectors.schema[key].dataType.simpleString()}, component int, n bigint, deviation decimal(38,0), "
        "whitened double, explained double, identity_error double"
    )
    common = cells.groupBy("size").count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return spark.createDataFrame([], schema)
    cells = cells.where(F.col("size") == common["size"])
    distinct = stored(cells.select("cells").distinct(), "distinct-vectors")
    model = fit(distinct, common["size"], components)
    error = identity_error(distinct, model)
    shared = spark.sparkContext.broadcast(model)

    def task():
        own = shared.value
        width = len(own.scales)

        def batch(rows: pa.RecordBatch) -> dict:
            matrix = unpack(rows.column(1).to_pylist()).reshape(rows.num_rows, -1)
            deviations = [Decimal(d) if d < 10**38 else None for d in own.deviations(matrix)]
            again = np.repeat(np.arange(rows.num_rows), width)
            return {
                key: rows.column(0).take(pa.array(again)),
                "component": np.tile(np.arange(1, width + 1), rows.num_rows),
                "n": np.full(len(again), own.count),
                "deviation": pa.array(deviations, pa.decimal128(38, 0)).take(pa.array(again)),
                "whitened": own.whiten(matrix).ravel(),
                "explained": np.tile(own.explained, rows.num_rows),
                "identity_error": np.full(len(again), error, dtype=np.float64),
            }

        return batch

    return map_batches(cells, [key, "cells"], schema, task)
