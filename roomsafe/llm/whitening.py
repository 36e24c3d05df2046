"""Whitening of embedding vectors by their principal components, from an exact characteristic polynomial.

Vectors hold whole numbers, so their scatter matrix is added up exactly.  Its characteristic polynomial is found modulo many
primes, each by a Hessenberg reduction in a task of its own, and put together by Chinese remaindering.  All roots are real,
so sign changes of the shifted polynomial count the roots above any value exactly, and halving intervals isolates each root
to any precision.  Inverse iteration near the null space of (covariance - root) gives the component.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal
from math import prod

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roomsafe.session import cut_lineage

ROWS = 4096
LIMB_BITS, LIMBS = 42, 5  # sums of two million tasks fit, for products of up to 210 bits
ROOT_BITS = 64  # binary digits of a root after the point


@dataclass(frozen=True)
class Whitening:
    """Count and sums of the fitted vectors, components as columns, their variances, and how well they whiten."""

    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float


def matrices(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and matrix of the vectors of each length, as Python integers where 64 bits could overflow."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False)
    for size in np.unique(sizes):
        places = np.flatnonzero(sizes == size)
        for first in range(0, len(places), ROWS):
            rows = places[first : first + ROWS]
            matrix = vectors.take(pa.array(rows)).flatten().to_numpy().reshape(len(rows), size)
            large = max(int(matrix.max()), -int(matrix.min())) >= 1 << 26
            yield rows, matrix.astype(object) if large else matrix


def exact_square(matrix: np.ndarray) -> np.ndarray:
    """matrix.T @ matrix in Python integers; doubles hold all sums of a block exactly unless entries are large."""
    if matrix.dtype != object and int(np.abs(matrix).max()) ** 2 * len(matrix) < 1 << 53:
        matrix = matrix.astype(np.float64)
        return (matrix.T @ matrix).astype(np.int64).astype(object)
    return matrix.astype(object).T @ matrix.astype(object)


def moments(vectors: DataFrame) -> DataFrame:
    """size, place and the limbs of each sum of products, over vectors with a leading 1, for every length of vector."""
    def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for _, matrix in matrices(batch.column(0)):
                longer = np.concatenate([np.ones((len(matrix), 1), matrix.dtype), matrix], axis=1)
                total[matrix.shape[1]] = total.get(matrix.shape[1], 0) + exact_square(longer)
        for size, square in total.items():
            entries = square.ravel()
            limbs = [entries >> LIMB_BITS * k & (1 << LIMB_BITS) - 1 for k in range(LIMBS - 1)] + [entries >> LIMB_BITS * (LIMBS - 1)]
            columns = [np.full(len(entries), size), np.arange(len(entries)), *limbs]
            yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names)

    names = ["size", "place", *(f"limb{k}" for k in range(LIMBS))]
    parts = vectors.select("v").mapInArrow(added, ", ".join(f"{name} long" for name in names))
    return parts.groupBy("size", "place").agg(*[F.sum(name).alias(name) for name in names[2:]])


def scatter(vectors: DataFrame) -> tuple[int, np.ndarray, np.ndarray]:
    """n, sums S and the matrix n * sum(x x') - S S' of the most common length of vector (the longer, if equally common)."""
    sums = cut_lineage(moments(vectors))
    common = sums.where("place = 0").orderBy(F.desc("limb0"), F.desc("size")).first()
    if common is None:
        return 0, np.zeros(0, object), np.zeros((0, 0), object)
    held = sums.where(F.col("size") == common.size).orderBy("place").collect()
    square = np.array([sum(r[f"limb{k}"] << LIMB_BITS * k for k in range(LIMBS)) for r in held], object).reshape(common.size + 1, -1)
    n, total = square[0, 0], square[0, 1:]
    return n, total, n * square[1:, 1:] - np.outer(total, total)


def primes_below(limit: int) -> Iterator[int]:
    """Primes in falling order; the four bases decide all numbers under 2**31."""
    def passes(p: int, base: int) -> bool:
        odd = (p - 1) >> (twos := ((p - 1) & (1 - p)).bit_length() - 1)
        power = pow(base, odd, p)
        return power == 1 or any(pow(power, 1 << k, p) == p - 1 for k in range(twos))

    return (p for p in range(limit - 1 | 1, 10, -2) if all(passes(p, base) for base in (2, 3, 5, 7)))


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of det(x - matrix) modulo a prime under 2**31, constant first."""
    h = (matrix % p).astype(np.int64)
    size = len(h)
    for k in range(1, size - 1):  # similar matrix with zeros below the first subdiagonal
        pivots = np.flatnonzero(h[k:, k - 1])
        if len(pivots):
            swap = [k + pivots[0], k]
            h[swap[::-1]] = h[swap]
            h[:, swap[::-1]] = h[:, swap]
            factors = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
            h[k + 1 :] = (h[k + 1 :] - factors[:, None] * h[k] % p) % p
            h[:, k] = (h[:, k] + (h[:, k + 1 :] * factors % p).sum(1)) % p
    leading = np.zeros((size + 1, size + 1), np.int64)  # polynomials of the leading blocks
    leading[0, 0] = 1
    for k in range(size):
        below = 1
        leading[k + 1, 1:] = leading[k, :-1]
        for i in range(k, -1, -1):
            leading[k + 1] = (leading[k + 1] - h[i, k] * below % p * leading[i]) % p
            below = below * int(h[i, i - 1]) % p if i else 0
    return leading[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients of det(x - matrix), constant first, of a symmetric matrix without negative eigenvalues."""
    size = len(matrix)
    bound, primes, found = 2 * (2 + int(matrix.trace()) // size) ** size, [], primes_below(1 << 31)
    while prod(primes) <= bound:
        primes.append(next(found))

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for p in batch.column(0).to_pylist():
                yield pa.RecordBatch.from_arrays([pa.array([p]), pa.array([polynomial_modulo(matrix, p)], pa.list_(pa.int64()))], ["p", "rest"])

    dealt = spark.createDataFrame([(p,) for p in primes], "p long").repartition(min(len(primes), spark.sparkContext.defaultParallelism))
    value, modulus = np.zeros(size + 1, object), 1
    for row in dealt.mapInArrow(reduced, "p long, rest array<long>").collect():
        value = value + modulus * ((np.array(row.rest, object) - value) * pow(modulus, -1, row.p) % row.p)
        modulus *= row.p
    return [int(c) - modulus if 2 * c > modulus else int(c) for c in value]


def roots_above(polynomial: list[int], value: int) -> int:
    """Number of roots above ``value``, repeated roots counted: the sign changes of the shifted polynomial, as all roots are real."""
    shifted = polynomial[::-1]
    for last in range(len(shifted), 1, -1):
        for k in range(1, last):
            shifted[k] += value * shifted[k - 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int) -> list[int]:
    """The largest positive roots in falling order, times 2**ROOT_BITS and rounded up."""
    degree = len(polynomial) - 1
    scaled = [c << ROOT_BITS * (degree - k) for k, c in enumerate(polynomial)]
    top = max(1, -scaled[-2]) + 1 if degree else 1  # the sum of all roots
    roots: list[int] = []
    for k in range(1, min(count, roots_above(scaled, 0)) + 1):
        low, high = 0, roots[-1] if roots else top
        while high - low > 1:  # at least k roots are above low, fewer above high
            middle = (low + high) // 2
            low, high = (middle, high) if roots_above(scaled, middle) >= k else (low, middle)
        roots.append(high)
    return roots


def null_vectors(covariance: np.ndarray, values: np.ndarray) -> np.ndarray:
    """A unit eigenvector for each eigenvalue, as columns; those of repeated eigenvalues are at right angles, too."""
    found = np.zeros((len(covariance), 0))
    for value in values:
        near = covariance - (value + np.spacing(covariance.trace())) * np.eye(len(covariance))
        vector = np.random.default_rng(found.shape[1]).normal(size=len(covariance))
        for _ in range(6):
            vector = np.linalg.solve(near, vector)
            for _ in range(2):
                vector -= found @ (found.T @ vector)
                vector /= np.linalg.norm(vector)
        found = np.column_stack([found, vector])
    return found


def fit_whitening(vectors: DataFrame, components: int = 8) -> Whitening:
    """The first principal components of all vectors ``v`` (lists of longs without nulls), exact but for the last rounding.

    Null vectors don't count, repeated rows count each time, and of vectors of several lengths only the most common length
    does.  There are fewer components if the vectors vary in fewer directions, and none for fewer than two different vectors.
    The driver holds one matrix of the vectors' length; the work on its polynomial grows with the fourth power of that length,
    which suits up to a few hundred dimensions.
    """
    n, sums, matrix = scatter(vectors.where("v IS NOT NULL AND size(v) > 0"))
    if not n or not matrix.trace():
        return Whitening(n, tuple(sums), np.zeros((len(sums), 0)), np.zeros(0), np.zeros(0), 0.0)
    roots = largest_roots(characteristic_polynomial(vectors.sparkSession, matrix), components)
    one = n * n << ROOT_BITS
    variances = np.array([root / one for root in roots])
    explained = np.array([root / (int(matrix.trace()) << ROOT_BITS) for root in roots])
    covariance = (matrix / (n * n)).astype(np.float64)
    held = null_vectors(covariance, variances)
    scaled = held / np.sqrt(variances)
    error = np.abs(scaled.T @ covariance @ scaled - np.eye(len(roots))).max()
    return Whitening(n, tuple(sums), held, variances, explained, float(error))


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """vec_id, component (from 1), n, deviation, whitened, explained and identity_error, for every vector and component.

    ``whitened`` is the vector's distance from the mean along the component, in standard deviations; ``deviation`` the exact
    sum of (n * x - sum)**2, null beyond 38 digits.  Null vectors and those of another length than the model's are left out.
    """
    centre = np.array([(2 * s + model.n) // (2 * model.n) for s in model.sums], object) if model.n else np.zeros(0, object)
    rest = np.array(model.sums, object) - model.n * centre  # at most half of n
    scaled, n = model.components / np.sqrt(model.variances), model.n

    def projected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, matrix in matrices(batch.column(1)):
                wide = matrix.dtype == object or max(map(abs, centre)) >= 1 << 26 or n >= 1 << 24
                apart = matrix.astype(object) - centre if wide else matrix - centre.astype(np.int64)
                squares, cross = (apart * apart).sum(1), apart @ (rest if wide else rest.astype(np.int64))
                deviation = n * (n * squares.astype(object) - 2 * cross.astype(object)) + int((rest * rest).sum())
                whitened = (apart.astype(np.float64) - (rest / n).astype(np.float64)) @ scaled
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).take(pa.array(rows)), pa.array([Decimal(d) if d < 10**38 else None for d in deviation.tolist()], pa.decimal128(38)),
                    pa.FixedSizeListArray.from_arrays(pa.array(whitened.ravel()), scaled.shape[1]).cast(pa.list_(pa.float64()))], ["vec_id", "deviation", "whitened"])

    usable = vectors.where(F.size("v") == len(model.sums) if len(model.variances) else F.lit(False))
    found = usable.select(F.col("vec_id").cast("long").alias("vec_id"), "v").mapInArrow(projected, "vec_id long, deviation decimal(38,0), whitened array<double>")
    each = found.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
    explained = F.element_at(F.lit([0.0, *model.explained.tolist()]), F.col("place") + 2)
    return each.select("vec_id", (F.col("place") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
                       explained.alias("explained"), F.lit(model.identity_error).alias("identity_error"))
