"""Whiten embedding vectors with components from an exact characteristic polynomial.

Vectors are taken on a fixed grid, as whole numbers, so their scatter matrix is a matrix
of integers that no order of summing can change. Its characteristic polynomial is found
modulo many primes, each by reduction to Hessenberg form in a task of its own, and put
together by Chinese remaindering. Its roots are all real: counting sign changes isolates
them, and bisection gives them to 64 binary places. One step of inverse iteration in long
integers then yields each component. The driver holds only width x width numbers.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.models.moments import cross_moments

#: Steps of the grid per unit; entries beyond the limit count as the limit.
GRID, LIMIT = 64, 1 << 56
#: Binary places of the roots, and further ones while components are solved for.
PLACES, GUARD = 64, 192
COMPONENTS = 32
_LIMB, _LIMB_ROWS = 20, 1 << 12
_DIGIT = 40


class Whitening(NamedTuple):
    """A fitted transform: number of vectors, sums per dimension, unit components (one row
    each), their eigenvalues and the trace of the covariance."""

    n: int
    sums: list[int]
    components: np.ndarray
    variances: np.ndarray
    trace: float


def on_grid(vectors: DataFrame, col: str = "embedding", name: str = "grid") -> DataFrame:
    """Rows whose vector has only finite entries, with their places on the grid."""
    finite = F.forall(col, lambda c: c.isNotNull() & (F.abs(c.cast("double")) < float("inf")))
    return vectors.where(F.col(col).isNotNull() & finite).withColumn(
        name, F.transform(col, lambda c: F.floor(c.cast("double") * GRID)))


def exact_gram(rows: np.ndarray) -> np.ndarray:
    """``rows.T @ rows`` of 64-bit integers as Python integers. Entries are cut into limbs
    whose products and sums fit a double's 53 bits."""
    total = np.zeros((rows.shape[1],) * 2, object)
    for low in range(0, len(rows), _LIMB_ROWS):
        rest, limbs = rows[low : low + _LIMB_ROWS], []
        while rest.any():
            limb = (rest + (1 << _LIMB - 1) & (1 << _LIMB) - 1) - (1 << _LIMB - 1)
            limbs.append(limb.astype(float))
            rest = rest - limb >> _LIMB
        for i, a in enumerate(limbs):
            for j, b in enumerate(limbs):
                total += (a.T @ b).astype(np.int64).astype(object) << _LIMB * (i + j)
    return total


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return np.clip(column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width), -LIMIT, LIMIT)


def exact_moments(grid: DataFrame, width: int) -> np.ndarray:
    """Sums of all products of ``[1, x]`` over the column ``grid``, as Python integers."""
    side = width + 1

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side), object)
        for batch in batches:
            rows = _matrix(batch.column(0), width)
            total += exact_gram(np.concatenate([np.ones((len(rows), 1), np.int64), rows], axis=1))
        digits = [[int(v) >> _DIGIT * k & (1 << _DIGIT) - 1 for v in total.ravel()] for k in range(3)]
        digits.append([int(v) >> _DIGIT * 3 for v in total.ravel()])
        yield pa.record_batch({"cell": np.arange(side * side), **{f"d{k}": pa.array(d, pa.int64()) for k, d in enumerate(digits)}})

    sums = grid.select("grid").mapInArrow(partial, "cell long, d0 long, d1 long, d2 long, d3 long").groupBy("cell").agg(
        *[F.sum(f"d{k}").alias(f"d{k}") for k in range(4)])
    total = np.zeros(side * side, object)
    for cell, *digits in sums.collect():  # one row per pair of dimensions
        total[cell] = sum(d << _DIGIT * k for k, d in enumerate(digits))
    return total.reshape(side, side)


def primes_below(limit: int, bits: float) -> list[int]:
    """The largest primes below ``limit`` (at most 2^31) whose product has more than ``bits`` bits."""
    def is_prime(n: int) -> bool:
        odd = n - 1
        twos = (odd & -odd).bit_length() - 1
        for base in (2, 3, 5, 7):  # decides all n below 3,215,031,751
            x = pow(base, odd >> twos, n)
            if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
                return False
        return True

    found, n = [], limit - 1 | 1
    while bits >= 0:
        n -= 2
        if is_prime(n):
            found.append(n)
            bits -= math.log2(n)
    return found


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients, constant first, of the characteristic polynomial modulo the prime ``p``."""
    h = (matrix % p).astype(np.int64)
    n = len(h)
    for m in range(1, n - 1):
        below = np.flatnonzero(h[m:, m - 1])
        if not len(below):
            continue
        i = m + below[0]
        h[[i, m]] = h[[m, i]]
        h[:, [i, m]] = h[:, [m, i]]
        factors = h[m + 1 :, m - 1] * pow(int(h[m, m - 1]), -1, p) % p
        h[m + 1 :] = (h[m + 1 :] - factors[:, None] * h[m] % p) % p
        h[:, m] = (h[:, m] + (h[:, m + 1 :] * factors % p).sum(axis=1)) % p
    minors = np.zeros((n + 1, n + 1), np.int64)  # polynomials of the leading blocks
    minors[0, 0] = 1
    for k in range(1, n + 1):
        chain, weights = 1, np.zeros(k, np.int64)
        for j in range(k - 1, -1, -1):
            weights[j] = int(h[j, k - 1]) * chain % p
            chain = chain * int(h[j, j - 1]) % p if j else 0
        minors[k, 1:] = minors[k - 1, :-1]
        minors[k] = (minors[k] - (weights[:, None] * minors[:k] % p).sum(axis=0)) % p
    return minors[n]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, constant first, for a positive semidefinite integer matrix."""
    n = len(matrix)
    # the absolute coefficients sum to the product of (1 + root), which is largest for equal roots
    bits = n * math.log2(1 + int(np.trace(matrix)) // n + 1) + 1
    primes = primes_below(1 << 31, bits)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"prime": batch["prime"], "rest": [polynomial_modulo(matrix, int(p)) for p in batch["prime"]]})

    rows = _spread(spark, [(p,) for p in primes], "prime long").mapInPandas(solve, "prime long, rest array<long>").collect()
    found, modulus = np.zeros(n + 1, object), 1
    for p, rest in sorted(rows):
        found = found + modulus * ((np.array(rest, object) - found) * pow(modulus, -1, p) % p)
        modulus *= p
    return [int(c) if 2 * c < modulus else int(c) - modulus for c in found]


def _spread(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    """A small table with one task for every few rows."""
    return spark.createDataFrame(rows, schema).repartition(min(len(rows), spark.sparkContext.defaultParallelism))


def largest_roots(polynomial: list[int], k: int) -> list[tuple[int, int]]:
    """The ``k`` largest positive roots, in units of 2^-PLACES rounded up, each with its
    multiplicity (together ``k`` or more, or all). All roots must be real and none negative."""
    n = len(polynomial) - 1
    scaled = [c << PLACES * (n - i) for i, c in enumerate(polynomial)]

    def above(y: int) -> int:
        """Number of roots above ``y``: sign changes of the polynomial moved by ``y``."""
        moved = scaled[:]
        for low in range(n):
            for i in range(n - 1, low - 1, -1):
                moved[i] += y * moved[i + 1]
        signs = [c > 0 for c in moved if c]
        return sum(a != b for a, b in zip(signs, signs[1:]))

    def value(y: int) -> int:
        total = 0
        for c in reversed(scaled):
            total = total * y + c
        return total

    top = (-polynomial[n - 1] << PLACES) + 1  # the sum of all roots
    found, open_ = [], [(0, top, above(0), 0)]
    while open_ and sum(m for _, m in found) < k:
        low, high, over_low, over_high = open_.pop()
        if over_low == over_high:
            continue
        if over_low - over_high == 1:  # a single root: the sign tells on which side it lies
            while high - low > 1:
                middle = (low + high) // 2
                at = value(middle)
                if at == 0 or (at > 0) == (over_high % 2 == 0):
                    high = middle
                else:
                    low = middle
        if high - low == 1:
            found.append((high, over_low - over_high))
            continue
        middle = (low + high) // 2
        over = above(middle)
        open_ += [(low, middle, over_low, over), (middle, high, over, over_high)]
    return found


def null_vectors(matrix: np.ndarray, root: int, count: int) -> np.ndarray:
    """``count`` orthonormal rows that the matrix stretches by ``root`` (in units of
    2^-PLACES): one step of inverse iteration in fixed-point integers."""
    n = len(matrix)
    rng = np.random.default_rng(n)
    left = (matrix << PLACES) - np.diag([root] * n).astype(object) << GUARD
    right = rng.integers(-(1 << 30), 1 << 30, (n, count)).astype(object) << PLACES + GUARD
    m = np.concatenate([left, right], axis=1)
    for i in range(n):
        pivot = i + int(np.argmax(np.abs(m[i:, i])))
        m[[i, pivot]] = m[[pivot, i]]
        m[i, i] = m[i, i] or 1
        factors = (m[i + 1 :, i] << GUARD) // m[i, i]
        m[i + 1 :] -= factors[:, None] * m[i] >> GUARD
    solved = np.zeros((n, count), object)
    for i in range(n - 1, -1, -1):
        solved[i] = ((m[i, n:] << GUARD) - m[i, i + 1 : n] @ solved[i + 1 :]) // m[i, i]
    largest = np.abs(solved).max(axis=0)
    basis, _ = np.linalg.qr(((solved << 64) // largest).astype(float))
    signs = np.sign(basis[np.abs(basis).argmax(axis=0), np.arange(count)])
    return (basis * signs).T


def fit(grid: DataFrame, k: int = COMPONENTS) -> Whitening | None:
    """Fit to the column ``grid`` of :func:`on_grid`; ``None`` if no direction varies."""
    spark = grid.sparkSession
    width = grid.agg(F.max(F.size("grid"))).first()[0] or 0
    if not width:
        return None
    moments = exact_moments(grid.where(F.size("grid") == width), width)
    n, sums = int(moments[0, 0]), moments[0, 1:]
    scatter = n * moments[1:, 1:] - np.outer(sums, sums)  # n^2 times the covariance
    if not np.trace(scatter):
        return None
    roots = largest_roots(characteristic_polynomial(spark, scatter), min(k, width))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [null_vectors(scatter, int(r), int(m)).ravel() for r, m in zip(batch["root"], batch["size"])]
            yield pd.DataFrame({"place": batch["place"], "vectors": found})

    rows = _spread(spark, [(i, str(r), m) for i, (r, m) in enumerate(roots)], "place int, root string, size int")
    solved = sorted(rows.mapInPandas(solve, "place int, vectors array<double>").collect())
    components = np.concatenate([np.array(r.vectors).reshape(-1, width) for r in solved])[:k]
    variances = np.array([r / (n * n << PLACES) for r, m in roots for _ in range(m)])[:k]
    return Whitening(n, [int(s) for s in sums], components, variances, int(np.trace(scatter)) / (n * n))


def whiten(grid: DataFrame, model: Whitening) -> DataFrame:
    """Add ``whitened``, the scores on all components with unit variance, and ``deviation``,
    the exact sum of ``(n x - sums)^2`` over dimensions (null where it exceeds a long)."""
    width = len(model.sums)
    mean = np.array([s // model.n for s in model.sums], np.int64)
    rest = np.array([s % model.n for s in model.sums], np.int64)
    scale = model.components.T / np.sqrt(model.variances)

    @F.pandas_udf("deviation long, whitened array<double>")
    def project(column: pd.Series) -> pd.DataFrame:
        rows = np.clip(np.stack(column.to_list()), -LIMIT, LIMIT) - mean if len(column) else np.zeros((0, width), np.int64)
        centred = rows - rest / model.n
        # 64-bit arithmetic wraps around, so the sum is exact whenever it fits
        exact = ((rows * np.int64(model.n) - rest) ** 2).sum(axis=1)
        fits = ((centred * model.n) ** 2).sum(axis=1) < 2.0**63 * (1 - 1e-9)
        return pd.DataFrame({"deviation": pd.Series(exact, dtype="Int64").where(fits), "whitened": list(centred @ scale)})

    return grid.where(F.size("grid") == width).withColumn("_w", project("grid")).select(*grid.columns, "_w.*")


def identity_error(whitened: DataFrame) -> float:
    """Largest absolute entry of the covariance of ``whitened`` minus the identity."""
    ones = F.concat(F.array(F.lit(1.0)), "whitened")
    flat = np.array(cross_moments(whitened.select(F.lit(0).alias("all"), "whitened"), ["all"], ones).first()["m"])
    moments = flat.reshape([math.isqrt(len(flat))] * 2) / flat[0]
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    return float(np.abs(covariance - np.eye(len(covariance))).max())


_RESULT = ("component int, n long, deviation long, whitened double, explained double, identity_error double")


def whitened_components(vectors: DataFrame, k: int = COMPONENTS, id_col: str = "vec_id", col: str = "embedding") -> DataFrame:
    """One row per vector and component, components numbered from 1 by falling variance.

    Vectors that are null or hold a null, NaN or infinite entry are left out, and so are
    those shorter than the longest. Repeated rows count and return as often as they occur.
    Directions without variance are no components, so equal vectors, or an empty table,
    give an empty result.
    """
    grid = on_grid(vectors.select(id_col, col), col).select(id_col, "grid")
    model = fit(grid, k)
    if model is None:
        return grid.sparkSession.createDataFrame([], f"{id_col} {grid.schema[id_col].dataType.simpleString()}, {_RESULT}")
    rows = whiten(grid, model)
    explained = F.array(*[F.lit(float(v / model.trace)) for v in model.variances])
    long = rows.select(id_col, "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return long.select(id_col, (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
                       F.element_at(explained, F.col("at") + 1).alias("explained"), F.lit(identity_error(rows)).alias("identity_error"))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whitened scores of all stored embeddings on their 32 main components."""
    return whitened_components(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
