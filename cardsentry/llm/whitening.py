"""Whitening of embeddings by exact principal components.

Vectors are read as whole numbers, so the scatter of all of them is a matrix of whole numbers, summed without
rounding whatever the number of rows or tasks. Its characteristic polynomial is found exactly: modulo many primes,
one a row of a Spark table, by reduction to Hessenberg form, then put together by the Chinese remainder theorem.
All its roots are real, so the sign changes of its shifted coefficients count the roots above any number; that
isolates each root, which is then halved in to many more digits than a double holds. A component is the
null space of the matrix less its root, found by inverse iteration in decimal arithmetic. Close, equal and zero
roots need no special care.

Only the scatter, whose size depends on the vectors' length alone, reaches the driver. The polynomial's cost grows
quickly with that length; a hundred dimensions take seconds, a thousand are too many.

Left out are vectors that are null, hold null or non-finite entries, or are not as long as most (of equally
frequent lengths, the longest counts). Entries beyond 10**12 count as that. Directions without variance are no
components, so equal vectors give no rows. Repeated rows count each time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardsentry.llm.common import saved
from cardsentry.sources.tables import read_table

#: Vectors are read in steps of one in so many.
STEPS = 1024
LIMIT = 10.0**12
COMPONENTS = 8
#: Bits to which roots are found, and decimal digits of the arithmetic on components.
ROOT_BITS, DIGITS = 240, 90


# --- whole numbers from vectors -------------------------------------------------------------------


def _whole(vectors: pa.Array) -> np.ndarray:
    """Entries in whole steps, one row for each vector."""
    flat = vectors.flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(STEPS * np.clip(flat, -LIMIT, LIMIT)).reshape(len(vectors), -1)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact matrix product of whole numbers, as Python's."""
    most = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]
    if most < 2**53:
        return (a.astype(float) @ b.astype(float)).astype(np.int64).astype(object)
    to_int = np.frompyfunc(int, 1, 1)
    return to_int(a).dot(to_int(b))


def _products_of(dims: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Maps vectors to the summed products of their entries, and of a one behind them: (at, total)."""

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dims + 1, dims + 1), object)
        for batch in batches:
            if batch.num_rows:
                x = _whole(batch.column(0))
                x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
                total = total + _product(x.T, x)
        upper = [Decimal(v) for v in total[np.triu_indices(dims + 1)]]
        yield pa.RecordBatch.from_arrays([pa.array(range(len(upper))), pa.array(upper, pa.decimal128(38, 0))], ["at", "total"])

    return rows


# --- characteristic polynomial --------------------------------------------------------------------


def polynomial_modulo(matrix: np.ndarray, p: int) -> np.ndarray:
    """Coefficients of the characteristic polynomial modulo a prime below 2**31, from the constant up."""
    h, n = (matrix % p).astype(np.int64), len(matrix)
    for k in range(1, n - 1):
        below = np.flatnonzero(h[k:, k - 1])
        if not len(below):
            continue
        swap = [k + below[0], k]
        h[[k, swap[0]]] = h[swap]
        h[:, [k, swap[0]]] = h[:, swap]
        factor = h[k + 1 :, k - 1] * pow(int(h[k, k - 1]), -1, p) % p
        h[k + 1 :] = (h[k + 1 :] - factor[:, None] * h[k] % p) % p
        h[:, k] = (h[:, k] + (h[:, k + 1 :] * factor % p).sum(axis=1)) % p
    # the polynomial of each leading block follows from those of the smaller ones
    block = np.zeros((n + 1, n + 1), np.int64)
    block[0, 0] = 1
    for m in range(1, n + 1):
        weight, chain = np.zeros(m, np.int64), 1
        for i in range(m - 1, -1, -1):
            weight[i] = chain * int(h[i, m - 1]) % p
            chain = chain * int(h[i, i - 1]) % p if i else 0
        block[m] = (np.roll(block[m - 1], 1) - (weight[:, None] * block[:m] % p).sum(axis=0)) % p
    return block[n]


def _is_prime(n: int) -> bool:
    """Exact for odd numbers below 2**31, by Miller and Rabin's test with four bases."""
    twos = ((n - 1) & (1 - n)).bit_length() - 1
    for base in (2, 3, 5, 7):
        x = pow(base, (n - 1) >> twos, n)
        if x != 1 and all(pow(x, 1 << i, n) != n - 1 for i in range(twos)):
            return False
    return True


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """Exact coefficients, from the constant up, for a matrix of whole numbers without negative roots."""
    size = len(matrix)
    bits = size * (int(np.trace(matrix)) // size + 2).bit_length() + 2
    primes, p = [], 2**31 - 1
    while 30 * len(primes) < bits:
        if _is_prime(p):
            primes.append(p)
        p -= 2

    def reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ps = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_arrays([pa.array(ps), pa.array([polynomial_modulo(matrix, p).tolist() for p in ps], pa.list_(pa.int64()))], ["p", "c"])

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    parts = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInArrow(reduced, "p long, c array<long>").collect()
    product = 1
    for p in primes:
        product *= p
    total = [0] * (size + 1)
    for p, coefficients in parts:
        rest = product // p
        unit = rest * pow(rest, -1, p)
        total = [t + c * unit for t, c in zip(total, coefficients, strict=True)]
    return [t - product if 2 * t > product else t for t in (t % product for t in total)]


# --- roots and components -------------------------------------------------------------------------


def roots_above(polynomial: list[int], x: int) -> int:
    """How many roots lie above ``x``, repeated ones counted each time; all roots must be real."""
    c = polynomial[::-1]
    for end in range(len(c), 1, -1):
        c[:end] = accumulate(c[:end], lambda value, next_one: value * x + next_one)
    signs = [v > 0 for v in c if v]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def largest_roots(polynomial: list[int], count: int, high: int) -> list[int]:
    """The largest roots, each as the next smaller whole number; all roots lie in [0, high]."""
    found = []
    for k in range(1, count + 1):
        low, above_low, above_high = -1, len(polynomial) - 1, k - 1
        while high - low > 1:
            middle = (low + high) // 2
            if above_low - above_high == 1:
                # the only root in between, so the polynomial's sign tells on which side it is
                *_, value = accumulate(polynomial[::-1], lambda v, c: v * middle + c)
                above = k if value and (value < 0) == k % 2 else k - 1
            else:
                above = roots_above(polynomial, middle)
            if above >= k:
                low, above_low = middle, above
            else:
                high, above_high = middle, above
        found.append(low)
        # equal roots are found again from the same place
        high += 1
    return found


def null_vector(matrix: np.ndarray, others: list[np.ndarray], seed: int) -> np.ndarray:
    """A unit vector that a nearly singular matrix of decimals nearly annuls, at right angles to ``others``."""
    lower, order, n = matrix.copy(), np.arange(len(matrix)), len(matrix)
    for k in range(n):
        pivot = k + int(np.argmax(np.abs(lower[k:, k])))
        lower[[k, pivot]], order[[k, pivot]] = lower[[pivot, k]], order[[pivot, k]]
        if not lower[k, k]:
            lower[k, k] = Decimal(1)
        lower[k + 1 :, k] /= lower[k, k]
        lower[k + 1 :, k + 1 :] -= np.outer(lower[k + 1 :, k], lower[k, k + 1 :])
    x = np.array([Decimal(int(v)) for v in np.random.default_rng(seed).integers(1, 1000, n)], object)
    for _ in range(4):
        for other in others:
            x = x - other * x.dot(other)
        x = (x / max(abs(x)))[order]
        for k in range(1, n):
            x[k] -= lower[k, :k].dot(x[:k])
        for k in range(n - 1, -1, -1):
            x[k] = (x[k] - (lower[k, k + 1 :].dot(x[k + 1 :]) if k + 1 < n else 0)) / lower[k, k]
    for other in others:
        x = x - other * x.dot(other)
    return x / x.dot(x).sqrt()


@dataclass
class Whitening:
    """What the fitted vectors have in common: their number and sums, and for each component its
    direction (a row), variance and share of all variance, largest first."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    shares: np.ndarray


def principal_components(spark: SparkSession, n: int, sums: np.ndarray, products: np.ndarray, count: int = COMPONENTS) -> Whitening:
    """Components of ``n`` vectors of whole numbers, given the sums of their entries and of the entries' products."""
    scatter = n * products - np.outer(sums, sums)
    trace = int(np.trace(scatter))
    polynomial = characteristic_polynomial(spark, scatter)
    rank = len(polynomial) - 1 - next(i for i, c in enumerate(polynomial) if c)
    shift = max(0, ROOT_BITS - trace.bit_length())
    finer = [c << shift * (len(scatter) - i) for i, c in enumerate(polynomial)]
    roots = largest_roots(finer, min(count, rank), (trace << shift) + 1)
    directions: list[np.ndarray] = []
    with localcontext(prec=DIGITS):
        decimals = np.frompyfunc(Decimal, 1, 1)
        fine = decimals(scatter * (1 << shift))
        for k, root in enumerate(roots):
            directions.append(null_vector(fine - np.diag([Decimal(root)] * len(fine)), directions, k))
    shape = (len(roots), len(scatter))
    variances = np.array([r / (n * n << shift) for r in roots])
    return Whitening(n, sums, np.array(directions, float).reshape(shape), variances, np.array([r / (trace << shift) for r in roots]))


# --- tables ---------------------------------------------------------------------------------------


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> tuple[DataFrame, int]:
    """The rows whose vector can be whitened, and its length."""
    finite = F.forall(F.col(column), lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(F.coalesce(finite, F.lit(False)))
    most = rows.groupBy(F.size(column).alias("dims")).count().orderBy(F.desc("count"), F.desc("dims")).first()
    dims = most.dims if most else 0
    return rows.where(F.size(column) == dims), dims


def fit_whitening(vectors: DataFrame, dims: int, column: str = "embedding", count: int = COMPONENTS) -> Whitening:
    """Components of all ``vectors``, each ``dims`` long."""
    totals = vectors.select(column).mapInArrow(_products_of(dims), "at long, total decimal(38,0)").groupBy("at").agg(F.sum("total").alias("total"))
    upper = [int(r.total) for r in totals.orderBy("at").collect()] or [0] * ((dims + 1) * (dims + 2) // 2)
    both = np.zeros((dims + 1, dims + 1), object)
    rows, columns = np.triu_indices(dims + 1)
    both[rows, columns] = both[columns, rows] = np.array(upper, object)
    if dims == 0 or both[-1, -1] == 0:
        return Whitening(0, np.zeros(dims, object), np.zeros((0, dims)), np.zeros(0), np.zeros(0))
    return principal_components(vectors.sparkSession, both[-1, -1], both[-1, :-1], both[:-1, :-1], count)


def whiten(vectors: DataFrame, fitted: Whitening, key: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(key, deviation, whitened) for each vector. ``whitened`` holds its place along each component, in
    standard deviations; ``deviation`` is the exact squared distance from the mean, times the square of the
    number of fitted vectors."""
    n, sums = fitted.n, fitted.sums
    mean = np.array([s / max(n, 1) for s in sums], float)
    scaled = (fitted.directions / np.sqrt(fitted.variances)[:, None]).T
    squares = int(sums.dot(sums)) if len(sums) else 0

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x = _whole(batch.column(1))
            own = [sum(v * v for v in r) for r in _as_ints(x)] if np.abs(x).max(initial=0) > 2**22 else (x * x).sum(axis=1).astype(np.int64).tolist()
            along = _product(x, sums[:, None])[:, 0]
            far = [Decimal(n * n * a - 2 * n * b + squares) for a, b in zip(own, along, strict=True)]
            white = pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(far, pa.decimal128(38, 0)), white], [key, "deviation", "whitened"])

    kind = vectors.schema[key].dataType.simpleString()
    return vectors.select(key, column).mapInArrow(rows, f"{key} {kind}, deviation decimal(38,0), whitened array<double>")


def _as_ints(x: np.ndarray) -> list[list[int]]:
    return [[int(v) for v in row] for row in x]


def identity_error(whitened: DataFrame, count: int) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity."""
    at = lambda i: F.col("whitened")[i]
    pairs = [(i, j) for i in range(count) for j in range(i, count)]
    found = whitened.agg(*[F.covar_pop(at(i), at(j)) for i, j in pairs]).first() if pairs else []
    return max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs, strict=True)), default=0.0)


def whitened_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """Every usable embedding along the eight largest components, one row for each.

    ``deviation`` is null where it is too large for a long, as may happen from some 300,000 vectors on."""
    vectors, dims = usable_vectors(read_table(spark, root, "embeddings").select("vec_id", "embedding"))
    fitted = fit_whitening(vectors, dims)
    rows = saved(whiten(vectors, fitted))
    shares = F.array(*[F.lit(float(s)) for s in fitted.shares]).cast("array<double>")
    error = identity_error(rows, len(fitted.shares))
    each = rows.select("vec_id", "deviation", F.posexplode("whitened").alias("_at", "whitened"))
    return each.select(
        "vec_id", (F.col("_at") + 1).alias("component"), F.lit(fitted.n).cast("long").alias("n"),
        F.col("deviation").try_cast("long").alias("deviation"), "whitened",
        F.get(shares, F.col("_at")).alias("explained"), F.lit(error).alias("identity_error"),
    )
