"""Whitening of embeddings with exactly computed principal components.

Vectors are rounded to whole numbers, so their scatter matrix is exact. Its
characteristic polynomial is computed modulo many primes, one task per prime,
by reducing the matrix to Hessenberg form, and put together by Chinese
remaindering. All its roots are real, so the number of roots above a point is
the number of sign changes of the polynomial shifted there (Descartes' rule).
That finds each eigenvalue, repeated ones included, to any precision by halving
intervals. The component is then the null space of the matrix less its
eigenvalue, found by inverse iteration on long fixed-point numbers.

No step depends on how vectors are dealt to tasks, so every run gives the same
components, and repeated or zero eigenvalues are told apart exactly.
"""

from __future__ import annotations

import math
import random
from collections.abc import Iterator
from decimal import Decimal
from itertools import count
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkrank.llm.common import save

COMPONENTS = 32
SCALE = 64
# Larger numbers would not leave room for exact sums over all rows.
LARGEST = 1 << 40
# Fraction bits of eigenvalues of the scatter matrix, and of numbers in the inverse iteration.
ROOT_BITS = 64
FIXED_BITS = 320

_ROWS = 4096  # of numbers below 2**20, whose products then add up exactly in doubles
_SUMS = "i int, j int, total decimal(38,0)"


def _usable(vector: Column) -> Column:
    """Whether a vector is there and all its entries are numbers of a fair size."""
    return F.forall(vector, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))


def _matrix(column: pa.Array) -> np.ndarray:
    """Vectors of one length as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _products(rows: np.ndarray) -> np.ndarray:
    """Exact sums of the products of all pairs of columns, as Python integers."""
    large = np.abs(rows).max(axis=1, initial=0) >= 1 << 20
    total = np.zeros((rows.shape[1],) * 2, object)
    if large.any():
        exact = rows[large].astype(object)
        total += exact.T @ exact
    small = rows[~large].astype(np.float64)
    for at in range(0, len(small), _ROWS):
        part = small[at: at + _ROWS]
        total += (part.T @ part).astype(np.int64).astype(object)
    return total


def _scatter(scale: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if len(batch):
                whole = np.floor(_matrix(batch.column("vector")) * scale).astype(np.int64)
                # With a column of ones, the products hold the row count and the sums too.
                more = _products(np.hstack([np.ones((len(whole), 1), np.int64), whole]))
                total = more if total is None else total + more
        if total is not None:
            i, j = np.triu_indices(len(total))
            yield pa.RecordBatch.from_arrays(
                [pa.array(i, pa.int32()), pa.array(j, pa.int32()),
                 pa.array([Decimal(int(v)) for v in total[i, j]], pa.decimal128(38, 0))],
                ["i", "j", "total"])
    return run


def polynomial_modulo(matrix: list[list[int]], prime: int) -> list[int]:
    """Characteristic polynomial of an integer matrix modulo a prime below 2**31, lowest power first."""
    a = np.array([[v % prime for v in row] for row in matrix], np.int64)
    n = len(a)
    for k in range(1, n - 1):  # clear column k - 1 below row k by similar matrices
        below = k + np.flatnonzero(a[k:, k - 1])
        if not len(below):
            continue
        if below[0] != k:
            a[[k, below[0]]] = a[[below[0], k]]
            a[:, [k, below[0]]] = a[:, [below[0], k]]
        times = a[k + 1:, k - 1] * pow(int(a[k, k - 1]), -1, prime) % prime
        a[k + 1:, k - 1:] = (a[k + 1:, k - 1:] - times[:, None] * a[k, k - 1:] % prime) % prime
        a[:, k] = (a[:, k] + (a[:, k + 1:] * times % prime).sum(axis=1)) % prime
    leading = np.zeros((n + 1, n + 1), np.int64)  # row k: the polynomial of the first k rows
    leading[0, 0] = 1
    chain = np.zeros(n, np.int64)  # products of the entries below the diagonal
    for k in range(n):
        if k:
            chain[k - 1] = 1
            chain[:k] = chain[:k] * a[k, k - 1] % prime
        new = -(a[k, k] * leading[k] % prime)
        new[1:] += leading[k, :-1]
        new -= (leading[:k] * (a[:k, k] * chain[:k] % prime)[:, None] % prime).sum(axis=0)
        leading[k + 1] = new % prime
    return leading[n].tolist()


def _modulo(matrix: list[list[int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            primes = batch.column("prime").to_pylist()
            yield pa.RecordBatch.from_arrays(
                [batch.column("prime"),
                 pa.array([polynomial_modulo(matrix, p) for p in primes], pa.list_(pa.int64()))],
                ["prime", "rest"])
    return run


def _is_prime(n: int) -> bool:
    """Exact for odd numbers below 2**32 (Miller-Rabin with the bases 2, 7 and 61)."""
    odd, twos = n - 1, 0
    while odd % 2 == 0:
        odd, twos = odd // 2, twos + 1
    for base in (2, 7, 61):
        x = pow(base, odd, n)
        if x not in (1, n - 1) and all((x := x * x % n) != n - 1 for _ in range(twos - 1)):
            return False
    return True


def enough_primes(matrix: list[list[int]]) -> list[int]:
    """Primes whose product exceeds twice any coefficient of the polynomial.

    Coefficients are sums of principal minors. A scatter matrix is positive
    semidefinite, so a minor is at most the product of its diagonal.
    """
    need = 2 * math.prod(1 + matrix[i][i] for i in range(len(matrix))) + 1
    primes, product = [], 1
    for n in count((1 << 31) - 1, -2):
        if _is_prime(n):
            primes.append(n)
            product *= n
            if product > need:
                return primes


def joined(rests: dict[int, list[int]]) -> list[int]:
    """The integer coefficients, of either sign, that leave the given rests (Chinese remainders)."""
    product = math.prod(rests)
    weights = [product // p * pow(product // p, -1, p) for p in rests]
    whole = [sum(map(mul, weights, column)) % product for column in zip(*rests.values(), strict=True)]
    return [v - product if 2 * v > product else v for v in whole]


def _above(poly: list[int], point: int) -> int:
    """How many roots of a polynomial with only real roots lie above ``point``."""
    shifted = poly[:]
    for i in range(len(poly) - 1):
        for j in range(len(poly) - 2, i - 1, -1):
            shifted[j] += point * shifted[j + 1]
    signs = [v > 0 for v in shifted if v]
    return sum(a != b for a, b in zip(signs, signs[1:], strict=False))


def root(poly: list[int], number: int, largest: int) -> tuple[int, int, int]:
    """The root with the given number, from 0, by falling size.

    Returns it times 2**ROOT_BITS, rounded up to a whole number, how many roots
    are as large, and its place among them. No root exceeds ``largest``.
    """
    top = len(poly) - 1
    poly = [v << ROOT_BITS * (top - i) for i, v in enumerate(poly)]
    low, high = -1, largest << ROOT_BITS
    over_low, over_high = top, 0
    while high - low > 1:
        middle = (low + high) // 2
        if over_low - over_high == 1:  # only this root is left: the sign tells its side
            value = 0
            for v in reversed(poly):
                value = value * middle + v
            over = over_high + (value != 0 and (value > 0) == (over_high % 2 == 1))
        else:
            over = _above(poly, middle)
        if over > number:
            low, over_low = middle, over
        else:
            high, over_high = middle, over
    return high, over_low - over_high, number - over_high


def null_vectors(matrix: list[list[int]], value: int, wanted: int) -> np.ndarray:
    """``wanted`` orthonormal eigenvectors for the eigenvalue ``value / 2**ROOT_BITS``.

    Inverse iteration: the nearly singular system is eliminated once and solved
    for random sides, which leaves what belongs to the eigenvalue.
    """
    n, one = len(matrix), 1 << FIXED_BITS
    a = np.array(matrix, object) * one
    a[np.diag_indices(n)] -= value << (FIXED_BITS - ROOT_BITS)
    pick = random.Random(n)
    x = np.array([[pick.randrange(-one, one) for _ in range(wanted)] for _ in range(n)], object)
    order, factors = np.arange(n), []
    for k in range(n):
        best = k + max(range(n - k), key=lambda i: abs(a[k + i, k]))
        a[[k, best]], order[[k, best]] = a[[best, k]], order[[best, k]]
        for f in factors:
            f[[k, best]] = f[[best, k]]
        if not a[k, k]:
            a[k, k] = 1
        f = np.zeros(n, object)
        f[k + 1:] = (a[k + 1:, k] << FIXED_BITS) // a[k, k]
        a[k + 1:, k:] -= (f[k + 1:, None] * a[k, k:]) >> FIXED_BITS
        factors.append(f)
    for _ in range(3):
        x = x[order]
        for k in range(n):
            x[k + 1:] -= (factors[k][k + 1:, None] * x[k]) >> FIXED_BITS
        for k in reversed(range(n)):
            rest = x[k] - ((a[k, k + 1:, None] * x[k + 1:]).sum(axis=0) >> FIXED_BITS)
            x[k] = (rest << FIXED_BITS) // a[k, k]
        for c in range(wanted):
            # A solution can be huge or small: bring it to FIXED_BITS before products are cut.
            size = max(int(v).bit_length() for v in map(abs, x[:, c]))
            x[:, c] = (x[:, c] << FIXED_BITS) >> size
            for done in range(c):
                x[:, c] -= (x[:, done] * ((x[:, done] * x[:, c]).sum() >> FIXED_BITS)) >> FIXED_BITS
            x[:, c] = (x[:, c] << FIXED_BITS) // math.isqrt(int((x[:, c] ** 2).sum()))
    return (x / one).astype(np.float64)


def _components(matrix: list[list[int]], poly: list[int]):
    largest = sum(matrix[i][i] for i in range(len(matrix)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for number in batch.column("id").to_pylist():
                value, alike, place = root(poly, number, largest)
                axis = null_vectors(matrix, value, alike)[:, place]
                axis = axis * np.sign(axis[np.argmax(np.abs(axis))])
                yield pa.RecordBatch.from_arrays(
                    [pa.array([number], pa.int64()), pa.array([value / (1 << ROOT_BITS)]),
                     pa.array([axis.tolist()], pa.list_(pa.float64()))], ["id", "value", "axis"])
    return run


class _Whitening:
    """The fitted map from vectors to whitened components, small enough for every task."""

    def __init__(self, n: int, sums: list[int], scale: int, trace: int,
                 components: list[tuple[float, list[float]]]):
        self.n, self.scale = n, scale
        # Sums wrap around like all 64-bit arithmetic here; see ``deviation``.
        self.sums = np.array([s % (1 << 64) for s in sums], np.uint64).astype(np.int64)
        self.mean = np.array([s / n for s in sums])
        values = np.array([value for value, _ in components])
        axes = np.array([axis for _, axis in components]).reshape(len(components), len(sums))
        # The scatter of n vectors is n * n times their covariance.
        self.map = axes.T * (n / np.sqrt(values))
        self.explained = values / float(trace) if trace else values

    def whitened(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        whole = np.floor(_matrix(column) * self.scale)
        return whole, (whole - self.mean) @ self.map

    def deviation(self, whole: np.ndarray) -> pa.Array:
        """Exact squared distances from the mean, times n * n; null where a long can't hold them.

        Products may wrap around on the way: a result that fits is still right.
        """
        rough = ((whole - self.mean) ** 2).sum(axis=1) * float(self.n) ** 2
        apart = whole.astype(np.int64) * self.n - self.sums
        return pa.array((apart * apart).sum(axis=1), mask=rough > 9.2e18)


def _moments(fit: _Whitening):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = fit.map.shape[1] + 1
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                _, white = fit.whitened(batch.column("vector"))
                rows = np.hstack([np.ones((len(white), 1)), white])
                total += rows.T @ rows
        i, j = np.indices((size, size)).reshape(2, -1)
        yield pa.RecordBatch.from_arrays(
            [pa.array(i, pa.int32()), pa.array(j, pa.int32()), pa.array(total[i, j])],
            ["i", "j", "total"])
    return run


def _whiten(fit: _Whitening, error: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wide = fit.map.shape[1]
        for batch in batches:
            if not len(batch):
                continue
            whole, white = fit.whitened(batch.column("vector"))
            rows, each = len(white) * wide, np.repeat(np.arange(len(white)), wide)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(each)),
                 pa.array(np.tile(np.arange(1, wide + 1, dtype=np.int32), len(white))),
                 pa.array(np.full(rows, fit.n)), fit.deviation(whole).take(pa.array(each)),
                 pa.array(white.ravel()), pa.array(np.tile(fit.explained, len(white))),
                 pa.array(np.full(rows, error))],
                ["id", "component", "n", "deviation", "whitened", "explained", "identity_error"])
    return run


def whitened_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                     components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """Project vectors on their principal components, each scaled to a variance of 1.

    Entries count as ``floor(scale * entry)``; all means and covariances are
    those of these whole numbers over all usable rows, with divisor n. Returns
    one row per usable row and component: ``id_col``; ``component`` (from 1, by
    falling variance); ``n`` (usable rows); ``deviation`` (exact squared distance
    from the mean, times n * n; null if a long can't hold it); ``whitened``;
    ``explained`` (the component's share of the variance); and
    ``identity_error`` (the largest entry by which the covariance of all
    ``whitened`` values differs from the identity).

    Vectors that are null or empty, or that hold null, NaN or infinite entries
    or entries of 2**40 or more, are left out. So are vectors of another length
    than most (than the longest of equally frequent ones). Rows with equal ids or
    equal vectors count as often as they come. Components without any variance
    can't be scaled and have no rows: with one row, or equal vectors alone, or
    no rows, the result is empty. Other columns are left out.
    """
    spark = vectors.sparkSession
    values = vectors[vector_col].cast("array<double>")
    rows = (vectors.select(vectors[id_col].cast("long").alias("id"), values.alias("vector"))
            .where(_usable(F.col("vector")) & (F.size("vector") > 0)))
    sizes = rows.groupBy(F.size("vector").alias("size")).count()
    most = sizes.orderBy(F.desc("count"), F.desc("size")).first()
    empty = spark.createDataFrame([], f"{id_col} long, component int, n long, deviation long, "
                                      "whitened double, explained double, identity_error double")
    if most is None:
        return empty
    rows = save(rows.where(F.size("vector") == most["size"]), "vectors")

    # From here on the driver holds numbers of the matrix alone, never of rows.
    total = {(r["i"], r["j"]): int(r["total"]) for r in
             rows.select("vector").mapInArrow(_scatter(scale), _SUMS)
             .groupBy("i", "j").agg(F.sum("total").cast("decimal(38,0)").alias("total")).collect()}
    n, size = total[0, 0], most["size"]
    sums = [total[0, i + 1] for i in range(size)]
    matrix = [[n * total[min(i, j) + 1, max(i, j) + 1] - sums[i] * sums[j] for j in range(size)]
              for i in range(size)]
    trace = sum(matrix[i][i] for i in range(size))
    primes = spark.createDataFrame([(p,) for p in enough_primes(matrix)], "prime long")
    rests = primes.mapInArrow(_modulo(matrix), "prime long, rest array<long>").collect()
    poly = joined({r["prime"]: r["rest"] for r in rests})
    while len(poly) > 1 and poly[0] == 0:  # one zero for each direction without variance
        poly = poly[1:]
    wanted = min(components, len(poly) - 1)
    if not wanted:
        return empty
    found = (spark.range(0, wanted, 1, wanted)
             .mapInArrow(_components(matrix, poly), "id long, value double, axis array<double>")
             .orderBy("id").collect())
    fit = _Whitening(n, sums, scale, trace, [(r["value"], r["axis"]) for r in found])

    moments = np.zeros((wanted + 1, wanted + 1))
    for r in (rows.select("vector").mapInArrow(_moments(fit), "i int, j int, total double")
              .groupBy("i", "j").agg(F.sum("total").alias("total")).collect()):
        moments[r["i"], r["j"]] = r["total"] / n
    covariance = moments[1:, 1:] - np.outer(moments[0, 1:], moments[0, 1:])
    error = float(np.abs(covariance - np.eye(wanted)).max())
    return rows.mapInArrow(
        _whiten(fit, error), "id long, component int, n long, deviation long, whitened double, "
                             "explained double, identity_error double").withColumnRenamed("id", id_col)
