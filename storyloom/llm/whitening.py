"""Whitening of vectors: uncorrelated components of variance 1, found without rounding errors.

Entries are rounded down to 64ths, so that all sums over the corpus are whole numbers. Their
scatter matrix is then exact, whatever the order in which Spark adds up, and so is its
characteristic polynomial: it is computed modulo many primes, each in a task's own arithmetic,
and put together by the Chinese remainder theorem. Its roots are the variances, and each gives
its directions by inverse iteration with many digits.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal, localcontext
from math import comb, gcd

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storyloom.session import ship_package

#: Vectors are rounded down to multiples of one in so many.
STEPS = 64

#: Bits of the parts in which whole numbers are multiplied as floats, and rows added at a time: no
#: sum then exceeds the 53 bits that a float holds exactly.
LIMB, SUMMED_ROWS = 20, 1 << 14

#: Leading bits to which roots are found, and decimal digits in which directions are solved for.
ROOT_BITS, DIGITS = 80, 60


@dataclass(frozen=True)
class Whitening:
    """``n`` vectors with the sums ``sums`` of their steps; ``directions`` holds a unit vector a row,
    with its ``variances`` in squared steps and their shares ``explained`` of the whole variance."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    explained: np.ndarray

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``n`` times each vector's steps, less the sums."""
        return self.n * steps - self.sums

    def whitened(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.n @ (self.directions / np.sqrt(self.variances)[:, None]).T


def complete(vector: Column) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))), F.lit(False))


def _steps(vectors: DataFrame, vector_col: str, *others: Column) -> DataFrame:
    vector = F.col(f"`{vector_col}`").cast("array<double>")
    return vectors.select(*others, vector.alias("v")).where(complete(F.col("v"))).withColumn("v", F.transform("v", lambda c: F.floor(c * STEPS)))


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _exact_products(rows: np.ndarray) -> np.ndarray:
    """The products of all columns with each other, as unlimited whole numbers."""
    limbs = []
    while rows.any():
        low = ((rows + (1 << LIMB - 1)) & ((1 << LIMB) - 1)) - (1 << LIMB - 1)
        limbs.append(low.astype(float))
        rows = (rows - low) >> LIMB
    total = np.zeros((rows.shape[1],) * 2, object)
    for i, a in enumerate(limbs):
        for j, b in enumerate(limbs):
            total += (a.T @ b).astype(np.int64).astype(object) << LIMB * (i + j)
    return total


def scatter(steps: DataFrame, width: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of rows, sums and sums of products of the column ``v``, all exact. A task sends one
    number for each pair of columns."""
    cells = np.triu_indices(width + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width + 1,) * 2, object)
        for batch in batches:
            for at in range(0, batch.num_rows, SUMMED_ROWS):
                rows = _matrix(batch.column(0).slice(at, SUMMED_ROWS))
                total += _exact_products(np.hstack([np.ones((len(rows), 1), np.int64), rows]))
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(len(cells[0])), pa.int32()), "total": pa.array([Decimal(int(x)) for x in total[cells]], pa.decimal128(38, 0))})

    sums = steps.select("v").mapInArrow(run, "cell int, total decimal(38, 0)").groupBy("cell").agg(F.sum("total").alias("total"))
    whole = np.zeros((width + 1,) * 2, object)
    for cell, value in sums.collect():
        i, j = cells[0][cell], cells[1][cell]
        whole[i, j] = whole[j, i] = int(value)
    return whole[0, 0], whole[0, 1:], whole[1:, 1:]


def _primes(n: int) -> list[int]:
    """The ``n`` largest primes of 31 bits; these four bases prove a number of that size prime."""

    def passes(number: int, base: int) -> bool:
        twos = (number - 1 & 1 - number).bit_length() - 1
        power = pow(base, number - 1 >> twos, number)
        return power == 1 or any(pow(power, 1 << i, number) == number - 1 for i in range(twos))

    found, number = [], (1 << 31) - 1
    while len(found) < n:
        if all(passes(number, base) for base in (2, 3, 5, 7)):
            found.append(number)
        number -= 2
    return found


def polynomial_modulo(matrix: np.ndarray, prime: int) -> np.ndarray:
    """The characteristic polynomial's coefficients modulo ``prime``, the constant one first.

    The matrix is brought to Hessenberg form by steps that keep the polynomial, which then
    follows from those of its leading parts.
    """
    h = (matrix % prime).astype(np.int64)
    size = len(h)
    for k in range(size - 2):
        rows = np.flatnonzero(h[k + 1 :, k]) + k + 1
        if not len(rows):
            continue
        h[[k + 1, rows[0]]] = h[[rows[0], k + 1]]
        h[:, [k + 1, rows[0]]] = h[:, [rows[0], k + 1]]
        factors = h[k + 2 :, k] * pow(int(h[k + 1, k]), -1, prime) % prime
        h[k + 2 :] = (h[k + 2 :] - factors[:, None] * h[k + 1] % prime) % prime
        h[:, k + 1] = (h[:, k + 1] + (h[:, k + 2 :] * factors % prime).sum(axis=1)) % prime
    parts = np.zeros((size + 1, size + 1), np.int64)
    parts[0, 0] = 1
    for k in range(1, size + 1):
        parts[k, 1:] = parts[k - 1, :-1]
        product, weights = 1, np.zeros(k, np.int64)
        for i in range(k - 1, -1, -1):
            weights[i] = h[i, k - 1] * product % prime
            product = product * int(h[i, i - 1]) % prime if i else 0
        parts[k] = (parts[k] - (parts[:k] * weights[:, None] % prime).sum(axis=0)) % prime
    return parts[size]


def characteristic_polynomial(spark: SparkSession, matrix: np.ndarray) -> list[int]:
    """The exact coefficients of a positive semidefinite matrix of whole numbers, constant first.
    Tasks share out the primes; there are as many as the largest possible coefficient needs."""
    size, trace = len(matrix), int(np.trace(matrix))
    largest = max(comb(size, k) * (trace // size + 1) ** k for k in range(size + 1))
    primes = _primes((2 * largest).bit_length() // 30 + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"at": at, "rest": [polynomial_modulo(matrix, primes[i]).tolist() for i in at]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    rests = spark.range(0, len(primes), 1, tasks).mapInArrow(run, "at long, rest array<long>").collect()
    product = 1
    for prime in primes:
        product *= prime
    total = np.zeros(size + 1, object)
    for at, rest in rests:
        others = product // primes[at]
        total += np.array(rest, object) * (others * pow(others, -1, primes[at]))
    total %= product
    return [int(c) - product if 2 * c > product else int(c) for c in total]


def _scaled(polynomial: list[int], place: int, power: int) -> tuple[list[int], int]:
    """A polynomial and a whole number that stand for ``polynomial`` and ``place * 2**power``."""
    if power >= 0:
        return polynomial, place << power
    top = len(polynomial) - 1
    return [c << -power * (top - i) for i, c in enumerate(polynomial)], place


def _roots_above(polynomial: list[int], place: int, power: int) -> int:
    """How many roots are above a place: all are real, so that many signs change once it is 0."""
    shifted, by = _scaled(polynomial, place, power)
    shifted = list(shifted)
    for low in range(len(shifted) - 1):
        for i in range(len(shifted) - 2, low - 1, -1):
            shifted[i] += by * shifted[i + 1]
    signs = [c > 0 for c in shifted if c]
    return sum(a != b for a, b in zip(signs, signs[1:]))


def _value_sign(polynomial: list[int], place: int, power: int) -> int:
    scaled, at = _scaled(polynomial, place, power)
    value = 0
    for c in reversed(scaled):
        value = value * at + c
    return (value > 0) - (value < 0)


def largest_roots(polynomial: list[int], most: int) -> list[tuple[Decimal, int]]:
    """The positive roots with their multiplicities, the largest first, until there are ``most``.

    Intervals from ``place * 2**power`` to the next place are halved. While one holds several
    roots, they are counted; from then on the polynomial's sign tells the half.
    """
    power = abs(polynomial[-2]).bit_length()  # The roots add up to this coefficient.
    found: list[tuple[Decimal, int]] = []
    open_ = [(0, power, _roots_above(polynomial, 0, 0), 0)]
    while open_ and sum(times for _, times in found) < most:
        place, power, above_start, above_end = open_.pop()
        if above_start == above_end:
            continue
        if place.bit_length() > ROOT_BITS:
            with localcontext(prec=DIGITS):
                found.append(((place + Decimal("0.5")) * Decimal(2) ** power, above_start - above_end))
            continue
        middle = (2 * place + 1, power - 1)
        if above_start - above_end == 1:
            above = above_end + (_value_sign(polynomial, *middle) * (-1) ** above_end < 0)
        else:
            above = _roots_above(polynomial, *middle)
        open_ += [(2 * place, power - 1, above_start, above), (*middle, above, above_end)]
    return found


def null_space(matrix: np.ndarray, root: Decimal, times: int) -> np.ndarray:
    """Unit vectors that span the space of a root found ``times`` times, by inverse iteration."""
    size = len(matrix)
    with localcontext(prec=DIGITS):
        upper = np.array([[Decimal(int(x)) for x in row] for row in matrix], object)
        upper[np.diag_indices(size)] -= root
        # Any start serves that has a part in each direction; the sides are solved for all at once.
        sides = np.array([[Decimal((i * 7919 + j * 104729 + i * i * j) % 1009 + 1) for j in range(times)] for i in range(size)], object)
        steps = []
        for k in range(size):
            pivot = k + int(np.argmax(np.abs(upper[k:, k])))
            upper[[k, pivot]] = upper[[pivot, k]]
            if not upper[k, k]:
                upper[k, k] = Decimal(10) ** -DIGITS * root
            factors = upper[k + 1 :, k] / upper[k, k]
            upper[k + 1 :, k:] -= factors[:, None] * upper[k, k:]
            steps.append((pivot, factors))
        for _ in range(4):
            for k, (pivot, factors) in enumerate(steps):
                sides[[k, pivot]] = sides[[pivot, k]]
                sides[k + 1 :] -= factors[:, None] * sides[k]
            for k in range(size - 1, -1, -1):
                sides[k] = (sides[k] - upper[k, k + 1 :] @ sides[k + 1 :]) / upper[k, k] if k + 1 < size else sides[k] / upper[k, k]
            for j in range(times):
                for i in [*range(j)] * 2:
                    sides[:, j] -= (sides[:, i] @ sides[:, j]) * sides[:, i]
                sides[:, j] /= (sides[:, j] @ sides[:, j]).sqrt()
        return sides.T.astype(float)


def fit_whitening(vectors: DataFrame, vector_col: str = "embedding", most: int = 32) -> Whitening | None:
    """The ``most`` directions of largest variance over all complete vectors.

    Directions without variance are left out. None if no vector is complete. Vectors must be
    equally long; see :func:`whiten` for others.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    steps = _steps(vectors, vector_col)
    lengths = steps.groupBy(F.size("v").alias("width")).count().orderBy(F.desc("count"), F.desc("width")).first()
    if lengths is None or not lengths.width:
        return None
    n, sums, products = scatter(steps.where(F.size("v") == lengths.width), lengths.width)
    matrix = n * products - np.outer(sums, sums)
    common = gcd(*map(int, matrix.ravel())) or 1
    matrix //= common
    roots = largest_roots(characteristic_polynomial(spark, matrix), most)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(0).to_pylist()
            yield pa.RecordBatch.from_pydict({"at": at, "vectors": [null_space(matrix, *roots[i]).tolist() for i in at]})

    tasks = max(1, min(len(roots), spark.sparkContext.defaultParallelism))
    spaces = dict(spark.range(0, len(roots), 1, tasks).mapInArrow(run, "at long, vectors array<array<double>>").collect())
    directions = np.array([v for i in range(len(roots)) for v in spaces[i]]).reshape(-1, lengths.width)[:most]
    values = np.array([float(root) for root, times in roots for _ in range(times)])[:most]
    return Whitening(n, sums.astype(np.int64), directions, values * (common / n**2), values / max(int(np.trace(matrix)), 1))


def whiten(vectors: DataFrame, by: Whitening, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``vec_id``, ``deviation`` and ``whitened`` (an entry a direction) of each complete vector.

    ``deviation`` is the squared distance from the mean in steps, times n squared: exact, or NULL
    where a long can't hold it. Vectors that are NULL, hold a NULL or an infinite entry or aren't
    as long as those ``by`` was fitted on have no row; repeated ids and rows are kept.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            steps = _matrix(batch.column(1))
            far = ((by.n * steps.astype(float) - by.sums) ** 2).sum(axis=1)
            white = by.whitened(steps)
            offsets = np.arange(len(white) + 1, dtype=np.int32) * white.shape[1]
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch.column(0),
                    "deviation": pa.array((by.centred(steps) ** 2).sum(axis=1), pa.int64(), mask=far > 2.0**63 * (1 - 1e-9)),
                    "whitened": pa.ListArray.from_arrays(offsets, white.ravel()),
                }
            )

    steps = _steps(vectors, vector_col, F.col(f"`{id_col}`").cast("long").alias("id")).where(F.size("v") == by.directions.shape[1])
    return steps.mapInArrow(run, "vec_id long, deviation long, whitened array<double>")


def identity_error(whitened: DataFrame, size: int) -> float:
    """How far the covariance of the column ``whitened`` is from the identity, at its worst entry."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size + 1,) * 2)
        for batch in batches:
            rows = np.hstack([np.ones((batch.num_rows, 1)), _matrix(batch.column(0)) if batch.num_rows else np.zeros((0, size))])
            total += rows.T @ rows
        yield pa.RecordBatch.from_pydict({"cell": pa.array(np.arange(total.size), pa.int32()), "total": total.ravel()})

    sums = whitened.select("whitened").mapInArrow(run, "cell int, total double").groupBy("cell").agg(F.sum("total"))
    total = np.zeros((size + 1) ** 2)
    for cell, value in sums.collect():
        total[cell] = value
    total = total.reshape(size + 1, -1) / total[0]
    return float(np.abs(total[1:, 1:] - np.outer(total[0, 1:], total[0, 1:]) - np.eye(size)).max())


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vector of ``embeddings`` along the 32 directions of largest variance, a row each."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    by = fit_whitening(vectors)
    if by is None or not len(by.variances):
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    white = whiten(vectors, by)
    error = identity_error(white, len(by.variances))
    return white.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(by.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.element_at(F.lit(by.explained.tolist()), F.col("at") + 1).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
