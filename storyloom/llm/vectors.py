"""Nearest vectors by multi-index hashing of learned binary codes."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storyloom.session import materialize, ship_package

#: Rows on which the codes are fitted, and the share of true neighbours the radius must hold there.
SAMPLE_ROWS = 10_000
COVERED = 0.98

#: A code has PARTS substrings of 16 bits, each with an index of its own.
PARTS = 4

#: Vectors that are indexed, and queries that are answered, at a time.
INDEXED_ROWS = 32_768
ASKED_ROWS = 2_048

_BITS = np.array([bin(i).count("1") for i in range(1 << 16)], np.uint8)


class Codes:
    """Binary codes under which vectors of large inner product differ in few bits.

    Vectors get one more component that makes them equally long, so that the largest inner
    product is the smallest angle. A rotation is then learned that loses least in taking signs.
    """

    def __init__(self, sample: np.ndarray, longest: float):
        self.longest = longest
        draw = np.random.default_rng(0)
        data = self.lifted(sample)
        self.mean = data.mean(axis=0)
        width = 16 * PARTS
        spread = np.linalg.qr(draw.normal(size=(max(width, data.shape[1]),) * 2))[0][: data.shape[1], :width]
        for _ in range(30):
            signs = np.where((data - self.mean) @ spread > 0, 1.0, -1.0)
            left, _, right = np.linalg.svd((data - self.mean).T @ signs, full_matrices=False)
            spread = left @ right
        self.spread = spread

    def lifted(self, vectors: np.ndarray) -> np.ndarray:
        scaled = vectors / self.longest
        return np.hstack([scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1, keepdims=True), 0))])

    def of_rows(self, vectors: np.ndarray) -> np.ndarray:
        return self._packed(self.lifted(vectors))

    def of_queries(self, vectors: np.ndarray) -> np.ndarray:
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        return self._packed(np.hstack([unit, np.zeros((len(unit), 1))]))

    def _packed(self, lifted: np.ndarray) -> np.ndarray:
        return np.packbits((lifted - self.mean) @ self.spread > 0, axis=1).view(np.uint16)


def distances(codes: np.ndarray, code: np.ndarray) -> np.ndarray:
    return _BITS[codes ^ code].sum(axis=1, dtype=np.int64)


def fitted_radius(codes: Codes, sample: np.ndarray, k: int) -> int:
    """The Hamming radius that holds ``COVERED`` of the true neighbours within the sample."""
    rows, asked = codes.of_rows(sample), sample[: min(len(sample), 500)]
    found = []
    for i, (vector, code) in enumerate(zip(asked, codes.of_queries(asked), strict=True)):
        scores = sample @ vector
        scores[i] = -np.inf
        found.append(distances(rows[np.argsort(-scores)[:k]], code))
    return int(np.ceil(np.quantile(np.concatenate(found), COVERED)))


class Index:
    """Vectors listed by each 16-bit substring of their codes."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, codes: np.ndarray):
        self.ids, self.vectors, self.codes = ids, vectors, codes
        self.orders = [np.argsort(codes[:, p], kind="stable") for p in range(PARTS)]
        self.starts = [np.searchsorted(codes[o, p], np.arange((1 << 16) + 1)) for p, o in enumerate(self.orders)]

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Every row whose code differs in at most ``radius`` bits.

        Some substring then differs in at most its share of them; all such values are probed.
        """
        if radius // PARTS > MOST_PROBED:
            return np.flatnonzero(distances(self.codes, code) <= radius)
        found = np.zeros(len(self.ids), bool)
        for part in range(PARTS):
            probes = code[part] ^ _flips(radius // PARTS)
            first, last = self.starts[part][probes], self.starts[part][probes.astype(np.int64) + 1]
            some = last > first
            sizes = (last - first)[some]
            at = np.repeat(first[some] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
            found[self.orders[part][at]] = True
        rows = np.flatnonzero(found)
        return rows[distances(self.codes[rows], code) <= radius]

    def nearest(self, query: int, vector: np.ndarray, code: np.ndarray, radius: int, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best ``k`` rows; the radius grows while it holds too few."""
        while True:
            rows = self.within(code, radius)
            rows = rows[self.ids[rows] != query]
            if len(rows) >= k or radius >= 16 * PARTS:
                break
            radius += PARTS
        scores = self.vectors[rows] @ vector
        best = np.lexsort((self.ids[rows], -scores))[:k]
        return self.ids[rows][best], scores[best]


#: Substrings are probed up to this many differing bits; beyond it, reading all codes is faster.
MOST_PROBED = 5

_masks: dict[int, np.ndarray] = {}


def _flips(most: int) -> np.ndarray:
    if most not in _masks:
        _masks[most] = np.array([sum(1 << b for b in bits) for n in range(most + 1) for bits in combinations(range(16), n)], np.uint16)
    return _masks[most]


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: not NULL or zero, and only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """For each query, the ``k`` rows of largest inner product that its code's neighbourhood holds.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the inner product in double
    precision; ties go to the smaller id and a query never finds its own id. Vectors that are
    NULL, zero, not finite or of another length than the first take no part. Codes are fitted on
    ``SAMPLE_ROWS`` rows; all rows are indexed, in blocks, and each block of queries meets each.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    columns = lambda df: df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).where(F.col("id").isNotNull() & usable(F.col("v")))
    rows, asked = columns(vectors), columns(queries)
    sample = rows.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_ROWS).select("v").toArrow()["v"].to_pylist()
    schema = "query_id long, rank int, vec_id long, score double"
    if not sample:
        return spark.createDataFrame([], schema)
    width = len(sample[0])
    same = lambda df: df.where(F.size("v") == width)
    longest = same(rows).agg(F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x)))).first()[0]
    data = np.array([v for v in sample if len(v) == width])
    codes = Codes(data, longest)
    radius = fitted_radius(codes, data, k)

    def packed(most: int):
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            number, ids, values = TaskContext.get().partitionId() << 32, [], []
            block = lambda: pa.RecordBatch.from_pydict({"block": [number], "ids": [np.concatenate(ids).tobytes()], "vectors": [np.concatenate(values).tobytes()]})
            for batch in batches:
                for at in range(0, batch.num_rows, most):
                    part = batch.slice(at, most)
                    if sum(map(len, ids)) + part.num_rows > most:
                        yield block()
                        number, ids, values = number + 1, [], []
                    ids.append(part.column(0).to_numpy(zero_copy_only=False))
                    values.append(part.column(1).flatten().to_numpy(zero_copy_only=False))
            if ids:
                yield block()

        return run

    kind = "block long, ids binary, vectors binary"
    indexed = materialize(same(rows).mapInArrow(packed(INDEXED_ROWS), kind))[0]
    questions = same(asked).mapInArrow(packed(ASKED_ROWS), kind).select(F.col("ids").alias("asked"), F.col("vectors").alias("questions"))
    numbers = [r.block for r in indexed.select("block").collect()]
    sent = questions.withColumn("block", F.explode(F.array(*[F.lit(n).cast("long") for n in numbers])))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, index = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                number, ids, vectors_, asked_, questions_ = (c[row].as_py() for c in batch.columns)
                if number != held:
                    known = np.frombuffer(vectors_).reshape(-1, width)
                    held, index = number, Index(np.frombuffer(ids, np.int64), known, codes.of_rows(known))
                queries_, wanted = np.frombuffer(asked_, np.int64), np.frombuffer(questions_).reshape(-1, width)
                found = [index.nearest(q, v, c, radius, k) for q, v, c in zip(queries_.tolist(), wanted, codes.of_queries(wanted), strict=True)]
                counts = [len(f[0]) for f in found]
                yield pa.RecordBatch.from_pydict({"query_id": np.repeat(queries_, counts), "vec_id": np.concatenate([f[0] for f in found]), "score": np.concatenate([f[1] for f in found])})

    met = indexed.join(sent, "block").select("block", "ids", "vectors", "asked", "questions")
    found = met.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest others of every twentieth row of ``embeddings``."""
    rows = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(rows, rows.where("vec_id % 20 = 0"))
