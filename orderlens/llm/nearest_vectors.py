"""Nearest vectors by inner product, found through randomly rotated one-bit codes.

The index deals the vectors to cells around centroids. A vector is stored as
the signs of its randomly rotated offset from its centroid and three correction
scalars. They give an estimate of its inner product with any query and a bound
on the error, and only vectors that may be among the best by that bound are
compared exactly. How many cells a query visits is measured, not assumed: it is
what a sample of queries needs to find nearly all of its true neighbours.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import FloatType

from orderlens.config import new_table_path
from orderlens.llm.text import map_batches
from orderlens.llm.vectors import as_matrix, as_rows, best_of_each, finite_vectors, vector_length

# The index is fitted on about this many vectors, and eight more for each cell.
SAMPLE_ROWS = 16_384
# Queries whose true neighbours set the number of cells to visit, and the share of these neighbours to reach.
TRIAL_QUERIES = 256
TRIAL_RECALL = 0.97
# The error bound in standard deviations: a vector that belongs to the result exceeds it about once in 200 times.
BOUND = 2.6
# Vectors and queries that meet in one task at most; it bounds the task's memory.
BLOCK_ROWS = 20_000
BATCH_ROWS = 4096


@dataclass
class Index:
    """What every task needs to know of the index; its size follows the square root of the number of vectors."""

    centers: np.ndarray
    rotation: np.ndarray
    sample: np.ndarray
    dtype: str

    def matrix(self, column: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Stored vectors in double precision."""
        return as_matrix(column, self.dtype, self.centers.shape[1]).astype(np.float64)

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The cell, the packed signs and the scalars (length of the offset, alignment with its signs, product with the centroid)."""
        cell = np.argmin((self.centers**2).sum(axis=1) - 2 * (x @ self.centers.T), axis=1)
        center = self.centers[cell]
        offset = x - center
        size = np.linalg.norm(offset, axis=1)
        turned = offset @ self.rotation
        aligned = np.abs(turned).sum(axis=1) / (np.where(size > 0, size, 1) * math.sqrt(x.shape[1]))
        scalars = np.column_stack([size, np.where(size > 0, aligned, 1), (x * center).sum(axis=1)])
        return cell, np.packbits(turned > 0, axis=1), scalars

    def estimate(self, queries: np.ndarray, cell: int, codes: np.ndarray, scalars: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Estimated inner products of queries with vectors of one cell, and how far each may be off."""
        length, center = queries.shape[1], self.centers[cell]
        offset = queries - center
        signs = np.unpackbits(codes, axis=1, count=length).astype(np.float32) * 2 - 1
        size, aligned, with_center = scalars.T
        turned = (offset @ self.rotation).astype(np.float32)
        scale = (size / aligned / math.sqrt(length)).astype(np.float32)
        estimate = (turned @ signs.T) * scale
        # <x, q> = <x - c, q - c> + <x, c> + <q, c> - <c, c>
        estimate += (with_center - center @ center).astype(np.float32)
        estimate += (queries @ center).astype(np.float32)[:, None]
        spread = size * np.sqrt(np.maximum(1 / aligned**2 - 1, 0)) * BOUND / math.sqrt(max(length - 1, 1))
        return estimate, np.linalg.norm(offset, axis=1).astype(np.float32)[:, None] * spread.astype(np.float32)


def inner_products(a: np.ndarray, b: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    """Double-precision inner products of chosen pairs, the same for equal pairs wherever they stand."""
    out = np.empty(len(rows))
    for start in range(0, len(rows), 50_000):
        part = slice(start, start + 50_000)
        out[part] = np.einsum("ij,ij->i", a[rows[part]], b[columns[part]])
    return out


def _sampled(rows: DataFrame, target: int, total: int, salt: int) -> DataFrame:
    """About ``target`` of ``total`` rows, chosen by a hash of the key."""
    share = min(1.0, target / max(total, 1))
    return rows.where(F.pmod(F.xxhash64("id", F.lit(salt)), F.lit(1 << 30)) < int(share * (1 << 30)))


def fit_index(rows: DataFrame, total: int, length: int, dtype: str, seed: int = 7) -> Index:
    """Centroids by k-means on a sample of about 16,000 vectors and eight per cell; and a random rotation."""
    n_cells = max(1, round(math.sqrt(total) / 4))
    sample = _sampled(rows, SAMPLE_ROWS + 8 * n_cells, total, seed).orderBy(F.xxhash64("id", F.lit(seed)), "id").select("x").toPandas()["x"]
    x = as_matrix(pa.array(sample, pa.binary()), dtype, length).astype(np.float64)
    rng = np.random.default_rng(seed)
    # Sampled vectors as first centroids keep cells even: crowded regions get more of them.
    centers = x[:n_cells].copy()
    for _ in range(8):
        cell = np.argmin((centers**2).sum(axis=1) - 2 * (x @ centers.T), axis=1)
        count = np.bincount(cell, minlength=len(centers))
        sums = np.zeros_like(centers)
        np.add.at(sums, cell, x)
        centers[count > 0] = sums[count > 0] / count[count > 0, None]
    rotation, _ = np.linalg.qr(rng.standard_normal((length, length)))
    return Index(centers, rotation, x, dtype)


def _exact_best(index: Index, queries: np.ndarray, ids: np.ndarray, k: int):
    """Per task: the cells of each query's ``k`` best vectors among the task's own."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [np.empty(0, np.int64), np.empty(0), np.empty(0, np.int64), np.empty(0, np.int64)]  # query, score, id, cell
        for batch in batches:
            x, own = index.matrix(batch.column("x")), batch.column("id").to_numpy()
            scores = queries @ x.T
            scores[ids[:, None] == own[None, :]] = -np.inf
            floor = np.partition(scores, len(own) - k, axis=1)[:, len(own) - k, None] if len(own) > k else -np.inf
            rows, columns = np.nonzero((scores >= floor) & (scores > -np.inf))
            new = (rows, scores[rows, columns], own[columns], batch.column("cell").to_numpy()[columns])
            best = [np.concatenate(p) for p in zip(best, new, strict=True)]
            take = best_of_each(*best[:3], k)
            best = [p[take] for p in best]
        yield pa.RecordBatch.from_pydict(dict(zip(("query", "score", "id", "cell"), map(pa.array, best), strict=True)))

    return work


def cells_to_visit(stored: DataFrame, index: Index, n_queries: int, k: int) -> int:
    """In how many of its nearest cells a query finds nearly all of its neighbours, by exact search for a sample of queries."""
    trial = _sampled(stored.where("is_query"), TRIAL_QUERIES, n_queries, 11).select("id", "x").toPandas()
    if not len(trial) or len(index.centers) == 1:
        return 1
    queries = index.matrix(pa.array(trial["x"], pa.binary()))
    best = stored.select("id", "cell", "x").mapInArrow(
        _exact_best(index, queries, trial["id"].to_numpy(np.int64), k), "query long, score double, id long, cell long"
    )
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    true = best.withColumn("r", F.row_number().over(order)).where(F.col("r") <= k).select("query", "cell").toPandas()
    visit = np.argsort(np.argsort(-(queries @ index.centers.T), axis=1, kind="stable"), axis=1)
    visits = np.sort(visit[true["query"].to_numpy(np.int64), true["cell"].to_numpy(np.int64)])
    return int(visits[math.ceil(TRIAL_RECALL * len(visits)) - 1]) + 1 if len(visits) else 1


def _search_cell(index: Index, k: int):
    """The best vectors of one block of a cell for one block of the queries that visit it."""
    schema = pa.schema([("query", pa.int64()), ("id", pa.int64()), ("score", pa.float64())])
    length = index.centers.shape[1]

    def work(key: tuple[pa.Scalar, ...], queries: pa.Table, vectors: pa.Table) -> pa.Table:
        if not queries.num_rows or not vectors.num_rows:
            return schema.empty_table()
        q, x = index.matrix(queries.column("x")), index.matrix(vectors.column("x"))
        q_ids, x_ids = queries.column("id").to_numpy(), vectors.column("id").to_numpy()
        least = queries.column("least").to_numpy()
        codes = as_matrix(vectors.column("code"), "u1", -(-length // 8))
        scalars = as_matrix(vectors.column("scalars"), "<f8", 3)
        found = []
        step = max(1, 8_000_000 // len(x))
        for start in range(0, len(q), step):
            part = slice(start, start + step)
            estimate, error = index.estimate(q[part], key[0].as_py(), codes, scalars)
            own = q_ids[part, None] == x_ids[None, :]
            lower = np.where(own, -np.inf, estimate - error)
            floor = least[part].astype(np.float32)
            if len(x) > k:
                floor = np.maximum(floor, np.partition(lower, len(x) - k, axis=1)[:, len(x) - k])
            rows, columns = np.nonzero((estimate + error >= floor[:, None]) & ~own)
            scores = inner_products(q[part], x, rows, columns)
            good = scores >= least[part][rows]
            rows, columns, scores = rows[good], columns[good], scores[good]
            take = best_of_each(rows, scores, x_ids[columns], k)
            found.append((q_ids[part][rows[take]], x_ids[columns[take]], scores[take]))
        return pa.table([np.concatenate(p) for p in zip(*found, strict=True)], schema=schema)

    return work


def nearest_vectors(
    vectors: DataFrame, is_query: Column, k: int = 20, key: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """For each row that ``is_query`` selects, the ``k`` other rows with the largest inner product.

    Returns ``query``, ``rank`` from 1, ``id`` and the exact ``score``; equal
    scores rank by ascending key. Keys are whole numbers. Null and zero vectors,
    those with null, infinite or NaN components, those of another length than
    most and rows without a key take no part. Neighbours are approximate: the
    cells to visit are set for a recall of 0.97 on about 256 queries.
    """
    length = vector_length(vectors, vector)
    dtype = "<f4" if vectors.schema[vector].dataType.elementType == FloatType() else "<f8"
    spark = vectors.sparkSession

    def usable(batch: pa.RecordBatch) -> dict:
        rows, x = finite_vectors(batch, "x", length)
        rows, x = rows[x.any(axis=1)], x[x.any(axis=1)]
        kept = batch.select(["id", "is_query"]).take(pa.array(rows))
        return {"id": kept.column("id"), "is_query": kept.column("is_query"), "x": as_rows(x.astype(dtype))}

    columns = vectors.select(
        F.col(key).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("is_query"), F.col(vector).alias("x")
    )
    rows = columns.where(F.col("id").isNotNull() & (F.size("x") == max(length, 1)))
    rows = map_batches(rows, usable, "id long, is_query boolean, x binary", BATCH_ROWS)
    total = rows.count()
    if not total:
        return spark.createDataFrame([], "query long, rank int, id long, score double")
    index = fit_index(rows, total, length, dtype)

    def encode(batch: pa.RecordBatch) -> dict:
        cell, codes, scalars = index.encode(index.matrix(batch.column("x")))
        return {
            **{c: batch.column(c) for c in ("id", "is_query", "x")}, "cell": cell, "code": as_rows(codes), "scalars": as_rows(scalars),
        }

    path = new_table_path(spark, "vector_index")
    map_batches(rows, encode, "id long, is_query boolean, x binary, cell long, code binary, scalars binary", BATCH_ROWS).write.parquet(path)
    stored = spark.read.parquet(path)
    sizes, n_queries = np.zeros(len(index.centers), np.int64), 0
    for r in stored.groupBy("cell").agg(F.count(F.lit(1)).alias("n"), F.count_if("is_query").alias("q")).collect():
        sizes[r["cell"]] = r["n"]
        n_queries += r["q"]
    # The first cells together hold enough vectors for a full result, even the emptiest ones.
    first = min(len(sizes), int(np.searchsorted(np.cumsum(np.sort(sizes)), k + 1)) + 1)
    visits = max(first, cells_to_visit(stored, index, n_queries, k))

    def route(batch: pa.RecordBatch) -> dict:
        q = index.matrix(batch.column("x"))
        cells = np.argsort(-(q @ index.centers.T), axis=1, kind="stable")[:, :visits]
        least = np.full(cells.shape, -np.inf)
        if len(index.sample) > k:
            # A query's k-th best in the sample, itself apart, is a score that its result can't fall below.
            known = np.partition(q @ index.sample.T, len(index.sample) - k - 1, axis=1)[:, len(index.sample) - k - 1]
            least[:, first:] = (known - 1e-9 * np.abs(known))[:, None]
        again = pa.array(np.repeat(np.arange(len(q)), visits))
        return {"id": batch.column("id").take(again), "x": batch.column("x").take(again), "least": least.ravel(), "cell": cells.ravel()}

    visiting = map_batches(stored.where("is_query").select("id", "x"), route, "id long, x binary, least double, cell long", 512)
    visitors = np.zeros_like(sizes)
    for r in visiting.groupBy("cell").count().collect():
        visitors[r["cell"]] = r["count"]

    # Each cell's vectors and visitors meet in blocks of bounded size, however many copies or queries it holds.
    def block(salt: int, counts: np.ndarray) -> tuple[Column, Column]:
        blocks = F.lit(np.maximum(1, -(-counts // BLOCK_ROWS)).tolist())[F.col("cell").cast("int")]
        return F.pmod(F.xxhash64("id", F.lit(salt)), blocks), F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1))

    (own_q, all_q), (own_v, all_v) = block(3, visitors), block(5, sizes)
    queries = visiting.withColumns({"part": own_q, "block": all_v})
    candidates = stored.drop("is_query").withColumns({"part": all_q, "block": own_v})
    by = ("cell", "block", "part")
    found = queries.groupBy(*by).cogroup(candidates.groupBy(*by)).applyInArrow(_search_cell(index, k), "query long, id long, score double")
    order = Window.partitionBy("query").orderBy(F.desc("score"), "id")
    return found.select("query", F.row_number().over(order).alias("rank"), "id", "score").where(F.col("rank") <= k)
