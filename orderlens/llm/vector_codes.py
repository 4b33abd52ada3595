"""Vectors compressed to short codes: one byte for each part, the number of its nearest codebook entry.

Codebooks are learned in whole numbers, so every result is exact and the same
however the rows are spread. Nearest entries are found by slicing: the entries
are sorted along each dimension, every place in that order carries the bit mask
of the entries before it, and the entries within a radius of a vector are the
AND of one mask difference per dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import bounded_broadcast, new_table_path
from orderlens.llm.text import map_batches
from orderlens.llm.vectors import as_matrix, as_rows, finite_vectors, vector_length

SCALE = 4096
PARTS = 8
ENTRIES = 16
ROUNDS = 6
BATCH_ROWS = 10_000


class EntrySearch:
    """Exact nearest entries (squared Euclidean distance, ties to the lower number) among at most 64."""

    def __init__(self, entries: np.ndarray, radius: float = 0.0):
        """``radius`` is where a search starts; it changes the work, not the result."""
        self.entries = entries
        order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, order, axis=0)
        bits = np.left_shift(np.uint64(1), order.astype(np.uint64))
        self.before = np.zeros((len(entries) + 1, entries.shape[1]), np.uint64)
        np.bitwise_or.accumulate(bits, axis=0, out=self.before[1:])
        self.radius = max(int(radius), 1)

    def candidates(self, x: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """For each row the mask of the entries that differ by at most its radius in every dimension."""
        masks = np.full(len(x), np.uint64(2**64 - 1))
        for d in range(x.shape[1]):
            low = np.searchsorted(self.sorted[:, d], x[:, d] - radius, side="left")
            high = np.searchsorted(self.sorted[:, d], x[:, d] + radius, side="right")
            masks &= self.before[high, d] ^ self.before[low, d]
        return masks

    def nearest(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The number of each row's nearest entry and its squared distance."""
        chosen, best = np.zeros(len(x), np.int64), np.full(len(x), np.iinfo(np.int64).max)
        radius, open_ = np.full(len(x), self.radius), np.arange(len(x))
        while len(open_):
            masks = self.candidates(x[open_], radius[open_])
            for e, entry in enumerate(self.entries):
                rows = open_[(masks >> np.uint64(e)) & np.uint64(1) == 1]
                distance = ((x[rows] - entry) ** 2).sum(axis=1)
                closer = (distance < best[rows]) | ((distance == best[rows]) & (e < chosen[rows]))
                chosen[rows[closer]], best[rows[closer]] = e, distance[closer]
            # No entry outside the box is nearer than the radius. A distance found beyond it is the next radius.
            reached = best[open_] <= radius[open_] ** 2
            open_ = open_[~reached]
            found = best[open_] < np.iinfo(np.int64).max
            wider = np.where(found, np.sqrt(best[open_].astype(np.float64)).astype(np.int64) + 1, 2 * radius[open_])
            radius[open_] = wider
        return chosen, best


def whole_vectors(vectors: DataFrame, length: int, key: str, vector: str, label: str) -> DataFrame:
    """``id``, ``label`` and the components ``x`` as 32-bit whole numbers of 1/4096, rounded down."""
    # Beyond this a distance could leave the 64-bit range.
    limit = int((2**62 / max(length, 1)) ** 0.5) // 2

    def scale(batch: pa.RecordBatch) -> dict:
        rows, x = finite_vectors(batch, "vector", length)
        kept = batch.select(["id", "label"]).take(pa.array(rows))
        whole = np.clip(np.floor(x * SCALE), -limit, limit).astype("<i4")
        return {"id": kept.column("id"), "label": kept.column("label"), "x": as_rows(whole)}

    columns = vectors.select(F.col(key).alias("id"), F.col(label).alias("label"), F.col(vector).alias("vector"))
    schema = columns.drop("vector").schema.add("x", "binary")
    return map_batches(columns.where(F.size("vector") == max(length, 1)), scale, schema, BATCH_ROWS)


def _parts_of(column: pa.Array, length: int, parts: int) -> Iterator[np.ndarray]:
    x = as_matrix(column, "<i4", length).astype(np.int64)
    return iter(np.split(x, parts, axis=1))


def _updated(rows: DataFrame, books: list[np.ndarray], radius: list[float], length: int) -> tuple[list[np.ndarray], list[float]]:
    """One round: assign every part, then move each used entry to the mean of its parts, rounded down."""
    width = length // len(books)

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        searches = [EntrySearch(b, r) for b, r in zip(books, radius, strict=True)]
        sums = np.zeros((len(books), len(books[0]), width + 2), np.int64)  # components, count, distance
        for batch in batches:
            for p, x in enumerate(_parts_of(batch.column("x"), length, len(books))):
                chosen, distance = searches[p].nearest(x)
                np.add.at(sums[p], chosen, np.column_stack([x, np.ones_like(distance), distance]))
        part, entry, column = np.nonzero(sums)
        yield pa.RecordBatch.from_pydict(
            {"part": pa.array(part), "entry": pa.array(entry), "place": pa.array(column), "total": pa.array(sums[part, entry, column])}
        )

    totals = np.zeros((len(books), len(books[0]), width + 2), object)
    partial = rows.select("x").mapInArrow(add_up, "part long, entry long, place long, total long")
    for r in partial.groupBy("part", "entry", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        totals[r["part"], r["entry"], r["place"]] = int(r["total"])
    moved = []
    for book, total in zip(books, totals, strict=True):
        new = book.copy()
        for entry in np.flatnonzero(total[:, width]):
            new[entry] = [s // total[entry, width] for s in total[entry, :width]]
        moved.append(new)
    return moved, [float(t[:, -1].sum() / max(t[:, width].sum(), 1)) ** 0.5 for t in totals]


def encode_vectors(
    vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
    parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Learn a codebook for each part of the vectors and encode them: (``id``, ``label``, ``code``, ``error``), codebooks.

    ``code`` holds one byte for each part and ``error`` the squared distance
    between the vector and its entries, in units of 1/4096. Codebooks start as
    the parts of the rows with the smallest keys; with fewer rows than
    ``entries`` they are shorter. Left out are null vectors, vectors with null,
    infinite or NaN components, and those of another length than most.
    Components beyond about 262,000 divided by the square root of the length
    count as that bound. An empty table gives no rows and no codebooks.
    """
    length = vector_length(vectors, vector)
    if length % parts:
        raise ValueError(f"vectors of length {length} cannot be cut into {parts} equal parts")
    if not 0 < entries <= 64:
        raise ValueError("a codebook holds 1 to 64 entries")
    spark = vectors.sparkSession
    path = new_table_path(spark, "whole_vectors")
    whole_vectors(vectors, length, key, vector, label).write.parquet(path)
    rows = spark.read.parquet(path)

    first = [r["x"] for r in rows.orderBy("id", "x").limit(entries).select("x").collect()]
    if not first:
        return rows.select("id", "label", F.lit(b"").alias("code"), F.lit(0).cast("long").alias("error")), []
    books = [b.astype(np.int64) for b in np.split(np.frombuffer(b"".join(first), "<i4").reshape(-1, length), parts, axis=1)]
    radius = [float(b.std(axis=0).sum()) for b in books]
    for _ in range(rounds):
        books, radius = _updated(rows, books, radius, length)

    def encode(batch: pa.RecordBatch) -> dict:
        found = [EntrySearch(b, r).nearest(x) for b, r, x in zip(books, radius, _parts_of(batch.column("x"), length, parts), strict=True)]
        codes = np.column_stack([chosen for chosen, _ in found]).astype(np.uint8)
        return {
            "id": batch.column("id"), "label": batch.column("label"), "code": as_rows(codes),
            "error": sum(distance for _, distance in found),
        }

    schema = rows.drop("x").schema.add("code", "binary").add("error", "long")
    return map_batches(rows, encode, schema, BATCH_ROWS), books


def with_label_error(encoded: DataFrame) -> DataFrame:
    """Adds ``label_error``, the summed ``error`` of all rows of a label; rows without a label count together."""
    path = new_table_path(encoded.sparkSession, "vector_codes")
    encoded.write.parquet(path)
    encoded = encoded.sparkSession.read.parquet(path)
    sums = encoded.groupBy(F.col("label").alias("_label")).agg(F.try_sum("error").alias("label_error"))
    return encoded.join(bounded_broadcast(sums), F.col("label").eqNullSafe(F.col("_label")), "left").drop("_label")


def codebooks_digest(books: list[np.ndarray]) -> str:
    """SHA-256 of all components as decimal numbers, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(str(v) for book in books for v in book.ravel().tolist()).encode()).hexdigest()
