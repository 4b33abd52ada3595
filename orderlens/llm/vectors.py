"""Numeric vectors as matrices and the best of scored pairs, shared by the searches."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def vector_length(vectors: DataFrame, vector: str) -> int:
    """The commonest length of the vectors, the longer one if two are equally common; 0 without vectors."""
    lengths = vectors.select(F.size(vector).alias("d")).where("d > 0").groupBy("d").count().orderBy(F.desc("count"), F.desc("d")).first()
    return lengths["d"] if lengths else 0


def finite_vectors(batch: pa.RecordBatch, name: str, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The places and the float64 matrix of the rows whose vector has this length and only finite components."""
    column = batch.column(name)
    fitting = np.flatnonzero(column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False) == length)
    values = column.take(pa.array(fitting)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(-1, length)
    finite = np.isfinite(values).all(axis=1)
    return fitting[finite], values[finite]


def as_rows(matrix: np.ndarray) -> list[bytes]:
    """Each row of a matrix as the bytes of its values."""
    return [row.tobytes() for row in np.ascontiguousarray(matrix)]


def as_matrix(column: pa.Array | pa.ChunkedArray, dtype: str, length: int) -> np.ndarray:
    """The matrix whose rows a binary column holds."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype).reshape(-1, length)


def best_of_each(rows: np.ndarray, scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Where each row's ``k`` highest scores stand, equal scores by ascending id."""
    order = np.lexsort((ids, -scores, rows))
    ranked = rows[order]
    return order[np.arange(len(order)) - np.searchsorted(ranked, ranked) < k]
