"""Word splitting, hold-out folds and Arrow plumbing shared by the text operations."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, StructType

# ASCII characters that separate plain words: everything but letters and digits.
_SEPARATORS = bytes(c for c in range(128) if not chr(c).isalnum())
_TO_SPACE = bytes.maketrans(_SEPARATORS, b" " * len(_SEPARATORS))

# The same, for text that stays in bytes: upper-case ASCII letters become lower-case ones.
_LOWER = bytes(range(256)).translate(_TO_SPACE).lower()


def ascii_words(data: bytes) -> list[bytes]:
    """Runs of ASCII letters, digits and non-ASCII characters; only A to Z are lower-cased."""
    return data.translate(_LOWER).split()


def plain_words(text: str) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters, as UTF-8."""
    return text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split()


def fold(key: Column | str, n: int) -> Column:
    """CRC-32 of a key's text modulo ``n``: a split that no row order or partitioning changes."""
    column = F.col(key) if isinstance(key, str) else key
    return F.crc32(column.cast("string").cast("binary")) % n


def texts_of(batch: pa.RecordBatch, name: str) -> list[bytes]:
    """A string column as UTF-8 bytes, a null as an empty text."""
    return [t or b"" for t in batch.column(name).cast(pa.binary()).to_pylist()]


def map_batches(
    df: DataFrame, work: Callable[[pa.RecordBatch], dict[str, object] | None], schema: str | StructType, rows: int = 1000
) -> DataFrame:
    """Apply ``work`` to slices of at most ``rows`` rows; it returns the columns of ``schema`` by name.

    ``work`` may also be a class whose instance takes the slices; it is then
    built once in each task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        apply = work() if isinstance(work, type) else work
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                out = apply(batch.slice(start, rows))
                if out is not None:
                    yield pa.RecordBatch.from_pydict(
                        {k: out[k] if isinstance(out[k], pa.Array) else pa.array(out[k], types.get(k)) for k in schema.names}
                    )

    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    types = {f.name: to_arrow_type(f.dataType) for f in schema if not isinstance(f.dataType, (ArrayType, StructType))}
    return df.mapInArrow(run, schema)


def extended(rows: DataFrame, added: str) -> StructType:
    """The schema of ``rows`` without its working columns, which start with an underscore, and with ``added``."""
    return StructType([*(f for f in rows.schema if not f.name.startswith("_")), *StructType.fromDDL(added)])


class Memo(dict):
    """A word's value, computed at its first use and then remembered.

    ``trim`` goes back to the ``known`` words once more than ``limit`` others
    are remembered. Called between documents, it bounds a task's memory and
    changes no value.
    """

    def __init__(self, known: dict, compute: Callable, limit: int = 400_000):
        super().__init__(known)
        self.known, self.compute, self.limit = known, compute, len(known) + limit

    def __missing__(self, word):
        value = self[word] = self.compute(word)
        return value

    def trim(self) -> bool:
        """Whether the remembered words were dropped."""
        if len(self) <= self.limit:
            return False
        self.clear()
        self.update(self.known)
        return True
