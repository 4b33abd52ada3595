"""Token ids in compact binary files: frequency ranks in one to four bytes, lengths apart.

A file is a run of blocks, each readable alone. A block holds, little-endian:

========  ==============================================================
header    six unsigned 64-bit integers: magic, documents, ids, ranks,
          control bytes, data bytes
ranks     the id of each rank, most frequent first (unsigned 32-bit)
keys      the documents' keys (signed 64-bit), then their numbers of ids
          (unsigned 64-bit), then a byte each that is 1 for a null key
control   one byte for four ids: two bits each, the number of data bytes
          less one, the first id in the lowest bits
data      the ranks, each without its leading zero bytes
========  ==============================================================
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.llm.files import full_address, new_part, open_part
from orderlens.llm.text import texts_of
from orderlens.llm.tokens import ID, text_encoder

_MAGIC = 0x314B4F54
_HEADER = np.dtype("<u8")
# Ids after which a block is closed; it bounds the memory of writing and reading.
BLOCK_IDS = 2_000_000
# The number of data bytes of the four ids that each control byte describes.
_LENGTHS = np.array([[(c >> shift & 3) + 1 for shift in (0, 2, 4, 6)] for c in range(256)], np.uint8)


def encode_ranks(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control and data bytes of unsigned 32-bit integers."""
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    codes = np.zeros(-(-len(ranks) // 4) * 4, np.uint8)
    codes[: len(ranks)] = extra
    control = codes[0::4] | codes[1::4] << 2 | codes[2::4] << 4 | codes[3::4] << 6
    used = np.arange(4, dtype=np.uint8) <= extra[:, None]
    return control.tobytes(), ranks.astype(ID).view(np.uint8).reshape(-1, 4)[used].tobytes()


def decode_ranks(control: bytes, data: bytes, n: int) -> np.ndarray:
    """The ``n`` integers that ``encode_ranks`` wrote, their lengths looked up for four at a time."""
    lengths = _LENGTHS[np.frombuffer(control, np.uint8)].reshape(-1)[:n]
    ends = np.cumsum(lengths, dtype=np.int64)
    starts = ends - lengths
    padded = np.frombuffer(data + b"\0\0\0", np.uint8)
    values = padded[starts].astype(ID)
    for i in range(1, 4):
        longer = np.flatnonzero(lengths > i)
        values[longer] |= padded[starts[longer] + i].astype(ID) << ID.type(8 * i)
    return values


def block_bytes(keys: list[int | None], ids: list[bytes]) -> bytes:
    """One block with the ids of some documents, given as little-endian unsigned 32-bit integers."""
    every = np.frombuffer(b"".join(ids), ID)
    counts = np.bincount(every)
    by_rank = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    rank_of = np.zeros(len(counts), ID)
    rank_of[by_rank] = np.arange(len(by_rank), dtype=ID)
    control, data = encode_ranks(rank_of[every])
    header = np.array([_MAGIC, len(keys), len(every), len(by_rank), len(control), len(data)], _HEADER)
    return b"".join([
        header.tobytes(), by_rank.astype(ID).tobytes(), np.array([k or 0 for k in keys], "<i8").tobytes(),
        np.array([len(i) // ID.itemsize for i in ids], _HEADER).tobytes(), bytes(k is None for k in keys), control, data,
    ])


def read_blocks(file: pa.NativeFile) -> Iterator[tuple[list[int | None], list[np.ndarray]]]:
    """The documents' keys and ids, block by block."""
    while head := file.read(6 * _HEADER.itemsize):
        magic, n_docs, n_ids, n_ranks, n_control, n_data = map(int, np.frombuffer(head, _HEADER))
        if magic != _MAGIC:
            raise ValueError("not a token file, or a damaged one")
        by_rank = np.frombuffer(file.read(n_ranks * ID.itemsize), ID)
        keys = np.frombuffer(file.read(8 * n_docs), "<i8").tolist()
        lengths = np.frombuffer(file.read(8 * n_docs), _HEADER).astype(np.int64)
        nulls = file.read(n_docs)
        ids = by_rank[decode_ranks(file.read(n_control), file.read(n_data), n_ids)]
        yield [None if null else k for k, null in zip(keys, nulls, strict=True)], np.split(ids, np.cumsum(lengths)[:-1])


def write_token_files(
    docs: DataFrame, folder: str, tokenizer: str, end_id: int, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write every text's ids, each followed by ``end_id``, in ascending order of the key.

    Returns the table of files in that order (``part``, ``path``, ``n_docs``,
    ``n_ids``), which is also stored in ``folder``. Rows are sorted across
    tasks by ranges of the key, so a file holds one range; null keys come
    first and rows with equal keys in the order of a hash of their texts. A
    null or empty text has the end id alone. An empty table gives no files.
    """
    folder = full_address(docs.sparkSession, folder)

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = text_encoder(tokenizer), np.array([end_id], ID).tobytes()
        keys: list[int | None] = []
        ids: list[bytes] = []
        n_docs = n_ids = waiting = 0
        with new_part(folder, ".tok") as (path, out):
            for batch in batches:
                for k, data in zip(batch.column("k").to_pylist(), texts_of(batch, "t"), strict=True):
                    keys.append(k)
                    ids.append(encoder.encode(data) + end)
                    waiting += len(ids[-1]) // ID.itemsize
                    if waiting >= BLOCK_IDS:
                        out.write(block_bytes(keys, ids))
                        n_docs, n_ids, waiting = n_docs + len(keys), n_ids + waiting, 0
                        keys, ids = [], []
            if keys:
                out.write(block_bytes(keys, ids))
        n_docs, n_ids = n_docs + len(keys), n_ids + waiting
        if n_docs:
            part = TaskContext.get().partitionId()
            yield pa.RecordBatch.from_pydict({"part": [part], "path": [path], "n_docs": [n_docs], "n_ids": [n_ids]})

    rows = docs.select(F.col(key).cast("long").alias("k"), F.col(text).alias("t"), F.xxhash64(text).alias("h"))
    ordered = rows.repartitionByRange("k", "h").sortWithinPartitions("k", "h").select("k", "t")
    ordered.mapInArrow(write, "part long, path string, n_docs long, n_ids long").write.parquet(f"{folder}/files")
    return docs.sparkSession.read.parquet(f"{folder}/files")


def read_token_files(files: DataFrame, key: str = "doc_id") -> DataFrame:
    """Each document of the listed files: key, ``start`` in the whole id sequence, ``n_tokens`` and ``ids_crc32``."""

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch.column("path").to_pylist(), batch.column("start").to_pylist(), strict=True):
                with open_part(path) as file:
                    for keys, ids in read_blocks(file):
                        lengths = np.array([len(i) for i in ids], np.int64)
                        ends = start + np.cumsum(lengths)
                        yield pa.RecordBatch.from_pydict({
                            key: pa.array(keys, pa.int64()), "start": ends - lengths, "n_tokens": lengths,
                            "ids_crc32": pa.array([zlib.crc32(i) for i in ids], pa.int64()),
                        })
                        start = int(ends[-1])

    # One row for each file: the running total needs no more than that.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("path", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("start"))
    spread = starts.repartition(max(1, files.count()), "path")
    return spread.mapInArrow(read, f"{key} long, start long, n_tokens long, ids_crc32 long")
