"""Documents packed into fixed-length token sequences, with lower bounds that certify the result."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import new_table_path
from orderlens.llm.text import extended, map_batches, texts_of
from orderlens.llm.tokens import ID, text_encoder

# Pieces that one task packs at a time; it bounds the task's memory.
GROUP_PIECES = 50_000
MAX_ROUNDS = 6


def token_pieces(
    docs: DataFrame, keep: list[Column], tokenizer: str, end_id: int, capacity: int, text: str = "text"
) -> DataFrame:
    """The columns ``keep`` once per piece: ``piece`` from 0, ``start``, ``length`` and ``ids``.

    A document is its ids and ``end_id``. One longer than ``capacity`` is cut
    into pieces of that length, of which the first may be shorter. ``ids``
    holds a piece's token ids as little-endian 32-bit integers.
    """

    def cut(batch: pa.RecordBatch) -> dict:
        encoder, end = text_encoder(tokenizer), np.array([end_id], ID).tobytes()
        rows, pieces, starts, lengths, parts = [], [], [], [], []
        for row, data in enumerate(texts_of(batch, "_text")):
            ids = encoder.encode(data) + end
            total = len(ids) // ID.itemsize
            edges = [0, *range(total % capacity or capacity, total + 1, capacity)]
            for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                rows.append(row)
                pieces.append(piece)
                starts.append(a)
                lengths.append(b - a)
                parts.append(ids[a * ID.itemsize : b * ID.itemsize])
        kept = {c: batch.column(c).take(pa.array(rows, pa.int64())) for c in batch.schema.names if c != "_text"}
        return {**kept, "piece": pieces, "start": starts, "length": lengths, "ids": parts}

    rows = docs.select(*keep, F.col(text).alias("_text"))
    return map_batches(rows, cut, extended(rows, "piece int, start long, length long, ids binary"))


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound on the bins that these lengths need, by dual feasible functions.

    Such a function maps lengths to weights so that no set of lengths that
    fits one bin weighs more than one; the total weight then bounds the bins.
    """
    counts = np.bincount(lengths, minlength=capacity + 1).astype(object if len(lengths) > 1 << 40 else np.int64)
    x = np.arange(capacity + 1)
    best = -(-int(counts @ x) // capacity)
    # Lengths above capacity - e count as full bins, those below e as nothing.
    large = np.cumsum(counts[::-1])[::-1]
    volume = np.cumsum(counts * x)
    for e in range(1, capacity // 2 + 1):
        full = int(large[capacity - e + 1])
        between = int(volume[capacity - e] - volume[e - 1])
        best = max(best, full - (-between // capacity))
    # Lengths rounded down to multiples of capacity / (k + 1), which then weigh 1 / k each.
    for k in range(1, 33):
        scaled = (k + 1) * x
        weight = np.where(scaled % capacity == 0, x * k, scaled // capacity * capacity)
        best = max(best, -(-int(counts @ weight) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """The bin and offset of every length, longest first into the fullest bin with room; and the number of bins."""
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set while some bin has exactly r free places
    n_bins = 0
    for i in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[i])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen = capacity, n_bins
            n_bins += 1
        bins[i], offsets[i] = chosen, capacity - room
        left = room - length
        with_room[left].append(chosen)
        rooms |= 1 << left
    return bins, offsets, n_bins


def _pack_groups(pieces: DataFrame, n_pieces: int, round_: int, capacity: int) -> DataFrame:
    """Deal pieces evenly to groups of bounded size and pack each.

    ``open`` marks the pieces of groups that used more bins than their lower
    bound, unless their own bin is full.
    """
    groups = -(-n_pieces // GROUP_PIECES)
    # The input is a stored table, so a repeated task numbers its rows alike.
    dealt = pieces.withColumn("_group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), F.lit(round_)), F.lit(groups)))

    def pack(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_numpy()
        bins, offsets, n_bins = best_fit_decreasing(lengths, capacity)
        filled = np.bincount(bins, weights=lengths, minlength=n_bins)
        gap = n_bins > fewest_bins(lengths, capacity)
        first = (round_ << 44) + (table.column("_group")[0].as_py() << 20)
        out = table.drop_columns(["_group"])
        for name, values in (("sequence_id", first + bins), ("offset", offsets), ("open", gap & (filled[bins] < capacity))):
            out = out.append_column(name, pa.array(values))
        return out

    return dealt.groupBy("_group").applyInArrow(pack, extended(pieces, "sequence_id bigint, offset bigint, open boolean"))


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Place every piece: adds its ``sequence_id``, its ``offset`` in that sequence and the CRC-32 of its ids.

    A sequence is the ``ids`` of its pieces in the order of their offsets.

    Groups of pieces are packed best-fit decreasing. A group that needs no
    more bins than its lower bound is certified. The others give up the
    pieces of their part-filled bins, which are dealt to new groups and
    packed again while that saves bins. Pieces as long as the capacity are
    sequences of their own.
    """
    spark = pieces.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_table_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    # Only keys and lengths are packed; the ids join them at the end, unless the caller leaves them out.
    keyed = pieces.withColumns({"ids_crc32": F.crc32("ids"), "_piece_key": F.monotonically_increasing_id()})
    pieces = stored(keyed, "token_pieces")
    whole = pieces.where(F.col("length") == capacity)
    whole = whole.withColumns({"sequence_id": -1 - F.col("_piece_key"), "offset": F.lit(0).cast("long")}).drop("_piece_key")
    shorter = pieces.where(F.col("length") < capacity)
    rest = shorter.select(F.col("_piece_key").alias("key"), "length")
    done: list[DataFrame] = []
    loose: DataFrame | None = None  # the latest packing of the pieces that may still move, in n_bins bins
    n_rest, n_bins = rest.count(), None
    for round_ in range(MAX_ROUNDS):
        if not n_rest:
            break
        packed = stored(_pack_groups(rest, n_rest, round_, capacity), "packed_pieces")
        used = packed.select("sequence_id", "open").distinct().groupBy("open").count().collect()
        if n_bins is not None and sum(r["count"] for r in used) >= n_bins:
            break
        done.append(packed.where("not open").drop("open"))
        loose = packed.where("open").drop("open")
        n_bins = sum(r["count"] for r in used if r["open"])
        rest, n_rest = loose.drop("sequence_id", "offset"), loose.count()
    if loose is not None:
        done.append(loose)
    if not done:
        return whole
    placed = done[0]
    for part in done[1:]:
        placed = placed.unionByName(part)
    placed = placed.select(F.col("key").alias("_piece_key"), "sequence_id", "offset").hint("merge")
    return whole.unionByName(shorter.join(placed, "_piece_key").drop("_piece_key"))
