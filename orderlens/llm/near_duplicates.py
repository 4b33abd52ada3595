"""Near-duplicate texts: weighted minhash signatures, banding, exact multiset overlap, connected groups."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from orderlens.config import bounded_broadcast, new_table_path
from orderlens.llm.text import map_batches, plain_words, texts_of

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# Two texts of similarity 0.8 meet in at least one of 24 bands of 5 values with probability 0.9999.
BANDS, BAND_VALUES = 24, 5
_SALTS = 16
# What one task compares at a time: nodes of a bucket by sketch; texts of a candidate group, and their shingles.
_SKETCHES, _TEXTS, _SHINGLES = 2000, 500, 1_000_000

_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_FACTORS = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB, 0xD6E8FEB86659FD93, 0xA0761D6478BD642F, 0xE7037ED1A0B428DB], np.uint64)
_HASH_BITS = 50  # of a shingle; the other bits number the texts of a slice


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * _FACTORS[0]
    x = (x ^ (x >> np.uint64(27))) * _FACTORS[1]
    return x ^ (x >> np.uint64(31))


def shingles(words: list[bytes]) -> np.ndarray:
    """Hashes of all windows of five words; a shorter text is one window."""
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    if len(words) < SHINGLE_WORDS:
        hashes = np.pad(hashes, (0, SHINGLE_WORDS - len(words))) if words else hashes
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    total = np.zeros(n, np.uint64)
    for i in range(SHINGLE_WORDS if n else 0):
        total += hashes[i : i + n] * _FACTORS[i]
    return _mixed(total) >> np.uint64(64 - _HASH_BITS)


def signatures(texts: list[np.ndarray]) -> np.ndarray:
    """Minhash values of the shingle multisets, one row per text: two rows agree in a value with the
    probability of their weighted Jaccard similarity.

    The levels 1, 2, 3, ... of a shingle's count are split into the octaves
    1, 2, 3-4, 5-8, ... Each octave has a Poisson process of points whose rate
    is its number of levels; a point has an arrival time, a place in the
    signature and a level, and counts if the shingle occurs that often. A
    place keeps its earliest point. Equal shingles have equal points in every
    text, an octave costs the same however many levels it has, and a process
    ends once it can no longer be the earliest anywhere.
    """
    size = BANDS * BAND_VALUES
    first = np.full((len(texts), size), np.inf)
    keys = np.concatenate([(np.uint64(i) << np.uint64(_HASH_BITS)) | t for i, t in enumerate(texts)] or [np.empty(0, np.uint64)])
    keys, counts = np.unique(keys, return_counts=True)
    text = (keys >> np.uint64(_HASH_BITS)).astype(np.int64)
    seed = _mixed(keys & np.uint64((1 << _HASH_BITS) - 1))
    parts = []
    below, levels, octave = 0, 1, 0
    while True:
        reached = np.flatnonzero(counts > below)
        if not len(reached):
            break
        parts.append((text[reached], seed[reached] + np.uint64(octave), counts[reached], np.full(len(reached), below), np.full(len(reached), levels)))
        below, levels, octave = below + levels, max(1, below + levels), octave + 1
    if not parts:
        return first
    text, seed, counts, lowest, rates = (np.concatenate(x) for x in zip(*parts, strict=True))
    seed = _mixed(seed * _GOLDEN)
    time = np.zeros(len(seed))
    while len(seed):
        seed = seed + _GOLDEN
        draw = _mixed(seed)
        time = time - np.log((draw >> np.uint64(11)).astype(np.float64) * 2.0**-53 + 2.0**-54) / rates
        more = _mixed(draw ^ _FACTORS[2])
        level = lowest + 1 + ((more >> np.uint64(32)) % rates.astype(np.uint64)).astype(np.int64)
        counted = level <= counts
        place = text * size + (more & np.uint64(0xFFFFFFFF)).astype(np.int64) % size
        np.minimum.at(first.reshape(-1), place[counted], time[counted])
        alive = time < first.max(axis=1)[text]
        text, seed, counts, lowest, rates, time = (x[alive] for x in (text, seed, counts, lowest, rates, time))
    return first


def _values(signature: np.ndarray) -> np.ndarray:
    """Signature values as hashes, without the lowest bits, in which processors' logarithms may differ."""
    return _mixed(signature.view(np.uint64) >> np.uint64(16))


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key per band of each signature."""
    values = values.reshape(-1, BANDS, BAND_VALUES)
    return _mixed((values * _FACTORS).sum(axis=2, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64) * _GOLDEN).view(np.int64)


def overlap(a: np.ndarray, b: np.ndarray) -> float:
    """Weighted Jaccard similarity of two shingle multisets."""
    (x, n), (y, m) = np.unique(a, return_counts=True), np.unique(b, return_counts=True)
    _, i, j = np.intersect1d(x, y, assume_unique=True, return_indices=True)
    both = int(np.minimum(n[i], m[j]).sum())
    return both / max(1, len(a) + len(b) - both)


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared folder and read it, which cuts its lineage."""
    path = new_table_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) of each node's connected group, from links ``a``-``b``.

    In each round every node joins its smallest neighbour and links between
    the joined nodes remain. With node names in random order, a constant
    share of the nodes goes each round.
    """
    both = _stored(links.select("a", "b").union(links.select("b", "a")), "links")
    roots = None
    while not both.isEmpty():
        joins = _stored(both.groupBy("a").agg(F.min("b").alias("b")).select("a", F.least("a", "b").alias("to")), "joins")
        known = bounded_broadcast(joins)
        if roots is None:
            roots = joins.select(F.col("a").alias("node"), F.col("to").alias("root"))
        else:
            moved = roots.join(known, roots["root"] == known["a"], "left")
            roots = _stored(moved.select("node", F.coalesce("to", "root").alias("root")), "roots")
        one = both.join(known, "a").select(F.col("to").alias("x"), F.col("b").alias("a"))
        both = _stored(one.join(known, "a").select(F.col("x").alias("a"), F.col("to").alias("b")).where("a <> b").distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root")).limit(0) if roots is None else roots


def group_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", similarity: float = SIMILARITY) -> DataFrame:
    """One row per document: ``key``, ``group_id`` and ``n_links``.

    Documents are linked if the multisets of their five-word shingles have a
    weighted Jaccard similarity of at least ``similarity``; ``group_id`` is
    the smallest key of all documents that links connect. Texts with the same
    words (see ``plain_words``) are one node, however many there are, and
    ``n_links`` counts its verified links to other nodes. Documents without
    words, null texts included, are alone; so are documents without a key,
    except that copies of keyed ones join their group.
    """
    bands = pa.list_(pa.int64())

    def sign(batch: pa.RecordBatch) -> dict:
        words = [plain_words(t.decode("utf-8", "replace")) for t in texts_of(batch, "t")]
        signed = _values(signatures([shingles(w) for w in words]))
        sketches = (signed & np.uint64(0xFF)).astype(np.uint8)
        return {
            "k": batch.column("k"), "h": batch.column("h"), "node": [xxh3_128_digest(b" ".join(w)) if w else None for w in words],
            "n": [max(1, len(w) - SHINGLE_WORDS + 1) for w in words], "bands": pa.array(list(band_keys(signed)), bands), "sketch": [row.tobytes() for row in sketches],
        }

    # h tells a document's text from others with the same key.
    rows = docs.select(F.col(key).cast("long").alias("k"), F.xxhash64(text).alias("h"), F.col(text).alias("t"))
    signed = _stored(map_batches(rows, sign, "k long, h long, node binary, n long, bands array<bigint>, sketch binary"), "signatures")
    nodes = signed.where("node is not null").groupBy("node").agg(
        F.min("k").alias("k"), F.count("*").alias("copies"), F.min(F.struct("k", "h")).alias("example"), F.first("n").alias("n"), F.first("bands").alias("bands"),
        F.first("sketch").alias("sketch"),
    )
    nodes = _stored(nodes, "text_nodes")

    # Four standard errors below the limit, as an estimate has that of a share of all signature values.
    least = similarity - 4 * (similarity * (1 - similarity) / (BANDS * BAND_VALUES)) ** 0.5
    candidates = connected_groups(_stored(_promising_links(nodes, least), "candidate_links"))
    verified = _stored(_verified(candidates, nodes, rows, similarity, least), "verified_links")
    roots = connected_groups(verified.select(F.col("node").alias("a"), F.explode("others").alias("b")))
    degree = verified.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    placed = nodes.select("node", "k", "copies").join(roots, "node", "left").join(degree, "node", "left")
    linked = placed.where("root is not null")
    group = linked.groupBy("root").agg(F.min("k").alias("group_id"))
    known = linked.join(group, "root").select("node", "group_id", "n_links").unionByName(
        placed.where("root is null and copies > 1").select("node", F.col("k").alias("group_id"), F.lit(0).cast("long").alias("n_links"))
    )
    spread = known.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    return (
        signed.select("k", "node", F.pmod(F.hash("k"), F.lit(_SALTS)).alias("salt")).join(spread, ["node", "salt"], "left")
        .select(F.col("k").alias(key), F.coalesce("group_id", "k").alias("group_id"), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"))
    )


def _agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """In how many places each row of ``a`` equals each row of ``b``."""
    if len(a) * len(b) < 1000:
        return (a[:, None] == b[None]).sum(axis=2, dtype=np.uint8)
    total = np.zeros((len(a), len(b)), np.uint8)
    for x, y in zip(a.T, np.ascontiguousarray(b.T), strict=True):
        total += x[:, None] == y
    return total


def likely_pairs(sketches: np.ndarray, first: int, least: float) -> Iterator[tuple[int, np.ndarray]]:
    """Each row with the rows that are as similar as ``least`` by estimate, every pair once.

    ``sketches`` holds one byte of each signature value. The ``first`` rows
    are paired with the rest, or all rows with one another if they are all.
    """
    n, size = sketches.shape
    start = first if first < n else 0
    for block in range(0, first, 32):
        rows = range(block, min(block + 32, first))
        near = _agreement(sketches[rows.start : rows.stop], sketches[start:]) >= least * size
        for i, row in zip(rows, near, strict=True):
            others = np.flatnonzero(row[max(0, i + 1 - start) :]) + max(start, i + 1)
            if len(others):
                yield i, others


def join_groups(groups: np.ndarray, i: int, others: np.ndarray) -> list[int]:
    """Join the groups of ``others`` to that of row ``i``; one of them for each group that was apart."""
    chosen = []
    apart = others[groups[others] != groups[i]]
    while len(apart):
        chosen.append(int(apart[0]))
        groups[groups == groups[apart[0]]] = groups[i]
        apart = apart[groups[apart] != groups[i]]
    return chosen


class Multisets:
    """Shingle multisets of several texts, to compare one with many."""

    def __init__(self, texts: list[np.ndarray]):
        self.sizes = np.array([len(t) for t in texts])
        names, places = np.unique(np.concatenate(texts), return_inverse=True)
        parts = np.split(places, np.cumsum(self.sizes)[:-1])
        self.places, self.counts = zip(*(np.unique(p, return_counts=True) for p in parts), strict=True)
        self.own = np.zeros(len(names), np.int64)

    def similar(self, i: int, others: np.ndarray, similarity: float) -> np.ndarray:
        """Those of ``others`` whose weighted Jaccard similarity with text ``i`` reaches the limit."""
        n, m = self.sizes[i], self.sizes[others]
        others = others[np.minimum(n, m) >= similarity * np.maximum(n, m)]
        if not len(others):
            return others
        self.own[self.places[i]] = self.counts[i]
        places, counts = [self.places[j] for j in others], [self.counts[j] for j in others]
        starts = np.cumsum([0, *map(len, places[:-1])])
        both = np.add.reduceat(np.minimum(self.own[np.concatenate(places)], np.concatenate(counts)), starts)
        self.own[self.places[i]] = 0
        return others[both / (n + self.sizes[others] - both) >= similarity]


def _compared(rows: DataFrame, group: str, compare: Callable[[pa.Table, int], dict], schema: str) -> DataFrame:
    """Apply ``compare`` to blocks that together hold every pair of a group's rows once.

    The nodes of a group are dealt to ``parts`` parts. A block is one part or
    two; ``compare`` gets its rows and how many of them are of the first part.
    """
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    met = rows.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    blocks = met.withColumns({"x": F.least("part", "other"), "y": F.greatest("part", "other")}).drop("parts", "other")
    types = {f.name: to_arrow_type(f.dataType) for f in StructType.fromDDL(schema)}

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: pa.Table | None = None
        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([waiting, table]).combine_chunks() if waiting is not None else table
            keys = list(zip(*(table.column(c).to_pylist() for c in (group, "x", "y")), strict=True))
            edges = [0, *(i for i in range(1, len(keys)) if keys[i] != keys[i - 1])]
            yield from found(table, edges)
            waiting = table.slice(edges[-1])
        if waiting is not None and len(waiting):
            yield from found(waiting, [0, len(waiting)])

    def found(table: pa.Table, edges: list[int]) -> Iterator[pa.RecordBatch]:
        out: dict[str, list] = {c: [] for c in types}
        part, x = (table.column(c).to_numpy() for c in ("part", "x"))
        for start, end in zip(edges, edges[1:], strict=False):
            first = int((part[start:end] == x[start]).sum())
            if end - start > 1 and first:
                for c, values in compare(table.slice(start, end - start), first).items():
                    out[c] += values
        yield pa.RecordBatch.from_pydict({c: pa.array(out[c], t) for c, t in types.items()})

    return blocks.repartition(group, "x", "y").sortWithinPartitions(group, "x", "y", "part").mapInArrow(run, schema)


def _sketches(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table.column("sketch").to_pylist()), np.uint8).reshape(len(table), -1)


def _promising_links(nodes: DataFrame, least: float) -> DataFrame:
    """Links that connect any two nodes that share a band and are as similar as ``least`` by estimate."""
    members = nodes.select("node", F.explode("bands").alias("bucket"))
    shared = members.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    spread = shared.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1))))
    met = members.withColumn("salt", F.pmod(F.hash("node"), F.lit(_SALTS))).join(spread, ["bucket", "salt"])
    met = met.select("bucket", F.ceil(F.col("n") / _SKETCHES).alias("parts"), "node").join(nodes.select("node", "sketch"), "node")

    def compare(table: pa.Table, first: int) -> dict:
        names, groups = table.column("node").to_pylist(), np.arange(len(table))
        if len(names) == 2:
            return {"a": names[:1], "b": names[1:]}
        pairs = [(names[i], names[j]) for i, near in likely_pairs(_sketches(table), first, least) for j in join_groups(groups, i, near)]
        return {"a": [a for a, _ in pairs], "b": [b for _, b in pairs]}

    return _compared(met, "bucket", compare, "a binary, b binary").distinct()


def _verified(candidates: DataFrame, nodes: DataFrame, rows: DataFrame, similarity: float, least: float) -> DataFrame:
    """Exact links inside the candidate groups: a node's ``n_links`` in one block, and enough ``others``
    among them to connect all that are linked."""
    members = _stored(nodes.select("node", "n", "example", "sketch").join(candidates, "node"), "candidates")
    parts = F.ceil(F.greatest(F.count("*") / _TEXTS, F.sum("n") / _SHINGLES))
    large = bounded_broadcast(_stored(members.groupBy("root").agg(parts.alias("parts")).where("parts > 1"), "large_groups"))
    needed = bounded_broadcast(members.select("node", "example.*"))
    texts = rows.join(needed, (rows["h"] == needed["h"]) & rows["k"].eqNullSafe(needed["k"])).select("node", "t")
    texts = _stored(texts.dropDuplicates(["node"]), "compared_texts")

    def compare(table: pa.Table, first: int) -> dict:
        names = table.column("node").to_pylist()
        texts = [shingles(plain_words(t.decode("utf-8", "replace"))) for t in texts_of(table, "t")]
        if len(texts) == 2:
            near = overlap(*texts) >= similarity
            return {"node": names, "n_links": [1, 1], "others": [names[1:], []]} if near else {}
        sets, groups = Multisets(texts), np.arange(len(texts))
        n_links, others = np.zeros(len(texts), np.int64), [[] for _ in texts]
        for i, near in likely_pairs(_sketches(table), first, least):
            near = sets.similar(i, near, similarity)
            n_links[i] += len(near)
            n_links[near] += 1
            others[i] = [names[j] for j in join_groups(groups, i, near)]
        linked = np.flatnonzero(n_links).tolist()
        return {"node": [names[i] for i in linked], "n_links": n_links[linked].tolist(), "others": [others[i] for i in linked]}

    with_texts = members.select("node", "root", "sketch").join(texts, "node").join(large, "root", "left")
    with_texts = with_texts.withColumn("parts", F.coalesce("parts", F.lit(1).cast("long")))
    return _compared(with_texts, "root", compare, "node binary, n_links long, others array<binary>")


def first_of_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents whose key is the smallest of their near-duplicate group, one row for each key.

    Documents without words and those without a key all stay.
    """
    groups = _stored(group_near_duplicates(docs, key, text), "groups")
    others = groups.where(F.col(key) != F.col("group_id")).select(key).distinct()
    first = docs.join(bounded_broadcast(others), key, "left_anti").select(*[f"`{c}`" for c in docs.columns])
    repeated = groups.where(F.col(key) == F.col("group_id")).groupBy(key).count().where("count > 1").select(key)
    if repeated.isEmpty():
        return first
    repeated = bounded_broadcast(_stored(repeated, "repeated_keys"))
    again = first.join(repeated, key, "left_semi").select(first.columns).dropDuplicates([key])
    return first.join(repeated, key, "left_anti").select(first.columns).unionByName(again)
