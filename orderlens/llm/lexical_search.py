"""Ranked lexical search: the best documents for each query text, by exact integer scores.

A document's score is a sum over the query's terms of a rarity weight times an
impact that grows with the term's frequency and shrinks with the document's
length. Queries and documents meet as dense matrices over the queries' own
vocabulary, multiplied by BLAS in tiles whose sums stay exact in float64.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import new_table_path
from orderlens.llm.text import ascii_words, map_batches, texts_of
from orderlens.llm.vectors import best_of_each

# (query, term) pairs that one pass over the documents searches for; it bounds what is sent to the tasks.
BLOCK_ENTRIES = 1_000_000
TILE_QUERIES = 128
TILE_DOCS = 512
# Impacts are at most 10^6 < 2^20 and weights are multiplied 20 bits at a time,
# so a sum over this many terms stays below 2^53 and is exact in any order.
TILE_TERMS = 1 << 13
WEIGHT_BITS = 20


def query_terms(queries: DataFrame, key: str = "item_id", text: str = "text") -> DataFrame:
    """How often (``n``) each ``term`` stands in each query ``item``.

    Rows with one key are one query, in which a repeated text counts once.
    Queries without a key or a term have no rows.
    """

    def split(batch: pa.RecordBatch) -> dict:
        words = [ascii_words(t) for t in texts_of(batch, "text")]
        items = batch.column("item").take(pa.array(np.repeat(np.arange(len(words)), [len(w) for w in words])))
        return {"item": items, "term": [w for ws in words for w in ws]}

    rows = queries.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text")).where("item is not null").distinct()
    return map_batches(rows, split, "item long, term binary").groupBy("item", "term").agg(F.count(F.lit(1)).alias("n"))


def document_terms(docs: DataFrame, vocabulary: list[bytes], key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document ``doc``: its number of terms ``n`` and, for terms of the vocabulary, ``terms`` (places in it) and ``counts``."""
    shared = docs.sparkSession.sparkContext.broadcast({term: i for i, term in enumerate(vocabulary)})
    size = len(vocabulary)

    def count(batch: pa.RecordBatch) -> dict:
        known = shared.value
        lengths, found, n_found = [], [], []
        for data in texts_of(batch, "text"):
            words = ascii_words(data)
            places = [i for i in map(known.get, words) if i is not None]
            lengths.append(len(words))
            n_found.append(len(places))
            found += places
        rows = np.repeat(np.arange(len(lengths)), n_found)
        pairs, counts = np.unique(rows * size + np.array(found, np.int64), return_counts=True)
        ends = pa.array(np.searchsorted(pairs, np.arange(len(lengths) + 1) * size).astype(np.int32))
        return {
            "doc": batch.column("doc"), "n": lengths,
            "terms": pa.ListArray.from_arrays(ends, pa.array((pairs % max(size, 1)).astype(np.int32))),
            "counts": pa.ListArray.from_arrays(ends, pa.array(counts.astype(np.int64))),
        }

    rows = docs.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("text"))
    return map_batches(rows, count, "doc long, n long, terms array<int>, counts array<bigint>")


def _document_frequency(postings: DataFrame, size: int) -> np.ndarray:
    """In how many documents each term of the vocabulary stands; counted per task before it is added up."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros(size, np.int64)
        for batch in batches:
            held += np.bincount(batch.column("terms").flatten().to_numpy(), minlength=size)
        seen = np.flatnonzero(held)
        yield pa.RecordBatch.from_pydict({"term": pa.array(seen.astype(np.int32)), "df": pa.array(held[seen])})

    frequency = np.zeros(size, np.int64)
    for row in postings.select("terms").mapInArrow(count, "term int, df long").groupBy("term").agg(F.sum("df").alias("df")).collect():
        frequency[row["term"]] = row["df"]
    return frequency


def length_factor(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    """100 for a document of average length, 75 for the shortest."""
    return np.array([75 + 25 * n * n_docs // n_terms for n in lengths.tolist()], np.int64)


def impacts(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """What terms that occur so often in documents of such length factors add per unit of weight."""
    return 10**9 * counts // (1000 * counts + 12 * factors)


def rarity_weight(n_docs: int, frequency: int) -> int:
    return math.floor(1000 * math.log((2 * n_docs + 2) / (2 * frequency + 1)))


class QueryTile:
    """Some queries with their compact vocabulary; ``scores`` multiplies them with a tile of documents."""

    def __init__(self, items: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        self.items, self.rows = np.unique(items, return_inverse=True)
        self.terms, self.columns = np.unique(terms, return_inverse=True)
        self.weights, self.n = weights, len(self.items)

    def scores(self, docs: np.ndarray, terms: np.ndarray, impact: np.ndarray, n_docs: int) -> np.ndarray:
        """Exact scores, queries by documents, from the documents' (doc, term, impact) triples."""
        total = np.zeros((self.n, n_docs), np.int64)
        place = np.searchsorted(self.terms, terms)
        known = place < len(self.terms)
        known[known] = self.terms[place[known]] == terms[known]
        docs, place, impact = docs[known], place[known], impact[known]
        for start in range(0, len(self.terms), TILE_TERMS):
            width = min(TILE_TERMS, len(self.terms) - start)
            inside = (place >= start) & (place < start + width)
            documents = np.zeros((width, n_docs))
            documents[place[inside] - start, docs[inside]] = impact[inside]
            own = (self.columns >= start) & (self.columns < start + width)
            rest, shift = self.weights[own], 0
            while rest.any():
                queries = np.zeros((self.n, width))
                queries[self.rows[own], self.columns[own] - start] = rest & ((1 << WEIGHT_BITS) - 1)
                total += (queries @ documents).astype(np.int64) << shift
                rest, shift = rest >> WEIGHT_BITS, shift + WEIGHT_BITS
        return total


def _search(shared: Broadcast, n_docs: int, n_terms: int, k: int):
    """Per task: the best of its own documents for every query of the shared tiles."""

    def work(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles: list[QueryTile] = shared.value
        best = [(np.empty(0, np.int64),) * 3 for _ in tiles]  # query, score, document
        floors = [np.ones(t.n, np.int64) for t in tiles]  # what a document needs to be among a query's best
        for batch in batches:
            for start in range(0, batch.num_rows, TILE_DOCS):
                part = batch.slice(start, TILE_DOCS)
                ids = part.column("doc").to_numpy()
                held = part.column("terms").value_lengths().to_numpy()
                docs = np.repeat(np.arange(len(ids)), held)
                terms = part.column("terms").flatten().to_numpy()
                factors = length_factor(part.column("n").to_numpy(), n_docs, n_terms)
                impact = impacts(part.column("counts").flatten().to_numpy(), np.repeat(factors, held))
                for i, tile in enumerate(tiles):
                    scores = tile.scores(docs, terms, impact, len(ids))
                    if len(ids) > k:
                        # no document below the tile's own k-th score can count; all ties with it still can
                        floor = np.maximum(floors[i], np.partition(scores, len(ids) - k, axis=1)[:, len(ids) - k])
                    else:
                        floor = floors[i]
                    rows, columns = np.nonzero(scores >= floor[:, None])
                    old = best[i]
                    merged = [np.concatenate(p) for p in zip(old, (rows, scores[rows, columns], ids[columns]), strict=True)]
                    take = best_of_each(merged[0], merged[1], merged[2], k)
                    best[i] = rows, scores, _ = tuple(p[take] for p in merged)
                    full = np.flatnonzero(np.bincount(rows, minlength=tile.n) == k)
                    floors[i][full] = scores[np.searchsorted(rows, full, side="right") - 1]
        for tile, (rows, scores, ids) in zip(tiles, best, strict=True):
            yield pa.RecordBatch.from_pydict({"item": pa.array(tile.items[rows]), "doc": pa.array(ids), "score": pa.array(scores)})

    return work


def search_documents(
    docs: DataFrame, queries: DataFrame, k: int = 20, doc_key: str = "doc_id", query_key: str = "item_id",
    text: str = "text", query_text: str = "text", block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Each query's ``k`` best documents with a score above 0: ``item``, ``rank`` from 1, ``doc``, ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A
    to Z lower-cased. Equal scores rank by ascending document key. Keys are
    whole numbers. Null and empty texts have no terms: such documents are not
    found, such queries return no rows. A document without a key counts in the
    corpus figures but is not returned. Queries are searched for in blocks of
    about ``block_entries`` distinct (query, term) pairs, one pass over the
    documents each.
    """
    spark = docs.sparkSession
    entries = query_terms(queries, query_key, query_text)
    path = new_table_path(spark, "query_terms")
    entries.write.parquet(path)
    entries = spark.read.parquet(path)
    n_blocks = max(1, -(-entries.count() // block_entries))
    found = [
        _search_block(docs, entries.where(F.pmod(F.xxhash64("item"), F.lit(n_blocks)) == block), k, doc_key, text)
        for block in range(n_blocks)
    ]
    result = found[0]
    for other in found[1:]:
        result = result.unionByName(other)
    return result


def _search_block(docs: DataFrame, entries: DataFrame, k: int, key: str, text: str) -> DataFrame:
    spark = docs.sparkSession
    pairs = entries.orderBy("item", "term").toPandas()
    vocabulary = sorted(set(pairs["term"].map(bytes)))
    path = new_table_path(spark, "document_terms")
    document_terms(docs, vocabulary, key, text).where("n > 0").write.parquet(path)
    postings = spark.read.parquet(path)
    n_docs, n_terms = postings.agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()

    frequency = _document_frequency(postings, len(vocabulary))
    weight = np.array([rarity_weight(n_docs, int(df)) for df in frequency], np.int64)
    place = {term: i for i, term in enumerate(vocabulary)}
    items = pairs["item"].to_numpy(np.int64)
    terms = np.array([place[bytes(t)] for t in pairs["term"]], np.int64)
    weights = pairs["n"].to_numpy(np.int64) * weight[terms]
    firsts = np.append(np.flatnonzero(np.diff(items, prepend=items[:1] - 1))[::TILE_QUERIES], len(items))
    tiles = [QueryTile(items[a:b], terms[a:b], weights[a:b]) for a, b in zip(firsts, firsts[1:], strict=False)]

    search = _search(spark.sparkContext.broadcast(tiles), n_docs, n_terms, k)
    best = postings.where("doc is not null").mapInArrow(search, "item long, doc long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc")
    return best.select("item", F.row_number().over(order).alias("rank"), "doc", "score").where(F.col("rank") <= k)
