"""Benchmark passages in documents, found by a prefix-filtered join of word windows."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlens.llm.text import ascii_words, extended, map_batches, texts_of

WINDOW = 10
# Benchmark words whose windows are searched for in one pass; it bounds what is sent to the tasks.
BLOCK_WORDS = 200_000

# anchor word -> [(words before it, words in the window, {window: item ids})]
Index = dict[bytes, list[tuple[int, int, dict[bytes, set[int]]]]]


def _blocks(benchmark: DataFrame, item: str, text: str, block_words: int) -> Iterator[dict[bytes, set[int]]]:
    """The items' distinct windows with the ids of the items that hold them, a bounded number at a time."""
    windows: dict[bytes, set[int]] = defaultdict(set)
    for row in benchmark.select(F.col(item).alias("i"), F.col(text).alias("t")).where("t is not null").toLocalIterator():
        words = ascii_words(row["t"].encode("utf-8", "replace"))
        for start in range(max(1, len(words) - WINDOW + 1) if words else 0):
            ids = windows[b" ".join(words[start : start + WINDOW])]
            if row["i"] is not None:
                ids.add(row["i"])
            if len(windows) >= block_words:
                yield dict(windows)
                windows.clear()
    if windows:
        yield dict(windows)


def _document_frequency(docs: DataFrame, vocabulary: set[bytes]) -> dict[bytes, int]:
    """In how many documents each word of the vocabulary stands."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batch: pa.RecordBatch) -> dict:
        counts: Counter = Counter()
        for data in texts_of(batch, "_text"):
            counts.update(shared.value.intersection(ascii_words(data)))
        return {"w": list(counts), "n": list(counts.values())}

    rows = map_batches(docs.select("_text"), count, "w binary, n long").groupBy("w").agg(F.sum("n").alias("n"))
    return {bytes(r["w"]): r["n"] for r in rows.collect()}


def window_index(windows: dict[bytes, set[int]], frequency: dict[bytes, int]) -> Index:
    """File each window under its rarest word.

    Only a document with all words of a window can contain it, so of the
    words in order of rarity the first one is the whole prefix to join on.
    """
    index: dict[bytes, dict[tuple[int, int], dict[bytes, set[int]]]] = defaultdict(lambda: defaultdict(dict))
    for window, items in windows.items():
        words = window.split()
        anchor = min(range(len(words)), key=lambda i: (frequency.get(words[i], 0), words[i]))
        index[words[anchor]][anchor, len(words)][window] = items
    return {word: [(*where, found) for where, found in places.items()] for word, places in index.items()}


def occurrences(words: list[bytes], index: Index) -> tuple[list[tuple[int, int]], set[int]]:
    """Where windows occur in a text, as merged (start, end) word ranges, and the items they belong to."""
    spans: list[tuple[int, int]] = []
    items: set[int] = set()
    if index.keys().isdisjoint(words):
        return spans, items
    for at, word in enumerate(words):
        for before, length, windows in index.get(word, ()):
            start = at - before
            if start < 0 or start + length > len(words):
                continue
            found = windows.get(b" ".join(words[start : start + length]))
            if found is not None:
                spans.append((start, start + length))
                items |= found
    return merge_spans(spans), items


def merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def find_benchmark_passages(
    docs: DataFrame, benchmark: DataFrame, keep: list[Column], text: str = "text", item: str = "item_id",
    item_text: str = "text", block_words: int = BLOCK_WORDS, keep_text: str | None = None,
) -> DataFrame:
    """The columns ``keep`` with the benchmark windows that occur in every document.

    A window is ten consecutive words of an item, or all of a shorter item.
    Adds ``n_words``, the merged ``spans`` of the document's words inside
    occurrences, ``n_hit`` words in them, and the sorted ``items``. Null and
    empty texts have no words and no hits; items without words have no
    windows; an item without an id marks words but is not listed. A benchmark
    of more than ``block_words`` windows is searched for in several passes,
    each with a bounded index. With ``keep_text`` the text comes along under
    that name.
    """
    rows = docs.select(*keep, F.col(text).alias("_text"))
    kept = rows.drop("_text")
    span = pa.list_(pa.list_(pa.int64()))

    def search(rows: DataFrame, index: Index, schema: StructType, last: bool) -> DataFrame:
        shared = rows.sparkSession.sparkContext.broadcast(index)

        def work(batch: pa.RecordBatch) -> dict:
            texts = texts_of(batch, "_text")
            empty = [[]] * len(texts)
            earlier = [batch.column(c).to_pylist() if c in batch.schema.names else empty for c in ("spans", "items")]
            n_words, spans, items = [], [], []
            for data, old_spans, old_items in zip(texts, *earlier, strict=True):
                words = ascii_words(data)
                new_spans, new_items = occurrences(words, shared.value)
                n_words.append(len(words))
                spans.append(merge_spans([*map(tuple, old_spans), *new_spans]))
                items.append(sorted(new_items.union(old_items)))
            out = {c: batch.column(c) for c in batch.schema.names if c not in ("_text", "spans", "items")}
            out |= {"n_words": n_words} if last else {"_text": batch.column("_text")}
            out |= {"n_hit": [sum(b - a for a, b in s) for s in spans]} if last else {}
            out |= {keep_text: batch.column("_text")} if last and keep_text else {}
            return out | {"spans": pa.array(spans, span), "items": pa.array(items, pa.list_(pa.int64()))}

        return map_batches(rows, work, schema)

    found = "spans array<array<bigint>>, items array<bigint>"
    with_text = f", `{keep_text}` string" if keep_text else ""
    waiting: dict[bytes, set[int]] = {}
    for windows in _blocks(benchmark, item, item_text, block_words):
        if waiting:
            rows = search(rows, _indexed(rows, waiting), extended(kept, found).add("_text", "string"), False).checkpoint()
        waiting = windows
    return search(rows, _indexed(rows, waiting), extended(kept, f"n_words bigint, n_hit bigint, {found}{with_text}"), True)


def _indexed(docs: DataFrame, windows: dict[bytes, set[int]]) -> Index:
    vocabulary = {word for window in windows for word in window.split()}
    return window_index(windows, _document_frequency(docs, vocabulary) if vocabulary else {})


def items_digest(items: Column) -> Column:
    """SHA-256 of the ids, sorted as strings and joined by commas."""
    return F.sha2(F.array_join(F.array_sort(F.transform(items, lambda i: i.cast("string"))), ","), 256)
