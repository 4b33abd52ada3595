"""Language identification by known words, with character n-grams for unseen ones."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import Memo, extended, map_batches, plain_words, texts_of

UNDETERMINED = "und"
_LETTER = re.compile(r"[^\W\d_]")
_LONGEST_GRAM = 5


def _grams(word: str, n: int) -> list[str]:
    marked = f"<{word}>"
    return [marked[i : i + n] for i in range(len(marked) - n + 1)]


class LanguageModel:
    """Log frequencies of words and n-grams per language.

    ``words`` and ``grams`` map a feature to its counts per language, in the
    order of ``languages``.
    """

    def __init__(self, languages: list[str], words: dict[bytes, list[int]], grams: dict[str, list[int]]):
        self.languages = languages
        self.word_row = {w: i for i, w in enumerate(words)}
        self.word_scores = self._log_frequency(words.values())
        by_length: dict[int, dict[str, list[int]]] = {}
        for gram, counts in grams.items():
            by_length.setdefault(len(gram), {})[gram] = counts
        self.grams = {
            n: dict(zip(table, self._log_frequency(table.values()), strict=True)) for n, table in by_length.items()
        }

    def _log_frequency(self, counts) -> np.ndarray:
        table = np.array(list(counts), dtype=np.float64).reshape(len(counts), len(self.languages))
        if not len(table):
            return table
        return np.log((table + 0.5) / (table.sum(axis=0) + 0.5 * len(table)))

    def unseen(self, word: bytes) -> np.ndarray:
        """Mean log frequency of the word's longest known n-grams; zeros if it has none."""
        text = word.decode("utf-8", "replace")
        for n in range(_LONGEST_GRAM, 0, -1):
            table = self.grams.get(n, {})
            found = [table[g] for g in _grams(text, n) if g in table]
            if found:
                return np.mean(found, axis=0)
        return np.zeros(len(self.languages))


def fit_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", docs_per_language: int = 3000,
    min_word_count: int = 3, min_gram_count: int = 5, key: str = "doc_id",
) -> LanguageModel:
    """Count words and n-grams per language in rows with a text and a language.

    At most about ``docs_per_language`` rows of each language are learned from,
    chosen by a hash of ``key``; that also bounds the tables sent to the tasks.
    """
    labelled = docs.select(F.col(key).alias("k"), F.col(text).alias("t"), F.col(lang).alias("l")).where(
        "t is not null and l is not null"
    )
    sizes = {r["l"]: r["count"] for r in labelled.groupBy("l").count().collect()}
    languages = sorted(sizes, key=lambda x: (-sizes[x], x))
    if not languages:
        return LanguageModel([], {}, {})
    share = F.create_map(*[F.lit(x) for name in languages for x in (name, min(1.0, docs_per_language / sizes[name]))])
    part = (F.xxhash64(F.col("k").cast("string")) % 1_000_000 + 1_000_000) % 1_000_000 / 1_000_000
    chosen = labelled.where(part < share[F.col("l")])

    def count_words(batch: pa.RecordBatch) -> dict:
        counts: Counter = Counter()
        for name, data in zip(batch.column("l").to_pylist(), texts_of(batch, "t"), strict=True):
            counts.update((name, w) for w in plain_words(data.decode("utf-8", "replace")))
        return {"l": [k[0] for k in counts], "word": [k[1] for k in counts], "n": list(counts.values())}

    def count_grams(batch: pa.RecordBatch) -> dict:
        counts: Counter = Counter()
        for name, word, times in zip(*(batch.column(c).to_pylist() for c in ("l", "word", "n")), strict=True):
            for n in range(1, _LONGEST_GRAM + 1):
                for gram in _grams(word.decode("utf-8", "replace"), n):
                    counts[name, gram] += times
        return {"l": [k[0] for k in counts], "gram": [k[1] for k in counts], "n": list(counts.values())}

    words = map_batches(chosen, count_words, "l string, word binary, n long").groupBy("l", "word").agg(F.sum("n").alias("n"))
    words = words.persist()
    grams = map_batches(words, count_grams, "l string, gram string, n long", 20_000).groupBy("l", "gram").agg(F.sum("n").alias("n"))

    def table(counts: DataFrame, feature: str, least: int) -> dict:
        per_language = [F.sum(F.when(F.col("l") == name, F.col("n")).otherwise(0)).alias(f"n{i}") for i, name in enumerate(languages)]
        rows = counts.groupBy(feature).agg(F.sum("n").alias("total"), *per_language).where(F.col("total") >= least).drop("total").toArrow()
        columns = [rows.column(i).to_pylist() for i in range(rows.num_columns)]
        return dict(sorted(zip(columns[0], map(list, zip(*columns[1:], strict=True)), strict=True)))

    model = LanguageModel(languages, table(words, "word", min_word_count), table(grams, "gram", min_gram_count))
    words.unpersist()
    return model


def identify_language(docs: DataFrame, model: LanguageModel, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with ``lang_pred`` and its ``score`` for every row.

    A known word adds its log frequency in each language; an unseen one backs
    off to its longest known n-grams. ``score`` is the posterior of the chosen
    language with the evidence scaled to at most 20 words, so that it stays
    informative on long texts. A null text, one without a letter, or a model
    without languages gives ``und`` with score 0. Ties go to the language with
    more training rows.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    class Identify:
        def __init__(self):
            self.model = shared.value
            self.memo = Memo(self.model.word_row, self.add)
            self.rows, self.used = self.model.word_scores, len(self.model.word_row)

        def add(self, word: bytes) -> int:
            """The row that now holds an unseen word's scores."""
            if self.used == len(self.rows):
                more = np.empty((self.used + 1024, len(self.model.languages)))
                self.rows = np.concatenate([self.rows, more])
            self.rows[self.used] = self.model.unseen(word)
            self.used += 1
            return self.used - 1

        def __call__(self, batch: pa.RecordBatch) -> dict:
            names, scores = [], []
            for data in texts_of(batch, "_text"):
                string = data.decode("utf-8", "replace")
                words = plain_words(string) if self.model.languages and _LETTER.search(string) else []
                if not words:
                    names.append(UNDETERMINED)
                    scores.append(0.0)
                    continue
                total = np.zeros(len(self.model.languages))
                for start in range(0, len(words), 100_000):
                    if self.memo.trim():
                        self.used = len(self.model.word_row)
                    rows = list(map(self.memo.__getitem__, words[start : start + 100_000]))
                    total += self.rows[rows].sum(axis=0)
                total *= min(1.0, 20 / len(words))
                best = int(np.argmax(total))
                names.append(self.model.languages[best])
                scores.append(float(1 / np.exp(total - total[best]).sum()))
            return {**{c: batch.column(c) for c in batch.schema.names if c != "_text"}, "lang_pred": names, "score": scores}

    rows = docs.select(*keep, F.col(text).alias("_text"))
    return map_batches(rows, Identify, extended(rows, "lang_pred string, score double"))
