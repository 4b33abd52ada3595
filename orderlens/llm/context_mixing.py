"""A language model that codes every word of a text by mixed hashed-context bit predictors.

A text is its lower-cased words and one end. Frequent words have binary codes,
whose bits are predicted from the words before; all others are spelled, each
bit predicted from the letters before. Both are mixed with how often the word
came earlier in the same text, which counts for more as a text grows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import count as counter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.config import new_table_path
from orderlens.llm.bit_mixing import Mixer, Predictor, Stream, part_type
from orderlens.llm.text import map_batches, texts_of
from orderlens.llm.word_codes import LETTER_CONTEXTS, LETTER_SLOT_BITS, WORD_CONTEXTS, WORD_SLOT_BITS, WordCodes, letter_bits

# Words with a code of their own: the most frequent ones, of those that occur so often at least.
CODED_WORDS, LEAST_COUNT = 1 << 18, 3
# Words from which a task learns at least, and the most tasks that learn apart; a larger corpus gives each of them more.
TASK_WORDS, LEARNERS = 3_000_000, 2000
TASK_SPELLED = 300_000
RATE = 0.1  # of the correction of the mixing weights
# Shares of the prediction that a long text's own earlier words may get, and after how many words they get half of it.
OWN_SHARES, OWN_HALF = (0.0, 0.05, 0.15, 0.3, 0.5, 0.75), 10
TINY = 1e-300  # keeps the logarithm of an endless word's probability finite


def own_words(words: list[bytes], p: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """At each word of a text, the share left to the corpus, and the word's own earlier share in proportion to it.

    A word of corpus probability p gets ``left * (p + own)``. Over all words
    that adds up to one, as both parts look only at the words before. Each of
    ``OWN_SHARES`` counts by how well it predicted the text so far.
    """
    seen: dict[bytes, counter] = defaultdict(counter)
    earlier = np.fromiter((next(seen[w]) for w in words), float, len(words))
    at = np.arange(len(words))
    grown, repeated = at / (at + OWN_HALF), earlier / (at + OWN_HALF)
    share, shares = np.empty(len(words)), np.array(OWN_SHARES)[:, None]
    belief = np.zeros_like(shares)
    for start in range(0, len(words), 100_000):  # bounds the memory for very long texts
        part = slice(start, start + 100_000)
        gained = np.log((1 - shares * grown[part]) * np.maximum(p[part], TINY) + shares * repeated[part])
        after = belief + np.cumsum(gained, axis=1)
        before = np.hstack([belief, after[:, :-1]])
        weight = np.exp(before - before.max(axis=0))
        share[part] = (shares * weight).sum(axis=0) / weight.sum(axis=0)
        belief = after[:, -1:]
    left = 1 - share * grown
    return left, share * repeated / left


def count_words(docs: DataFrame, text: str = "text") -> DataFrame:
    """How often each word occurs, with one end (the empty word) per document; A to Z count as lower case."""

    def count(batch: pa.RecordBatch) -> dict:
        counts: Counter = Counter()
        for data in texts_of(batch, "t"):
            counts.update(data.lower().split())
        counts[b""] += batch.num_rows
        return {"word": list(counts), "n": list(counts.values())}

    return map_batches(docs.select(F.col(text).alias("t")), count, "word binary, n long", 10_000).groupBy("word").agg(F.sum("n").alias("n"))


def learn_apart(rows: DataFrame, streams: Callable[[pa.RecordBatch], Iterable[Stream]], contexts: int, slot_bits: int, tasks: int) -> Predictor:
    """Train one mixer on all rows: ``tasks`` tasks learn online, each from its own rows, and their counts are added up.

    A mixer has a fixed size, so what the tasks pass on and what the driver
    gets do not grow with the rows.
    """

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        mixer = Mixer.untrained(contexts, slot_bits)
        for batch in batches:
            for stream in streams(batch):
                mixer.learn(stream, RATE)
        for i, data in mixer.parts():
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "data": [data]})

    def add(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for i, data in zip(batch.column("part").to_pylist(), batch.column("data"), strict=True):
                numbers = np.frombuffer(data.as_buffer(), part_type(i))
                sums[i] = sums[i] + numbers if i in sums else numbers.copy()
        for i, numbers in sums.items():
            yield pa.RecordBatch.from_pydict({"part": pa.array([i], pa.int32()), "data": [numbers.tobytes()]})

    fields = "part int, data binary"
    parts = rows.coalesce(max(1, min(tasks, LEARNERS))).mapInArrow(learn, fields).repartition("part").mapInArrow(add, fields)
    return Mixer.untrained(contexts, slot_bits).fill((r["part"], r["data"]) for r in parts.toLocalIterator()).predictor()


@dataclass
class Model:
    codes: WordCodes
    by_words: Predictor
    by_letters: Predictor

    def log_probability(self, words: list[bytes], ids: np.ndarray) -> np.ndarray:
        """Of each word of whole texts, by the corpus alone."""
        result = np.concatenate([self.by_words.log_probability(stream, n) for n, stream in self.codes.streams(ids)])
        others = np.flatnonzero(ids == self.codes.other)
        for start in range(0, len(others), 20_000):
            part = others[start : start + 20_000]
            result[part] += self.by_letters.log_probability(letter_bits([words[i] for i in part]), len(part))
        return result


def fit_model(training: DataFrame, vocabulary: DataFrame, total: int, text: str = "text") -> Model:
    """Learn from all words of the training texts; ``vocabulary`` holds their counts, which add up to ``total``."""
    spark = training.sparkSession
    sizes = vocabulary.where(F.col("n") >= LEAST_COUNT).groupBy("n").count().orderBy(F.desc("n")).limit(CODED_WORDS).collect()
    fits = int(np.searchsorted(np.cumsum([r["count"] for r in sizes]), CODED_WORDS, side="right"))
    # The words of the highest counts, as many whole counts as fit; a text's end always has a code.
    coded = (F.col("n") >= sizes[fits - 1]["n"] if fits else F.lit(False)) | (F.length("word") == 0)
    held = vocabulary.where(coded).toArrow()
    counts = held.column("n").to_pylist()
    codes = WordCodes(held.column("word").to_pylist(), counts, total - sum(counts))
    shared = spark.sparkContext.broadcast(codes)

    def word_streams(batch: pa.RecordBatch) -> Iterator[Stream]:
        for start in range(0, batch.num_rows, 500):
            words = [w for data in texts_of(batch.slice(start, 500), "t") for w in (*data.lower().split(), b"")]
            yield from (stream for _, stream in shared.value.streams(shared.value.of(words)))

    def letter_streams(batch: pa.RecordBatch) -> Iterator[Stream]:
        for start in range(0, batch.num_rows, 5000):
            yield letter_bits(batch.column("word").slice(start, 5000).to_pylist())

    spelled = vocabulary.where(~coded).select("word")
    by_words = learn_apart(training.select(F.col(text).alias("t")), word_streams, WORD_CONTEXTS, WORD_SLOT_BITS, total // TASK_WORDS)
    by_letters = learn_apart(spelled, letter_streams, len(LETTER_CONTEXTS), LETTER_SLOT_BITS, spelled.count() // TASK_SPELLED)
    return Model(codes, by_words, by_letters)


def score_texts(docs: DataFrame, training: DataFrame, keep: list[Column], text: str = "text") -> DataFrame:
    """The columns ``keep`` with each text's log10 probability under a model of the ``training`` texts.

    Adds ``n_tokens`` (words and one end), ``n_known`` of them that training
    texts hold, ``train_tokens``, ``base_score`` (word frequencies with one
    added to each count), ``score`` (the model's) and its ``bits_per_byte``.
    A null or empty text is an end alone. The counts of words without a code
    of their own, which ``n_known`` and ``base_score`` need, come from a join.
    """
    spark = docs.sparkSession

    def stored(df: DataFrame, name: str) -> DataFrame:
        path = new_table_path(spark, name)
        df.write.parquet(path)
        return spark.read.parquet(path)

    vocabulary = stored(count_words(training, text), "word_counts")
    distinct, total = vocabulary.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    model = spark.sparkContext.broadcast(fit_model(training, vocabulary, total, text))
    everything = float(total + distinct + 1)

    def score(batch: pa.RecordBatch) -> dict:
        codes, ids = model.value.codes, batch.column("id").to_pylist()
        texts = texts_of(batch, "t")
        words = [[*data.lower().split(), b""] for data in texts]
        flat = [w for text_words in words for w in text_words]
        coded = codes.of(flat)
        log_p = model.value.log_probability(flat, coded)
        counts, other = codes.counts[coded], coded == codes.other
        base = np.where(other, 0.0, np.log10((counts + 1) / everything))
        sums, rest, start = [], [], 0
        for i, text_words in zip(ids, words, strict=True):
            part = slice(start, start + len(text_words))
            start = part.stop
            left, own = own_words(text_words, np.exp(log_p[part]))
            with np.errstate(divide="ignore"):
                own_log = np.log(own)
            sums.append((base[part].sum(), (np.log(left) + np.logaddexp(log_p[part], own_log)).sum() / np.log(10), int((counts[part] > 0).sum())))
            rest.extend((i, w, n) for w, n in Counter(text_words[at] for at in np.flatnonzero(other[part]).tolist()).items())
        none = [None] * len(rest)
        return {
            "id": ids + [r[0] for r in rest], "word": [None] * len(ids) + [r[1] for r in rest], "times": [None] * len(ids) + [r[2] for r in rest],
            "n_tokens": list(map(len, words)) + none, "n_bytes": list(map(len, texts)) + none,
            **{name: [s[k] for s in sums] + none for k, name in enumerate(("base", "p", "known"))},
        }

    rows = docs.select(F.monotonically_increasing_id().alias("id"), F.struct(*keep).alias("keep"), F.col(text).alias("t"))
    fields = "id long, word binary, times long, n_tokens long, n_bytes long, base double, p double, known long"
    scored = stored(map_batches(rows, score, fields, 500), "word_sums")
    counts = scored.where("word is not null").select("id", "word", "times").join(vocabulary, "word", "left")
    found = counts.groupBy("id").agg(
        F.sum(F.col("times") * F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(everything))).alias("rest_base"),
        F.sum(F.when(F.col("n") > 0, F.col("times")).otherwise(0)).alias("rest_known"),
    )
    sums = scored.where("word is null").drop("word", "times").join(found, "id", "left").fillna(0, ["rest_base", "rest_known"])
    return rows.select("id", "keep").join(sums, "id").select(
        "keep.*", "n_tokens", (F.col("known") + F.col("rest_known")).alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"), (F.col("base") + F.col("rest_base")).alias("base_score"), F.col("p").alias("score"),
        (-F.col("p") * float(np.log2(10)) / F.greatest("n_bytes", F.lit(1))).alias("bits_per_byte"),
    )
