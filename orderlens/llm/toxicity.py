"""Toxic passages by maximum-scoring segments of word log-odds."""

from __future__ import annotations

import math
from collections import Counter
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.llm.text import Memo, extended, map_batches, plain_words, texts_of

STEM_LENGTHS = (4, 5, 6)
# A word that was last used farther back than this counts in full again.
REPEAT_WORDS = 100


@dataclass(frozen=True)
class ToxicityModel:
    """Log-odds of the words and word beginnings that point to toxic text.

    ``gap`` is the (negative) log-odds of any other word. ``hit_share`` is the
    share of such words in toxic text and ``decay`` the exponent of the null
    distribution of segment scores: clean text of n words holds about
    ``hit_share * n * exp(-decay * s)`` segments that score at least s.
    """

    words: dict[bytes, float]
    stems: dict[str, float]
    gap: float
    hit_share: float
    decay: float

    def log_odds(self, word: bytes) -> float:
        """A word's own log-odds, else those of its longest known beginning, else 0."""
        text = word.decode("utf-8", "replace")
        for n in reversed(STEM_LENGTHS):
            if len(text) >= n and text[:n] in self.stems:
                return self.stems[text[:n]]
        return 0.0


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic",
    docs_per_class: int = 20_000, prior: float = 2.0, least_z: float = 4.0,
) -> ToxicityModel:
    """Learn which words set texts labelled 1 apart from those labelled 0.

    A word counts once in each distinct text. Its log-odds use a Dirichlet
    prior of ``prior`` words split as the classes are, and only words and
    word beginnings that are ``least_z`` standard errors above 0 are kept.
    At most about ``docs_per_class`` labelled rows of each class are read,
    chosen by a hash of the key; this also bounds the model. Keys labelled
    both 0 and 1, and rows without key, label or text, are not used.
    """
    known = (
        labels.select(F.col(key).alias("k"), F.col(label).cast("int").alias("y"))
        .where("k is not null and y in (0, 1)").groupBy("k").agg(F.min("y").alias("y"), F.max("y").alias("z")).where("y = z")
    )
    sizes = {r["y"]: r["count"] for r in known.groupBy("y").count().collect()}
    share = F.when(F.col("y") == 1, docs_per_class / max(1, sizes.get(1, 0))).otherwise(docs_per_class / max(1, sizes.get(0, 0)))
    chosen = known.where(F.pmod(F.xxhash64(F.col("k").cast("string")), F.lit(1_000_000)) / 1_000_000 < share).select("k", "y")
    rows = (
        docs.select(F.col(key).alias("k"), F.col(text).alias("t")).where("t is not null")
        .join(F.broadcast(chosen), "k").select("y", "t").dropDuplicates()
    )

    def count(batch: pa.RecordBatch) -> dict:
        found: list[Counter] = [Counter(), Counter()]
        for y, data in zip(batch.column("y").to_pylist(), texts_of(batch, "t"), strict=True):
            found[y].update(set(plain_words(data.decode("utf-8", "replace"))))
        words = list(found[0].keys() | found[1].keys())
        return {"w": words, "toxic": [found[1][w] for w in words], "clean": [found[0][w] for w in words]}

    sums = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    words = map_batches(rows, count, "w binary, toxic long, clean long").groupBy("w").agg(*sums).persist()
    n1, n0 = (float(x or 0) for x in words.agg(*sums).first())
    if not n1 or not n0:
        words.unpersist()
        return ToxicityModel({}, {}, 0.0, 0.0, 1.0)
    a1, a0 = (F.lit(prior * n / (n0 + n1)) for n in (n1, n0))
    odds = F.log((F.col("toxic") + a1) / n1) - F.log((F.col("clean") + a0) / n0)
    error = F.sqrt(1 / (F.col("toxic") + a1) + 1 / (F.col("clean") + a0))

    def telling(counts: DataFrame) -> list:
        return counts.withColumn("s", odds).where((odds > 1) & (odds / error >= least_z)).collect()

    string = F.decode("w", "utf-8")
    stems = (
        words.select(F.explode(F.array(*[F.when(F.length(string) >= n, F.substring(string, 1, n)) for n in STEM_LENGTHS])).alias("stem"), "toxic", "clean")
        .where("stem is not null").groupBy("stem").agg(*sums)
    )
    hits, beginnings = telling(words), telling(stems)
    words.unpersist()
    model = {bytes(r["w"]): r["s"] for r in hits}
    toxic = sum(r["toxic"] for r in hits) + sum(r["toxic"] for r in beginnings if len(r["stem"]) == STEM_LENGTHS[0])
    hit_share = min(0.5, max(toxic, 1) / n1)
    # Odds of the hits are likelihood ratios, so exp(s) averages to 1 over clean text and the decay is 1.
    return ToxicityModel(model, {r["stem"]: r["s"] for r in beginnings}, math.log1p(-hit_share), hit_share, 1.0)


def top_segments(hits: list[tuple[int, float]], gap: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a word sequence as (first, last, score), in one linear scan.

    ``hits`` are the positions with positive scores, in order; every other
    position scores ``gap``. A segment is maximal if none that contains it
    scores more and no part of it does.
    """
    found: list[tuple[int, int, float, float]] = []  # first, last, sum before it, sum with it
    before: list[int] = []  # the nearest earlier segment that starts from a lower sum
    total, last = 0.0, -1
    for at, score in hits:
        total += gap * (at - last - 1)
        first, low, high, last = at, total, total + score, at
        total = high
        while True:
            j = len(found) - 1
            while j >= 0 and found[j][2] >= low:
                j = before[j]
            if j < 0 or found[j][3] >= high:
                found.append((first, at, low, high))
                before.append(j)
                break
            first, low = found[j][0], found[j][2]
            del found[j:], before[j:]
    return [(a, b, high - low) for a, b, low, high in found]


def _log_chance(scores: list[float], n_words: int, model: ToxicityModel) -> float:
    """Log probability that clean text of this length holds segments that score as high together."""
    excess = [model.decay * s - math.log(max(model.hit_share * n_words, 1e-9)) for s in sorted(scores, reverse=True)]
    best, total = 0.0, 0.0
    for r, x in enumerate(excess, 1):
        total += x
        if x <= 0:
            break
        chance = -total + r * math.log(2) + (r - 1) * math.log(max(total, 1.0)) - math.lgamma(r + 1) - math.lgamma(r)
        best = min(best, chance)
    return best


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, keep: list[Column], text: str = "text", significance: float = 0.05,
    keep_text: str | None = None,
) -> DataFrame:
    """The columns ``keep`` with ``score``, ``predicted`` and the toxic ``passages`` of every row.

    The scores of a text's best segments are turned into the chance ``p``
    that clean text of this length reaches them; ``score`` is
    ``significance / (significance + p)``, so ``predicted`` is 1 when p is at
    most ``significance``. ``passages`` lists the first and last word
    (from 0) and the log-odds of each significant segment. As words were
    counted once per text, the n-th use of a word in close succession adds
    only 1/n² of its log-odds; each passage is judged by its own words. Null
    and empty texts have no passages and the lowest score. With ``keep_text``
    the text comes along under that name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    passage = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64()), ("log_odds", pa.float64())])

    class Score:
        def __init__(self):
            self.model = shared.value
            self.memo = Memo(self.model.words, self.model.log_odds)

        def __call__(self, batch: pa.RecordBatch) -> dict:
            scores, passages = [], []
            for data in texts_of(batch, "_text"):
                self.memo.trim()
                words = plain_words(data.decode("utf-8", "replace"))
                hits, uses = [], {}  # word -> times in close succession, last place
                for i, odds in enumerate(map(self.memo.__getitem__, words)):
                    if odds:
                        times, last = uses.get(words[i], (0, -1))
                        times = times + 1 if i - last <= REPEAT_WORDS else 1
                        uses[words[i]] = times, i
                        hits.append((i, odds / times**2))
                found = top_segments(hits, self.model.gap)
                chance = _log_chance([s for *_, s in found], len(words), self.model)
                scores.append(significance / (significance + math.exp(max(chance, -700.0))))
                least = math.log(max(self.model.hit_share * len(words), 1e-9) / significance) / self.model.decay
                passages.append([{"first_word": a, "last_word": b, "log_odds": s} for a, b, s in found if s >= least])
            kept = {c: batch.column(c) for c in batch.schema.names if c != "_text"}
            if keep_text:
                kept[keep_text] = batch.column("_text")
            return {**kept, "score": scores, "predicted": [int(s >= 0.5) for s in scores], "passages": pa.array(passages, pa.list_(passage))}

    rows = docs.select(*keep, F.col(text).alias("_text"))
    found = "score double, predicted int, passages array<struct<first_word:bigint,last_word:bigint,log_odds:double>>"
    return map_batches(rows, Score, extended(rows, found + (f", `{keep_text}` string" if keep_text else "")))
