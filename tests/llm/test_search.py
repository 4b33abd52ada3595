"""Lexical search, vector codes and vector search against brute force, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import nearest_vectors as search
from orderlens.llm.lexical_search import WEIGHT_BITS, QueryTile, search_documents
from orderlens.llm.vector_codes import EntrySearch, codebooks_digest, encode_vectors, with_label_error

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def terms(text: str | None) -> list[str]:
    return TERM.findall((text or "").translate(LOWER))


def ranked_by_hand(docs, items, k):
    counted = [(i, Counter(terms(t))) for i, t in docs if terms(t)]
    n_docs, n_terms = len(counted), sum(sum(c.values()) for _, c in counted)
    held = Counter(w for _, c in counted for w in c)
    out = set()
    for item, text in items:
        scores = []
        for i, c in counted:
            m = 75 + 25 * sum(c.values()) * n_docs // n_terms
            score = sum(
                math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 12 * m))
                for w in terms(text) if w in c
            )
            scores += [(-score, i)] * (score > 0 and i is not None)
        out |= {(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scores)[:k])}
    return out


def test_lexical_search_equals_brute_force_with_ties_and_odd_texts(spark):
    rng = random.Random(1)
    made = [" ".join(f"W{min(rng.randrange(60), rng.randrange(60))}" for _ in range(rng.randrange(1, 80))) for _ in range(700)]
    docs = [*enumerate(made), *((1000 + i, made[5]) for i in range(50)), (2000, None), (2001, ""), (2002, "--- ..."), (None, "w1 w2")]
    docs += [(2003, "w3 " * 30_000), (2004, "ÉTÉ été Straße w1")]
    items = [(1, "w1 W2, w3"), (2, made[5]), (3, None), (4, ""), (5, "unheard"), (6, "été straße"), (7, "w4 " * 500), (None, "w1")]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("item", F.lit("x")).withColumn("score", F.lit(1))
    queries = spark.createDataFrame([*items, items[0]], "item_id long, text string").withColumn("doc_id", F.lit(0))
    expected = ranked_by_hand(docs, [i for i in items if i[0] is not None], 5)
    for block in (1_000_000, 10):
        got = search_documents(table, queries, k=5, block_entries=block).collect()
        assert {tuple(r) for r in got} == expected and len(got) == len(expected)
    assert search_documents(table.limit(0), queries).collect() == search_documents(table, queries.limit(0)).collect() == []


def test_scores_stay_exact_beyond_the_range_of_float64():
    weights = np.array([(1 << 45) + 1, 3, (1 << WEIGHT_BITS) - 1])
    tile = QueryTile(np.array([7, 7, 9]), np.array([2, 5, 5]), weights)
    scores = tile.scores(np.array([0, 0, 1]), np.array([2, 5, 4]), np.array([99_991, 7, 8]), 2)
    assert scores.tolist() == [[((1 << 45) + 1) * 99_991 + 21, 0], [((1 << WEIGHT_BITS) - 1) * 7, 0]]


def test_sliced_masks_find_the_nearest_entry():
    rng = np.random.default_rng(2)
    for n, spread in ((1, 50), (16, 3), (64, 1000)):
        entries, x = rng.integers(-spread, spread, (n, 5)), rng.integers(-4 * spread, 4 * spread, (3000, 5))
        distance = ((x[:, None] - entries[None]) ** 2).sum(axis=2)
        for radius in (0, spread, 10**6):
            chosen, best = EntrySearch(entries, radius).nearest(x)
            assert (chosen == distance.argmin(axis=1)).all() and (best == distance.min(axis=1)).all()


def codes_by_hand(rows):
    rows = sorted(r for r in rows if r[2] and all(v is not None and math.isfinite(v) for v in r[2]))
    parts = np.split(np.floor(4096 * np.array([r[2] for r in rows])).astype(np.int64), 8, axis=1)
    books = [p[:16].copy() for p in parts]

    def assign():
        distances = [((p[:, None] - b[None]) ** 2).sum(axis=2) for p, b in zip(parts, books)]
        return [d.argmin(axis=1) for d in distances], sum(d.min(axis=1) for d in distances)

    for _ in range(6):
        for p, book, chosen in zip(parts, books, assign()[0]):
            for e in set(chosen.tolist()):
                book[e] = p[chosen == e].sum(axis=0) // (chosen == e).sum()
    chosen, errors = assign()
    by_label = Counter()
    for row, error in zip(rows, errors.tolist()):
        by_label[row[1]] += error
    return {(r[0], r[1], bytes(c[i] for c in chosen), int(errors[i]), by_label[r[1]]) for i, r in enumerate(rows)}, books


def test_vector_codes_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    rows = [(i, None if i % 7 == 0 else i % 3, rng.normal(size=16).round(1).tolist()) for i in range(400)]
    rows += [(400 + i, 1, rows[3][2]) for i in range(200)]
    odd = [(900, 1, None), (901, 1, [1.0] * 15 + [None]), (902, 1, [math.nan] * 16), (903, None, [math.inf] + [0.0] * 15), (904, 2, []), (905, 2, [1.0])]
    schema = "vec_id long, label int, embedding array<double>"
    for table in (rows + odd, rows[:5]):
        vectors = spark.createDataFrame(table, schema).withColumns({"code": F.lit("x"), "id": F.lit(0)})
        encoded, books = encode_vectors(vectors)
        expected, expected_books = codes_by_hand([r for r in table if r[2] is None or len(r[2]) == 16])
        got = with_label_error(encoded).select("id", "label", "code", "error", "label_error").collect()
        assert {(r[0], r[1], bytes(r[2]), r[3], r[4]) for r in got} == expected and len(got) == len(expected)
        assert codebooks_digest(books) == codebooks_digest(expected_books)
    for table in ([], odd[:4]):
        encoded, books = encode_vectors(spark.createDataFrame(table, schema))
        assert with_label_error(encoded).collect() == books == []


def nearest_by_hand(rows, k):
    out = {}
    kept = [(i, np.array(v)) for i, v in rows if i is not None and v and all(x is not None and math.isfinite(x) for x in v) and any(v)]
    for q, v in kept:
        if q % 20 == 0:
            out[q] = [(i, s) for s, i in sorted((-float(x @ v), i) for i, x in kept if i != q)[:k]]
    return out


def test_vector_search_finds_true_neighbours_and_copies_in_order(spark, monkeypatch):
    monkeypatch.setattr(search, "SAMPLE_ROWS", 300)
    monkeypatch.setattr(search, "BLOCK_ROWS", 150)
    rng = np.random.default_rng(4)
    centers = rng.normal(size=(12, 24)) * 3
    rows = [(i, (centers[i % 12] + rng.normal(size=24)).tolist()) for i in range(3000)]
    rows += [(5000 + i, rows[0][1]) for i in range(900)]  # a hot vector
    odd = [(6000, None), (6020, [0.0] * 24), (6040, [math.nan] * 24), (6060, [None] * 24), (6080, []), (None, rows[1][1])]
    vectors = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumns({"id": F.lit("x"), "cell": F.lit(1)})
    got = {}
    for r in search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0, k=10).collect():
        got.setdefault(r["query"], {})[r["rank"]] = (r["id"], r["score"])
    expected = nearest_by_hand(rows + odd, 10)
    assert got.keys() == expected.keys() and all(sorted(g) == list(range(1, 11)) for g in got.values())
    hits = sum(len({i for i, _ in got[q].values()} & {i for i, _ in best}) for q, best in expected.items())
    assert hits >= 0.93 * 10 * len(expected)
    copies = [got[5000][r][0] for r in range(1, 11)]
    assert copies == [i for i, _ in expected[5000]]


def test_vector_search_on_few_rows_returns_all_others(spark):
    rows = [(i, [float(i), 1.0, -1.0]) for i in range(20, 25)] + [(40, [2.0, 2.0, 2.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = sorted((r["query"], r["rank"], r["id"], r["score"]) for r in search.nearest_vectors(vectors, F.col("vec_id") % 20 == 0).collect())
    assert got == sorted((q, r + 1, i, -s) for q, best in nearest_by_hand(rows, 20).items() for r, (i, s) in enumerate(best))
    assert search.nearest_vectors(vectors.limit(0), F.lit(True)).collect() == []
