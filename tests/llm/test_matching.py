"""Benchmark passages and near-duplicates against brute force, on made-up texts."""

import random

import numpy as np
from pyspark.sql import functions as F

from orderlens.llm import near_duplicates
from orderlens.llm.decontamination import find_benchmark_passages
from orderlens.llm.near_duplicates import first_of_groups, group_near_duplicates, overlap, shingles, signatures
from orderlens.llm.text import ascii_words, plain_words


def words(seed: int, n: int, size: int = 400) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def test_benchmark_passages_equal_brute_force_in_one_and_several_passes(spark):
    items = [(i, " ".join(words(i, n, 6))) for i, n in enumerate([30, 12, 10, 3, 1, 0, 25])] + [(7, None), (1, "W1, w2"), (None, "lone words here")]
    texts = [None, "", "w1", "W1-W2 x", "lone WORDS here!", *(" ".join(words(50 + i, 200, 6)) for i in range(8))]
    texts += [" ".join(words(99, 40) + words(0, 30, 6)[5:25] + words(98, 40))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = [
        (item, w[k : k + 10]) for item, text in items for w in [ascii_words((text or "").encode())] if w for k in range(max(1, len(w) - 9))
    ]
    for block in (200_000, 7):
        got = {r["doc_id"]: r for r in find_benchmark_passages(docs, benchmark, [F.col("doc_id")], block_words=block).collect()}
        for i, text in enumerate(texts):
            own, hit, found = ascii_words((text or "").encode()), set(), set()
            for item, window in windows:
                for k in range(len(own) - len(window) + 1):
                    if own[k : k + len(window)] == window:
                        hit |= set(range(k, k + len(window)))
                        found |= {item} - {None}
            assert (got[i]["n_words"], got[i]["n_hit"], got[i]["items"]) == (len(own), len(hit), sorted(found)), (block, text)


def test_signatures_estimate_the_weighted_similarity():
    text = [w.encode() for w in words(1, 400, 4)]  # many windows occur more than once
    other = [b"new" if i % 45 == 0 else w for i, w in enumerate(text)]
    a, b = shingles(text), shingles(other)
    estimates = []
    for salt in range(80):
        x, y = signatures([a ^ np.uint64(salt * 7919), b ^ np.uint64(salt * 7919)])
        estimates.append((x == y).mean())
    assert abs(np.mean(estimates) - overlap(a, b)) < 0.02


def test_groups_equal_brute_force(spark):
    rng = random.Random(2)
    rows = []
    for base in range(12):
        text = words(base, 120)
        for copy in range(rng.choice([1, 2, 6])):
            edited = list(text)
            for _ in range(copy):
                edited[rng.randrange(120)] = "changed"
            rows.append((len(rows), " ".join(edited)))
    rows += [(500, rows[0][1].upper()), (501, None), (502, ""), (503, "  "), (504, "a b"), (505, "A, b"), (506, "a c"), (507, "spam " * 300), (508, "spam " * 290)]
    docs = spark.createDataFrame([*rows, rows[3]], "doc_id long, text string")
    sets = {i: shingles(plain_words(t or "")) for i, t in rows}
    root = {i: i for i in sets}
    for _ in rows:
        for i in sets:
            for j in sets:
                if len(sets[i]) and len(sets[j]) and overlap(sets[i], sets[j]) >= 0.8:
                    root[i] = root[j] = min(root[i], root[j])
    got = group_near_duplicates(docs).collect()
    assert len(got) == len(rows) + 1
    assert {r["doc_id"]: r["group_id"] for r in got} == root
    first = [r["doc_id"] for r in first_of_groups(docs).collect()]
    assert sorted(first) == sorted(i for i in root if root[i] == i)


def test_every_link_of_a_large_group_is_found(spark, monkeypatch):
    """Texts with a long passage in common, a few of which are near-duplicates, in blocks smaller than the group."""
    common = words(7, 150, 4000)
    texts = [[*common, *words(1000 + i, 30, 4000)] for i in range(150)]
    for i in range(0, 30, 2):
        texts[i + 1] = [*texts[i][:-6], *words(5000 + i, 6, 4000)]
    texts += [[*texts[0][:k], "changed", *texts[0][k + 1 :]] for k in range(20, 40)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    sets = [shingles(plain_words(" ".join(t))) for t in texts]
    near = {(i, j) for i in range(len(sets)) for j in range(len(sets)) if i != j and overlap(sets[i], sets[j]) >= 0.8}
    root = list(range(len(sets)))
    for _ in range(3):
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    monkeypatch.setattr(near_duplicates, "_SKETCHES", 40)
    monkeypatch.setattr(near_duplicates, "_TEXTS", 40)
    got = {r["doc_id"]: (r["group_id"], r["n_links"]) for r in group_near_duplicates(docs).collect()}
    assert got == {i: (root[i], sum(a == i for a, _ in near)) for i in range(len(sets))}


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert group_near_duplicates(docs).count() == 0
    assert find_benchmark_passages(docs, docs.withColumnRenamed("doc_id", "item_id"), [F.col("doc_id")]).count() == 0
