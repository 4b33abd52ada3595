"""Evaluators and rule mining against brute-force computations on small rows."""

import itertools
import math

import numpy as np
from orderlens.operators.ranking import descending_running_totals


def _scored(spark, n=500, seed=5):
    rng = np.random.default_rng(seed)
    label = rng.integers(0, 2, size=n)
    prob = np.round(np.clip(0.3 * label + rng.uniform(size=n) * 0.7, 0, 1), 1)  # coarse: many ties
    rows = [(f"o{i}", int(label[i]), float(prob[i]), int(prob[i] > 0.5)) for i in range(n)]
    return spark.createDataFrame(rows, "order_id string, label int, probability double, prediction int"), label, prob


def _baskets(spark, n=400, seed=9):
    rng = np.random.default_rng(seed)
    names = ["dissatisfied", "high_freight", "high_price", "installments", "late", "slow_delivery"]
    rows = []
    for i in range(n):
        items = sorted(x for j, x in enumerate(names) if rng.uniform() < 0.15 + 0.1 * j)
        rows.append((f"o{i}", items))
    return spark.createDataFrame(rows, "order_id string, items array<string>"), [set(r[1]) for r in rows], names


def test_running_totals_in_one_and_in_many_ranges(spark):
    values = [(0.5 + i * 1e-7, 1 + i % 3, i % 2) for i in range(1000)] + [(0.0, 4, 0), (1.0, 0, 9)]  # most in a narrow range
    counts = spark.createDataFrame(values, "v double, pos long, neg long")
    expected = {v: (sum(p for w, p, _ in values if w >= v), sum(n for w, _, n in values if w >= v)) for v, *_ in values}
    for rows in (500_000, 50):
        got = descending_running_totals(counts, "v", ["pos", "neg"], rows).collect()
        assert {r["v"]: (r["pos_ge"], r["neg_ge"]) for r in got} == expected
