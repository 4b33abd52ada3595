"""Approximate statistics stay within their stated bounds of the exact values."""

import os

import numpy as np
from pyspark.sql import functions as F

from orderlens.operators.describe import DESCRIBED_COLUMNS, approx_describe_numeric
from orderlens.operators.fact import order_fact_from_tables
from orderlens.sources.raw import load_tables
from tests.conftest import data_root


def _tables(spark):
    return load_tables(spark, os.path.join(data_root(), "sf0.01"))


def test_sketch_quartiles_are_values_with_close_ranks(spark):
    fact = order_fact_from_tables(_tables(spark)).cache()
    got = {r.column_name: r for r in approx_describe_numeric(fact).collect()}
    for c in DESCRIBED_COLUMNS:
        vals = np.sort(np.array([r[0] for r in fact.select(F.col(c).cast("double")).collect() if r[0] is not None]))
        n = len(vals)
        row = got[c]
        assert row.n == n and row.min == vals[0] and row.max == vals[-1]
        assert row.min <= row.q1 <= row.median <= row.q3 <= row.max
        for p, q in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert q in set(vals)
            lo, hi = np.searchsorted(vals, q, "left"), np.searchsorted(vals, q, "right")
            assert lo - 0.01 * n <= p * n <= hi + 0.01 * n
    fact.unpersist()
