"""Models and their building blocks against independent NumPy computations on small data."""

import math
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from orderlens.operators.describe import FEATURES
from orderlens.operators.fact import order_fact_from_tables
from orderlens.operators.features import Z_FEATURES, assign_folds, random_split, stratified_split, stratum_quotas
from orderlens.plans import modeling
from orderlens.sources.raw import RawTables


def _points(spark, n=400, seed=7, dup_every=9):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 6))
    x[::dup_every] = x[1]  # repeated points make distance ties
    x[:, 4] = np.round(x[:, 4])  # a coarse feature, more ties
    y = (x[:, 0] + 0.5 * rng.normal(size=n) < 0.3).astype(int)
    rows = [(f"{i:032x}", int(y[i]), float(x[i, 0] + 3), *map(float, x[i])) for i in range(n)]
    schema = "order_id string, is_satisfied int, review_score double, " + ", ".join(f"{c} double" for c in Z_FEATURES)
    return spark.createDataFrame(rows, schema), x, y


def test_stratified_split_sizes_and_determinism(spark):
    df, _, y = _points(spark, n=403)
    split = stratified_split(df)
    rows = {r.order_id: (r.is_satisfied, r.split) for r in split.collect()}
    n_test = sum(1 for _, s in rows.values() if s == "test")
    assert n_test == math.ceil(0.25 * 403)
    quotas = stratum_quotas({0: int((y == 0).sum()), 1: int((y == 1).sum())}, 0.25)
    for c in (0, 1):
        assert sum(1 for v in rows.values() if v == (c, "test")) == quotas[c]
    again = {r.order_id: (r.is_satisfied, r.split) for r in stratified_split(df.repartition(7)).collect()}
    assert again == rows


def test_random_split_size(spark):
    df, _, _ = _points(spark, n=101)
    assert random_split(df).filter(F.col("split") == "test").count() == math.ceil(0.25 * 101)


def test_folds_are_consecutive_runs(spark):
    df, _, y = _points(spark, n=203)
    folds = {r.order_id: r.fold for r in assign_folds(df).collect()}
    for c in (0, 1):
        ids = sorted(f"{i:032x}" for i in range(203) if y[i] == c)
        n = len(ids)
        base, extra = divmod(n, 5)
        sizes = [base + 1] * extra + [base] * (5 - extra)
        expected = [f for f, s in enumerate(sizes) for _ in range(s)]
        assert [folds[i] for i in ids] == expected


def _brute_silhouette(x, seg):
    d = np.sqrt(((x[:, None, :] - x[None, :, :]) ** 2).sum(axis=2))
    s = []
    for i in range(len(x)):
        own = seg == seg[i]
        if own.sum() <= 1:
            s.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        b = min(d[i, seg == c].mean() for c in set(seg) if c != seg[i])
        s.append(0.0 if max(a, b) == 0 else (b - a) / max(a, b))
    return float(np.mean(s))


def _rfm_points(spark, n=300, seed=11):
    rng = np.random.default_rng(seed)
    centers = np.array([[0, 0, 0], [4, 0, 0], [0, 4, 0], [0, 0, 4]], dtype=float)
    seg = rng.integers(0, 4, size=n)
    x = centers[seg] + rng.normal(scale=0.5, size=(n, 3))
    x[5] = x[6]  # identical points
    rows = [(f"p{i:04d}", int(seg[i]), *map(float, x[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "customer_unique_id string, segment int, z_recency double, z_frequency double, z_monetary double")
    return df, x, seg


def test_roc_curves_and_reports_of_fitted_models(spark, sf_medium):
    rows = modeling.fitted_model_evaluation(spark, sf_medium).collect()
    expected = {r["model"]: r for r in modeling.classifier_comparison(spark, sf_medium).collect()}
    sizes = set()
    for model, compared in expected.items():
        curve = sorted((r for r in rows if r["model"] == model), key=lambda r: -r["threshold"])
        assert (curve[0]["threshold"], curve[0]["n_true_pos"], curve[0]["n_false_pos"]) == (float("inf"), 0, 0)
        area = sum((b["fpr"] - a["fpr"]) * (a["tpr"] + b["tpr"]) / 2 for a, b in zip(curve, curve[1:], strict=False))
        assert abs(area - compared["auc"]) < 1e-9
        sizes.add((curve[-1]["n_true_pos"], curve[-1]["n_false_pos"]))
    assert len(sizes) == 1
    best = expected[modeling.best_model(spark, sf_medium).first()["model"]]
    cells = {(r["actual"], r["predicted"]): r["n"] for r in modeling.best_model_confusion_matrix(spark, sf_medium).collect()}
    assert abs((cells[1, 1] + cells[0, 0]) / sum(cells.values()) - best["accuracy"]) < 1e-12
    report = {r["name"]: r for r in modeling.best_model_report(spark, sf_medium).collect()}
    assert abs(report["1"]["f1"] - best["f1"]) < 1e-12


def test_risk_of_unreviewed_orders(spark, sf_medium):
    from orderlens.plans.context import run_for

    risk = {r.order_id: r.risk for r in modeling.unreviewed_order_risk(spark, sf_medium).collect()}
    run = run_for(spark, sf_medium)
    fact, tables = run.order_fact(), run.tables
    reviewed = {r.order_id for r in tables.reviews.select("order_id").collect()}
    # the same orders, found by giving every unreviewed one a review
    given = tables.reviews.unionByName(
        tables.orders.select("order_id", F.lit(5).alias("review_score")), allowMissingColumns=True
    )
    everyone = order_fact_from_tables(RawTables({**tables.tables, "order_reviews": given})).toPandas()
    expected = everyone[~everyone.order_id.isin(reviewed)]
    assert set(risk) == set(expected.order_id) and len(risk) > 0
    known = fact.toPandas()
    z = [((t[list(FEATURES)].astype(float) - known[list(FEATURES)].astype(float).mean()) / known[list(FEATURES)].astype(float).std(ddof=0)).fillna(0).to_numpy()
         for t in (known, expected)]
    y = known.is_satisfied.to_numpy()
    x = np.column_stack([z[0], np.ones(len(y))])
    beta = np.zeros(7)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag([1.0] * 6 + [0]), x.T @ (p - y) + np.append(beta[:6], 0))
        beta = beta - step
    exp = 1 / (1 + np.exp(z[1] @ beta[:6] + beta[6]))
    assert np.allclose([risk[i] for i in expected.order_id], exp, atol=1e-8)


def test_splits_and_folds_shuffle_no_rows(spark):
    df, _, _ = _points(spark, n=60)
    for out in (stratified_split(df), random_split(df), assign_folds(df)):
        assert "Exchange" not in out._jdf.queryExecution().executedPlan().toString()
