"""Can dissatisfaction be predicted? A model for every month, trained on earlier deliveries only.

The models of all months are fitted side by side. Each Newton step is one
pass over the orders, in which a partition returns its gradient and Hessian
sums for every month's model, so the number of jobs does not grow with the
months.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import evenly_partitioned
from orderlens.operators.describe import FEATURES
from orderlens.operators.ranking import descending_running_totals

RESULT = "month date, n_train bigint, n_test bigint, predicted_pct double, satisfied_pct double, auc double"


def _past(months: list) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of all rows before each month: the means and deviations of the features, and the rows by outcome."""
    size = np.zeros(len(FEATURES))
    mean, squares = np.zeros_like(size), np.zeros_like(size)
    means, deviations, outcomes, seen = [], [], [], np.zeros(2, np.int64)
    for row in months:
        deviation = np.sqrt(squares / np.maximum(size, 1))
        means.append(mean.copy())
        deviations.append(np.where(deviation > 0, deviation, 1.0))
        outcomes.append(seen.copy())
        n = np.array([row[f"n_{c}"] for c in FEATURES], float)
        new_mean = np.array([row[f"m_{c}"] or 0.0 for c in FEATURES])
        new_squares = n * np.array([row[f"v_{c}"] or 0.0 for c in FEATURES])
        total = np.maximum(size + n, 1)
        squares += new_squares + (new_mean - mean) ** 2 * size * n / total
        mean += (new_mean - mean) * n / total
        size += n
        seen += [row["dissatisfied"], row["satisfied"]]
    return np.array(means), np.array(deviations), np.array(outcomes)


def _scaled(pdf: pd.DataFrame, mean: np.ndarray, deviation: np.ndarray) -> np.ndarray:
    """A column of ones and the scaled features; a missing value counts as the mean."""
    z = (pdf[list(FEATURES)].to_numpy(np.float64) - mean) / deviation
    return np.column_stack([np.ones(len(pdf)), np.nan_to_num(z, nan=0.0)])


def _fit(data: DataFrame, models: dict[int, tuple], l2: float, max_steps: int, tolerance: float) -> dict[int, np.ndarray]:
    """Intercept and weights of each model; model k learns from the rows of months before k."""
    d = len(FEATURES) + 1
    penalty = np.append(0.0, np.full(d - 1, l2))
    beta = {k: np.zeros(d) for k in models}
    open_models = set(models)
    for _ in range(max_steps):
        if not open_models:
            break
        current = {k: beta[k] for k in open_models}

        def sums(batches: Iterable[pd.DataFrame], current: dict = current) -> Iterator[pd.DataFrame]:
            g = {k: np.zeros(d) for k in current}
            h = {k: np.zeros((d, d)) for k in current}
            for pdf in batches:
                at = pdf["at"].to_numpy()
                for k, b in current.items():
                    rows = pdf[at < k]
                    if len(rows):
                        x = _scaled(rows, *models[k])
                        p = 1 / (1 + np.exp(-(x @ b)))
                        g[k] += x.T @ (p - rows["is_satisfied"].to_numpy(np.float64))
                        h[k] += (x * (p * (1 - p))[:, None]).T @ x
            yield pd.DataFrame({"model": list(g), "g": [v.tolist() for v in g.values()], "h": [v.ravel().tolist() for v in h.values()]})

        g = {k: penalty * beta[k] for k in open_models}
        h = {k: np.diag(penalty) for k in open_models}
        for part in data.mapInPandas(sums, "model int, g array<double>, h array<double>").toLocalIterator():
            g[part["model"]] = g[part["model"]] + np.array(part["g"])
            h[part["model"]] = h[part["model"]] + np.array(part["h"]).reshape(d, d)
        for k in list(open_models):
            step = np.linalg.lstsq(h[k], g[k], rcond=None)[0]
            beta[k] = beta[k] - step
            if np.max(np.abs(step)) < tolerance * max(1.0, np.max(np.abs(beta[k]))):
                open_models.discard(k)
    return beta


def monthly_model_backtest(fact: DataFrame, l2: float = 1.0, max_steps: int = 100, tolerance: float = 1e-12) -> DataFrame:
    """Per delivery month: how well a logistic regression on all earlier deliveries predicts satisfaction.

    Features are scaled by the earlier deliveries alone. A month whose past
    lacks satisfied or dissatisfied orders has no row. ``auc`` is null when
    the month itself lacks either.
    """
    spark = fact.sparkSession
    month = F.trunc(F.to_date("delivered_ts"), "month").alias("month")
    rows = fact.select(month, "is_satisfied", *[F.col(c).cast("double").alias(c) for c in FEATURES])
    months = rows.groupBy("month").agg(
        F.count_if(F.col("is_satisfied") == 1).alias("satisfied"), F.count_if(F.col("is_satisfied") == 0).alias("dissatisfied"),
        *[f(c).alias(f"{name}_{c}") for c in FEATURES for name, f in (("n", F.count), ("m", F.avg), ("v", F.var_pop))],
    ).orderBy("month").collect()  # one row for each calendar month
    if not months:
        return spark.createDataFrame([], RESULT)
    means, deviations, outcomes = _past(months)
    models = {k: (means[k], deviations[k]) for k in range(len(months)) if outcomes[k].min() > 0}
    if not models:
        return spark.createDataFrame([], RESULT)
    numbers = F.create_map(*[F.lit(v) for k, row in enumerate(months) for v in (row["month"], k)])
    data = evenly_partitioned(rows.select(numbers[F.col("month")].alias("at"), "is_satisfied", *FEATURES)).cache()
    try:
        beta = _fit(data, models, l2, max_steps, tolerance)
    finally:
        data.unpersist()
    fitted = spark.createDataFrame(
        [(months[k]["month"], int(outcomes[k].sum()), *[v.tolist() for v in (*models[k], beta[k])]) for k in models],
        "month date, n_train bigint, mean array<double>, deviation array<double>, beta array<double>",
    )
    terms = [
        F.coalesce((F.col(c) - F.col("mean")[j]) / F.col("deviation")[j], F.lit(0.0)) * F.col("beta")[j + 1] for j, c in enumerate(FEATURES)
    ]
    probability = 1 / (1 + F.exp(-sum(terms, F.col("beta")[0])))
    scored = rows.join(F.broadcast(fitted), "month").groupBy("month", "n_train", probability.alias("p")).agg(
        F.count_if(F.col("is_satisfied") == 1).alias("pos"), F.count_if(F.col("is_satisfied") == 0).alias("neg")
    )
    ranked = descending_running_totals(scored, "p", ["neg"], within=["month"])
    pos, neg, n = F.sum("pos"), F.sum("neg"), F.sum(F.col("pos") + F.col("neg"))
    # A satisfied order beats the dissatisfied ones of lower probability, and half of those of its own.
    lost = F.sum(F.col("pos") * (F.col("neg_ge") - F.col("neg") * 0.5))
    return ranked.groupBy("month").agg(
        F.first("n_train").alias("n_train"), n.alias("n_test"),
        (F.sum(F.col("p") * (F.col("pos") + F.col("neg"))) * 100.0 / n).alias("predicted_pct"), (pos * 100.0 / n).alias("satisfied_pct"),
        (1 - F.try_divide(lost, pos.cast("double") * neg)).alias("auc"),
    )
