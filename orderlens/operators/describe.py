"""Descriptive statistics, the KPI panel and correlations over the order fact.

Every report here is one aggregation (or one per group) over the fact, so
Spark computes partial aggregates per task and merges them; exact quantiles
hold one counter per distinct value, which stays small for days, scores and
money in cents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import bounded_broadcast
from orderlens.functions.stats import flag, pct_of, safe_corr

DESCRIBED_COLUMNS = ("review_score", "delivery_days", "freight_total", "price_total")
FEATURES = ("delivery_days", "delay_days", "freight_total", "price_total", "n_items", "installments")
CORRELATED_COLUMNS = ("review_score",) + FEATURES
QUARTILES = (0.25, 0.5, 0.75)


def _stack(rows: list[F.Column]) -> F.Column:
    return F.inline(F.array(*rows))


def describe_numeric(fact: DataFrame, cols=DESCRIBED_COLUMNS, digits: int = 2) -> DataFrame:
    """Count, mean, sample deviation, min, exact quartiles and max per column, rounded half to even."""
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES])).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = fact.agg(*aggs)

    def r(v):
        return F.bround(v, digits)

    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            r(F.col(f"{c}__mean")).alias("mean"),
            r(F.col(f"{c}__std")).alias("std"),
            r(F.col(f"{c}__min")).alias("min"),
            r(F.col(f"{c}__q")[0]).alias("q1"),
            r(F.col(f"{c}__q")[1]).alias("median"),
            r(F.col(f"{c}__q")[2]).alias("q3"),
            r(F.col(f"{c}__max")).alias("max"),
        )
        for c in cols
    ]
    return wide.select(_stack(rows))


def approx_describe_numeric(fact: DataFrame, cols=DESCRIBED_COLUMNS, accuracy: int = 10_000) -> DataFrame:
    """As :func:`describe_numeric` but unrounded, with sketch-based quartiles.

    Counts, means, deviations and extremes are exact. Quartiles come from
    ``percentile_approx`` with relative rank error about ``1 / accuracy``, in
    memory independent of the number of distinct values.
    """
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"{c}__n"),
            F.avg(x).alias(f"{c}__mean"),
            F.stddev_samp(x).alias(f"{c}__std"),
            F.min(x).alias(f"{c}__min"),
            F.percentile_approx(x, [float(q) for q in QUARTILES], accuracy).alias(f"{c}__q"),
            F.max(x).alias(f"{c}__max"),
        ]
    wide = fact.agg(*aggs)
    rows = [
        F.struct(
            F.lit(c).alias("column_name"),
            F.col(f"{c}__n").alias("n"),
            F.col(f"{c}__mean").alias("mean"),
            F.col(f"{c}__std").alias("std"),
            F.col(f"{c}__min").alias("min"),
            F.col(f"{c}__q")[0].alias("q1"),
            F.col(f"{c}__q")[1].alias("median"),
            F.col(f"{c}__q")[2].alias("q3"),
            F.col(f"{c}__max").alias("max"),
        )
        for c in cols
    ]
    return wide.select(_stack(rows))


def central_tendency(fact: DataFrame, col: str = "review_score") -> DataFrame:
    """Mean, exact median, mode (smallest of ties) and sample deviation of one column."""
    x = F.col(col).cast("double")
    return fact.agg(
        F.avg(x).alias("mean"),
        F.median(x).alias("median"),
        F.mode(x, True).alias("mode"),
        F.stddev_samp(x).alias("std"),
    )


def kpi_panel(fact: DataFrame, focus_region: str = "Southeast") -> DataFrame:
    """The 24 satisfaction and delivery indicators as one row (one fused aggregation)."""
    late = F.col("is_late") == 1
    on_time = F.col("is_late") == 0
    return fact.agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("price_total").cast("decimal(32,2)").alias("revenue"),
        F.avg(F.col("price_total").cast("double")).alias("avg_ticket"),
        F.avg("review_score").alias("avg_score"),
        pct_of("is_satisfied").alias("satisfied_pct"),
        pct_of("is_late").alias("late_pct"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("freight_total").cast("double")).alias("avg_freight"),
        F.avg("n_items").alias("avg_items"),
        F.avg("installments").alias("avg_installments"),
        pct_of("is_installment").alias("installment_pct"),
        F.avg(F.when(late, F.col("review_score"))).alias("avg_score_late"),
        F.avg(F.when(on_time, F.col("review_score"))).alias("avg_score_on_time"),
        (F.avg(F.when(late, F.col("is_satisfied"))) * 100.0).alias("satisfied_late_pct"),
        (F.avg(F.when(on_time, F.col("is_satisfied"))) * 100.0).alias("satisfied_on_time_pct"),
        F.count_distinct("category").alias("n_categories"),
        F.mode("category", True).alias("top_category"),
        F.count_distinct("customer_state").alias("n_states"),
        F.mode("region", True).alias("top_region"),
        safe_corr(F.col("delay_days").cast("double"), F.col("review_score")).alias("delay_score_corr"),
        pct_of(flag(F.col("payment_type") == "credit_card")).alias("credit_card_pct"),
        F.max("delivery_days").alias("max_delivery_days"),
        F.stddev_samp("review_score").alias("score_std"),
        F.avg(F.when(F.col("region") == focus_region, F.col("review_score"))).alias("avg_score_focus_region"),
    )


def score_distribution(fact: DataFrame) -> DataFrame:
    """Orders per non-null review score."""
    return (
        fact.filter(F.col("review_score").isNotNull())
        .groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


def satisfaction_stats(*extra: F.Column) -> list[F.Column]:
    """Order count, mean score and share satisfied of a group, plus ``extra`` aggregates."""
    return [
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("review_score").alias("avg_score"),
        pct_of("is_satisfied").alias("satisfied_pct"),
        *extra,
    ]


def score_by_lateness(fact: DataFrame) -> DataFrame:
    """The headline comparison: orders, mean score and share satisfied, late against on time."""
    return fact.groupBy("is_late").agg(*satisfaction_stats())


def delivery_box_stats(fact: DataFrame, by: str = "is_satisfied", col: str = "delivery_days") -> DataFrame:
    """Box-plot figures per group: exact quartiles, 1.5-IQR whiskers and outlier count."""
    x = F.col(col).cast("double")
    quartiles = fact.groupBy(by).agg(
        F.percentile(x, F.array(*[F.lit(q) for q in QUARTILES])).alias("_q")
    ).select(
        by,
        F.col("_q")[0].alias("q1"),
        F.col("_q")[1].alias("median"),
        F.col("_q")[2].alias("q3"),
    ).withColumn("_lo", F.col("q1") - 1.5 * (F.col("q3") - F.col("q1"))).withColumn(
        "_hi", F.col("q3") + 1.5 * (F.col("q3") - F.col("q1"))
    )
    groups = bounded_broadcast(quartiles)
    joined = fact.select(by, x.alias("_x")).join(groups, by)
    inside = (F.col("_x") >= F.col("_lo")) & (F.col("_x") <= F.col("_hi"))
    return joined.groupBy(by, "q1", "median", "q3").agg(
        F.min(F.when(inside, F.col("_x"))).alias("whisker_lo"),
        F.max(F.when(inside, F.col("_x"))).alias("whisker_hi"),
        F.count_if(F.col("_x").isNotNull() & ~inside).alias("n_outliers"),
    )


def correlation_matrix(fact: DataFrame, cols=CORRELATED_COLUMNS) -> DataFrame:
    """Pearson r of every ordered pair of ``cols`` (pairwise complete rows), in long form."""
    xs = {c: F.col(c).cast("double") for c in cols}
    aggs = []
    for i, a in enumerate(cols):
        aggs.append(F.var_pop(xs[a]).alias(f"v__{a}"))
        for b in cols[i + 1:]:
            aggs.append(safe_corr(xs[a], xs[b]).alias(f"r__{a}__{b}"))
    wide = fact.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                r = F.when(F.col(f"v__{a}") > 0, F.lit(1.0))
            else:
                lo, hi = (a, b) if i < j else (b, a)
                r = F.col(f"r__{lo}__{hi}")
            rows.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return wide.select(_stack(rows))


def target_correlations(corr: DataFrame, target: str = "review_score", features=FEATURES) -> DataFrame:
    """Rank features by |r| with the target (largest first, NULL last, ties by name)."""
    picked = corr.filter((F.col("col_b") == target) & F.col("col_a").isin(*features)).select(
        F.col("col_a").alias("feature"), "r", F.abs("r").alias("abs_r")
    )
    w = Window.orderBy(F.col("abs_r").desc_nulls_last(), F.col("feature"))
    return picked.select(F.row_number().over(w).cast("int").alias("rank"), "feature", "r", "abs_r")
