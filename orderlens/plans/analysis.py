"""The whole satisfaction analysis in one run, from raw tables to stored reports.

Builds the order fact once, then writes every report (statistics, KPIs,
drivers, breakdowns, classifiers, regression, segments and rules) as its own
Parquet table under one output folder, and returns an index of the reports:
name, rows and location.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.config import new_table_path
from orderlens.plans import descriptive, modeling, quality, rules, segmentation

# Reports of a full analysis, in the order they are produced.
REPORTS = (
    ("cleaning_funnel", descriptive.cleaning_funnel),
    ("input_quality_audit", quality.input_quality_audit),
    ("describe_numeric", descriptive.describe_numeric),
    ("score_central_tendency", descriptive.score_central_tendency),
    ("kpi_panel", descriptive.kpi_panel),
    ("score_distribution", descriptive.score_distribution),
    ("score_by_lateness", descriptive.score_by_lateness),
    ("delivery_box_stats", descriptive.delivery_box_stats),
    ("correlation_matrix", descriptive.correlation_matrix),
    ("target_correlations", descriptive.target_correlations),
    ("top_categories", descriptive.top_categories),
    ("satisfaction_by_region", descriptive.satisfaction_by_region),
    ("problem_prevalence", descriptive.problem_prevalence),
    ("primary_reason_shares", descriptive.primary_reason_shares),
    ("classifier_comparison", modeling.classifier_comparison),
    ("best_model", modeling.best_model),
    ("best_model_confusion_matrix", modeling.best_model_confusion_matrix),
    ("best_model_report", modeling.best_model_report),
    ("fitted_model_evaluation", modeling.fitted_model_evaluation),
    ("overfit_gap", modeling.overfit_gap),
    ("score_regression_report", modeling.score_regression_report),
    ("coefficient_importance", modeling.coefficient_importance),
    ("customer_segmentation", segmentation.customer_segmentation),
    ("dissatisfaction_rules", rules.dissatisfaction_rules),
)


def satisfaction_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run every report of the analysis over ``data_dir`` and store them; returns their index."""
    root = new_table_path(spark, "satisfaction_analysis")
    index = []
    for name, job in REPORTS:
        path = f"{root}/{name}"
        job(spark, data_dir).write.mode("overwrite").parquet(path)
        index.append((name, spark.read.parquet(path).count(), path))
    return spark.createDataFrame(index, "report string, n_rows bigint, location string")
