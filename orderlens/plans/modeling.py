"""Modelling jobs: scaling, splits, classifiers and their evaluation, the score regression.

The evaluators also run on stand-in scores derived from the fact by a fixed
formula, so their results can be checked exactly without any model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.config import new_table_path, table_path, write_table
from orderlens.operators import backtest, classifiers, evaluation, regression
from orderlens.operators.fact import unreviewed_fact
from orderlens.operators.features import Z_FEATURES
from orderlens.operators.features import standardize_features as standardized
from orderlens.plans.context import run_for, stored_fact


def _model_input(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_for(spark, data_dir).model_input()


def _stand_in(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.stand_in_scores(stored_fact(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accuracy, precision, recall and F1 of the stand-in scores."""
    return evaluation.binary_metrics(_stand_in(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the stand-in scores."""
    return evaluation.roc_auc(_stand_in(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of the stand-in scores."""
    return evaluation.roc_curve(_stand_in(spark, data_dir))


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts of the stand-in predictions."""
    return evaluation.confusion_matrix(_stand_in(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report of the stand-in predictions."""
    return evaluation.classification_report(_stand_in(spark, data_dir))


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """R² and mean absolute error of the stand-in score predictions."""
    return evaluation.regression_metrics(evaluation.stand_in_score_predictions(stored_fact(spark, data_dir)))


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features as z-scores fitted on every fact row."""
    return _model_input(spark, data_dir).select("order_id", "is_satisfied", "review_score", *Z_FEATURES)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 75/25 split keeping the satisfied share."""
    return _model_input(spark, data_dir).select("order_id", "is_satisfied", "split")


def random_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact 75/25 split of the scored orders for the regression."""
    return (
        _model_input(spark, data_dir)
        .filter(F.col("score_split").isNotNull())
        .select("order_id", "review_score", F.col("score_split").alias("split"))
    )


def _split_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    mi = _model_input(spark, data_dir)
    return classifiers.score(model, mi.filter(F.col("split") == "train"), mi.filter(F.col("split") == "test"))


def logistic_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of the L2 logistic regression trained on the train split."""
    return _split_scores(spark, data_dir, "logistic")


def tree_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row scores of the depth-5 tree trained on the train split."""
    return _split_scores(spark, data_dir, "tree")


def knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-row votes of the 15 nearest training orders."""
    return _split_scores(spark, data_dir, "knn")


def cross_validated_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validated F1 of the logistic and nearest-neighbour classifiers."""
    mi = _model_input(spark, data_dir)
    rows = [(m, float(classifiers.cross_validated_f1(mi, m))) for m in ("logistic", "knn")]
    return spark.createDataFrame(rows, "model string, f1_cv double")


COMPARISON_SCHEMA = (
    "model string, position int, accuracy double, precision double, recall double, "
    "f1 double, auc double, f1_cv double"
)


def _comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    run = run_for(spark, data_dir)
    cached = getattr(run, "comparison_path", None)
    if cached is None:
        rows = classifiers.compare_classifiers(run.model_input())
        df = spark.createDataFrame([tuple(r[c] for c in (
            "model", "position", "accuracy", "precision", "recall", "f1", "auc", "f1_cv")) for r in rows],
            COMPARISON_SCHEMA)
        cached = new_table_path(spark, "classifier_comparison")
        write_table(df.coalesce(1), cached)
        run.comparison_path = cached
    return spark.read.parquet(cached)


def classifier_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test metrics and cross-validated F1 of the three classifiers on one split."""
    return _comparison(spark, data_dir)


def best_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The classifier with the highest test F1 (ties to the first declared)."""
    return _comparison(spark, data_dir).orderBy(F.col("f1").desc(), "position").limit(1).select("model", "f1", "auc")


def _stored_scores(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    """A classifier's test-row scores, computed once per run."""
    run = run_for(spark, data_dir)
    if model not in run.score_paths:
        path = new_table_path(spark, f"{model}_scores")
        write_table(_split_scores(spark, data_dir, model), path)
        run.score_paths[model] = path
    return spark.read.parquet(run.score_paths[model])


def best_model_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Actual against predicted satisfaction of the test orders under the best model."""
    return evaluation.confusion_matrix(_stored_scores(spark, data_dir, best_model(spark, data_dir).first()["model"]))


def best_model_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision, recall and F1 per class of the test orders under the best model."""
    return evaluation.classification_report(_stored_scores(spark, data_dir, best_model(spark, data_dir).first()["model"]))


def fitted_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC curve of each fitted classifier on the test orders.

    Writes the best model's confusion matrix and per-class report as tables
    of those names under ``fitted_models`` in the application's folder.
    """
    for name, report in (("confusion_matrix", best_model_confusion_matrix), ("classification_report", best_model_report)):
        write_table(report(spark, data_dir).coalesce(1), table_path(spark, "fitted_models", name))
    curves = [
        evaluation.roc_points(_stored_scores(spark, data_dir, m)).select(F.lit(m).alias("model"), "*") for m in classifiers.MODELS
    ]
    return curves[0].unionByName(curves[1]).unionByName(curves[2])


def overfit_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train against test accuracy of the best model."""
    best = best_model(spark, data_dir).first()
    comp = _comparison(spark, data_dir).filter(F.col("model") == best["model"]).first()
    train_acc = classifiers.train_accuracy(_model_input(spark, data_dir), best["model"])
    test_acc = comp["accuracy"]
    return spark.createDataFrame(
        [(best["model"], float(train_acc), float(test_acc), abs(float(train_acc) - float(test_acc)))],
        "model string, train_accuracy double, test_accuracy double, gap double",
    )


def _score_regression(spark: SparkSession, data_dir: str):
    mi = _model_input(spark, data_dir).filter(F.col("score_split").isNotNull())
    model = regression.fit_score_regression(mi.filter(F.col("score_split") == "train"))
    return model, mi


def score_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares score predictions for the test rows of the random split."""
    model, mi = _score_regression(spark, data_dir)
    return regression.score_predictions(model, mi.filter(F.col("score_split") == "test"))


def coefficient_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The score regression's coefficients ranked by absolute size."""
    model, _ = _score_regression(spark, data_dir)
    return regression.coefficient_importance(spark, model)


def score_regression_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test R² and MAE of the score regression; writes the coefficient ranking beside it."""
    model, mi = _score_regression(spark, data_dir)
    write_table(regression.coefficient_importance(spark, model).coalesce(1),
                new_table_path(spark, "coefficient_importance"))
    pred = regression.score_predictions(model, mi.filter(F.col("score_split") == "test"))
    m = evaluation.regression_metrics(pred)
    counts = mi.agg(
        F.count_if(F.col("score_split") == "train").alias("n_train"),
        F.count_if(F.col("score_split") == "test").alias("n_test"),
    )
    return m.select("r2", "mae", *[counts.select(c).scalar().alias(c) for c in ("n_train", "n_test")])


def approx_knn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nearest-neighbour votes from an inverted-file index over the training rows."""
    from orderlens.operators.knn import approx_knn_vote

    mi = _model_input(spark, data_dir)
    return approx_knn_vote(mi.filter(F.col("split") == "train"), mi.filter(F.col("split") == "test"), Z_FEATURES)


def unreviewed_order_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders without a review, with the predicted probability that their buyer is dissatisfied.

    The logistic regression is fitted on every reviewed order. Without both
    satisfied and dissatisfied ones there is nothing to learn from, and no row.
    """
    fact = stored_fact(spark, data_dir)
    if fact.select("is_satisfied").distinct().count() < 2:
        return spark.createDataFrame([], "order_id string, risk double")
    w, b = classifiers.fit_logistic(standardized(fact))
    orders = standardized(unreviewed_fact(run_for(spark, data_dir).tables), fit_on=fact)
    # The chance of dissatisfaction is that of satisfaction under the opposite weights.
    return orders.select("order_id", classifiers.logistic_probability(-w, -b).alias("risk"))


def monthly_model_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well models trained on earlier deliveries predict each month's satisfaction."""
    return backtest.monthly_model_backtest(stored_fact(spark, data_dir))
