"""Jobs over the stored order fact: fact build, statistics, KPIs, drivers and breakdowns.

Every job takes a Spark session and the folder holding the raw tables and
returns a DataFrame. The order fact is built and stored once per run and
read back by the later jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlens.operators import breakdowns, comments, describe, drivers, fact as fact_ops
from orderlens.operators import promises, rollups
from orderlens.plans.context import run_for, stored_fact
from orderlens.sources.raw import raw_ingest as _raw_ingest


def raw_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and declared columns of each raw table, read with its schema."""
    run_for(spark, data_dir)
    return _raw_ingest(spark, data_dir)


def parse_order_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every order with its five dates parsed and the count of unreadable ones."""
    return fact_ops.parse_order_dates(run_for(spark, data_dir).tables.orders)


def delivered_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that reached the buyer, with their parsed dates."""
    return fact_ops.delivered_orders(run_for(spark, data_dir).tables.orders)


def review_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One rounded mean review score per reviewed order."""
    return rollups.review_rollup(run_for(spark, data_dir).tables.reviews)


def item_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: item totals, item count and first product."""
    return rollups.item_rollup(run_for(spark, data_dir).tables.items)


def payment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: total paid, largest instalment count and first payment type."""
    return rollups.payment_rollup(run_for(spark, data_dir).tables.payments)


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Display category of every product."""
    t = run_for(spark, data_dir).tables
    return fact_ops.product_categories(t.products, t.category_names)


def order_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored order fact: one row per delivered, reviewed order."""
    return stored_fact(spark, data_dir)


def cleaning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders left after each cleaning stage."""
    run = run_for(spark, data_dir)
    return fact_ops.cleaning_funnel(run.tables, run.order_fact())


def fact_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first five fact rows by order id."""
    return fact_ops.fact_preview(stored_fact(spark, data_dir))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, deviation, extremes and exact quartiles of score, delivery days, freight and price."""
    return describe.describe_numeric(stored_fact(spark, data_dir))


def approx_describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """The same summary with sketch-based quartiles and exact counts, means and extremes."""
    return describe.approx_describe_numeric(stored_fact(spark, data_dir))


def score_central_tendency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, median, mode and standard deviation of the review score."""
    return describe.central_tendency(stored_fact(spark, data_dir))


def kpi_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 24 satisfaction and delivery indicators as one row."""
    return describe.kpi_panel(stored_fact(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per review score."""
    return describe.score_distribution(stored_fact(spark, data_dir))


def score_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, mean score and share satisfied for late against on-time orders."""
    return describe.score_by_lateness(stored_fact(spark, data_dir))


def delivery_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box-plot figures of delivery days for satisfied and dissatisfied orders."""
    return describe.delivery_box_stats(stored_fact(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations among the score and the six model features."""
    return describe.correlation_matrix(stored_fact(spark, data_dir))


def target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The six features ranked by the size of their correlation with the score."""
    return describe.target_correlations(describe.correlation_matrix(stored_fact(spark, data_dir)))


def satisfaction_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share satisfied per region, from the lowest."""
    return breakdowns.satisfaction_by_region(stored_fact(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten categories with the most orders."""
    return breakdowns.top_categories(stored_fact(spark, data_dir))


def satisfaction_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, score, satisfaction, lateness and delivery time per category."""
    return breakdowns.satisfaction_by_category(stored_fact(spark, data_dir))


def monthly_satisfaction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, score, satisfaction, lateness and delay per purchase month."""
    return breakdowns.monthly_satisfaction_trend(stored_fact(spark, data_dir))


def satisfaction_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, score, satisfaction and lateness per buyer state, with its region."""
    return breakdowns.satisfaction_by_state(stored_fact(spark, data_dir))


def kpi_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Volume, revenue, ticket, score, satisfaction, lateness, delivery time and freight per region."""
    return breakdowns.kpi_by_region(stored_fact(spark, data_dir))


def delay_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean score and share satisfied for every whole number of days early or late."""
    return breakdowns.delay_score_curve(stored_fact(spark, data_dir))


def score_by_lateness_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """The late against on-time comparison within each region."""
    return breakdowns.score_by_lateness_region(stored_fact(spark, data_dir))


def payment_type_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, score, satisfaction and instalment share per first payment type."""
    return breakdowns.payment_type_satisfaction(stored_fact(spark, data_dir))


def repeat_buyer_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single against repeat buyers: persons, orders, score and satisfaction."""
    return breakdowns.repeat_buyer_satisfaction(stored_fact(spark, data_dir))


def above_median_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: delivery time, freight and price above the whole fact's medians."""
    return drivers.above_median_flags(stored_fact(spark, data_dir))


def problem_prevalence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Among dissatisfied orders, the share showing each of five problems."""
    return drivers.problem_prevalence(stored_fact(spark, data_dir))


def primary_reason(spark: SparkSession, data_dir: str) -> DataFrame:
    """One main reason per dissatisfied order, first match in priority order."""
    return drivers.primary_reason(stored_fact(spark, data_dir))


def primary_reason_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and percentage of dissatisfied orders per main reason."""
    return drivers.primary_reason_shares(stored_fact(spark, data_dir))


def seller_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, score, satisfaction and lateness per seller."""
    return breakdowns.seller_satisfaction(stored_fact(spark, data_dir), run_for(spark, data_dir).tables.items)


def delivery_leg_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean approval, hand-over and transit days of late against on-time orders."""
    run = run_for(spark, data_dir)
    return breakdowns.delivery_leg_times(stored_fact(spark, data_dir), fact_ops.parse_order_dates(run.tables.orders))


def freight_share_satisfaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Satisfaction by bands of freight as a share of the order price."""
    return breakdowns.freight_share_satisfaction(stored_fact(spark, data_dir))



def category_lateness_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Categories ranked by how much a late delivery lowers their score."""
    return breakdowns.category_lateness_drivers(stored_fact(spark, data_dir))



def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returning buyers by month of, and satisfaction with, their first order."""
    return breakdowns.cohort_retention(stored_fact(spark, data_dir))


def review_response_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long buyers take to answer the survey, per survey day and by satisfaction."""
    return breakdowns.review_response_time(run_for(spark, data_dir).tables.reviews)


def complaint_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words and two-word phrases of review comments that go with dissatisfaction."""
    return comments.complaint_terms(run_for(spark, data_dir).tables.reviews)


def delivery_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders underway and overdue on each purchase day, and how that day's orders turned out."""
    return promises.delivery_backlog(stored_fact(spark, data_dir))


def delivery_promise_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lateness by state and month, as promised and under promises drawn from earlier deliveries."""
    return promises.delivery_promise_backtest(stored_fact(spark, data_dir))
