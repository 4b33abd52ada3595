"""Satisfaction broken down by region, category, state, month, payment and more.

Each breakdown is a single grouped aggregation over the order fact. Spark
aggregates partially inside each task before the shuffle, so even a group
holding a third of all orders (one state, one category) reaches its final
task as a handful of partial rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.stats import pct_of
from orderlens.operators.describe import satisfaction_stats


def satisfaction_by_region(fact: DataFrame) -> DataFrame:
    """Share satisfied per region, ranked from the lowest share (ties by region name)."""
    g = fact.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_orders"), pct_of("is_satisfied").alias("satisfied_pct")
    )
    w = Window.orderBy(F.col("satisfied_pct"), F.col("region"))
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "region", "n_orders", "satisfied_pct")


def top_categories(fact: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` categories with most orders (ties by category), each order counted once."""
    g = fact.filter(F.col("category").isNotNull()).groupBy("category").agg(F.count(F.lit(1)).alias("n_orders"))
    w = Window.orderBy(F.col("n_orders").desc(), F.col("category"))
    return (
        g.select(F.row_number().over(w).cast("int").alias("rank"), "category", "n_orders")
        .filter(F.col("rank") <= k)
    )


def satisfaction_by_category(fact: DataFrame) -> DataFrame:
    """Orders, score, satisfaction, lateness and delivery time per non-null category."""
    return fact.filter(F.col("category").isNotNull()).groupBy("category").agg(
        *satisfaction_stats(pct_of("is_late").alias("late_pct"), F.avg("delivery_days").alias("avg_delivery_days"))
    )


def monthly_satisfaction_trend(fact: DataFrame) -> DataFrame:
    """Per purchase month (first day, wall clock): orders, score, satisfaction, lateness, delay."""
    month = F.trunc(F.to_date("purchase_ts"), "month").alias("month")
    return fact.groupBy(month).agg(
        *satisfaction_stats(pct_of("is_late").alias("late_pct"), F.avg("delay_days").alias("avg_delay_days"))
    )


def satisfaction_by_state(fact: DataFrame) -> DataFrame:
    """Per buyer state as stored (NULL left out): its region, orders, score, satisfaction, lateness."""
    return fact.filter(F.col("customer_state").isNotNull()).groupBy("customer_state").agg(
        F.min("region").alias("region"),
        *satisfaction_stats(pct_of("is_late").alias("late_pct")),
    ).select("customer_state", "region", "n_orders", "avg_score", "satisfied_pct", "late_pct")


def kpi_by_region(fact: DataFrame) -> DataFrame:
    """Volume, revenue, ticket, score, satisfaction, lateness, delivery time and freight per region."""
    return fact.groupBy("region").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("price_total").cast("decimal(32,2)").alias("revenue"),
        F.avg(F.col("price_total").cast("double")).alias("avg_ticket"),
        F.avg("review_score").alias("avg_score"),
        pct_of("is_satisfied").alias("satisfied_pct"),
        pct_of("is_late").alias("late_pct"),
        F.avg("delivery_days").alias("avg_delivery_days"),
        F.avg(F.col("freight_total").cast("double")).alias("avg_freight"),
    )


def delay_score_curve(fact: DataFrame) -> DataFrame:
    """Orders, mean score and share satisfied for every whole number of days early or late."""
    return fact.groupBy("delay_days").agg(*satisfaction_stats())


def score_by_lateness_region(fact: DataFrame) -> DataFrame:
    """The late against on-time comparison within each region."""
    return fact.groupBy("region", "is_late").agg(*satisfaction_stats())


def payment_type_satisfaction(fact: DataFrame) -> DataFrame:
    """Orders, score, satisfaction and instalment share per type of first payment."""
    return fact.filter(F.col("payment_type").isNotNull()).groupBy("payment_type").agg(
        *satisfaction_stats(pct_of("is_installment").alias("installment_pct"))
    )


def repeat_buyer_satisfaction(fact: DataFrame) -> DataFrame:
    """People who bought once against people who bought again: persons, orders, score, satisfaction.

    Two aggregations: per person (partial sums, so a very active person stays
    cheap), then per buyer type over the per-person partial sums.
    """
    per_person = fact.groupBy("customer_unique_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("review_score").alias("score_sum"),
        F.count("review_score").alias("score_n"),
        F.sum("is_satisfied").alias("satisfied"),
    )
    typed = per_person.withColumn("buyer_type", F.when(F.col("n") >= 2, "repeat").otherwise("single"))
    return typed.groupBy("buyer_type").agg(
        F.count(F.lit(1)).alias("n_persons"),
        F.sum("n").alias("n_orders"),
        F.try_divide(F.sum("score_sum"), F.sum("score_n")).alias("avg_score"),
        F.try_divide(F.sum("satisfied") * 100.0, F.sum("n")).alias("satisfied_pct"),
    )


def seller_satisfaction(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Per seller: fact orders it took part in, its item rows there, mean score, satisfaction, lateness.

    An order counts once for each seller with an item in it. Items are first
    reduced to one row per (seller, order), then joined to the fact on the
    order; the final per-seller aggregation combines partial sums inside each
    task, so a seller holding a large share of all items stays cheap.
    """
    per_order = items.filter(F.col("seller_id").isNotNull()).groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("item_rows")
    )
    joined = per_order.join(fact.select("order_id", "review_score", "is_satisfied", "is_late"), "order_id")
    return joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("item_rows").alias("n_items"),
        F.avg("review_score").alias("avg_score"),
        pct_of("is_satisfied").alias("satisfied_pct"),
        pct_of("is_late").alias("late_pct"),
    )


def _leg_days(start: str, end: str) -> F.Column:
    """Fractional days from ``start`` to ``end`` on the wall clock; NULL when missing or negative."""
    from orderlens.functions.dates import MICROS_PER_DAY, wall_clock_micros

    d = (wall_clock_micros(end) - wall_clock_micros(start)) / float(MICROS_PER_DAY)
    return F.when(d >= 0, d)


def delivery_leg_times(fact: DataFrame, parsed_orders: DataFrame) -> DataFrame:
    """Late against on-time orders: mean days spent in approval, carrier hand-over and transit.

    Shows which leg of the delivery explains lateness. A leg counts only when
    both of its dates are readable and in order; ``n_complete`` counts orders
    with all three legs.
    """
    dates = parsed_orders.select("order_id", "approved_ts", "carrier_ts")
    legs = fact.select("order_id", "is_late", "purchase_ts", "delivered_ts").join(dates, "order_id").select(
        "is_late",
        _leg_days("purchase_ts", "approved_ts").alias("approval"),
        _leg_days("approved_ts", "carrier_ts").alias("handover"),
        _leg_days("carrier_ts", "delivered_ts").alias("transit"),
    )
    complete = F.col("approval").isNotNull() & F.col("handover").isNotNull() & F.col("transit").isNotNull()
    return legs.groupBy("is_late").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.avg("approval").alias("approval_days"),
        F.avg("handover").alias("handover_days"),
        F.avg("transit").alias("transit_days"),
        F.count_if(complete).alias("n_complete"),
    )


def freight_share_satisfaction(fact: DataFrame) -> DataFrame:
    """Orders, score and satisfaction per band of freight as a percentage of the order price.

    Bands are ten points wide and named by their lower bound; the last one,
    100, is open. The division is exact, so an order on a bound belongs to the
    band above it. Orders without a positive price have no share.
    """
    tens = F.expr("freight_total * 10 div price_total")
    band = (F.least(F.greatest(tens, F.lit(0)), F.lit(10)) * 10).cast("int")
    return fact.filter(F.col("price_total") > 0).groupBy(band.alias("band_from")).agg(*satisfaction_stats())


def category_lateness_drivers(fact: DataFrame) -> DataFrame:
    """Categories ranked by how much lower late orders score than those on time.

    Gaps that agree in nine decimals rank by category; categories without late
    or without on-time scores have no gap and come last.
    """
    late, on_time = (F.avg(F.when(F.col("is_late") == x, F.col("review_score"))) for x in (1, 0))
    g = fact.filter(F.col("category").isNotNull()).groupBy("category").agg(
        F.count(F.lit(1)).alias("n_orders"), pct_of("is_late").alias("late_pct"),
        late.alias("avg_score_late"), on_time.alias("avg_score_on_time"),
    ).withColumn("score_gap", F.col("avg_score_on_time") - F.col("avg_score_late"))
    w = Window.orderBy(F.round("score_gap", 9).desc_nulls_last(), F.col("category"))
    return g.select(F.row_number().over(w).cast("int").alias("rank"), *g.columns)


def cohort_retention(fact: DataFrame) -> DataFrame:
    """How many buyers return in each month after their first order, by its month and outcome.

    One aggregation per person keeps the first order and the distinct purchase
    months, whose number the calendar bounds; the rest counts persons.
    """
    month = F.trunc(F.to_date("purchase_ts"), "month")
    first = F.min(F.struct("purchase_ts", "order_id", "is_satisfied", month.alias("month")))
    persons = fact.groupBy("customer_unique_id").agg(first.alias("first"), F.collect_set(month).alias("months"))
    visits = persons.select(
        F.col("first.month").alias("cohort_month"), F.col("first.is_satisfied").alias("first_satisfied"),
        F.explode("months").alias("month"),
    )
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    counts = visits.groupBy("cohort_month", "first_satisfied", since.cast("int").alias("months_since")).agg(
        F.count(F.lit(1)).alias("n_persons")
    )
    # Everybody bought in month 0, so the largest count of a group is its size.
    size = F.max("n_persons").over(Window.partitionBy("cohort_month", "first_satisfied"))
    return counts.withColumn("retained_pct", F.col("n_persons") * 100.0 / size)


def review_response_time(reviews: DataFrame) -> DataFrame:
    """Hours from survey to answer per survey day, with the means of satisfied and dissatisfied reviews.

    A review stored several times, for other orders or with other comments,
    counts once. Reviews with an unreadable date, or answered before they were
    sent, are left out.
    """
    from orderlens.functions.dates import parse_timestamp, wall_clock_micros

    dates = ["review_creation_date", "review_answer_timestamp"]
    distinct = reviews.select("review_id", "review_score", *dates).distinct()
    parsed = distinct.select("review_score", *[parse_timestamp(c).alias(c) for c in dates])
    hours = (wall_clock_micros(dates[1]) - wall_clock_micros(dates[0])) / 3_600_000_000.0
    timed = parsed.select("review_score", F.to_date(dates[0]).alias("review_date"), hours.alias("hours")).filter("hours >= 0")
    quartiles = [F.percentile("hours", q).alias(f"{name}_hours") for name, q in (("q1", 0.25), ("median", 0.5), ("q3", 0.75))]
    return timed.groupBy("review_date").agg(
        F.count(F.lit(1)).alias("n_reviews"), F.avg("hours").alias("avg_hours"), F.min("hours").alias("min_hours"),
        *quartiles, F.max("hours").alias("max_hours"),
        F.avg(F.when(F.col("review_score") >= 4, F.col("hours"))).alias("avg_hours_satisfied"),
        F.avg(F.when(F.col("review_score") < 4, F.col("hours"))).alias("avg_hours_dissatisfied"),
    )
