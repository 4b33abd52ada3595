"""Orders underway day by day, and delivery promises tested against each state's own past.

Both count orders once into small tables by calendar day or month. What
follows works on those counts, whose size the calendar bounds and not the
number of orders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderlens.functions.dates import floor_days_between
from orderlens.functions.stats import pct_of


def delivery_backlog(fact: DataFrame) -> DataFrame:
    """Per purchase day: its orders and how they turned out, and the earlier ones still underway or overdue.

    An order is underway from the day after its purchase to the day of its
    delivery, and overdue on those of these days that follow the promised one.
    """
    bought, delivered, promised = (F.to_date(c) for c in ("purchase_ts", "delivered_ts", "estimated_ts"))
    overdue = F.greatest(bought, promised)

    def change(day: F.Column, underway: int, late: int) -> F.Column:
        return F.struct(day.alias("day"), F.lit(underway).alias("underway"), F.lit(late).alias("overdue"))

    # Each order adds one when it starts to count and takes one off when it ends; a day's total sums all changes before it.
    was_overdue = overdue < delivered
    changes = fact.select(F.inline(F.array(
        change(bought, 1, 0), change(delivered, -1, 0),
        change(F.when(was_overdue, overdue), 0, 1), change(F.when(was_overdue, delivered), 0, -1),
    ))).where("day is not null").groupBy("day").agg(F.sum("underway").alias("underway"), F.sum("overdue").alias("overdue"))
    before = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, -1)  # one row for each calendar day
    open_orders = changes.select("day", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"n_{c}") for c in ("underway", "overdue")])
    days = fact.groupBy(bought.alias("day")).agg(
        F.count(F.lit(1)).alias("n_orders"), pct_of("is_late").alias("late_pct"), pct_of("is_satisfied").alias("satisfied_pct")
    )
    return days.join(open_orders, "day").select(
        F.col("day").alias("purchase_date"), "n_orders", "n_underway", "n_overdue", "late_pct", "satisfied_pct"
    )


def delivery_promise_backtest(fact: DataFrame, kept_of_20: int = 19) -> DataFrame:
    """Per state and purchase month: lateness as promised, and had the state's past deliveries set the promise.

    The new promise is the fewest whole days within which at least
    ``kept_of_20`` of every 20 earlier deliveries to the state arrived. A
    month's promise knows only what was delivered before it began. Orders
    without a state are left out.
    """
    month = [F.trunc(F.to_date(c), "month") for c in ("purchase_ts", "delivered_ts")]
    counts = fact.where("customer_state is not null").groupBy(
        "customer_state", month[0].alias("month"), month[1].alias("delivered_month"), "delivery_days"
    ).agg(
        F.count(F.lit(1)).alias("n"), F.sum("is_late").alias("n_late"),
        F.sum(floor_days_between("purchase_ts", "estimated_ts")).alias("promised_days"),
    )
    months = counts.select("customer_state", "month").distinct()
    past = counts.groupBy("customer_state", "delivered_month", "delivery_days").agg(F.sum("n").alias("n"))
    known = months.join(past, "customer_state").where("delivered_month < month").groupBy("customer_state", "month", "delivery_days").agg(
        F.sum("n").alias("n")
    )
    group = Window.partitionBy("customer_state", "month")
    within = F.sum("n").over(group.orderBy("delivery_days"))
    promise = known.select("customer_state", "month", "delivery_days", (20 * within >= kept_of_20 * F.sum("n").over(group)).alias("kept")).where(
        "kept"
    ).groupBy("customer_state", "month").agg(F.min("delivery_days").alias("new_promise_days"))
    missed = F.when(F.col("delivery_days") > F.col("new_promise_days"), F.col("n")).otherwise(0)
    orders = F.sum("n")
    return counts.join(promise, ["customer_state", "month"], "left").groupBy("customer_state", "month").agg(
        orders.alias("n_orders"), (F.sum("promised_days") / orders).alias("avg_promised_days"),
        (F.sum("n_late") * 100.0 / orders).alias("late_pct"), F.first("new_promise_days").alias("new_promise_days"),
        F.when(F.first("new_promise_days").isNotNull(), F.sum(missed) * 100.0 / orders).alias("new_late_pct"),
    )
