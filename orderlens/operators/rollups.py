"""Per-order rollups of the child tables (reviews, items, payments).

Each rollup is one aggregation keyed by ``order_id``; Spark combines partial
aggregates on the map side, so an order with many rows never travels as a
whole group. "First" values are chosen by an explicit ordering column, never
by file or shuffle order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MONEY_SUM = "decimal(22,2)"


def first_non_null_by(value: str, order: str) -> F.Column:
    """``value`` of the row with the lowest ``order`` among rows whose ``value`` is set.

    Ties on ``order`` go to the smallest value (byte order). NULL when every
    ``value`` is NULL. Combinable, so it aggregates partially before shuffling.
    """
    v = F.col(value)
    return F.min(F.when(v.isNotNull(), F.struct(F.col(order).alias("o"), v.alias("v"))))["v"]


def exact_sum(col: str) -> F.Column:
    """Exact decimal sum that is 0.00 when there is nothing to add."""
    return F.coalesce(F.sum(col), F.lit(0).cast(MONEY_SUM)).cast(MONEY_SUM)


def review_rollup(reviews: DataFrame) -> DataFrame:
    """One row per reviewed order: mean of its non-null scores, rounded half to even.

    Every review row counts, repeats included; an order whose scores are all
    NULL keeps a NULL score.
    """
    return reviews.groupBy("order_id").agg(
        F.bround(F.avg(F.col("review_score").cast("double")), 0).alias("review_score")
    )


def item_rollup(items: DataFrame) -> DataFrame:
    """Per order: item price and freight totals, item count and the product of its first item."""
    return items.groupBy("order_id").agg(
        exact_sum("price").alias("price_total"),
        exact_sum("freight_value").alias("freight_total"),
        F.count("order_item_id").alias("n_items"),
        first_non_null_by("product_id", "order_item_id").alias("product_id"),
    )


def payment_rollup(payments: DataFrame) -> DataFrame:
    """Per order: total paid, largest instalment count and the type of its first payment."""
    return payments.groupBy("order_id").agg(
        exact_sum("payment_value").alias("paid_total"),
        F.max("payment_installments").cast("int").alias("installments"),
        first_non_null_by("payment_type", "payment_sequential").alias("payment_type"),
    )
