"""The order fact: one row per delivered, reviewed order with its features.

Build steps:

1. parse the five text dates of every order (bad text becomes NULL);
2. keep orders with status exactly 'delivered' and a readable delivery date;
3. aggregate reviews, items and payments per order *before* joining, so child
   rows never multiply each other;
4. inner-join the rollups and the buyer, left-join the first product's
   category and map the buyer's state to a region;
5. derive delivery time, delay and the 0/1 flags, then drop unusable rows.

The buyer joins the orders and the category joins the item totals while rows
are narrow; the joins on ``order_id`` come last. The product join may meet one
very popular product; adaptive execution splits that skewed partition at run
time. Small lookups are broadcast only after a row-count
check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.config import bounded_broadcast
from orderlens.functions.dates import floor_days_between, parse_timestamp
from orderlens.functions.stats import flag
from orderlens.operators.rollups import item_rollup, payment_rollup, review_rollup

# Order statuses of the marketplace, as stored when clean.
ORDER_STATUSES = (
    "delivered", "shipped", "canceled", "unavailable",
    "invoiced", "processing", "created", "approved",
)

# Raw date column -> parsed column.
DATE_COLUMNS = {
    "order_purchase_timestamp": "purchase_ts",
    "order_approved_at": "approved_ts",
    "order_delivered_carrier_date": "carrier_ts",
    "order_delivered_customer_date": "delivered_ts",
    "order_estimated_delivery_date": "estimated_ts",
}

FACT_COLUMNS = (
    "order_id", "customer_id", "customer_unique_id", "customer_state",
    "purchase_ts", "delivered_ts", "estimated_ts", "review_score",
    "price_total", "freight_total", "n_items", "product_id", "paid_total",
    "installments", "payment_type", "category", "delivery_days", "delay_days",
    "is_late", "is_satisfied", "is_installment", "region",
)

OTHER_REGION = "Other"
UNKNOWN_CATEGORY = "unknown"


def parse_order_dates(orders: DataFrame) -> DataFrame:
    """Parse the five order dates to ``timestamp_ntz`` and count unreadable ones per row."""
    parsed = [parse_timestamp(raw).alias(name) for raw, name in DATE_COLUMNS.items()]
    bad = sum(
        (F.col(raw).isNotNull() & parse_timestamp(raw).isNull()).cast("int") for raw in DATE_COLUMNS
    )
    return orders.select("order_id", "order_status", *parsed, bad.alias("n_bad_dates"))


def delivered_orders(orders: DataFrame, status: str = "delivered") -> DataFrame:
    """Orders with exactly the given status and a readable delivery date."""
    return (
        orders.filter(F.col("order_status") == F.lit(status))
        .select(
            "order_id",
            "customer_id",
            parse_timestamp("order_purchase_timestamp").alias("purchase_ts"),
            parse_timestamp("order_delivered_customer_date").alias("delivered_ts"),
            parse_timestamp("order_estimated_delivery_date").alias("estimated_ts"),
        )
        .filter(F.col("delivered_ts").isNotNull())
    )


def product_categories(products: DataFrame, category_names: DataFrame) -> DataFrame:
    """Display category per product: English name, else the stored name, else 'unknown'."""
    names = bounded_broadcast(category_names.select("product_category_name", "product_category_name_english"))
    return products.select("product_id", "product_category_name").join(
        names, "product_category_name", "left"
    ).select(
        "product_id",
        F.coalesce(
            "product_category_name_english", "product_category_name", F.lit(UNKNOWN_CATEGORY)
        ).alias("category"),
    )


def map_region(df: DataFrame, state_regions: DataFrame, default: str = OTHER_REGION) -> DataFrame:
    """Add ``region`` for an exactly equal ``customer_state``, else ``default``."""
    lookup = bounded_broadcast(
        state_regions.select("customer_state", F.col("region").alias("_region"))
    )
    return df.join(lookup, "customer_state", "left").withColumn(
        "region", F.coalesce("_region", F.lit(default))
    ).drop("_region")


def integrate(
    delivered: DataFrame,
    reviews: DataFrame,
    items: DataFrame,
    payments: DataFrame,
    products: DataFrame,
    category_names: DataFrame,
    buyers: DataFrame,
    state_regions: DataFrame,
) -> DataFrame:
    """All joins of the fact, before its row drops (the 'integrated' stage)."""
    buyer = buyers.select("customer_id", "customer_unique_id", "customer_state")
    bought = map_region(delivered.join(buyer, "customer_id"), state_regions)
    # An order without a product cannot match a category. Its join key becomes its own
    # order id with a flag no category row carries, so NULL keys spread over all
    # reducers instead of piling up in one, in a single pass.
    cats = product_categories(products, category_names).select(
        F.col("product_id").alias("_pkey"), F.lit(False).alias("_nokey"), "category"
    )
    keyed = item_rollup(items).withColumns(
        {"_pkey": F.coalesce("product_id", "order_id"), "_nokey": F.col("product_id").isNull()}
    )
    sold = keyed.join(cats, ["_pkey", "_nokey"], "left").drop("_pkey", "_nokey")
    # Rows are narrow until here; the joins by order come last and keep their partitioning for the stored fact.
    return bought.join(sold, "order_id").join(review_rollup(reviews), "order_id").join(payment_rollup(payments), "order_id")


def derive_features(integrated: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Delivery time, delay and flags; drops rows with unusable durations or price.

    ``keep`` names extra columns carried through after the fact columns.
    """
    d = integrated.withColumn(
        "delivery_days", floor_days_between("purchase_ts", "delivered_ts")
    ).withColumn("delay_days", floor_days_between("estimated_ts", "delivered_ts"))
    d = d.filter(
        F.col("delivery_days").isNotNull()
        & F.col("delay_days").isNotNull()
        & F.col("price_total").isNotNull()
        & (F.col("delivery_days") >= 0)
    )
    return d.select(
        *[c for c in FACT_COLUMNS if c not in ("is_late", "is_satisfied", "is_installment", "region")],
        flag(F.col("delay_days") > 0).alias("is_late"),
        flag(F.col("review_score") >= 4).alias("is_satisfied"),
        flag(F.col("installments") > 1).alias("is_installment"),
        "region",
        *keep,
    )


def order_fact_from_tables(tables) -> DataFrame:
    """The order fact as a lazy plan over the raw tables (see module docstring)."""
    integrated = integrate(
        delivered_orders(tables.orders),
        tables.reviews,
        tables.items,
        tables.payments,
        tables.products,
        tables.category_names,
        tables.buyers,
        tables.state_regions,
    )
    return derive_features(integrated)


def unreviewed_fact(tables) -> DataFrame:
    """The rows that orders without any review would have in the order fact; their score is NULL."""
    unreviewed = tables.orders.join(tables.reviews.select("order_id"), "order_id", "left_anti")
    no_score = unreviewed.select("order_id", F.lit(None).cast("int").alias("review_score"))
    integrated = integrate(
        delivered_orders(tables.orders), no_score, tables.items, tables.payments,
        tables.products, tables.category_names, tables.buyers, tables.state_regions,
    )
    return derive_features(integrated)


def cleaning_funnel(tables, fact: DataFrame) -> DataFrame:
    """Orders left after each stage of the fact build: raw, delivered, integrated, final."""
    delivered = delivered_orders(tables.orders)
    integrated = integrate(
        delivered, tables.reviews, tables.items, tables.payments, tables.products,
        tables.category_names, tables.buyers, tables.state_regions,
    )
    stages = [
        (1, "raw", tables.orders),
        (2, "delivered", delivered),
        (3, "integrated", integrated),
        (4, "final", fact),
    ]
    out = None
    for rank, stage, df in stages:
        part = df.agg(F.count(F.lit(1)).alias("n_rows")).select(
            F.lit(rank).cast("int").alias("rank"), F.lit(stage).alias("stage"), "n_rows"
        )
        out = part if out is None else out.unionByName(part)
    return out


def fact_preview(fact: DataFrame, n: int = 5) -> DataFrame:
    """The ``n`` fact rows with the smallest ``order_id`` (a top-n, not a full sort)."""
    return fact.orderBy("order_id").limit(n)
