"""Small hand-built raw tables with every awkward case the fact build must handle."""

from __future__ import annotations

from decimal import Decimal

from orderlens.sources.raw import SCHEMAS, RawTables


def _rows(spark, name, rows, cols):
    schema = SCHEMAS[name]
    full = []
    for r in rows:
        d = dict(zip(cols, r))
        full.append(tuple(d.get(f.name) for f in schema.fields))
    return spark.createDataFrame(full, schema)


def edge_tables(spark) -> RawTables:
    D = Decimal
    orders = _rows(spark, "shop_orders", [
        ("o1", "c1", "delivered", "2018-01-01 10:00:00", "2018-01-05 09:00:00", "2018-01-10 00:00:00"),
        ("o2", "c2", "delivered", "2018-01-02 10:00:00", "2018-01-12 23:00:00", "2018-01-12 00:00:00"),
        ("o3", "c3", "delivered", "2018-01-03 10:00:00", "2018-01-23 10:00:00", "2018-01-15 00:00:00"),
        ("o4", "c4", "delivered", "2018-01-04 10:00:00", "2018-01-09 23:00:00", "2018-01-10 00:00:00"),
        ("o5", "c5", "shipped", "2018-01-05 10:00:00", "2018-01-08 10:00:00", "2018-01-20 00:00:00"),
        ("o6", "c5", "delivered", "2018-01-06 10:00:00", "junk", "2018-01-20 00:00:00"),
        ("o7", "c5", "delivered", "2018-01-07 10:00:00", "2018-01-07 09:00:00", "2018-01-20 00:00:00"),
        ("o8", "c5", "delivered", "2018-01-08 10:00:00", "2018-01-10 10:00:00", "2018-01-20 00:00:00"),
        ("o9", "c5", "delivered", "2018-01-09 10:00:00", "2018-01-11 10:00:00", None),
    ], ["order_id", "customer_id", "order_status", "order_purchase_timestamp",
        "order_delivered_customer_date", "order_estimated_delivery_date"])
    reviews = _rows(spark, "order_reviews", [
        ("o1", 4), ("o1", 5), ("o2", 3), ("o2", 4), ("o3", 2), ("o3", 3), ("o4", 1),
        ("o5", 5), ("o6", 5), ("o7", 5), ("o9", 5),
    ], ["order_id", "review_score"])
    items = _rows(spark, "order_items", [
        ("o1", 1, "p1", D("100.00"), D("10.00")), ("o1", 2, "p2", D("50.00"), D("5.00")),
        ("o2", 1, "p2", D("20.00"), D("8.00")), ("o3", 1, "p3", D("200.00"), D("30.00")),
        ("o4", 1, "p9", D("40.00"), D("20.00")), ("o5", 1, "p1", D("10.00"), D("1.00")),
        ("o6", 1, "p1", D("10.00"), D("1.00")), ("o7", 1, "p1", D("10.00"), D("1.00")),
        ("o8", 1, "p1", D("10.00"), D("1.00")), ("o9", 1, "p1", D("10.00"), D("1.00")),
    ], ["order_id", "order_item_id", "product_id", "price", "freight_value"])
    payments = _rows(spark, "order_payments", [
        ("o1", 1, "credit_card", 3, D("160.00")), ("o1", 2, "voucher", 1, D("5.00")),
        ("o2", 1, None, 1, D("8.00")), ("o2", 2, "voucher", 1, D("20.00")),
        ("o3", 1, "credit_card", 10, D("230.00")), ("o4", 1, "bank_slip", None, D("60.00")),
        ("o5", 1, "voucher", 1, D("11.00")), ("o6", 1, "voucher", 1, D("11.00")),
        ("o7", 1, "voucher", 1, D("11.00")), ("o8", 1, "voucher", 1, D("11.00")),
        ("o9", 1, "voucher", 1, D("11.00")),
    ], ["order_id", "payment_sequential", "payment_type", "payment_installments", "payment_value"])
    products = _rows(spark, "products", [("p1", "beleza_saude"), ("p2", "sem_traducao"), ("p3", None)],
                     ["product_id", "product_category_name"])
    names = _rows(spark, "category_names", [("beleza_saude", "health_beauty")],
                  ["product_category_name", "product_category_name_english"])
    buyers = _rows(spark, "buyers", [
        ("c1", "u1", "SP"), ("c2", "u1", "RJ"), ("c3", "u2", "BA"), ("c4", "u3", "XX"), ("c5", "u4", "SP"),
    ], ["customer_id", "customer_unique_id", "customer_state"])
    regions = _rows(spark, "state_regions", [
        ("SP", "Southeast"), ("RJ", "Southeast"), ("BA", "Northeast"),
    ], ["customer_state", "region"])
    return RawTables({
        "shop_orders": orders, "order_reviews": reviews, "order_items": items, "order_payments": payments,
        "products": products, "buyers": buyers, "category_names": names, "state_regions": regions,
    })
