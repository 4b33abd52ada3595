"""The order fact on hand-built rows covering rounding, flooring, first values and drops."""

from decimal import Decimal
from orderlens.operators.fact import cleaning_funnel, order_fact_from_tables
from tests.fixtures import edge_tables


def _fact(spark):
    return order_fact_from_tables(edge_tables(spark))


def test_fact_rows_and_values(spark):
    rows = {r["order_id"]: r for r in _fact(spark).collect()}
    assert sorted(rows) == ["o1", "o2", "o3", "o4"]
    o1, o2, o3, o4 = rows["o1"], rows["o2"], rows["o3"], rows["o4"]
    # 4.5 rounds half to even; 3 days 23 hours is 3 days; child rows do not multiply
    assert (o1.review_score, o1.delivery_days, o1.delay_days) == (4.0, 3, -5)
    assert (o1.price_total, o1.freight_total, o1.n_items) == (Decimal("150.00"), Decimal("15.00"), 2)
    assert (o1.payment_type, o1.category, o1.installments, o1.is_installment) == ("credit_card", "health_beauty", 3, 1)
    # 3.5 rounds to 4; 23 hours late is on time; a NULL first payment type is skipped
    assert (o2.review_score, o2.delay_days, o2.is_late, o2.payment_type) == (4.0, 0, 0, "voucher")
    assert o2.category == "sem_traducao" and o2.region == "Southeast"
    # 2.5 rounds to 2; late; a product without category is 'unknown'
    assert (o3.review_score, o3.delay_days, o3.is_late, o3.category, o3.region) == (2.0, 8, 1, "unknown", "Northeast")
    # one hour early is -1; unlisted product gives NULL category; NULL instalments flag 0; unmapped state
    assert (o4.delay_days, o4.category, o4.is_installment, o4.region) == (-1, None, 0, "Other")
    assert [r.is_satisfied for r in (o1, o2, o3, o4)] == [1, 1, 0, 0]


def test_fact_is_independent_of_session_time_zone(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        utc = sorted(_fact(spark).select("order_id", "delivery_days", "delay_days").collect())
        spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
        local = sorted(_fact(spark).select("order_id", "delivery_days", "delay_days").collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert utc == local


def test_cleaning_funnel(spark):
    t = edge_tables(spark)
    got = {r.stage: r.n_rows for r in cleaning_funnel(t, order_fact_from_tables(t)).collect()}
    assert got == {"raw": 9, "delivered": 7, "integrated": 6, "final": 4}


def test_fact_survives_repartition(spark):
    t = edge_tables(spark)
    for name in list(t.tables):
        t.tables[name] = t.tables[name].repartition(3)
    a = sorted(map(tuple, order_fact_from_tables(t).collect()))
    b = sorted(map(tuple, _fact(spark).collect()))
    assert a == b
