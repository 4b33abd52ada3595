"""Monthly models and promises know only the past, and equal models fitted one at a time."""

import datetime as dt
import math

from pyspark.sql import functions as F

from orderlens.operators.backtest import monthly_model_backtest
from orderlens.operators.features import standardize_features
from orderlens.operators.promises import delivery_promise_backtest
from orderlens.operators.ranking import descending_running_totals
from orderlens.plans.context import stored_fact


def test_later_deliveries_change_no_earlier_month(spark, sf_small):
    fact = stored_fact(spark, sf_small)
    end = dt.datetime(2018, 1, 1)
    early = fact.where(F.col("delivered_ts") < F.lit(end).cast("timestamp_ntz"))
    whole = {r.month: r for r in monthly_model_backtest(fact).collect() if r.month < end.date()}
    cut = {r.month: r for r in monthly_model_backtest(early).collect()}
    assert cut and cut.keys() == whole.keys()
    assert all(math.isclose(cut[m].predicted_pct, whole[m].predicted_pct, rel_tol=1e-9) for m in cut)
    promises = [{(r.customer_state, r.month): r.new_promise_days for r in delivery_promise_backtest(f).collect()} for f in (fact, early)]
    assert all(promises[0][key] == days for key, days in promises[1].items())


def test_no_orders_give_no_months(spark, sf_small):
    fact = stored_fact(spark, sf_small)
    assert monthly_model_backtest(fact.limit(0)).count() == 0
    assert monthly_model_backtest(fact.where("is_satisfied = 1")).count() == 0


def test_running_totals_within_groups(spark):
    rows = [(g, float(v), v % 3) for g in "ab" for v in range(50)]
    counts = spark.createDataFrame(rows, "g string, v double, n long")
    for bucket_rows in (7, 1000):
        for r in descending_running_totals(counts, "v", ["n"], bucket_rows, within=["g"]).collect():
            assert r.n_ge == sum(n for g, v, n in rows if g == r.g and v >= r.v)
