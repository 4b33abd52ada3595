"""Small results are stored without running the work behind them in one task."""

import datetime

from pyspark.sql import functions as F

from orderlens.plans import analysis


def test_reports_are_computed_in_several_tasks(spark, monkeypatch):
    def places(spark, _):
        return spark.range(0, 80, 1, 4).select(F.spark_partition_id().alias("task"))

    monkeypatch.setattr(analysis, "REPORTS", (("places", places),))
    index = analysis.satisfaction_analysis(spark, "").first()
    assert index["n_rows"] == 80 and spark.read.parquet(index["location"]).distinct().count() == 4
