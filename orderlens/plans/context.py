"""One analysis run over one data folder: typed inputs and the stored order fact.

Later jobs of the same application reuse the typed inputs and read the order
fact from the table it was written to, so the fact is built once per run and
its lineage is cut at the stored table.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from orderlens.config import new_table_path, write_table
from orderlens.operators.fact import order_fact_from_tables
from orderlens.sources.raw import TABLE_NAMES, RawTables, file_state, load_tables


def _fingerprint(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and modification times of the input files, to notice changed inputs."""
    return tuple(file_state(spark, os.path.join(data_dir, f"{name}.{fmt}")) for name in TABLE_NAMES for fmt in ("parquet", "csv"))


@dataclass
class Run:
    spark: SparkSession
    data_dir: str
    tables: RawTables
    fact_path: str | None = None
    fingerprint: tuple = ()

    model_input_path: str | None = None
    score_paths: dict[str, str] = field(default_factory=dict)

    def model_input(self) -> DataFrame:
        """Stored model table: z-scored features, stratified split, score split and folds.

        Scaling is fitted on every fact row before any split. ``score_split``
        is NULL for orders without a review score.
        """
        if self.model_input_path is None:
            from pyspark.sql import functions as F

            from orderlens.operators.features import assign_folds, split_label, standardize_features, stratified_split

            feats = standardize_features(self.order_fact())
            has_score = F.col("review_score").isNotNull()
            split = stratified_split(feats).withColumn("score_split", F.when(has_score, split_label(feats.filter(has_score))))
            path = new_table_path(self.spark, "model_input")
            write_table(assign_folds(split), path)  # the stored fact's rows are clustered by order already
            self.model_input_path = path
        return self.spark.read.parquet(self.model_input_path)

    def order_fact(self) -> DataFrame:
        """The stored order fact, written once per run, keyed and clustered by ``order_id``."""
        if self.fact_path is None:
            path = new_table_path(self.spark, "order_fact")
            write_table(order_fact_from_tables(self.tables), path, key="order_id")
            self.fact_path = path
        return self.spark.read.parquet(self.fact_path)


_RUNS: dict[tuple[str, str], Run] = {}


def run_for(spark: SparkSession, data_dir: str) -> Run:
    """The run of this application over ``data_dir``; rebuilt when the inputs change."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir))
    fp = _fingerprint(spark, data_dir)
    run = _RUNS.get(key)
    if run is None or run.fingerprint != fp:
        run = Run(spark, data_dir, load_tables(spark, data_dir), fingerprint=fp)
        _RUNS[key] = run
    return run


def stored_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build (once) and store the order fact of ``data_dir``; return the stored table."""
    return run_for(spark, data_dir).order_fact()
