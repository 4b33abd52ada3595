"""Session-level settings shared by the jobs: storage location and bounded broadcasts."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Upper bound on the rows of a lookup that may be broadcast to every task.
BROADCAST_MAX_ROWS = 200_000

_LOCAL_WORK_DIR: dict[str, str] = {}


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """Shared folder for stored tables and checkpoints.

    Uses ``spark.checkpoint.dir`` from the session (or the context's
    checkpoint directory). Only a local-mode session without that setting
    gets a fresh folder of its own, which is then also registered as the
    checkpoint directory so that ``DataFrame.checkpoint()`` works.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder shared by the cluster; "
            "orderlens stores its tables and checkpoints there"
        )
    app = spark.sparkContext.applicationId
    if app not in _LOCAL_WORK_DIR:
        _LOCAL_WORK_DIR[app] = tempfile.mkdtemp(prefix="orderlens-")
        spark.sparkContext.setCheckpointDir(os.path.join(_LOCAL_WORK_DIR[app], "checkpoints"))
    return _LOCAL_WORK_DIR[app]


def table_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder for one stored table of this application."""
    app = spark.sparkContext.applicationId
    return "/".join([checkpoint_root(spark), "orderlens", app, *parts])


def new_table_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path for a table written by one job run."""
    return table_path(spark, name, uuid.uuid4().hex)


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Mark ``df`` for broadcast only when it provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned
    unchanged and joins by shuffle, with adaptive execution free to pick the
    strategy at run time.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def evenly_partitioned(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """Deal rows evenly to partitions of at most ``rows``, at least one for each task slot; for repeated passes."""
    return df.repartition(max(df.sparkSession.sparkContext.defaultParallelism, -(-df.count() // rows)))


def write_table(df: DataFrame, path: str, key: str | None = None, n_files: int | None = None) -> None:
    """Write ``df`` as parquet; rows are clustered by ``key`` when given."""
    out = df
    if key is not None:
        out = out.repartition(n_files, key) if n_files else out.repartition(key)
        out = out.sortWithinPartitions(key)
    out.write.mode("overwrite").parquet(path)
