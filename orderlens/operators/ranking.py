"""Exact global ranks and running totals without a single-partition window.

A window ordered over a whole table (or over a two-valued class) runs in one
task. Instead, rows are cut into ordered buckets, each bucket is counted, the
small table of bucket counts gets its running offsets, and the window then
runs inside each bucket only. The bucket expression must be monotone in the
ordering, such as a fixed-width hexadecimal prefix of the sort key or a
value range.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlens.config import bounded_broadcast


def rank_within(
    df: DataFrame,
    partition_cols: Sequence[str],
    bucket: Column,
    order: Sequence[Column],
    rank_col: str = "rank",
) -> DataFrame:
    """Add ``rank_col``: the 1-based position of each row within its ``partition_cols`` group.

    Rows are ordered by ``bucket`` then ``order``; ``order`` must break every
    tie so that the rank is the same on every run.
    """
    parts = list(partition_cols)
    d = df.withColumn("_bucket", bucket)
    counts = d.groupBy(*parts, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*parts, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    joined = d.join(bounded_broadcast(offsets), [*parts, "_bucket"])
    inner = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    return joined.withColumn(rank_col, F.col("_offset") + F.row_number().over(inner)).drop("_bucket", "_offset")


def rows_at_ranks(
    df: DataFrame, group: str, bucket: Column, order: Sequence[str], ranks: Mapping[object, Sequence[int]]
) -> dict[tuple[object, int], tuple]:
    """The ``order`` values of the rows at some 1-based ``ranks`` of each group, by (group, rank).

    Buckets are counted first, and only the few that hold a wanted rank are
    sorted, so no other row is shuffled.
    """
    d = df.select(group, *order, bucket.alias("_bucket"))
    before: dict[object, int] = {}
    wanted: dict[tuple[object, object], list[tuple[int, int]]] = {}
    for g, b, n in d.groupBy(group, "_bucket").count().orderBy(group, "_bucket").collect():
        start = before.get(g, 0)
        before[g] = start + n
        inside = [(r, r - start) for r in ranks.get(g, ()) if start < r <= start + n]
        if inside:
            wanted[g, b] = inside
    found = {}
    if wanted:
        bucket_is = {(g, b): F.col(group).eqNullSafe(F.lit(g)) & F.col("_bucket").eqNullSafe(F.lit(b)) for g, b in wanted}
        at_rank = reduce(or_, [bucket_is[at] & F.col("_r").isin([i for _, i in inside]) for at, inside in wanted.items()])
        within = Window.partitionBy(group, "_bucket").orderBy(*order)
        ranked = d.where(reduce(or_, bucket_is.values())).withColumn("_r", F.row_number().over(within))
        for row in ranked.where(at_rank).collect():
            for r, i in wanted[row[group], row["_bucket"]]:
                if i == row["_r"]:
                    found[row[group], r] = tuple(row[c] for c in order)
    return found


def descending_running_totals(
    counts: DataFrame, value: str, totals: Sequence[str], bucket_rows: int = 500_000, within: Sequence[str] = ()
) -> DataFrame:
    """For a table of distinct ``value`` with count columns, add ``<c>_ge`` sums over values ≥ each value.

    With ``within``, values are distinct in each group of these columns, and so are the sums.

    Buckets are value ranges between approximate quantiles, of about
    ``bucket_rows`` values each however crowded these are; the window runs
    inside a bucket and the offsets come from one row for each.
    """
    n_buckets = -(-counts.count() // bucket_rows)
    cuts = counts.approxQuantile(value, [i / n_buckets for i in range(1, n_buckets)], 0.2 / n_buckets) if n_buckets > 1 else []
    downwards = Window.partitionBy(*within).orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, 0)
    if not cuts:  # few enough values for one task
        return counts.withColumns({f"{c}_ge": F.sum(c).over(downwards) for c in totals})
    b = F.size(F.filter(F.lit(sorted(set(cuts))), lambda cut: cut <= F.col(value)))
    d = counts.withColumn("_bucket", b)
    per_bucket = d.groupBy(*within, "_bucket").agg(*[F.sum(c).alias(f"_b_{c}") for c in totals])
    above = Window.partitionBy(*within).orderBy(F.col("_bucket").desc()).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *within, "_bucket", *[F.coalesce(F.sum(f"_b_{c}").over(above), F.lit(0)).alias(f"_o_{c}") for c in totals]
    )
    joined = d.join(bounded_broadcast(offsets), [*within, "_bucket"])
    inner = Window.partitionBy(*within, "_bucket").orderBy(F.col(value).desc()).rowsBetween(Window.unboundedPreceding, 0)
    for c in totals:
        joined = joined.withColumn(f"{c}_ge", F.col(f"_o_{c}") + F.sum(c).over(inner))
    return joined.drop("_bucket", *[f"_o_{c}" for c in totals])
