"""Model inputs: z-scored features, exact stratified and random splits, and folds.

Scaling parameters are a handful of numbers computed by one aggregation and
kept on the driver as model parameters. Splits order rows by a seeded MD5 of
the order id, so membership depends only on the data and the seed, never on
partitioning or row order. Only the rows at which a test set or fold ends are
looked up (:mod:`orderlens.operators.ranking`); the table is not sorted.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.operators.describe import FEATURES
from orderlens.operators.ranking import rows_at_ranks

Z_FEATURES = tuple(f"z_{c}" for c in FEATURES)

# Hex digits of the sort key that define one rank bucket (16**4 buckets).
BUCKET_DIGITS = 4


def scaling_parameters(df: DataFrame, cols) -> dict[str, tuple[float | None, float]]:
    """Mean and population deviation of each column over its non-null values (deviation 0 -> 1)."""
    row = df.agg(
        *[F.avg(F.col(c).cast("double")).alias(f"m_{c}") for c in cols],
        *[F.stddev_pop(F.col(c).cast("double")).alias(f"s_{c}") for c in cols],
    ).first()
    out = {}
    for c in cols:
        sd = row[f"s_{c}"]
        out[c] = (row[f"m_{c}"], 1.0 if not sd else sd)
    return out


def apply_scaling(df: DataFrame, params: dict[str, tuple[float | None, float]], prefix: str = "z_") -> DataFrame:
    """Add ``z_<col> = (col - mean) / sd``; a NULL value (or no mean) gives 0."""
    out = df
    for c, (mean, sd) in params.items():
        z = (F.col(c).cast("double") - F.lit(mean)) / F.lit(sd) if mean is not None else F.lit(0.0)
        out = out.withColumn(f"{prefix}{c}", F.coalesce(z, F.lit(0.0)))
    return out


def standardize_features(fact: DataFrame, fit_on: DataFrame | None = None) -> DataFrame:
    """The six features as z-scores fitted on ``fit_on`` (default: every fact row), beside the labels."""
    params = scaling_parameters(fit_on if fit_on is not None else fact, FEATURES)
    scaled = apply_scaling(fact, params)
    return scaled.select("order_id", "is_satisfied", "review_score", *Z_FEATURES)


def seeded_hash(key: str, seed: int) -> F.Column:
    """Hex MD5 of ``'<seed>:<key>'``: a reproducible pseudo-random order of the rows."""
    return F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))


def test_size(n: int, share: float) -> int:
    """ceil(share * n), computed exactly."""
    return ceil(Fraction(str(share)) * n)


def stratum_quotas(counts: dict[int, int], share: float) -> dict[int, int]:
    """Test rows per class: floor of the proportional share, leftovers by largest remainder."""
    n = sum(counts.values())
    total = test_size(n, share)
    if n == 0:
        return {c: 0 for c in counts}
    quotas = {c: (total * k) // n for c, k in counts.items()}
    rest = total - sum(quotas.values())
    by_remainder = sorted(counts, key=lambda c: (-((total * counts[c]) % n), -counts[c], c))
    for c in by_remainder[:rest]:
        quotas[c] += 1
    return quotas


def split_label(df: DataFrame, label: str | None = None, share: float = 0.25, seed: int = 42, key: str = "order_id") -> Column:
    """'test' for exactly ceil(share * n) rows of ``df``, else 'train'; shared in proportion between the classes of ``label``.

    Each class's first rows by seeded hash are test rows, up to its last one, which is looked up.
    """
    h = seeded_hash(key, seed)
    rows = df.select(F.col(label).alias("_class") if label else F.lit(0).alias("_class"), h.alias("_h"), key)
    counts = {r["_class"]: r["count"] for r in rows.groupBy("_class").count().collect()}
    quotas = {c: [q] for c, q in stratum_quotas(counts, share).items()}
    test = F.lit(False)
    for (c, _), (last, last_key) in rows_at_ranks(rows, "_class", F.substring("_h", 1, BUCKET_DIGITS), ["_h", key], quotas).items():
        up_to = (h < last) | ((h == last) & (F.col(key) <= last_key))
        test = test | (up_to & F.col(label).eqNullSafe(F.lit(c)) if label else up_to)
    return F.when(test, "test").otherwise("train")


def stratified_split(df: DataFrame, label: str = "is_satisfied", share: float = 0.25, seed: int = 42,
                     key: str = "order_id") -> DataFrame:
    """Exactly ceil(share * n) test rows, shared between the classes in proportion."""
    return df.withColumn("split", split_label(df, label, share, seed, key))


def random_split(df: DataFrame, share: float = 0.25, seed: int = 42, key: str = "order_id") -> DataFrame:
    """Exactly ceil(share * n) test rows, chosen without stratification."""
    return df.withColumn("split", split_label(df, None, share, seed, key))


def assign_folds(df: DataFrame, label: str = "is_satisfied", k: int = 5, key: str = "order_id") -> DataFrame:
    """Unshuffled stratified folds: per class, rows by ascending key cut into ``k`` consecutive runs.

    The first ``n_class mod k`` runs are one row longer; fold i joins the
    classes' i-th runs. A row's fold is the number of runs that end before it.
    """
    counts = {r[label]: r["count"] for r in df.groupBy(label).count().collect()}
    ends = {c: [(i + 1) * (n // k) + min(i + 1, n % k) for i in range(k - 1)] for c, n in counts.items()}
    last = rows_at_ranks(df, label, F.substring(F.col(key).cast("string"), 1, BUCKET_DIGITS), [key], ends)
    fold = F.lit(0)
    for c, ranks in ends.items():
        passed = sum(((F.col(key) > last[c, r][0]).cast("int") for r in ranks), F.lit(0))
        fold = F.when(F.col(label).eqNullSafe(F.lit(c)), passed).otherwise(fold)
    return df.withColumn("fold", fold.cast("int"))
