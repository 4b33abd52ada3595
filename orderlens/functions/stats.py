"""Aggregate expressions with the null and divide-by-zero behaviour the reports need."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def safe_corr(x: Column | str, y: Column | str) -> Column:
    """Pearson r over rows where both are non-null; NULL when either side is constant."""
    return F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x)))


def flag(cond: Column) -> Column:
    """1 when ``cond`` holds, else 0 (a NULL comparison counts as false)."""
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def pct_of(flag_col: Column | str) -> Column:
    """100 times the mean of a 0/1 flag column."""
    return F.avg(F.col(flag_col) if isinstance(flag_col, str) else flag_col) * 100.0
