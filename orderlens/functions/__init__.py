"""Column-level building blocks: zone-free dates, safe statistics and flags."""

from orderlens.functions.dates import floor_days_between, parse_timestamp, wall_clock_micros
from orderlens.functions.stats import flag, pct_of, safe_corr

__all__ = ["floor_days_between", "parse_timestamp", "wall_clock_micros", "flag", "pct_of", "safe_corr"]
