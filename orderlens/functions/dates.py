"""Zone-free parsing and arithmetic on wall-clock timestamps.

All dates of the marketplace are wall-clock text with no time zone. They are
parsed to ``timestamp_ntz`` and differences are taken on the wall-clock
fields, so results never depend on the session time zone or on daylight
saving changes.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted layout: 'YYYY-MM-DD', optionally followed by a space or 'T' and
# 'HH:MM' or 'HH:MM:SS' with an optional fraction of a second; white space around it.
TIMESTAMP_TEXT = r"^\s*[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]+)?)?)?\s*$"

MICROS_PER_DAY = 86_400_000_000


def strip(text: Column) -> Column:
    """Text without surrounding white space of any kind: spaces, tabs and line breaks."""
    return F.regexp_replace(text, r"^\s+|\s+$", "")


def parse_timestamp(text: Column | str) -> Column:
    """Text to ``timestamp_ntz``; NULL for anything but a real date in the accepted layout.

    Surrounding white space is ignored. The layout check rejects other
    layouts (for example 'DD/MM/YYYY HH:MM') and the cast rejects impossible
    dates and times, without failing the job.
    """
    t = F.col(text) if isinstance(text, str) else text
    return F.when(t.rlike(TIMESTAMP_TEXT), t.try_cast("timestamp_ntz"))


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds from 1970-01-01 00:00 to a ``timestamp_ntz``, ignoring time zones."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return (
        F.unix_date(F.to_date(c)).cast("bigint") * F.lit(MICROS_PER_DAY)
        + (F.hour(c) * 3600 + F.minute(c) * 60).cast("bigint") * F.lit(1_000_000)
        + (F.date_part(F.lit("SECOND"), c) * 1_000_000).cast("bigint")
    )


def floor_days_between(start: Column | str, end: Column | str) -> Column:
    """Whole days of 24 hours from ``start`` to ``end``, floored (one hour early is -1)."""
    a, b = (F.col(t) if isinstance(t, str) else t for t in (start, end))
    dates = F.date_diff(b.cast("date"), a.cast("date"))
    # The last day of the calendar difference counts once its time of day is reached.
    return (dates - F.when(a + F.make_dt_interval(dates) > b, 1).otherwise(0)).cast("bigint")
