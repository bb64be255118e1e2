"""UTC calendar keys from epoch seconds.

Months and days are computed through ``date_from_unix_date`` so they never
depend on the session time zone.  Times outside years 1-9999 (for example
millisecond epochs) give NULL, and analyses drop such rows.  Aggregations
group on the first day of the month (a 4-byte date) and format the
``MM/yyyy`` label only on the aggregated rows.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# First and last second of years 1..9999 in UTC.
MIN_EPOCH = -62135596800
MAX_EPOCH = 253402300799


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def valid_epoch(ts: Column | str) -> Column:
    """True when ``ts`` is epoch seconds inside years 1-9999."""
    return _col(ts).between(MIN_EPOCH, MAX_EPOCH)


def utc_day(ts: Column | str) -> Column:
    """UTC date of epoch seconds, NULL when out of range."""
    ts = _col(ts)
    return F.when(valid_epoch(ts),
                  F.date_from_unix_date(F.floor(ts / 86400).cast("int")))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC month of epoch seconds, NULL when out of range."""
    return F.trunc(utc_day(ts), "month")


def month_label(month: Column | str, pattern: str = "MM/yyyy") -> Column:
    """Render a month-start date as ``MM/yyyy`` (or another pattern)."""
    return F.date_format(_col(month), pattern)


def month_label_of(ts: Column | str, pattern: str = "MM/yyyy") -> Column:
    """Label of the UTC month of epoch seconds in one step."""
    return month_label(month_start(ts), pattern)
