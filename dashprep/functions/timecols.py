"""Time expressions on wall-clock (``timestamp_ntz``) columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def wall_clock(value) -> Column:
    """A limit to compare a column with; a date-time means the wall clock in every session time zone."""
    return F.lit(value.isoformat(" ")).cast("timestamp_ntz") if isinstance(value, datetime) else F.lit(value)


def duration_seconds(end, start) -> Column:
    """``end - start`` in seconds, microseconds as the fraction; null if either is null."""
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end)) / F.lit(1_000_000.0)


def month_start(c) -> Column:
    """First day of the month, as a date."""
    return F.trunc(F.to_date(_col(c)), "month")


def hour_start(c) -> Column:
    """The wall-clock hour, as ``timestamp_ntz``."""
    col = _col(c)
    return F.make_timestamp_ntz(F.year(col), F.month(col), F.dayofmonth(col), F.hour(col),
                                F.lit(0), F.lit(0))


def weekday_mon0(c) -> Column:
    """Weekday with Monday = 0 through Sunday = 6."""
    return F.weekday(_col(c))
