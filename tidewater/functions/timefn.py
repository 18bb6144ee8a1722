"""Time truncation, hour differences and text rendering.

``date_trunc`` returns a zoned timestamp, so results are cast back to
``timestamp_ntz``; with the session pinned to UTC this is exact.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def truncate(ts: Column, unit: str) -> Column:
    """Start of the second, minute, hour or day, as a zoneless timestamp."""
    return F.date_trunc(unit, ts).cast("timestamp_ntz")


def epoch_seconds(ts: Column) -> Column:
    """Whole seconds since the epoch (UTC)."""
    return F.unix_seconds(ts.cast("timestamp"))


def epoch_micros(ts: Column) -> Column:
    """Microseconds since the epoch (UTC)."""
    return F.unix_micros(ts.cast("timestamp"))


def epoch_hour(ts: Column) -> Column:
    """Whole hours since the epoch: the hour the time falls in."""
    return F.floor(epoch_seconds(ts) / 3600)


def hour_diff(a: Column, b: Column) -> Column:
    """Hour boundaries crossed from ``a`` to ``b`` (10:59 to 11:00 is 1)."""
    return epoch_hour(b) - epoch_hour(a)


def seconds_between(a: Column, b: Column) -> Column:
    """Exact seconds from ``a`` to ``b`` as a double (microsecond precision)."""
    return (epoch_micros(b) - epoch_micros(a)) / 1e6


def to_utc(text: Column) -> Column:
    """ISO-8601 text with 'Z' or an offset, as a zoneless UTC time."""
    return F.try_to_timestamp(text).cast("timestamp_ntz")


def format_time(ts: Column, unit: str = "second") -> Column:
    """Render a time as 'yyyy-MM-dd HH:mm:ss', or a day as 'yyyy-MM-dd'."""
    pattern = "yyyy-MM-dd" if unit == "day" else "yyyy-MM-dd HH:mm:ss"
    return F.date_format(ts, pattern)
