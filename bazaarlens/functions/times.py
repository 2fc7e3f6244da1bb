"""Arithmetic on timestamps without a time zone (``timestamp_ntz``).

``date_format``, ``date_trunc`` and ``unix_timestamp`` convert such values using the session time
zone, which shifts times that fall in a daylight-saving gap. These helpers avoid that conversion.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    datediff,
    hour,
    lit,
    make_dt_interval,
    substring,
    timestamp_add,
    trunc,
    unix_micros,
)

from bazaarlens.functions import as_column


def _epoch() -> Column:
    return lit("1970-01-01 00:00:00").cast("timestamp_ntz")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Return the calendar days from ``start`` to ``end``; 23:59 to 00:01 counts as one day."""
    return datediff(as_column(end).cast("date"), as_column(start).cast("date"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of whole seconds from ``start`` to ``end``."""
    return (as_column(end) - as_column(start)).cast("bigint")


def month_start(time: Column | str) -> Column:
    """Return the first day of the month, a compact grouping key that sorts chronologically."""
    return trunc(as_column(time).cast("date"), "month")


def month_label(time: Column | str) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return substring(as_column(time).cast("string"), 1, 7)


def hour_start(time: Column | str) -> Column:
    """Truncate a timestamp to the hour."""
    midnight = as_column(time).cast("date").cast("timestamp_ntz")
    return midnight + make_dt_interval(hours=hour(time))


def format_timestamp(time: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return substring(as_column(time).cast("string"), 1, 19)


def to_utc_timestamp_ntz(timestamp: Column | str) -> Column:
    """Convert a time-zone-aware timestamp to ``timestamp_ntz`` in UTC."""
    return timestamp_add("MICROSECOND", unix_micros(timestamp), _epoch())
