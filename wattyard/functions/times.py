"""Arithmetic on timezone-naive timestamps (``timestamp_ntz``).

``date_trunc``, ``date_format`` and ``timestampdiff`` use the session time zone and give incorrect
results around daylight-saving transitions. These helpers use interval arithmetic instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattyard.domain import LOCAL_OFFSET
from wattyard.functions.columns import ColumnOrName, as_column
from wattyard.functions.numbers import integer_divide

EPOCH = datetime(1970, 1, 1)
MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
DAY = timedelta(days=1)

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400
MINUTES_PER_DAY = 1_440
HOURS_PER_DAY = 24
HOURS_PER_WEEK = 168


def timestamp_literal(value: datetime) -> Column:
    """Build a ``timestamp_ntz`` literal from a naive datetime."""
    if value.tzinfo is not None:
        raise ValueError(f"expected a time without a zone, got {value.isoformat()}")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Build an interval literal, truncated to whole seconds."""
    return F.expr(f"INTERVAL '{int(duration.total_seconds())}' SECOND")


def local_time(utc_time: ColumnOrName) -> Column:
    return as_column(utc_time) + interval_literal(LOCAL_OFFSET)


def local_date(utc_time: ColumnOrName) -> Column:
    return local_time(utc_time).cast("date")


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole seconds from ``start`` to ``end``, truncated towards zero."""
    return (as_column(end) - as_column(start)).cast("long")


def minutes_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return whole minutes from ``start`` to ``end``, truncated towards zero."""
    return integer_divide(seconds_between(start, end), 60)


def hours_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return fractional hours from ``start`` to ``end``."""
    return seconds_between(start, end) / SECONDS_PER_HOUR


def epoch_seconds(time: ColumnOrName) -> Column:
    return seconds_between(timestamp_literal(EPOCH), time)


def hour_number(time: ColumnOrName) -> Column:
    """Return the hourly bucket containing ``time``, as hours since the Unix epoch."""
    return F.floor(epoch_seconds(time) / SECONDS_PER_HOUR)


def hour_start(epoch_hour: ColumnOrName) -> Column:
    """Convert an :func:`hour_number` back to the timestamp at the start of that hour."""
    return add_hours(timestamp_literal(EPOCH), epoch_hour)


def hour_of_week(epoch_hour: ColumnOrName) -> Column:
    """Convert an :func:`hour_number` to hours since Monday 00:00."""
    return F.pmod(
        as_column(epoch_hour) + EPOCH.weekday() * HOURS_PER_DAY, F.lit(HOURS_PER_WEEK)
    )


def add_hours(time: ColumnOrName, hours: ColumnOrName) -> Column:
    return as_column(time) + interval_literal(HOUR) * as_column(hours)


def minute_of_day(time: ColumnOrName) -> Column:
    return F.hour(time) * 60 + F.minute(time)


def weekday(time: ColumnOrName) -> Column:
    """Return the day of the week, from 0 (Monday) to 6 (Sunday)."""
    return F.weekday(as_column(time).cast("date"))


def weekend_flag(time: ColumnOrName) -> Column:
    """Return 1 for Saturday and Sunday, otherwise 0."""
    return (weekday(time) >= 5).cast("int")


def clock_text(time: ColumnOrName) -> Column:
    """Format ``time`` as ``yyyy-MM-dd HH:mm:ss``, truncating fractional seconds."""
    return F.substring_index(as_column(time).cast("string"), ".", 1)
