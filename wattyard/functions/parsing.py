"""Strict parsers for string columns. Malformed input yields null, never an error or a zero.

Spark's casts accept far more than the source systems write (``5d``, ``2026-9``, ``NaN``), so
each parser validates the format before casting. Patterns end in ``\\z`` because ``$`` would
also match before a trailing newline.
"""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattyard.domain import LOCAL_OFFSET
from wattyard.functions.times import MINUTE, interval_literal, local_time

_DIGITS = r"[+-]?(?:\d++\.?\d*+|\.\d++)"
PLAIN_NUMBER = rf"^{_DIGITS}\z"
NUMBER = rf"^{_DIGITS}(?:[eE][+-]?\d++)?\z"

DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_TIMESTAMP = rf"{DATE}[ T]\d\d:\d\d:\d\d(?:\.\d{{1,6}})?"
_OFFSET = r"[+-](?:(?:0\d|1[0-7]):?[0-5]\d|18:?00)"


def parse_id(text: Column) -> Column:
    """Parse a positive 64-bit integer with no sign, decimal point or leading zero."""
    return F.when(text.rlike(r"^[1-9]\d*\z"), text.try_cast("long"))


def parse_double(text: Column) -> Column:
    """Parse a double from digits with an optional sign, decimal point and exponent."""
    return F.when(text.rlike(NUMBER), text.try_cast("double"))


def parse_decimal(text: Column, result_type: DecimalType) -> Column:
    """Parse a decimal rounded to the scale of ``result_type``; return null on overflow."""
    parsed = text.try_cast(result_type)
    # An exponent such as e-999999999 must not reach decimal arithmetic, which expands it.
    magnitude = F.abs(parse_double(text))
    return (
        F.when(text.rlike(PLAIN_NUMBER), parsed)
        .when(magnitude < 1e-40, F.lit(0).cast(result_type))
        .when(magnitude < 1e40, parsed)
    )


def parse_timestamp(text: Column, pattern: str) -> Column:
    """Parse a valid timestamp that fully matches the regular expression ``pattern``."""
    return F.when(text.rlike(rf"^{pattern}\z"), text.try_cast("timestamp_ntz"))


def parse_local_time(text: Column, default_offset: timedelta) -> Column:
    """Parse an ISO timestamp and convert it to local time.

    The text may end in ``Z``, ``±hh:mm`` or ``±hhmm``; without such a suffix its UTC offset
    is assumed to be ``default_offset``.
    """
    # The cast keeps the wall-clock time and ignores the offset suffix.
    wall_time = text.try_cast("timestamp_ntz")
    hhmm = F.right(F.replace(text, F.lit(":")), F.lit(5)).try_cast("int")
    offset_minutes = (hhmm / 100).cast("int") * 60 + hhmm % 100
    return (
        F.when(
            text.rlike(rf"^{_TIMESTAMP}\z"),
            wall_time + interval_literal(LOCAL_OFFSET - default_offset),
        )
        .when(text.rlike(rf"^{_TIMESTAMP}Z\z"), local_time(wall_time))
        .when(
            text.rlike(rf"^{_TIMESTAMP}{_OFFSET}\z"),
            local_time(wall_time) - interval_literal(MINUTE) * offset_minutes,
        )
    )
