"""Exact arithmetic for energy, money and rates. Rounding is half away from zero."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattyard.functions.columns import ColumnOrName, as_column

KWH = DecimalType(18, 3)
MONEY = DecimalType(18, 2)
UNIT_PRICE = DecimalType(18, 4)
PERCENT = DecimalType(8, 3)
# Holds the shortest decimal representation of a stored double, so that sums are exact.
EXACT = DecimalType(38, 18)


def to_money(value: ColumnOrName) -> Column:
    """Round ``value`` to cents, using the shortest decimal representation for doubles."""
    return as_column(value).cast(MONEY)


def required(value: Column, message: str, context: ColumnOrName) -> Column:
    """Return ``value``, or fail the job with ``message`` and ``context`` if it is null."""
    return F.coalesce(value, F.raise_error(F.concat_ws(" ", F.lit(message), context)))


def coalesce_zero(value: ColumnOrName) -> Column:
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: ColumnOrName) -> Column:
    """Sum ``value``, returning 0 for empty or all-null input."""
    return coalesce_zero(F.sum(value))


def clamp_min(value: ColumnOrName, lowest: Column | float) -> Column:
    """Clamp ``value`` to a minimum of ``lowest``; null becomes ``lowest``."""
    return F.greatest(value, F.lit(lowest))


def clamp(
    value: ColumnOrName, lowest: Column | float, highest: Column | float
) -> Column:
    """Clamp ``value`` to the given range; null becomes ``lowest``."""
    return F.least(clamp_min(value, lowest), F.lit(highest))


def is_finite(value: ColumnOrName) -> Column:
    """Return false for null, NaN and infinite values, and true otherwise."""
    return F.coalesce(F.abs(value) < float("inf"), F.lit(False))


def finite_or_null(value: ColumnOrName) -> Column:
    return F.when(is_finite(value), as_column(value))


def integer_divide(dividend: ColumnOrName, divisor: Column | int) -> Column:
    """Return the exact integer quotient, truncated towards zero."""
    return F.call_function("div", dividend, F.lit(divisor))


def rounded_ratio(
    numerator: Column, denominator: Column, result_type: DecimalType
) -> Column:
    """Divide two exact numbers and round once, to the scale of ``result_type``.

    Decimal division already rounds its result, so double rounding can be off by one in the last
    digit. Returns null if ``denominator`` is not positive or the ratio overflows ``result_type``.
    """
    scale_factor = 10**result_type.scale
    magnitude = F.abs(numerator)
    in_range = (
        F.try_divide(magnitude.cast("double"), denominator)
        <= 10.0**result_type.precision / scale_factor
    )
    unscaled = integer_divide(
        magnitude * (2 * scale_factor) + denominator, denominator * 2
    )
    signed = (
        F.when(numerator < 0, -unscaled).otherwise(unscaled).cast(DecimalType(19, 0))
    )
    return F.when((denominator > 0) & in_range, signed / scale_factor).try_cast(
        result_type
    )
