"""Text clean-up and matching. Trimming removes spaces only; blank means empty once trimmed."""

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattyard.domain import UNKNOWN_AREA
from wattyard.functions.columns import ColumnOrName


def trimmed_or_null(text: ColumnOrName) -> Column:
    return F.nullif(F.trim(text), F.lit(""))


def area_name(city: ColumnOrName) -> Column:
    """Return a station's reporting area: its trimmed city, or ``UNKNOWN_AREA`` if null or blank."""
    return F.coalesce(trimmed_or_null(city), F.lit(UNKNOWN_AREA))


def normalize_zone_id(header: ColumnOrName) -> Column:
    """Normalize a spreadsheet zone id such as ``" 552"`` or ``"552.0"`` to ``"552"``."""
    text = F.trim(header)
    return F.when(text.endswith(".0"), F.left(text, F.length(text) - 2)).otherwise(text)


def any_contains(search_term: Column | str, *fields: ColumnOrName) -> Column:
    """Check whether any of ``fields`` contains the literal ``search_term``, ignoring case."""
    lowercase_term = F.lower(F.lit(search_term))
    return reduce(or_, (F.lower(field).contains(lowercase_term) for field in fields))
