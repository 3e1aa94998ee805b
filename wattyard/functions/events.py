"""Column expressions for order status change events."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattyard.functions.orders import has_status


def event_struct(*columns: str) -> Column:
    """Return the event as a struct that sorts by ``event_time``, then ``event_id``."""
    return F.struct("event_time", "event_id", *columns)


def event_if(status: str, *columns: str) -> Column:
    """Return :func:`event_struct` if the event has the given ``status``, otherwise null."""
    return F.when(has_status(status), event_struct(*columns))


def earliest_event(status: str, *columns: str) -> Column:
    """Aggregate to the earliest event with ``status``, or null. Unaffected by duplicate events."""
    return F.min(event_if(status, *columns))
