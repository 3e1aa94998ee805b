"""Row-level business rules for orders, using the standard order column names."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wattyard.domain import (
    ACTIVE_STATUSES,
    COMPLETED,
    FINISHED_STATUSES,
    ORDER_STATUSES,
    SESSION_STATUSES,
)


def has_status(*statuses: str) -> Column:
    return F.col("status").isin(*statuses)


def has_known_status() -> Column:
    return has_status(*ORDER_STATUSES)


def is_active() -> Column:
    return has_status(*ACTIVE_STATUSES)


def is_session() -> Column:
    return has_status(*SESSION_STATUSES)


def is_finished() -> Column:
    return has_status(*FINISHED_STATUSES)


def is_completed() -> Column:
    return has_status(COMPLETED)


def ends_before_start() -> Column:
    """Check whether the order ends before it starts; false if either timestamp is null."""
    return F.coalesce(F.col("ended_at") < F.col("started_at"), F.lit(False))


def has_negative_measure() -> Column:
    return F.least("energy_kwh", "amount", "occupancy_fee") < 0


def settled_fee() -> Column:
    """Return the amount paid: energy charge plus occupancy fee if completed, otherwise 0."""
    return F.when(is_completed(), F.col("amount") + F.col("occupancy_fee")).otherwise(0)


def count_by_status(statuses: tuple[str, ...]) -> list[Column]:
    """Return one row count aggregate per status, aliased to the status name."""
    return [F.count_if(has_status(status)).alias(status) for status in statuses]
