"""Charging pile status and usage. The stored status reflects the device only, not its orders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.domain import PILE_STATUSES
from wattyard.functions.numbers import clamp_min, coalesce_zero
from wattyard.functions.orders import count_by_status, is_active, is_finished
from wattyard.functions.times import minutes_between
from wattyard.operators.sets import with_totals


def pile_counts() -> list[Column]:
    """Return aggregate expressions for ``pile_count`` and one count per stored status."""
    return [F.count("*").alias("pile_count"), *count_by_status(PILE_STATUSES)]


def online_rate() -> Column:
    """Compute the online percentage from :func:`pile_counts`. Faulty piles count as online."""
    return coalesce_zero(
        F.try_divide(F.expr("(pile_count - offline) * 100"), "pile_count")
    )


def effective_status(piles: DataFrame, orders: DataFrame) -> DataFrame:
    """Derive the customer-facing status: an idle pile takes its latest active order's status."""
    latest_active_orders = (
        orders.filter(is_active())
        .groupBy("pile_id")
        .agg(
            F.max("id").alias("active_order_id"),
            F.max_by("status", "id").alias("order_status"),
        )
    )
    display_status = F.coalesce(
        F.when(F.col("status") == "idle", F.col("order_status")), "status"
    )
    return (
        piles.withColumnRenamed("id", "pile_id")
        .join(latest_active_orders, "pile_id", "left")
        .select(
            "pile_id",
            "station_id",
            "type",
            F.col("status").alias("device_status"),
            "active_order_id",
            display_status.alias("effective_status"),
        )
    )


def is_bookable() -> Column:
    """Check whether a pile from :func:`effective_status` is idle and has no active order."""
    return F.col("effective_status") == "idle"


def lifetime_counters(piles: DataFrame, orders: DataFrame) -> DataFrame:
    """Return each pile's finished charge count and total minutes (at least one per charge)."""
    minutes = clamp_min(minutes_between("started_at", "ended_at"), 1)
    usage = (
        orders.filter(is_finished())
        .groupBy("pile_id")
        .agg(
            F.count("*").alias("charge_count"),
            F.sum(minutes).alias("total_charge_minutes"),
        )
    )
    return with_totals(piles.selectExpr("id AS pile_id"), "pile_id", usage)


def order_sums_by_station(
    orders: DataFrame, piles: DataFrame, **metrics: Column
) -> DataFrame:
    """Sum each of the order ``metrics`` by station.

    Orders are pre-aggregated by pile so that the join processes only one row per pile.
    """
    pile_totals = orders.groupBy("pile_id").agg(
        *(F.sum(expr).alias(name) for name, expr in metrics.items())
    )
    return (
        pile_totals.join(piles.selectExpr("id AS pile_id", "station_id"), "pile_id")
        .groupBy("station_id")
        .agg(*(F.sum(name).alias(name) for name in metrics))
    )
