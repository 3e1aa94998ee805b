"""Fees for occupying a charging pile between the end of charging and payment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.billing.tariffs import RULE_VALUES
from wattyard.domain import AWAITING_PAYMENT, COMPLETED
from wattyard.functions import rates
from wattyard.functions.events import earliest_event
from wattyard.functions.numbers import (
    MONEY,
    clamp_min,
    to_money,
    coalesce_zero,
    required,
)
from wattyard.functions.orders import is_finished
from wattyard.functions.times import minutes_between
from wattyard.operators.skew import join_lookup
from wattyard.sources.tables import Business


def with_occupancy_fee(
    orders: DataFrame, occupied_minutes: Column, business: Business, tariffs: DataFrame
) -> DataFrame:
    """Add ``station_id``, ``occupied_minutes`` and ``fee``, dropping rows with an unknown ``pile_id``.

    The grace period is free, a cap of 0 means uncapped, and the fee is 0 if there is no tariff.
    """
    fee_rules = join_lookup(business.placed_piles(), tariffs, "station_id", "left")
    billable_minutes = F.col("occupied_minutes") - F.col("free_move_minutes")
    uncapped_fee = rates.times(
        rates.exact_rate("occupancy_fee_per_minute"), billable_minutes
    )
    cap = F.when(F.col("occupancy_fee_cap") > 0, F.col("occupancy_fee_cap"))
    capped_fee = F.least(
        rates.for_rounding(uncapped_fee).try_cast(MONEY), cap.try_cast(MONEY)
    )
    fee = required(
        capped_fee, "the occupancy fee is too large at station", "station_id"
    )
    return (
        join_lookup(
            orders, fee_rules.select("pile_id", "station_id", *RULE_VALUES), "pile_id"
        )
        .withColumn("occupied_minutes", clamp_min(occupied_minutes, 0))
        .withColumn("fee", to_money(F.when(billable_minutes > 0, fee).otherwise(0)))
    )


def reconcile_occupancy_fees(
    events: DataFrame, business: Business, tariffs: DataFrame
) -> DataFrame:
    """Recompute the fee of every paid order from its events and compare with the fee charged."""
    paid_orders = (
        events.filter(is_finished())
        .groupBy("order_id")
        .agg(
            earliest_event(AWAITING_PAYMENT).alias("stopped"),
            earliest_event(COMPLETED, "pile_id", "occupancy_fee").alias("paid"),
        )
        .dropna()
        .withColumn("pile_id", F.col("paid.pile_id"))
    )
    occupied_minutes = minutes_between("stopped.event_time", "paid.event_time")
    return with_occupancy_fee(paid_orders, occupied_minutes, business, tariffs).select(
        "order_id",
        "station_id",
        "occupied_minutes",
        "fee",
        to_money(F.col("fee") - coalesce_zero("paid.occupancy_fee")).alias(
            "difference"
        ),
    )
