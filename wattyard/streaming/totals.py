"""Incremental order totals. When a late event changes an order, its old values are retracted."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.domain import (
    AWAITING_PAYMENT,
    CANCELLED,
    CHARGING,
    COMPLETED,
    ORDER_STATUSES,
    RESERVED,
    UNKNOWN_AREA,
)
from wattyard.functions.events import event_if
from wattyard.functions.numbers import to_money, coalesce_zero
from wattyard.functions.orders import (
    has_known_status,
    has_status,
    is_session,
    settled_fee,
)
from wattyard.functions.times import hour_number, hour_start, local_date, local_time
from wattyard.sources.store import TableStore
from wattyard.streaming.folding import IncrementalTotals, upsert_order_facts

REVENUE_WINDOW_DAYS = 7

# In ascending precedence: an order is counted under the highest status it has reported.
STATUS_PROGRESSION = (RESERVED, CANCELLED, CHARGING, AWAITING_PAYMENT, COMPLETED)

HOURLY_SESSIONS = IncrementalTotals("hourly_sessions", ["hour_start", "pile_type"])
WEEKLY_REVENUE = IncrementalTotals(
    "weekly_revenue",
    ["station_id", "window_start"],
    bucket_by="unix_date(window_start)",
    span=REVENUE_WINDOW_DAYS,
)
AREA_SNAPSHOT = IncrementalTotals("area_snapshot", ["station_area"])


def count_hourly_sessions(
    store: TableStore, batch: DataFrame, piles: DataFrame
) -> None:
    """Update session counts and energy by local start hour and pile type."""
    facts = (
        batch.filter(has_status(CHARGING, AWAITING_PAYMENT))
        .join(piles, "pile_id", "left")
        .select(
            "order_id",
            event_if(CHARGING, "pile_type").alias("started"),
            event_if(AWAITING_PAYMENT, "energy_kwh").alias("stopped"),
        )
    )
    changes = (
        upsert_order_facts(store, batch, facts, F.min)
        .filter(F.isnotnull("started"))
        .select(
            "sign",
            hour_start(hour_number(local_time("started.event_time"))).alias(
                "hour_start"
            ),
            F.coalesce("started.pile_type", F.lit("unknown")).alias("pile_type"),
            F.lit(1).cast("long").alias("sessions"),
            coalesce_zero("stopped.energy_kwh").alias("total_kwh"),
        )
    )
    HOURLY_SESSIONS.add(store, changes)


def sum_weekly_revenue(store: TableStore, batch: DataFrame, piles: DataFrame) -> None:
    """Update payment totals per station over sliding windows of seven local days."""
    facts = (
        batch.filter(has_status(COMPLETED))
        .join(piles, "pile_id", "left")
        .select("order_id", event_if(COMPLETED, "station_id", "amount").alias("paid"))
    )
    # Pre-aggregate payments by day before exploding each day into its seven windows.
    daily_totals = (
        upsert_order_facts(store, batch, facts, F.min)
        .filter(F.isnotnull("paid.station_id"))
        .groupBy("sign", "paid.station_id", local_date("paid.event_time").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            to_money(coalesce_zero(F.sum("paid.amount"))).alias("revenue"),
        )
    )
    window_starts = F.sequence(F.date_sub("day", REVENUE_WINDOW_DAYS - 1), "day")
    WEEKLY_REVENUE.add(
        store,
        daily_totals.withColumn("window_start", F.explode(window_starts)).drop("day"),
    )


def update_area_snapshot(store: TableStore, batch: DataFrame, piles: DataFrame) -> None:
    """Update each area's order counts by status, recorded energy and settled revenue."""
    measures = ("energy_kwh", "amount", "occupancy_fee")
    ranked_state = F.struct(
        F.array_position(F.lit(list(STATUS_PROGRESSION)), F.col("status")).alias(
            "progress"
        ),
        "event_time",
        "event_id",
        "status",
        F.coalesce("station_area", F.lit(UNKNOWN_AREA)).alias("station_area"),
        *(coalesce_zero(name).alias(name) for name in measures),
    )
    facts = (
        batch.filter(has_known_status())
        .join(piles, "pile_id", "left")
        .select("order_id", ranked_state.alias("current"))
    )
    changes = (
        upsert_order_facts(store, batch, facts, F.max)
        .select("sign", "current.*")
        .select(
            "sign",
            "station_area",
            *(
                has_status(status).cast("long").alias(status)
                for status in ORDER_STATUSES
            ),
            coalesce_zero(F.when(is_session(), F.col("energy_kwh"))).alias(
                "recorded_energy_kwh"
            ),
            to_money(settled_fee()).alias("settled_revenue"),
        )
    )
    AREA_SNAPSHOT.add(store, changes)
