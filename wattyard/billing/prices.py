"""Current and point-in-time lookups of the effective price per kWh."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.billing.schedules import FIXED, period_at
from wattyard.functions.numbers import coalesce_zero
from wattyard.functions.times import local_time, minute_of_day, timestamp_literal
from wattyard.operations.stations import get_active_stations
from wattyard.operators.ordered import with_version_as_of
from wattyard.sources.tables import Business


def get_current_prices(
    stations: DataFrame, tariffs: DataFrame, now: datetime
) -> DataFrame:
    """Return the effective price for each active station at ``now`` (UTC)."""
    return (
        get_active_stations(stations)
        .join(tariffs, "station_id", "left")
        .withColumn(
            "period", period_at(minute_of_day(local_time(timestamp_literal(now))))
        )
        .select(
            "station_id",
            F.col("price_per_kwh").alias("fixed_price"),
            F.coalesce("period.price_per_kwh", "price_per_kwh").alias("current_price"),
            "period.period_type",
            coalesce_zero(F.array_size("periods")).alias("period_count"),
            "free_move_minutes",
        )
    )


def get_order_start_prices(business: Business, accepted_saves: DataFrame) -> DataFrame:
    """Return each started order's initial price, using the tariff version as of its start time."""
    started_orders = (
        business.orders.filter(F.isnotnull("started_at"))
        .join(business.placed_piles(), "pile_id")
        .selectExpr("id AS order_id", "station_id", "started_at AS at", "fixed_price")
    )
    tariff_versions = accepted_saves.withColumnRenamed("saved_at", "at")
    return (
        with_version_as_of(
            started_orders, tariff_versions, "station_id", "at", "order_id", "save_id"
        )
        .join(accepted_saves.select("save_id", "enabled", "periods"), "save_id", "left")
        .withColumn("minute_of_day", minute_of_day(local_time("at")))
        .withColumn("period", period_at(F.col("minute_of_day")))
        .select(
            "order_id",
            "station_id",
            "save_id",
            "minute_of_day",
            F.coalesce("period.period_type", F.lit(FIXED)).alias("period_type"),
            F.coalesce("period.price_per_kwh", "fixed_price").alias("price_per_kwh"),
        )
    )
