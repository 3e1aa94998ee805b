"""The summary (DWS) layer: sessions aggregated by user, hour, station and battery level.

Sessions are always aggregated before being joined to a dimension, so a hot key such as a fleet
account or a hub station contributes only one row to the join. Sums preserve their input data type.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.numbers import coalesce_zero, sum_or_zero
from wattyard.functions.orders import is_session
from wattyard.functions.times import HOURS_PER_DAY
from wattyard.operators.sets import union_by_name, with_totals
from wattyard.warehouse.dimensions import Dimensions

# Maps each battery level to its exclusive upper bound on the starting state of charge, in percent.
BATTERY_LEVELS = {"低电量(<20%)": 20, "中电量(20-80%)": 80, "高电量(>=80%)": math.inf}


@dataclass(frozen=True)
class Summaries:
    """The six summary tables. Field names are the table names without the ``dws_`` prefix."""

    sessions: DataFrame
    span: DataFrame
    user_agg: DataFrame
    hour_agg: DataFrame
    station_agg: DataFrame
    bms_agg: DataFrame

    @classmethod
    def of(cls, sessions: DataFrame, dimensions: Dimensions) -> "Summaries":
        return cls(
            sessions,
            compute_observed_span(sessions),
            aggregate_by_user(sessions, dimensions.users),
            aggregate_by_hour(sessions),
            aggregate_by_station(sessions, dimensions.stations),
            aggregate_by_battery_level(sessions),
        )


def filter_sessions(detail: DataFrame) -> DataFrame:
    return detail.filter(is_session())


def days_between_inclusive(first_date: Column, last_date: Column) -> Column:
    """Count calendar days, including both endpoints. Default to 1 if either date is null."""
    return F.coalesce(F.datediff(last_date, first_date) + 1, F.lit(1))


def compute_observed_span(sessions: DataFrame) -> DataFrame:
    return sessions.agg(
        days_between_inclusive(F.min("charge_date"), F.max("charge_date")).alias("days")
    )


def aggregate_by_user(sessions: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate session count, energy and spending by user; users without sessions get zeros."""
    totals = _join_session_totals(users, "user_id", sessions, "charge_count")
    avg_kwh = F.try_divide(F.col("total_kwh").cast("double"), "charge_count")
    return totals.withColumn("avg_kwh", coalesce_zero(avg_kwh))


def aggregate_by_station(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Aggregate session count, energy and revenue by station; unused stations get zeros."""
    station_dim = stations.select("station_id", "station_name", "station_area")
    return _join_session_totals(station_dim, "station_id", sessions, "total_sessions")


def aggregate_by_hour(sessions: DataFrame) -> DataFrame:
    """Aggregate session count and energy by start hour, covering all 24 hours of the day."""
    return aggregate_by_category(sessions, "hour", HOURS_PER_DAY)


def aggregate_by_category(
    sessions: DataFrame, column: str, num_categories: int
) -> DataFrame:
    """Aggregate session count and energy for each ``column`` value in ``range(num_categories)``."""
    all_categories = sessions.sparkSession.range(0, num_categories, numPartitions=1)
    dfs = [
        sessions.select(column, "kwh", F.lit(True).alias("is_session")),
        all_categories.select(F.col("id").cast("int").alias(column)),
    ]
    return (
        union_by_name(dfs)
        .groupBy(column)
        .agg(
            F.count("is_session").alias("sessions"),
            _sum_preserving_type(sessions, "kwh").alias("total_kwh"),
        )
    )


def aggregate_by_battery_level(sessions: DataFrame) -> DataFrame:
    level = first_matching_label(
        {name: F.col("soc") < limit for name, limit in BATTERY_LEVELS.items()}
    )
    return (
        sessions.filter(F.isnotnull("soc"))
        .groupBy(level.alias("health_level"))
        .agg(F.count("*").alias("sess_count"))
    )


def _sum_preserving_type(sessions: DataFrame, column: str) -> Column:
    return sum_or_zero(column).cast(sessions.schema[column].dataType)


def _join_session_totals(
    dimension: DataFrame, key: str, sessions: DataFrame, count: str
) -> DataFrame:
    totals = sessions.groupBy(key).agg(
        F.count("*").alias(count),
        _sum_preserving_type(sessions, "kwh").alias("total_kwh"),
        _sum_preserving_type(sessions, "total_fee").alias("total_fee"),
    )
    return with_totals(dimension, key, totals)
