"""Live dashboard: unrounded warehouse aggregates computed directly from the business tables."""

import logging
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.errors import DataError
from wattyard.functions.columns import first_matching_label
from wattyard.functions.orders import (
    ends_before_start,
    has_negative_measure,
    settled_fee,
)
from wattyard.functions.times import local_time, weekend_flag
from wattyard.plans.lineage import materialize
from wattyard.sources.tables import Business
from wattyard.warehouse import marts, summaries
from wattyard.warehouse.cells import unpivot_numeric_cells
from wattyard.warehouse.dimensions import Dimensions

logger = logging.getLogger(__name__)


def validate_orders(business: Business) -> DataFrame:
    """Return all orders in detail-table format, with a rejection ``reason`` (null if valid)."""
    users = business.users.selectExpr("id AS user_id", "true AS user_known")
    piles = business.placed_piles().selectExpr(
        "pile_id", "station_id", "pile_type AS station_type"
    )
    reason = first_matching_label(
        {
            "unknown_user": F.isnull("user_known"),
            "unknown_pile": F.isnull("station_id"),
            "negative_value": has_negative_measure(),
            "end_before_start": ends_before_start(),
        }
    )
    charge_time = local_time(F.col("started_at"))
    return (
        business.orders.withColumn("started_at", F.coalesce("started_at", "created_at"))
        .join(users, "user_id", "left")
        .join(piles, "pile_id", "left")
        .select(
            "id",
            "user_id",
            "pile_id",
            "station_id",
            "station_type",
            "status",
            F.col("energy_kwh").alias("kwh"),
            settled_fee().alias("total_fee"),
            charge_time.cast("date").alias("charge_date"),
            F.hour(charge_time).alias("hour"),
            weekend_flag(charge_time).alias("is_weekend"),
            reason.alias("reason"),
        )
    )


def get_rejected_orders(validated: DataFrame) -> DataFrame:
    rejected = validated.filter(F.isnotnull("reason"))
    return rejected.select("id", "user_id", "pile_id", "status", "reason")


def live_dashboard(
    business: Business, cost_per_kwh: Decimal | None = None, strict: bool = False
) -> DataFrame:
    """Return all live dashboard metrics as ``section``, ``item``, ``metric`` and ``value``.

    Orders are read once, so all sections stay consistent while new ones arrive. Orders with
    unmatched dimension keys or invalid values are excluded and logged; ``strict`` raises
    ``DataError`` instead. Without a ``cost_per_kwh``, cost and profit are null.
    """
    validated = materialize(validate_orders(business))
    rejection_counts = dict(
        get_rejected_orders(validated).groupBy("reason").count().collect()
    )
    if rejection_counts and strict:
        raise DataError(
            f"the business database has unusable orders: {rejection_counts}"
        )
    if rejection_counts:
        logger.warning("Orders set aside by the live dashboard: %s", rejection_counts)

    dimensions = Dimensions.conform(business.users, business.piles, business.stations)
    sessions = summaries.filter_sessions(validated.filter(F.isnull("reason")))
    user_agg = summaries.aggregate_by_user(sessions, dimensions.users)
    station_agg = summaries.aggregate_by_station(sessions, dimensions.stations)
    pile_types = marts.build_pile_type_efficiency(
        sessions, dimensions.piles, rounded=False
    )
    pile_count = F.count("*").alias("pile_count")
    return unpivot_numeric_cells(
        {
            "ads_kpi_overview": (
                marts.build_kpi_overview(sessions, dimensions.stations, None),
                [],
            ),
            "ads_user_level_dist": (
                marts.count_users_by_level(user_agg),
                ["user_level"],
            ),
            "ads_user_radar": (
                marts.user_radar(user_agg, rounded=False),
                ["user_level", "dim_name"],
            ),
            "ads_hour_trend": (
                marts.build_hourly_trend(summaries.aggregate_by_hour(sessions)),
                ["hour"],
            ),
            "ads_station_type_eff": (pile_types, ["gun_type"]),
            "ads_week_compare": (
                marts.week_compare(sessions, rounded=False),
                ["day_type"],
            ),
            "ads_area_cost": (
                marts.build_area_costs(station_agg, cost_per_kwh, False),
                ["station_area"],
            ),
            "ads_station_topn": (
                marts.get_top_stations(station_agg, rounded=False),
                ["station_id"],
            ),
            "pile_status": (
                business.piles.groupBy("status").agg(pile_count),
                ["status"],
            ),
            "pile_types": (business.piles.groupBy("type").agg(pile_count), ["type"]),
        }
    )
