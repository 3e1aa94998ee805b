"""Named warehouse queries over a data folder. Jobs write their output to a scratch folder."""

import uuid
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions.numbers import KWH, MONEY, sum_or_zero
from wattyard.operators.sets import union_by_name
from wattyard.plans.lineage import materialize, scratch_folder
from wattyard.sources.tables import Business, read_table, save_table
from wattyard.warehouse import cleaning, live, marts, summaries
from wattyard.warehouse.dimensions import Dimensions
from wattyard.warehouse.legacy import run_legacy_reports

_DIMENSION_TABLES = ("app_users", "charging_piles", "charging_stations")


def read_dimensions(spark: SparkSession, data_dir: str) -> Dimensions:
    return Dimensions.conform(
        *(read_table(spark, data_dir, name) for name in _DIMENSION_TABLES)
    )


def read_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, Dimensions]:
    """Read the order extract and the conformed dimensions from a data folder."""
    return read_table(spark, data_dir, "order_extract"), read_dimensions(
        spark, data_dir
    )


def live_dashboard(
    spark: SparkSession,
    data_dir: str,
    cost_per_kwh: Decimal | None = marts.DEFAULT_COST_PER_KWH,
) -> DataFrame:
    """Compute all live dashboard metrics."""
    return live.live_dashboard(Business.read(spark, data_dir), cost_per_kwh)


def live_orders_excluded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders excluded from the live dashboard, with the rejection reason."""
    return live.get_rejected_orders(
        live.validate_orders(Business.read(spark, data_dir))
    )


def orders_parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every extract row into typed, normalised values."""
    return cleaning.parse_orders(read_table(spark, data_dir, "order_extract")).drop(
        "raw"
    )


def order_times_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract row's timestamps as the live applications display them."""
    return cleaning.display_times(read_table(spark, data_dir, "order_extract"))


def orders_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the extract rows rejected by cleaning; the saved table keeps their raw text."""
    rejected = cleaning.rejected_orders(*read_inputs(spark, data_dir))
    return save_table(rejected, scratch_folder(spark, "rejected_orders")).drop("raw")


def dimension_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the users, piles and stations that would fail a warehouse build."""
    _, dimensions = read_inputs(spark, data_dir)
    return dimensions.violations()


def dwd_charge_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned order table and return it."""
    detail = cleaning.charge_detail(*read_inputs(spark, data_dir))
    return save_table(detail, scratch_folder(spark, "charge_detail"))


def dws_user_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, energy and spending by user."""
    sessions, dimensions = _read_sessions_and_dimensions(spark, data_dir)
    return summaries.aggregate_by_user(sessions, dimensions.users)


def dws_station_agg(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count, energy and revenue by station."""
    sessions, dimensions = _read_sessions_and_dimensions(spark, data_dir)
    return summaries.aggregate_by_station(sessions, dimensions.stations)


def ads_kpi_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute session, energy, revenue and station totals and the extract rejection rate."""
    extract, dimensions = read_inputs(spark, data_dir)
    detail = cleaning.charge_detail(extract, dimensions)
    return marts.build_kpi_overview(detail, dimensions.stations, extract)


def ads_user_level_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users by charging frequency level."""
    return marts.count_users_by_level(dws_user_agg(spark, data_dir))


def ads_user_radar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare user levels on the four radar chart metrics."""
    return marts.user_radar(dws_user_agg(spark, data_dir))


def ads_platform_dist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per ordering platform."""
    sessions, _ = _read_sessions_and_dimensions(spark, data_dir)
    return marts.count_users_by_platform(sessions)


def ads_hour_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate session count and energy by hour of day, and flag the peak hours."""
    sessions, _ = _read_sessions_and_dimensions(spark, data_dir)
    return marts.build_hourly_trend(summaries.aggregate_by_hour(sessions))


def ads_station_type_eff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute load, energy and revenue per kWh for each pile type."""
    sessions, dimensions = _read_sessions_and_dimensions(spark, data_dir)
    return marts.build_pile_type_efficiency(sessions, dimensions.piles)


def ads_week_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend sessions."""
    sessions, _ = _read_sessions_and_dimensions(spark, data_dir)
    return marts.week_compare(sessions)


def ads_battery_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of sessions by starting battery level."""
    sessions, _ = _read_sessions_and_dimensions(spark, data_dir)
    return marts.build_battery_level_distribution(
        summaries.aggregate_by_battery_level(sessions)
    )


def ads_area_cost(
    spark: SparkSession,
    data_dir: str,
    cost_per_kwh: Decimal = marts.DEFAULT_COST_PER_KWH,
) -> DataFrame:
    """Compute revenue, estimated cost and profit per area."""
    return marts.build_area_costs(dws_station_agg(spark, data_dir), cost_per_kwh)


def ads_station_topn(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest stations."""
    return marts.get_top_stations(dws_station_agg(spark, data_dir)).drop("station_id")


def _read_sessions_and_dimensions(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Dimensions]:
    extract, dimensions = read_inputs(spark, data_dir)
    return (
        summaries.filter_sessions(cleaning.charge_detail(extract, dimensions)),
        dimensions,
    )
