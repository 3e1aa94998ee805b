"""Named operational queries over a data directory."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wattyard.domain import LOCAL_OFFSET
from wattyard.operations import customers, overview, piles, stations
from wattyard.sources.tables import SNAPSHOT_TIME, Business, read_table

SNAPSHOT_DAY = (SNAPSHOT_TIME + LOCAL_OFFSET).date()

# Default search terms, matching all orders, a station type and a pile number respectively.
SAVED_ORDER_SEARCHES = ("", "EV hub", "-p002")


def admin_dashboard(
    spark: SparkSession, data_dir: str, today: date = SNAPSHOT_DAY
) -> DataFrame:
    """Return today's, this month's and total revenue, order and user counts, and pile health."""
    return overview.operator_summary(Business.read(spark, data_dir), today)


def revenue_trend(
    spark: SparkSession,
    data_dir: str,
    last_day: date = SNAPSHOT_DAY,
    days: int = overview.LONGEST_TREND_DAYS,
) -> DataFrame:
    """Return daily revenue, filling missing days with zero."""
    return overview.revenue_trend(
        read_table(spark, data_dir, "charging_orders"), last_day, days
    )


def live_order_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts by status, recorded energy, settled revenue and the latest order ids."""
    return overview.order_snapshot(Business.read(spark, data_dir))


def recent_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten latest orders with their pile, timestamps, energy and settled amount."""
    return overview.get_latest_orders(Business.read(spark, data_dir))


def live_station_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's coordinates and pile counts by device status."""
    business = Business.read(spark, data_dir)
    return stations.station_snapshot(business.stations, business.piles)


def station_energy_top(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top eight stations by energy delivered."""
    return stations.top_stations_by_energy(Business.read(spark, data_dir))


def station_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bookable pile count and online rate for each active station."""
    return stations.compute_availability(Business.read(spark, data_dir))


def station_delete_guard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each station can be deleted."""
    return stations.check_deletable(Business.read(spark, data_dir))


def load_estimate(
    spark: SparkSession, data_dir: str, now: datetime = SNAPSHOT_TIME
) -> DataFrame:
    """Estimate each station's load from recent orders, as a fallback when no model is available."""
    return stations.estimate_load(Business.read(spark, data_dir), now)


def pile_effective_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pile's customer-facing status."""
    business = Business.read(spark, data_dir)
    return piles.effective_status(business.piles, business.orders).drop("type")


def pile_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each pile's lifetime charge count and charging minutes."""
    business = Business.read(spark, data_dir)
    return piles.lifetime_counters(business.piles, business.orders)


def user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's last activity time, order counts, total spend and top-up count."""
    business = Business.read(spark, data_dir)
    recharges = read_table(spark, data_dir, "recharge_records")
    return customers.summarize_user_activity(business.users, business.orders, recharges)


def user_lookup(spark: SparkSession, data_dir: str, digits: str = "") -> DataFrame:
    """Return activity for the 200 newest users whose phone number contains ``digits``."""
    business = Business.read(spark, data_dir)
    recharges = read_table(spark, data_dir, "recharge_records")
    return customers.find_users(business.users, business.orders, recharges, digits)


def user_order_history(
    spark: SparkSession, data_dir: str, length: int = customers.HISTORY_LENGTH
) -> DataFrame:
    """Return each user's latest orders, with pile code and station name."""
    return customers.order_history(Business.read(spark, data_dir), length)


def recharge_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest wallet top-ups."""
    return customers.top_up_history(read_table(spark, data_dir, "recharge_records"))


def order_search(
    spark: SparkSession,
    data_dir: str,
    search_terms: Sequence[str] = SAVED_ORDER_SEARCHES,
    now: datetime = SNAPSHOT_TIME,
) -> DataFrame:
    """Return the 500 latest matching orders for each search term."""
    return customers.search_orders(Business.read(spark, data_dir), search_terms, now)
