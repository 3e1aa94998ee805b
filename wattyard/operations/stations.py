"""Per-station views: status, availability, deletion checks, energy and estimated load."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.numbers import EXACT, KWH, clamp_min
from wattyard.functions.orders import is_active, is_finished
from wattyard.functions.sphere import has_valid_coordinates
from wattyard.functions.times import DAY, HOURS_PER_DAY, timestamp_literal
from wattyard.operations.piles import (
    effective_status,
    is_bookable,
    online_rate,
    order_sums_by_station,
    pile_counts,
)
from wattyard.operators.ranking import top_rows
from wattyard.operators.sets import with_totals
from wattyard.plans.lineage import checkpoint
from wattyard.sources.tables import Business

# Placeholder for an empty station name.
UNNAMED_STATION = "未命名站点"

# Risk labels for the load estimate: no idle piles, few idle piles, high recent demand, and no risk.
NO_CAPACITY = "容量预警"
FEW_IDLE = "空闲桩偏少"
HIGH_DEMAND = "近期需求较高"
NO_RISK = "正常"
LOW_IDLE_RATIO = 0.25
HIGH_DEMAND_ORDERS = 3


def get_active_stations(stations: DataFrame) -> DataFrame:
    return stations.filter(F.col("status") == "active").withColumnRenamed(
        "id", "station_id"
    )


def station_snapshot(stations: DataFrame, piles: DataFrame) -> DataFrame:
    """Return stations for the map with pile counts by device status. Invalid coordinates are null."""
    cleaned_stations = stations.select(
        F.col("id").alias("station_id"),
        F.when(F.col("name") == "", UNNAMED_STATION)
        .otherwise(F.col("name"))
        .alias("name"),
        "status",
        *(
            F.when(has_valid_coordinates(), F.col(name)).alias(name)
            for name in ("latitude", "longitude")
        ),
    )
    station_stats = with_totals(
        cleaned_stations, "station_id", piles.groupBy("station_id").agg(*pile_counts())
    )
    return station_stats.withColumn("attention", F.expr("fault + offline"))


def compute_availability(business: Business) -> DataFrame:
    """Return the bookable pile count and online rate for each active station."""
    pile_stats = (
        effective_status(business.piles, business.orders)
        .withColumnRenamed("device_status", "status")
        .groupBy("station_id")
        .agg(*pile_counts(), F.count_if(is_bookable()).alias("bookable"))
    )
    return with_totals(
        get_active_stations(business.stations), "station_id", pile_stats
    ).select(
        "station_id",
        "pile_count",
        F.col("idle").alias("device_idle"),
        "bookable",
        F.col("offline").alias("offline_count"),
        online_rate().alias("online_rate"),
    )


def check_deletable(business: Business) -> DataFrame:
    """Report whether active or historical orders block deleting each station and its piles."""
    pile_stats = business.piles.groupBy("station_id").agg(
        F.count("*").alias("pile_count")
    )
    order_stats = order_sums_by_station(
        business.orders,
        business.piles,
        order_count=F.lit(1),
        active_orders=is_active().cast("int"),
    )
    deletion_status = first_matching_label(
        {
            "blocked_active": F.col("active_orders") > 0,
            "blocked_history": F.col("order_count") > 0,
        },
        default="deletable",
    )
    station_ids = business.stations.selectExpr("id AS station_id")
    return with_totals(station_ids, "station_id", pile_stats, order_stats).withColumn(
        "verdict", deletion_status
    )


def top_stations_by_energy(business: Business, limit: int = 8) -> DataFrame:
    """Return the top stations by energy delivered, including orders of any status."""
    energy_totals = order_sums_by_station(
        business.orders, business.piles, energy_kwh=F.col("energy_kwh").cast(EXACT)
    )
    stations = business.stations.selectExpr("id AS station_id", "name")
    station_energy = with_totals(stations, "station_id", energy_totals).withColumn(
        "energy_kwh", F.col("energy_kwh").cast(KWH)
    )
    return top_rows(station_energy, [-F.col("energy_kwh"), "station_id"], limit)


def estimate_load(business: Business, now: datetime) -> DataFrame:
    """Forecast each station's load as a repeat of the last 24 hours, and flag capacity risks.

    If those orders have no recorded energy yet, impute each with the station's average energy per
    charge, falling back to the network average if the station has no finished charges.
    """
    energy = F.col("energy_kwh")
    is_recent = F.col("created_at").between(
        timestamp_literal(now - DAY), timestamp_literal(now)
    )
    is_valid_charge = is_finished() & (energy > 0)
    order_stats = order_sums_by_station(
        business.orders,
        business.piles,
        recent_orders=is_recent.cast("int"),
        recent_kwh=F.when(is_recent, clamp_min(energy, 0)),
        charges=is_valid_charge.cast("int"),
        charged_kwh=F.when(is_valid_charge, energy),
    )
    pile_stats = business.piles.groupBy("station_id").agg(*pile_counts())
    station_ids = business.stations.selectExpr("id AS station_id")
    # Checkpoint so the network average can reuse the station totals without rescanning orders.
    station_stats = checkpoint(
        with_totals(station_ids, "station_id", order_stats, pile_stats)
    )
    network_avg_kwh = station_stats.agg(
        F.try_divide(F.sum("charged_kwh"), F.sum("charges"))
    ).scalar()
    avg_charge_kwh = F.coalesce(
        F.try_divide("charged_kwh", "charges"), network_avg_kwh, F.lit(0)
    )

    recent_kwh = F.col("recent_kwh")
    recent_orders = F.col("recent_orders")
    daily_load = F.when(recent_kwh > 0, recent_kwh).otherwise(
        recent_orders * avg_charge_kwh
    )
    idle_ratio = F.try_divide("idle", "pile_count")
    risk_conditions = {
        NO_CAPACITY: idle_ratio == 0,
        FEW_IDLE: idle_ratio <= LOW_IDLE_RATIO,
        HIGH_DEMAND: recent_orders >= clamp_min("pile_count", HIGH_DEMAND_ORDERS),
    }
    return station_stats.select(
        "station_id",
        "recent_orders",
        *(
            (daily_load / (HOURS_PER_DAY / hours)).alias(f"load_{hours}h")
            for hours in (1, 6, 24)
        ),
        F.col("idle").alias("idle_piles"),
        first_matching_label(risk_conditions, NO_RISK).alias("risk"),
    )
