"""Historical order detail: clean sessions joined to their station, bill and battery level."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattyard.domain import UNKNOWN_AREA
from wattyard.functions.numbers import KWH, MONEY
from wattyard.functions.text import trimmed_or_null, normalize_zone_id
from wattyard.operators.skew import join_lookup
from wattyard.sessions.battery import get_initial_soc
from wattyard.sessions.cleaning import clean_sessions, get_valid_stations
from wattyard.sources.tables import SCHEMAS, read_table
from wattyard.warehouse.cleaning import platform_name

# Default display labels for a missing station name and a missing station type.
UNNAMED_STATION = "未命名站点"
OTHER_TYPE = "其他"


@dataclass(frozen=True)
class History:
    """The source tables of a historical dataset. Bills and battery readings are optional."""

    sessions: DataFrame
    stations: DataFrame
    bills: DataFrame | None = None
    readings: DataFrame | None = None

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "History":
        table_names = (
            "history_sessions",
            "history_stations",
            "history_bills",
            "battery_readings",
        )
        return cls(*(read_table(spark, data_dir, name) for name in table_names))


def build_station_dimension(stations: DataFrame) -> DataFrame:
    """Build the reporting dimension of valid stations, using the zone ID as the station area."""
    area = F.nullif(normalize_zone_id("location_id"), F.lit(""))
    return get_valid_stations(stations).select(
        "station_id",
        F.coalesce(trimmed_or_null("station_name"), F.lit(UNNAMED_STATION)).alias(
            "station_name"
        ),
        F.coalesce(trimmed_or_null("station_type"), F.lit(OTHER_TYPE)).alias(
            "station_type"
        ),
        F.coalesce(area, F.lit(UNKNOWN_AREA)).alias("station_area"),
        F.col("device_count").alias("devices"),
    )


def charge_detail(history: History) -> DataFrame:
    """Return one row per clean session, taking all billing fields from its latest bill."""

    def default_to_empty(df: DataFrame | None, name: str) -> DataFrame:
        spark = history.sessions.sparkSession
        return spark.createDataFrame([], SCHEMAS[name]) if df is None else df

    latest_bill = F.max_by(
        F.struct("user_id", "platform", "charging_fees"), "bill_id"
    ).alias("bill")
    latest_bills_df = (
        default_to_empty(history.bills, "history_bills")
        .groupBy("session_id")
        .agg(latest_bill)
    )
    enriched_df = (
        clean_sessions(history.sessions, history.stations)
        .join(latest_bills_df.select("session_id", "bill.*"), "session_id", "left")
        .join(
            get_initial_soc(default_to_empty(history.readings, "battery_readings")),
            "session_id",
            "left",
        )
    )
    return join_lookup(
        enriched_df, build_station_dimension(history.stations), "station_id"
    ).select(
        "session_id",
        "station_id",
        "station_name",
        "station_type",
        "station_area",
        "user_id",
        platform_name().alias("platform"),
        F.col("created").alias("charge_time"),
        F.hour("created").alias("hour"),
        F.col("source_weekday").isin("Sat", "Sun").cast("int").alias("is_weekend"),
        _parse_non_negative("kwh_total", KWH).alias("kwh"),
        _parse_non_negative("charging_fees", MONEY).alias("total_fee"),
        "soc",
    )


def _parse_non_negative(name: str, kind: DecimalType) -> Column:
    """Cast column ``name`` to ``kind``; negative, non-finite or overflowing values become null."""
    return F.when(F.col(name) >= 0, F.col(name).try_cast(kind))
