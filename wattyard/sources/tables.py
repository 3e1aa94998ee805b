"""Schemas and I/O for the charging network's source tables, stored as Parquet in one directory."""

from collections.abc import Callable, Mapping
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from wattyard.operators.skew import join_lookup
from wattyard.plans.concurrency import run_concurrently
from wattyard.plans.lineage import materialize

# Time of the business database snapshot (UTC). Named queries use it as their default "now".
SNAPSHOT_TIME = datetime(2026, 9, 16, 4)

SCHEMAS = {
    "app_users": """
        id bigint, phone string, nickname string, wallet_balance double, status string,
        created_at timestamp_ntz""",
    "charging_stations": """
        id bigint, name string, address string, province string, city string, district string,
        latitude double, longitude double, price_per_kwh double, status string,
        created_at timestamp_ntz""",
    "charging_piles": """
        id bigint, station_id bigint, code string, type string, power_kw double, status string""",
    "charging_orders": """
        id bigint, user_id bigint, pile_id bigint, status string, created_at timestamp_ntz,
        started_at timestamp_ntz, ended_at timestamp_ntz, energy_kwh double, amount double,
        occupancy_fee double""",
    "recharge_records": """
        id bigint, user_id bigint, amount double, balance_before double, balance_after double,
        created_at timestamp_ntz""",
    "tariff_saves": """
        save_id bigint, station_id bigint, saved_at timestamp_ntz, enabled boolean,
        free_move_minutes int, occupancy_fee_per_minute double, occupancy_fee_cap double,
        periods array<struct<
            start_minute int, end_minute int, period_type string, price_per_kwh double>>""",
    "order_extract": """
        id string, user_id string, pile_id string, status string, created_at string,
        started_at string, ended_at string, energy_kwh string, amount string,
        occupancy_fee string, platform string, soc string""",
    "order_events": """
        event_id bigint, order_id bigint, user_id bigint, pile_id bigint, status string,
        event_time timestamp_ntz, received_at timestamp_ntz, energy_kwh decimal(18,3),
        amount decimal(18,2), occupancy_fee decimal(18,2)""",
    "history_stations": """
        station_id bigint, station_name string, address string, location_id string,
        station_type string, device_count int, anchor_latitude double, anchor_longitude double""",
    "history_sessions": """
        session_id bigint, station_id bigint, created string, ended string, kwh_total double,
        weekday string, charge_time_hrs double""",
    "history_bills": """
        bill_id bigint, session_id bigint, user_id bigint, platform string, charging_fees double""",
    "battery_readings": "session_id bigint, record_time timestamp_ntz, soc double",
    "zone_sheets": """
        folder_id bigint, sheet string, line_no int, time_text string,
        cells array<struct<header string, value double>>""",
    "province_shapes": """
        feature_no bigint, adcode string, name string,
        polygons array<array<array<struct<lng double, lat double>>>>""",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema, avoiding inference from Parquet footers."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def save_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save_tables(tables: Mapping[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Overwrite independent tables concurrently, each in a subfolder named after the table."""
    spark = next(iter(tables.values())).sparkSession
    return run_concurrently(
        spark, tables, lambda name: save_table(tables[name], f"{folder}/{name}")
    )


class Business:
    """The four core tables of the business database, each loaded lazily on first access."""

    def __init__(self, open_table: Callable[[str], DataFrame]) -> None:
        self._open_table = open_table

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> "Business":
        return cls(partial(read_table, spark, data_dir))

    def with_tables(self, **tables: DataFrame) -> "Business":
        """Return a copy with the given tables overridden, keyed by source table name."""
        return Business(
            lambda name: tables[name] if name in tables else self._open_table(name)
        )

    @cached_property
    def orders(self) -> DataFrame:
        return self._open_table("charging_orders")

    @cached_property
    def piles(self) -> DataFrame:
        return self._open_table("charging_piles")

    @cached_property
    def stations(self) -> DataFrame:
        return self._open_table("charging_stations")

    @cached_property
    def users(self) -> DataFrame:
        return self._open_table("app_users")

    def placed_piles(self) -> DataFrame:
        """Inner join piles to stations, so that orders can be enriched with both in one join.

        The result is materialized because Spark greatly overestimates the size of a join and would
        otherwise shuffle or even broadcast the orders instead of this much smaller table.
        """
        piles = self.piles.selectExpr(
            "id AS pile_id",
            "station_id",
            "code AS pile_code",
            "type AS pile_type",
            "power_kw",
        )
        stations = self.stations.selectExpr(
            "id AS station_id", "name AS station_name", "price_per_kwh AS fixed_price"
        )
        return materialize(join_lookup(piles, stations, "station_id"))
