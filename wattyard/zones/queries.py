"""Named queries on the zone readings of a data folder. Jobs write to scratch folders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wattyard.functions.times import EPOCH, HOUR
from wattyard.plans.lineage import materialize, scratch_folder
from wattyard.plans.partitions import repartition_by_size
from wattyard.sources.store import TableStore
from wattyard.sources.tables import SNAPSHOT_TIME, Business, read_table, save_table
from wattyard.zones import alignment, sheets
from wattyard.zones.grid import Grid

# Approximate size of an hourly row with all its input vectors, relative to a row without them.
_VECTOR_ROW_WEIGHT = 4


def read_zone_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the zone sheets and the station table that provides each zone's pile count."""
    lines = read_table(spark, data_dir, "zone_sheets")
    return lines, read_table(spark, data_dir, "history_stations")


def zone_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the wide sheets to one row per folder, sheet, timestamp and zone."""
    return sheets.unpivot_zone_sheets(read_table(spark, data_dir, "zone_sheets"))


def zone_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap-fill each zone's load, occupancy and prices on the shared grid, with split labels."""
    lines = read_table(spark, data_dir, "zone_sheets")
    return alignment.build_zone_series(lines, Grid.of(lines))


def zone_busy_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's occupancy as a ratio, with the inferred source unit."""
    series = _build_busy_ratio_series(spark, data_dir)
    return series.select(*sheets.ZONE_KEY, "ts", "total_piles", "unit", "busy_ratio")


def weather_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align each folder's weather readings to the time grid."""
    lines = read_table(spark, data_dir, "zone_sheets")
    folders = sheets.get_cell_timestamps(lines, "volume")
    return alignment.align_weather_to_grid(lines, folders, Grid.of(lines)).drop(
        "position"
    )


def zone_subsample(
    spark: SparkSession, data_dir: str, sample_sizes: tuple[int, ...] = (4, 30)
) -> DataFrame:
    """Sample evenly spaced zones for quick training runs."""
    return alignment.sample_evenly_spaced_zones(
        read_table(spark, data_dir, "zone_sheets"), sample_sizes
    )


def _build_busy_ratio_series(spark: SparkSession, data_dir: str) -> DataFrame:
    stations = read_table(spark, data_dir, "history_stations")
    return alignment.with_busy_ratio(zone_gap_fill(spark, data_dir), stations)
