"""Align zone readings, busy ratios and per-folder weather to the time grid, filling gaps.

Readings are deduplicated by series and timestamp before each series is shuffled to a single task.
This bounds a series by the calendar length, however many columns or duplicates its folder has.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.numbers import clamp, finite_or_null, coalesce_zero, sum_or_zero
from wattyard.functions.text import normalize_zone_id
from wattyard.operators.ordered import with_position
from wattyard.operators.series import fill_gaps, forward_backward_fill
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import checkpoint
from wattyard.plans.partitions import repartition_by_size
from wattyard.zones.grid import Grid
from wattyard.zones.sheets import (
    WEATHER_COLUMNS,
    WEATHER_HEADERS,
    ZONE_KEY,
    ZONE_SHEETS,
    count_cells,
    deduplicate_lines,
    explode_cells,
    unpivot_zone_sheets,
)

# Tolerance when comparing a zone's maximum occupancy with 1 or its pile count to infer the unit.
UNIT_TOLERANCE = 0.000001

# Above this station count, pile totals use a shuffle hash join instead of a broadcast join.
MAX_BROADCAST_STATIONS = 500_000


def build_zone_series(sheets: DataFrame, grid: Grid) -> DataFrame:
    """Return volume, occupancy and prices at every grid timestamp for each zone in a volume sheet.

    Missing volumes default to 0. Occupancy and prices are states rather than additive measures,
    so they are forward-filled, with leading gaps back-filled from the zone's first reading.
    """
    state_columns = [name for name in ZONE_SHEETS if name != "volume"]
    cell_count = count_cells(sheets, ZONE_SHEETS)
    cells = explode_cells(
        grid.attach(deduplicate_lines(sheets, ZONE_SHEETS, cell_count), by="ts")
    )
    readings = (
        repartition_by_size(cells, ZONE_KEY, cell_count)
        .groupBy(*ZONE_KEY, "position")
        .agg(
            F.bool_or(F.col("sheet") == "volume").alias("has_volume"),
            *(
                F.max_by(
                    "value", F.when(F.col("sheet") == name, F.col("column"))
                ).alias(name)
                for name in ZONE_SHEETS
            ),
        )
        .withColumns(
            {
                name: coalesce_zero(forward_backward_fill(name, ZONE_KEY, "position"))
                for name in state_columns
            }
        )
        .withColumn(
            "has_volume", F.bool_or("has_volume").over(Window.partitionBy(*ZONE_KEY))
        )
        .filter("has_volume")
    )
    dense = fill_gaps(
        readings, ZONE_KEY, "position", {"volume": None}, bounds=(0, grid.size - 1)
    )
    return grid.attach(dense, by="position").select(
        *ZONE_KEY,
        "ts",
        "position",
        grid.split().alias("split"),
        coalesce_zero("volume").alias("volume"),
        *state_columns,
    )


def count_piles_by_zone(stations: DataFrame) -> DataFrame:
    zone = normalize_zone_id("location_id").alias("zone")
    return stations.groupBy(zone).agg(sum_or_zero("device_count").alias("total_piles"))


def with_busy_ratio(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``total_piles``, the inferred occupancy ``unit`` and ``busy_ratio``.

    Sources report occupancy as a ratio, a count of busy piles or a percentage without specifying
    the unit, so it is inferred from all of the zone's values.
    """
    occupancy = F.col("occupancy")
    zone_window = Window.partitionBy(*ZONE_KEY)
    rounded = F.rint(occupancy)
    is_integer = F.abs(occupancy - rounded) <= 1e-8 + 1e-5 * F.abs(rounded)
    profiled = series.withColumns(
        {
            "greatest": F.max(occupancy).over(zone_window),
            "all_whole": F.bool_and(is_integer).over(zone_window),
        }
    )
    max_occupancy = F.col("greatest")
    total_piles = F.col("total_piles")
    is_ratio = max_occupancy <= 1 + UNIT_TOLERANCE
    is_count = F.col("all_whole") & (max_occupancy <= total_piles + UNIT_TOLERANCE)
    denominator = F.when(is_ratio, 1).when(is_count, total_piles).otherwise(100)
    return _with_total_piles(profiled, stations).select(
        *series.columns,
        "total_piles",
        first_matching_label(
            {"ratio": is_ratio, "count": is_count}, default="percent"
        ).alias("unit"),
        clamp(occupancy / denominator, 0.0, 1.0).alias("busy_ratio"),
    )


def align_weather_to_grid(
    sheets: DataFrame, folders: DataFrame, grid: Grid
) -> DataFrame:
    """As-of join weather readings to the grid for each ``folder_id`` in ``folders``.

    Each grid timestamp takes all values, including nulls, from the latest line at or before it.
    Nulls are then back-filled from the next grid timestamp with a value, defaulting to 0.
    """

    def get_reading(header: str) -> Column:
        matching_cells = F.filter("cells", lambda cell: F.trim(cell.header) == header)
        return finite_or_null(F.try_element_at(matching_cells, F.lit(-1)).value)

    weather_struct = F.struct(
        *(get_reading(header).alias(name) for header, name in WEATHER_HEADERS.items())
    )
    lines = deduplicate_lines(sheets, ["weather"]).select(
        "folder_id", "ts", weather_struct.alias("line")
    )
    folders = checkpoint(folders.select("folder_id").distinct())
    grid_row_count = folders.count() * grid.size
    grid_rows = grid.repeat(repartition_by_size(folders, ["folder_id"], grid_row_count))
    total_row_count = grid_row_count + sheets.filter("sheet = 'weather'").count()

    folder_window = Window.partitionBy("folder_id").rowsBetween(
        Window.unboundedPreceding, 0
    )
    ffill_window = folder_window.orderBy("ts", F.asc_nulls_first("position"))
    bfill_window = folder_window.orderBy(F.desc("position"))
    return (
        repartition_by_size(
            union_by_name([lines, grid_rows]), ["folder_id"], total_row_count
        )
        .withColumn("line", F.last("line", ignorenulls=True).over(ffill_window))
        .filter(F.isnotnull("position"))
        .select(
            "folder_id",
            "ts",
            "position",
            *(
                coalesce_zero(
                    F.last(f"line.{name}", ignorenulls=True).over(bfill_window)
                ).alias(name)
                for name in WEATHER_COLUMNS
            ),
        )
    )


def sample_evenly_spaced_zones(
    sheets: DataFrame, sample_sizes: tuple[int, ...]
) -> DataFrame:
    """For each sample size, select evenly spaced zones from all zones sorted by name."""
    if not sample_sizes or min(sample_sizes) < 1:
        raise ValueError("sample sizes must be positive")
    cells = unpivot_zone_sheets(sheets, ["volume"])
    volumes = cells.groupBy(*ZONE_KEY).agg(sum_or_zero("value").alias("total_volume"))
    zones = with_position(volumes, [], ["zone", "folder_id"], "zone_index")
    last_index = zones.count() - 1

    def size_if_sampled(size: int) -> Column:
        indexes = {step * last_index // max(size - 1, 1) for step in range(size)}
        return F.when(F.col("zone_index").isin(*indexes), size)

    sizes = F.explode(
        F.array_compact(F.array(*(size_if_sampled(size) for size in sample_sizes)))
    )
    return zones.select(sizes.alias("sample_size"), "zone_index", *volumes.columns)


def _with_total_piles(series: DataFrame, stations: DataFrame) -> DataFrame:
    """Add ``total_piles`` with a hash join to avoid buffering and sorting the hourly rows."""
    totals = count_piles_by_zone(stations)
    if stations.count() <= MAX_BROADCAST_STATIONS:
        joined = series.join(F.broadcast(totals), "zone", "left")
    else:
        joined = join_lookup(series, totals.hint("shuffle_hash"), "zone", "left")
    return joined.withColumn("total_piles", coalesce_zero("total_piles"))
