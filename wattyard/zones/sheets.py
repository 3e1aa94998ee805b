"""Read wide time-by-zone sheets from CSV files and unpivot them to long format.

Each CSV line is stored as one row with its cells in an array, so a sheet's column count can
vary between folders.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions.columns import with_columns_evaluated_once
from wattyard.functions.numbers import clamp_min, finite_or_null, sum_or_zero
from wattyard.functions.parsing import DATE, parse_timestamp, parse_double
from wattyard.functions.text import normalize_zone_id
from wattyard.operators.ordered import with_position
from wattyard.operators.ranking import first_per_key
from wattyard.plans.lineage import materialize
from wattyard.plans.partitions import repartition_by_size

ZONE_KEY = ["folder_id", "zone"]
PRICE_SHEETS = ("e_price", "s_price")
ZONE_SHEETS = ("volume", "occupancy", *PRICE_SHEETS)

# Maps weather sheet headers to output column names.
WEATHER_HEADERS = {
    "T": "temperature",
    "P0": "station_pressure",
    "P": "sea_pressure",
    "U": "humidity",
    "nRAIN": "rain",
    "Td": "dew_point",
}
WEATHER_COLUMNS = tuple(WEATHER_HEADERS.values())


def read_sheet_files(spark: SparkSession, root: str) -> DataFrame:
    """Read all files matching ``<root>/<folder id>/<sheet>.csv`` in one scan.

    Each file has a header line, and each data line is a timestamp followed by numeric values only.
    Any file whose name starts with ``weather`` is treated as the weather sheet.
    """
    path_parts = F.split("_metadata.file_path", "/")
    raw_lines = spark.read.text(f"{root}/*/*.csv").select(
        F.element_at(path_parts, -2).cast("long").alias("folder_id"),
        F.regexp_extract(
            F.element_at(path_parts, -1), r"^(weather|.+(?=\.csv))", 1
        ).alias("sheet"),
        F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"),
        F.split(F.replace("value", F.lit('"')), ",").alias("fields"),
    )
    file_keys = ["folder_id", "sheet"]
    lines = materialize(
        with_position(raw_lines, file_keys, ["block", "place"], "line_no")
    )
    headers = lines.filter("line_no = 0").selectExpr(*file_keys, "fields AS headers")
    cells = F.zip_with(
        "headers",
        "fields",
        lambda header, field: F.struct(
            header.alias("header"), parse_double(F.trim(field)).alias("value")
        ),
    )
    return (
        lines.filter("line_no > 0")
        .join(headers, file_keys)
        .select(
            *file_keys,
            F.col("line_no").cast("int"),
            F.col("fields")[0].alias("time_text"),
            F.slice(cells, 2, F.size("headers") - 1).alias("cells"),
        )
    )


def get_timestamped_lines(sheets: DataFrame, sheet_names: Collection[str]) -> DataFrame:
    """Parse ``time_text`` into ``ts`` for the given sheets, dropping lines that fail to parse."""
    ts = parse_timestamp(F.col("time_text"), rf"{DATE} \d\d:\d\d(?::\d\d)?")
    lines = sheets.filter(F.col("sheet").isin(*sheet_names))
    return (
        with_columns_evaluated_once(lines, {"ts": ts})
        .filter(F.isnotnull("ts"))
        .drop("time_text")
    )


def count_cells(sheets: DataFrame, sheet_names: Collection[str]) -> int:
    """Count the cells in the given sheets. A line with no cells counts as one."""
    lines = sheets.filter(F.col("sheet").isin(*sheet_names))
    return lines.agg(sum_or_zero(clamp_min(F.size("cells.value"), 1))).first()[0]


def deduplicate_lines(
    sheets: DataFrame, sheet_names: Collection[str], cell_count: int | None = None
) -> DataFrame:
    """Keep the last line per folder, sheet and timestamp, so corrections replace entire lines.

    Partitions are sized using :func:`count_cells`; pass ``cell_count`` if it is already known.
    """
    keys = ["folder_id", "sheet", "ts"]
    size = count_cells(sheets, sheet_names) if cell_count is None else cell_count
    return first_per_key(
        repartition_by_size(get_timestamped_lines(sheets, sheet_names), keys, size),
        keys,
        [F.desc("line_no")],
    )


def explode_cells(lines: DataFrame) -> DataFrame:
    """Explode to one row per zone cell, with its ``column`` index and finite or null ``value``."""
    cells = lines.select(
        "*", F.posexplode("cells").alias("column", "cell")
    ).withColumns(
        {
            "zone": normalize_zone_id("cell.header"),
            "value": finite_or_null("cell.value"),
        }
    )
    return cells.filter(F.col("zone") != "").drop("cells", "cell")


def unpivot_zone_sheets(
    sheets: DataFrame, sheet_names: Collection[str] = ZONE_SHEETS
) -> DataFrame:
    """Unpivot sheets to one value per folder, sheet, timestamp and zone.

    If a zone appears more than once in a line, keep its last cell.
    """
    return (
        explode_cells(deduplicate_lines(sheets, sheet_names))
        .groupBy("folder_id", "sheet", "ts", "zone")
        .agg(F.max_by("value", "column").alias("value"))
    )


def get_cell_timestamps(sheets: DataFrame, sheet_name: str) -> DataFrame:
    """Return each ``folder_id`` and ``ts`` where a sheet has zone cells, without shuffling cells."""
    has_zone_header = F.exists(
        "cells.header", lambda header: normalize_zone_id(header) != ""
    )
    return (
        get_timestamped_lines(sheets, [sheet_name])
        .groupBy("folder_id", "ts")
        .agg(F.max_by(has_zone_header, "line_no").alias("has_cells"))
        .filter("has_cells")
    )
