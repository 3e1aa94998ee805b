"""Legacy batch job, retained for the reports that still read its ten output directories.

Unlike the warehouse, it counts orders of every status, applies no time zone conversion,
identifies stations by name and keeps orders with no matching pile or station.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.orders import ends_before_start, has_known_status
from wattyard.operators.ranking import first_per_key
from wattyard.sources.csv_files import read_typed_csv
from wattyard.sources.tables import SCHEMAS, save_table, save_tables

GROUP_COLUMNS = ("day", "station_name", "pile_type", "status", "time_period")
REPORTS = {
    "daily": ("day",),
    "station": ("station_name",),
    "pile_type": ("pile_type",),
    "status": ("status",),
    "station_daily": ("station_name", "day"),
    "type_time": ("pile_type", "time_period"),
}
MEASURES = ("order_count", "total_energy", "total_revenue")

# Maps each output directory to its report and measures.
RESULT_FOLDERS = {
    "daily_orders": ("daily", ["order_count"]),
    "daily_energy": ("daily", ["total_energy"]),
    "daily_revenue": ("daily", ["total_revenue"]),
    "station_orders": ("station", ["order_count"]),
    "station_energy": ("station", ["total_energy"]),
    "station_revenue": ("station", ["total_revenue"]),
    "pile_type_usage": ("pile_type", MEASURES),
    "order_status": ("status", MEASURES),
    "station_daily_orders": ("station_daily", MEASURES),
    "type_time_usage": ("type_time", MEASURES),
}

# Inclusive hour range of each time period; all other hours count as night.
TIME_PERIODS = {"morning": (6, 11), "afternoon": (12, 17), "evening": (18, 23)}


def filter_valid_orders(orders: DataFrame) -> DataFrame:
    """Drop invalid orders and deduplicate the rest by id.

    A valid order has a known status and non-negative measures, and does not end before it starts.
    """
    valid_orders = orders.filter(
        has_known_status()
        & F.expr("energy_kwh >= 0 AND amount >= 0 AND occupancy_fee >= 0")
        & ~ends_before_start()
    )
    tiebreakers = [name for name in orders.columns if name not in ("id", "created_at")]
    return first_per_key(
        valid_orders, ["id"], [F.desc(name) for name in ("created_at", *tiebreakers)]
    )


def compute_rollups(
    orders: DataFrame, piles: DataFrame, stations: DataFrame
) -> DataFrame:
    """Compute all six reports in one pass over the orders; unused grouping columns are null."""
    station_names = stations.selectExpr(
        "id AS station_id", "coalesce(name, '') AS station_name"
    )
    pile_types = piles.selectExpr("id AS pile_id", "station_id", "type AS pile_type")
    hour = F.hour("created_at")
    period_conditions = {
        name: hour.between(*hours) for name, hours in TIME_PERIODS.items()
    }
    # Pre-aggregate to the finest grain, since the grouping sets expand each input row into six.
    pre_aggregated = (
        orders.join(
            pile_types.join(station_names, "station_id", "left"), "pile_id", "left"
        )
        .withColumn("day", F.col("created_at").cast("date"))
        .withColumn(
            "time_period", first_matching_label(period_conditions, default="night")
        )
        .groupBy(*GROUP_COLUMNS)
        .agg(
            F.count("*").alias("order_count"),
            F.sum("energy_kwh").alias("total_energy"),
            F.sum("amount").alias("total_revenue"),
        )
    )
    report = first_matching_label(
        {
            name: F.grouping_id() == _grouping_id_mask(grouping_set)
            for name, grouping_set in REPORTS.items()
        }
    )
    return (
        pre_aggregated.groupingSets(list(REPORTS.values()), *GROUP_COLUMNS)
        .agg(report.alias("report"), *(F.sum(name).alias(name) for name in MEASURES))
        .select("report", *GROUP_COLUMNS, *MEASURES)
    )


def run_legacy_reports(
    spark: SparkSession, raw_dir: str, output_dir: str, multiline: bool = True
) -> DataFrame:
    """Overwrite the cleaned orders and ten output directories; return all reports as one table."""

    def read_raw_table(name: str, schema: str) -> DataFrame:
        return read_typed_csv(spark, f"{raw_dir}/{name}", schema, multiline)

    orders = read_raw_table("orders", SCHEMAS["charging_orders"])
    piles = read_raw_table("piles", "id bigint, station_id bigint, type string")
    stations = read_raw_table("stations", "id bigint, name string")

    clean_orders = save_table(filter_valid_orders(orders), f"{output_dir}/clean_orders")
    reports = save_table(
        compute_rollups(clean_orders, piles, stations), f"{output_dir}/all_reports"
    )
    results = {
        folder: reports.filter(F.col("report") == report).select(
            *REPORTS[report], *measures
        )
        for folder, (report, measures) in RESULT_FOLDERS.items()
    }
    save_tables(results, output_dir)
    return reports


def _grouping_id_mask(grouping_set: tuple[str, ...]) -> int:
    """Return a grouping set's ``grouping_id`` bitmask, with a bit set for each excluded column."""
    return int(
        "".join("0" if name in grouping_set else "1" for name in GROUP_COLUMNS), 2
    )
