"""Build the ten dashboard tables for historical sessions, using the ``history`` metric profile.

Historical data has unreliable dates and no order statuses, and may lack bills or battery readings
altogether. Outputs that depend on a missing table are empty or null.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions.numbers import KWH, MONEY, sum_or_zero
from wattyard.operators.sets import merge_single_rows
from wattyard.plans.lineage import materialize
from wattyard.sessions.detail import History, charge_detail, build_station_dimension
from wattyard.warehouse import marts
from wattyard.warehouse.dimensions import Dimensions
from wattyard.warehouse.summaries import Summaries

# Dashboard columns set to null when bills or battery readings, respectively, are unavailable.
_FEE_COLUMNS = ("total_fee", "avg_fee_per_kwh", "revenue", "profit", "profit_rate")
_BATTERY_COLUMNS = ("abnormal_rate",)


@dataclass(frozen=True)
class HistoryDashboard:
    """The ten dashboard tables keyed by name, and a single row of data quality counters."""

    tables: dict[str, DataFrame]
    counters: DataFrame


def history_dashboard(
    history: History, cost_per_kwh: Decimal = marts.DEFAULT_COST_PER_KWH
) -> HistoryDashboard:
    station_dim_df = materialize(build_station_dimension(history.stations))
    detail_df = materialize(charge_detail(history))
    sessions = detail_df.withColumn("charge_date", F.col("charge_time").cast("date"))
    users = detail_df.select("user_id").dropna().distinct()
    dimensions = Dimensions(users, piles=station_dim_df, stations=station_dim_df)

    missing_soc_rate = marts.percentage(F.count_if(F.isnull("soc")), F.count("*"))
    overview_df = merge_single_rows(
        detail_df.agg(
            F.count("*").alias("sessions"),
            sum_or_zero("kwh").cast(KWH).alias("total_kwh"),
            sum_or_zero("total_fee").cast(MONEY).alias("total_fee"),
        ),
        station_dim_df.agg(F.count("*").alias("station_count")),
        detail_df.agg(missing_soc_rate.alias("abnormal_rate")),
    )
    summaries = Summaries.of(sessions, dimensions)
    tables = marts.build_dashboard_tables(
        overview_df, summaries, dimensions, cost_per_kwh
    )
    tables["ads_station_type_eff"] = marts.build_pile_type_efficiency(
        sessions, station_dim_df, piles_per_row=F.col("devices"), per_day=False
    )
    tables["ads_platform_dist"] = (
        detail_df.dropna(subset="platform")
        .groupBy(F.col("platform").alias("phone_type"))
        .agg(F.count("*").alias("user_count"))
    )
    unavailable_columns = [
        *(_FEE_COLUMNS if history.bills is None else ()),
        *(_BATTERY_COLUMNS if history.readings is None else ()),
    ]
    output_tables = {
        name: _nullify_columns(df, unavailable_columns) for name, df in tables.items()
    }
    return HistoryDashboard(
        output_tables, _compute_quality_counters(history.sessions, detail_df)
    )


def _compute_quality_counters(sessions: DataFrame, detail_df: DataFrame) -> DataFrame:
    valid_counts_df = detail_df.agg(
        F.count("*").alias("valid_count"),
        F.count("platform").alias("platform_rows"),
        F.count("soc").alias("soc_rows"),
    )
    counters_df = merge_single_rows(
        sessions.agg(F.count("*").alias("raw_count")), valid_counts_df
    )
    return counters_df.withColumn(
        "rejected_count", F.col("raw_count") - F.col("valid_count")
    )


def _nullify_columns(df: DataFrame, names: list[str]) -> DataFrame:
    fields = (field for field in df.schema if field.name in names)
    return df.withColumns(
        {field.name: F.lit(None).cast(field.dataType) for field in fields}
    )
