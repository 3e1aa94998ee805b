"""Build the ten dashboard tables.

With ``rounded`` (the default), metrics are exact decimals rounded once at the end. Otherwise
they are unrounded doubles, as shown on the live dashboard. A metric that cannot be computed is
null rather than defaulting to zero.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattyard.functions.columns import first_matching_label
from wattyard.functions.numbers import (
    KWH,
    MONEY,
    PERCENT,
    UNIT_PRICE,
    rounded_ratio,
    sum_or_zero,
)
from wattyard.functions.orders import is_session
from wattyard.functions.times import HOURS_PER_DAY
from wattyard.operators.ranking import top_rows, with_global_aggregates
from wattyard.operators.sets import merge_single_rows, union_by_name
from wattyard.warehouse.dimensions import Dimensions
from wattyard.warehouse.summaries import (
    Summaries,
    aggregate_by_category,
    days_between_inclusive,
)

DEFAULT_COST_PER_KWH = Decimal("0.6")
TOP_STATIONS = 10

# Minimum session count for each user level.
USER_LEVELS = {"高频用户": 10, "中频用户": 3, "低频用户": 0}
# Maps each radar chart axis to its per-user metric column.
RADAR_AXES = {
    "充电频次": "charge_count",
    "累计电量": "total_kwh",
    "消费金额": "total_fee",
    "单次电量": "avg_kwh",
}
# Display labels for weekdays (Monday to Friday) and weekends.
WORKDAY, WEEKEND = "工作日", "周末"

# Relative tolerance for floating-point differences caused by summation order.
_EPSILON = 1e-12


def build_dashboard_tables(
    overview: DataFrame,
    summaries: Summaries,
    dimensions: Dimensions,
    cost_per_kwh: Decimal | None = DEFAULT_COST_PER_KWH,
) -> dict[str, DataFrame]:
    """Return all ten tables by name, given the result of :func:`build_kpi_overview`."""
    return {
        "ads_kpi_overview": overview,
        "ads_user_level_dist": count_users_by_level(summaries.user_agg),
        "ads_user_radar": user_radar(summaries.user_agg),
        "ads_platform_dist": count_users_by_platform(summaries.sessions),
        "ads_hour_trend": build_hourly_trend(summaries.hour_agg),
        "ads_station_type_eff": build_pile_type_efficiency(
            summaries.sessions, dimensions.piles
        ),
        "ads_week_compare": week_compare(summaries.sessions),
        "ads_battery_health": build_battery_level_distribution(summaries.bms_agg),
        "ads_area_cost": build_area_costs(summaries.station_agg, cost_per_kwh),
        "ads_station_topn": get_top_stations(summaries.station_agg).drop("station_id"),
    }


def build_kpi_overview(
    detail: DataFrame, stations: DataFrame, extract: DataFrame | None
) -> DataFrame:
    """Compute the top-level KPIs. Without an ``extract``, the rejection rate is null."""
    totals = detail.agg(
        F.count_if(is_session()).alias("sessions"),
        sum_or_zero(F.when(is_session(), F.col("kwh"))).alias("kwh"),
        sum_or_zero("total_fee").alias("fee"),
        F.count("*").alias("valid"),
    )
    aggregates = [totals, stations.agg(F.count("*").alias("station_count"))]
    rejected_rate = F.lit(None).cast(PERCENT)
    if extract is not None:
        aggregates.append(extract.agg(F.count("*").alias("raw")))
        rejected_rate = percentage(F.col("raw") - F.col("valid"), F.col("raw"))
    return merge_single_rows(*aggregates).select(
        "sessions",
        F.col("kwh").cast(detail.schema["kwh"].dataType).alias("total_kwh"),
        F.col("fee").cast(detail.schema["total_fee"].dataType).alias("total_fee"),
        "station_count",
        rejected_rate.alias("abnormal_rate"),
    )


def count_users_by_level(user_agg: DataFrame) -> DataFrame:
    return user_agg.groupBy(_classify_user_level()).agg(
        F.count("*").alias("user_count")
    )


def user_radar(user_agg: DataFrame, rounded: bool = True) -> DataFrame:
    """Compute each user level's mean on four axes, min-max scaled to 0-100 across levels."""
    # Sum the decimals before dividing to avoid the precision loss of a decimal average.
    means = user_agg.groupBy(_classify_user_level()).agg(
        *(
            (F.sum(column).cast("double") / F.count("*")).alias(axis)
            for axis, column in RADAR_AXES.items()
        )
    )
    axis_window = Window.partitionBy("dim_name")
    min_mean = F.min("mean").over(axis_window)
    max_mean = F.max("mean").over(axis_window)
    spread = max_mean - min_mean
    scaled = F.when(
        spread > max_mean * _EPSILON, (F.col("mean") - min_mean) / spread * 100
    )
    if rounded:
        # The first cast removes floating-point noise so that exact halves round up.
        scaled = scaled.cast(DecimalType(13, 10)).cast(PERCENT)
    return means.unpivot("user_level", None, "dim_name", "mean").select(
        "user_level", "dim_name", scaled.alias("dim_value")
    )


def count_users_by_platform(sessions: DataFrame) -> DataFrame:
    return (
        sessions.filter(F.isnotnull("platform"))
        .groupBy(F.col("platform").alias("phone_type"))
        .agg(F.count_distinct("user_id").alias("user_count"))
    )


def build_hourly_trend(hour_agg: DataFrame) -> DataFrame:
    """Return 24 hourly totals, flagging nonzero session counts at or above the mean as peaks."""
    sessions = F.col("sessions")
    is_peak = (sessions > 0) & (sessions * HOURS_PER_DAY >= F.col("all_sessions"))
    return with_global_aggregates(hour_agg, all_sessions=F.sum(sessions)).select(
        "hour", "sessions", "total_kwh", is_peak.cast("int").alias("is_peak")
    )


def build_pile_type_efficiency(
    sessions: DataFrame,
    piles: DataFrame,
    rounded: bool = True,
    piles_per_row: Column | int = 1,
    per_day: bool = True,
) -> DataFrame:
    """Compute relative utilization, daily energy per pile and revenue per kWh by pile type."""
    dfs = [
        sessions.select("station_type", "kwh", "total_fee", "charge_date"),
        piles.select("station_type", F.lit(piles_per_row).alias("piles")),
    ]
    type_agg = (
        union_by_name(dfs)
        .groupBy("station_type")
        .agg(
            F.sum("piles").alias("piles"),
            F.count("charge_date").alias("sessions"),
            sum_or_zero("kwh").alias("kwh"),
            sum_or_zero("total_fee").alias("fee"),
            F.min("charge_date").alias("first_date"),
            F.max("charge_date").alias("last_date"),
        )
    )
    days = (
        days_between_inclusive(F.min("first_date"), F.max("last_date"))
        if per_day
        else F.lit(1)
    )
    return with_global_aggregates(
        type_agg, busiest=F.max("sessions"), days=days
    ).select(
        F.col("station_type").alias("gun_type"),
        percentage(F.col("sessions"), F.col("busiest"), rounded).alias(
            "utilization_rate"
        ),
        _safe_divide(F.col("kwh"), F.col("piles") * F.col("days"), KWH, rounded).alias(
            "daily_kwh"
        ),
        _safe_divide(F.col("fee"), F.col("kwh"), UNIT_PRICE, rounded).alias(
            "avg_fee_per_kwh"
        ),
    )


def week_compare(sessions: DataFrame, rounded: bool = True) -> DataFrame:
    day_type_agg = aggregate_by_category(sessions, "is_weekend", 2)
    return with_global_aggregates(day_type_agg, all_sessions=F.sum("sessions")).select(
        first_matching_label({WEEKEND: F.col("is_weekend") == 1}, WORKDAY).alias(
            "day_type"
        ),
        "sessions",
        "total_kwh",
        percentage(F.col("sessions"), F.col("all_sessions"), rounded).alias("pct"),
    )


def build_battery_level_distribution(bms_agg: DataFrame) -> DataFrame:
    session_pct = percentage(F.col("sess_count"), F.col("measured"))
    return with_global_aggregates(bms_agg, measured=F.sum("sess_count")).select(
        "health_level", "sess_count", session_pct.alias("ratio")
    )


def build_area_costs(
    station_agg: DataFrame,
    cost_per_kwh: Decimal | None = DEFAULT_COST_PER_KWH,
    rounded: bool = True,
) -> DataFrame:
    """Compute revenue, estimated energy cost and profit for each area with sessions."""
    unit_cost = F.lit(validate_cost(cost_per_kwh) if cost_per_kwh is not None else None)
    area_agg = (
        station_agg.filter(F.col("total_sessions") > 0)
        .groupBy("station_area")
        .agg(
            F.sum("total_fee").alias("revenue"),
            (F.sum("total_kwh") * unit_cost.cast(DecimalType(9, 6))).alias("cost"),
        )
    )
    profit = F.col("revenue") - F.col("cost")
    result_type = MONEY if rounded else "double"
    return area_agg.select(
        "station_area",
        F.col("revenue").cast(result_type),
        F.col("cost").cast(result_type),
        profit.cast(result_type).alias("profit"),
        _safe_divide(profit * 100, F.col("revenue"), PERCENT, rounded).alias(
            "profit_rate"
        ),
    )


def get_top_stations(station_agg: DataFrame, rounded: bool = True) -> DataFrame:
    """Return the top stations by session count, with utilization relative to the busiest one."""
    sort_order = [-F.col("total_sessions"), -F.round("total_kwh", 9), "station_id"]
    ranked = top_rows(station_agg, sort_order, TOP_STATIONS)
    utilization = percentage(F.col("total_sessions"), F.col("busiest"), rounded)
    return with_global_aggregates(ranked, busiest=F.max("total_sessions")).select(
        *ranked.columns, utilization.alias("utilization_rate")
    )


def validate_cost(cost_per_kwh: Decimal | float | str) -> Decimal:
    cost = Decimal(str(cost_per_kwh))
    if not cost.is_finite() or not 0 <= cost <= 100 or cost != round(cost, 6):
        raise ValueError(
            f"the cost per kWh must be 0 to 100 with up to 6 decimals, not {cost}"
        )
    return cost


def percentage(part: Column, whole: Column, rounded: bool = True) -> Column:
    """Return ``part`` as a percentage of ``whole``, or 0 if ``whole`` is 0."""
    pct = _safe_divide(part * 100, whole, PERCENT, rounded)
    return F.coalesce(pct, F.lit(0).cast(PERCENT if rounded else "double"))


def _safe_divide(
    numerator: Column, denominator: Column, result_type: DecimalType, rounded: bool
) -> Column:
    if rounded:
        return rounded_ratio(numerator, denominator, result_type)
    return F.try_divide(numerator.cast("double"), denominator)


def _classify_user_level() -> Column:
    conditions = {
        name: F.col("charge_count") >= min_sessions
        for name, min_sessions in USER_LEVELS.items()
    }
    return first_matching_label(conditions).alias("user_level")
