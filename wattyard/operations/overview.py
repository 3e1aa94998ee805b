"""Network-wide metrics for the operator dashboard and the live order monitor.

Operator revenue includes only the energy charge. The live monitor, like the warehouse, also
includes the occupancy fee.
"""

from datetime import date, datetime, time, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.domain import LOCAL_OFFSET, ORDER_STATUSES, PILE_STATUSES
from wattyard.functions.numbers import (
    EXACT,
    MONEY,
    coalesce_zero,
    rounded_ratio,
    sum_or_zero,
)
from wattyard.functions.orders import (
    count_by_status,
    is_completed,
    is_session,
    settled_fee,
)
from wattyard.functions.times import local_date, timestamp_literal
from wattyard.operations.piles import online_rate, pile_counts
from wattyard.operations.stations import top_stations_by_energy
from wattyard.operators.ranking import top_rows
from wattyard.operators.sets import merge_single_rows, union_by_name
from wattyard.sources.tables import Business

SHORTEST_TREND_DAYS, LONGEST_TREND_DAYS = 7, 30


def build_operator_dashboard(
    business: Business, today: date, trend_days: int = LONGEST_TREND_DAYS
) -> dict[str, DataFrame]:
    """Build the three operator dashboard tables."""
    return {
        "summary": operator_summary(business, today),
        "revenue_trend": revenue_trend(business.orders, today, trend_days),
        "station_energy_top": top_stations_by_energy(business),
    }


def operator_summary(business: Business, today: date) -> DataFrame:
    """Return one row of revenue by local reservation date, order and user counts, and pile health."""
    order_date = local_date("created_at")
    amount = F.col("amount")
    is_today = order_date == F.lit(today)
    is_this_month = F.trunc(order_date, "month") == F.lit(today.replace(day=1))
    mean_amount = rounded_ratio(F.sum(amount.cast(EXACT)), F.count("*"), MONEY)
    revenue = business.orders.filter(is_completed()).agg(
        sum_or_zero(F.when(is_today, amount)).alias("today_revenue"),
        sum_or_zero(F.when(is_this_month, amount)).alias("month_revenue"),
        sum_or_zero(amount).alias("total_revenue"),
        F.count_if(is_today).alias("completed_today"),
        F.count("*").alias("completed_total"),
        coalesce_zero(mean_amount).alias("avg_order_amount"),
    )
    pile_stats = business.piles.agg(*pile_counts()).select(
        *(F.col(status).alias(f"{status}_piles") for status in PILE_STATUSES),
        F.expr("pile_count - offline AS online_piles"),
        online_rate().alias("online_rate"),
    )
    user_stats = business.users.agg(F.count("*").alias("registered_users"))
    station_stats = business.stations.agg(F.count("*").alias("station_count"))
    return merge_single_rows(revenue, user_stats, station_stats, pile_stats)


def revenue_trend(
    orders: DataFrame, last_day: date, days: int = LONGEST_TREND_DAYS
) -> DataFrame:
    """Return daily revenue for 7 to 30 local days through ``last_day``, filling gaps with zero."""
    period = timedelta(days=min(max(days, SHORTEST_TREND_DAYS), LONGEST_TREND_DAYS))
    first_day = last_day - period + timedelta(days=1)
    # Filter on the stored UTC column, not the local date, to allow Parquet predicate pushdown.
    start = datetime.combine(first_day, time()) - LOCAL_OFFSET
    created_at = F.col("created_at")
    completed_orders = orders.filter(
        is_completed()
        & (created_at >= timestamp_literal(start))
        & (created_at < timestamp_literal(start + period))
    ).select(local_date(created_at).alias("day"), "amount")
    date_spine = orders.sparkSession.range(0, period.days, numPartitions=1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("day")
    )
    return (
        union_by_name([completed_orders, date_spine])
        .groupBy("day")
        .agg(sum_or_zero("amount").alias("revenue"))
    )


def get_latest_orders(business: Business, limit: int = 10) -> DataFrame:
    """Return the orders with the highest ids among those with a known pile and station."""
    enriched_orders = business.orders.join(business.placed_piles(), "pile_id").select(
        F.col("id").alias("order_id"),
        "status",
        "station_name",
        "pile_code",
        "created_at",
        "started_at",
        "ended_at",
        "energy_kwh",
        F.when(is_completed(), settled_fee()).alias("settled_amount"),
    )
    # Bitwise NOT reverses the sort order of ids and, unlike negation, cannot overflow.
    return top_rows(enriched_orders, [F.bitwise_not("order_id")], limit)


def order_snapshot(business: Business) -> DataFrame:
    """Return one row of status counts, recorded energy, settled revenue and the latest orders."""
    totals = business.orders.agg(
        *count_by_status(ORDER_STATUSES),
        F.count("*").alias("total_orders"),
        sum_or_zero(F.when(is_session(), F.col("energy_kwh"))).alias(
            "recorded_energy_kwh"
        ),
        sum_or_zero(settled_fee()).alias("settled_revenue"),
    )
    sorted_orders = F.sort_array(
        F.collect_list(F.struct("rn", "order_id", "station_name"))
    )
    latest_orders = get_latest_orders(business).agg(
        sorted_orders["order_id"].alias("recent_ids"),
        sorted_orders["station_name"].alias("recent_stations"),
    )
    return merge_single_rows(totals, latest_orders)
