"""Customer and support queries: user activity, order and top-up history, and order search."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import all_matching_labels
from wattyard.functions.numbers import coalesce_zero
from wattyard.functions.orders import is_completed
from wattyard.functions.text import any_contains
from wattyard.functions.times import timestamp_literal, seconds_between
from wattyard.operators.ranking import top_per_key
from wattyard.operators.sets import union_by_name
from wattyard.sources.tables import Business

HISTORY_LENGTH, LONGEST_HISTORY = 50, 200
MAX_USER_MATCHES = 200
MAX_ORDER_MATCHES = 500


def summarize_user_activity(
    users: DataFrame, orders: DataFrame, recharges: DataFrame
) -> DataFrame:
    """Return each user's last order time, order counts, energy spend and top-up count."""
    paid_amount = F.when(is_completed(), F.col("amount")).alias("paid")
    activity_dfs = [
        orders.select("user_id", "created_at", paid_amount),
        recharges.select("user_id", "id"),
    ]
    aggregates = {
        "order_count": F.count("created_at"),
        "completed_count": F.count("paid"),
        "total_spent": F.sum("paid"),
        "recharge_count": F.count("id"),
    }
    user_totals = (
        union_by_name(activity_dfs)
        .groupBy("user_id")
        .agg(
            F.max("created_at").alias("last_activity"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
    )
    return (
        users.selectExpr("id AS user_id", "status")
        .join(user_totals, "user_id", "left")
        .withColumns({name: coalesce_zero(name) for name in aggregates})
    )


def find_users(
    users: DataFrame, orders: DataFrame, recharges: DataFrame, digits: str
) -> DataFrame:
    """Return activity for the users with the highest ids whose phone number contains ``digits``."""
    matched_users = (
        users.filter(F.col("phone").contains(digits))
        .orderBy(F.desc("id"))
        .limit(MAX_USER_MATCHES)
    )
    # Broadcast the ids to filter out other users before the shuffle. The limit above bounds the size.
    user_ids = F.broadcast(matched_users.selectExpr("id AS user_id"))
    filtered_dfs = (
        df.join(user_ids, "user_id", "left_semi") for df in (orders, recharges)
    )
    return summarize_user_activity(matched_users, *filtered_dfs)


def order_history(business: Business, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's latest ``length`` orders (clamped to 1-200), even on unknown piles."""
    latest_orders = top_per_key(
        business.orders,
        ["user_id"],
        [F.desc("created_at"), F.desc("id")],
        min(max(length, 1), LONGEST_HISTORY),
    )
    station_names = business.stations.selectExpr(
        "id AS station_id", "name AS station_name"
    )
    piles = business.piles.selectExpr(
        "id AS pile_id", "station_id", "code AS pile_code"
    )
    return latest_orders.join(
        piles.join(station_names, "station_id", "left"), "pile_id", "left"
    ).selectExpr(
        "user_id",
        "rn",
        "id AS order_id",
        "status",
        "created_at",
        "amount",
        "pile_code",
        "station_name",
    )


def top_up_history(recharges: DataFrame, length: int = HISTORY_LENGTH) -> DataFrame:
    """Return each user's latest top-ups, ranked by descending id."""
    return top_per_key(recharges, ["user_id"], [F.desc("id")], length).select(
        "user_id", "rn", "id", "amount", "balance_before", "balance_after", "created_at"
    )


def search_orders(
    business: Business,
    search_terms: Sequence[str],
    now: datetime,
    limit: int = MAX_ORDER_MATCHES,
) -> DataFrame:
    """Return the latest orders per search term, matching number, phone, pile code or station name.

    All terms are matched as substrings in one pass. Orders in progress use ``now`` as the end time.
    """
    phones = business.users.selectExpr("id AS user_id", "phone")
    duration = seconds_between(
        "started_at", F.coalesce("ended_at", timestamp_literal(now))
    )
    id_str = F.col("id").cast("string")
    # Pad manually because lpad would truncate ids longer than six digits.
    order_no = F.concat(F.lit("#"), F.repeat(F.lit("0"), 6 - F.length(id_str)), id_str)
    enriched_orders = (
        business.orders.join(phones, "user_id")
        .join(business.placed_piles(), "pile_id")
        .select(
            F.col("id").alias("order_id"),
            order_no.alias("order_no"),
            "phone",
            "pile_code",
            "station_name",
            "status",
            "amount",
            coalesce_zero(duration).alias("duration_seconds"),
        )
    )
    search_columns = ("order_no", "phone", "pile_code", "station_name")
    matched_terms = all_matching_labels(
        {term: any_contains(term, *search_columns) for term in search_terms}
    )
    matches = enriched_orders.select(F.explode(matched_terms).alias("needle"), "*")
    return top_per_key(matches, ["needle"], [F.desc("order_id")], limit).drop("rn")
