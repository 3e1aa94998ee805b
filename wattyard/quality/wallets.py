"""Customer wallet audits.

Both audits process each user's history in order. A fleet account can be a hot key, so they use
the skew-resistant scans in :mod:`wattyard.operators.ordered` instead of a window partitioned by
user.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.domain import COMPLETED
from wattyard.functions.columns import first_matching_label
from wattyard.functions.events import earliest_event
from wattyard.functions.numbers import to_money, coalesce_zero
from wattyard.functions.orders import is_completed
from wattyard.operators.ordered import with_last_before, with_sum_before


def check_top_ups(recharges: DataFrame) -> DataFrame:
    """Validate each top-up's arithmetic and its continuity with the user's previous top-up.

    Between top-ups, a balance may decrease through payments but must never increase.
    """
    rounded_df = recharges.select(
        "id",
        "user_id",
        *(
            to_money(name).alias(name)
            for name in ("amount", "balance_before", "balance_after")
        ),
    )
    lagged_df = with_last_before(
        rounded_df, ["user_id"], ["id"], F.col("balance_after"), "previous"
    )
    sum_gap = F.expr("balance_after - balance_before - amount")
    spent = F.expr("previous - balance_before")
    violation_conditions = {
        "bad_amount": F.col("amount") <= 0,
        "bad_sum": sum_gap != 0,
        "unexplained_rise": spent < 0,
    }
    return lagged_df.select(
        "id",
        "user_id",
        to_money(sum_gap).alias("sum_gap"),
        to_money(spent).alias("spent_between"),
        first_matching_label(violation_conditions, default="ok").alias("verdict"),
    )


def wallet_transactions(recharges: DataFrame, events: DataFrame) -> DataFrame:
    """Union top-ups (positive ``change``) with payments (negative, deduplicated by order)."""
    credits_df = recharges.select(
        "user_id",
        F.col("created_at").alias("moved_at"),
        F.lit(False).alias("is_debit"),
        "id",
        to_money("amount").alias("change"),
    )
    payments_df = (
        events.filter(is_completed())
        .groupBy("order_id")
        .agg(
            earliest_event(COMPLETED, "user_id", "amount", "occupancy_fee").alias(
                "paid"
            )
        )
    )
    debits_df = payments_df.select(
        "paid.user_id",
        F.col("paid.event_time").alias("moved_at"),
        F.lit(True).alias("is_debit"),
        F.col("order_id").alias("id"),
        to_money(
            -coalesce_zero("paid.amount") - coalesce_zero("paid.occupancy_fee")
        ).alias("change"),
    )
    return credits_df.unionByName(debits_df)


def replay_wallets(
    users: DataFrame, recharges: DataFrame, events: DataFrame
) -> DataFrame:
    """Replay each wallet's transactions from 0 and compare the result with the stored balance.

    Top-ups are applied before payments with the same timestamp.
    """
    change = F.col("change")
    transactions_df = with_sum_before(
        wallet_transactions(recharges, events),
        ["user_id"],
        ["moved_at", "is_debit", "id"],
        change,
        "balance_before",
    )
    running_balance = F.col("balance_before") + change
    user_totals_df = transactions_df.groupBy("user_id").agg(
        F.sum(F.when(~F.col("is_debit"), change)).alias("credited"),
        F.sum(F.when(F.col("is_debit"), -change)).alias("debited"),
        F.min(running_balance).alias("lowest"),
        F.min(F.when(running_balance < 0, F.col("moved_at"))).alias(
            "first_overdrawn_at"
        ),
    )
    credited = coalesce_zero("credited")
    debited = coalesce_zero("debited")
    return (
        users.withColumnRenamed("id", "user_id")
        .join(user_totals_df, "user_id", "left")
        .select(
            "user_id",
            to_money(credited).alias("credited"),
            to_money(debited).alias("debited"),
            to_money(F.least("lowest", F.lit(0))).alias("lowest_balance"),
            "first_overdrawn_at",
            to_money(to_money("wallet_balance") - credited + debited).alias(
                "wallet_gap"
            ),
        )
    )
