"""Pay claims from a budget in order, skipping those that exceed the remaining balance.

Each payment depends on all earlier decisions, so this cannot be expressed as a window function.
Small accounts are processed with a single fold. Accounts with too many claims are processed
iteratively with a distributed running sum, and each iteration at least halves the balance. Only
a negative claim, which increases the balance, can require extra iterations.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.numbers import to_money
from wattyard.operators.ordered import with_sum_before
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_salted, split_hot_keys
from wattyard.plans.lineage import checkpoint

# The fold copies its balance array for every claim, so it only suits accounts with few claims.
MAX_FOLD_LENGTH = 500


def pay_in_order(
    claims: DataFrame,
    account_key: str,
    order_by: str,
    max_fold_length: int = MAX_FOLD_LENGTH,
) -> DataFrame:
    """Process each account's claims by ascending ``order_by``, which must be unique per account.

    ``claims`` must have the money columns ``due`` and ``balance`` (the account's opening balance).
    The result replaces ``balance`` with ``paid`` and ``balance_after``.
    """
    resolved_dfs = []
    pending_claims: DataFrame | None = checkpoint(claims)
    while pending_claims is not None:
        non_skewed_claims, pending_claims = split_hot_keys(
            pending_claims, account_key, order_by, max_fold_length
        )
        resolved_dfs.append(
            _with_running_balance(non_skewed_claims, account_key, order_by)
        )
        if pending_claims is not None:
            resolved_prefix, pending_claims = _settle_claim_prefix(
                pending_claims, account_key, order_by
            )
            resolved_dfs.append(resolved_prefix)
    balance, due = F.col("balance"), F.col("due")
    result_columns = {
        "paid": due <= balance,
        "balance_after": _balance_after_claim(balance, due),
    }
    return union_by_name(resolved_dfs).withColumns(result_columns).drop("balance")


def _balance_after_claim(balance: Column, due: Column) -> Column:
    return F.when(due <= balance, to_money(balance - due)).otherwise(balance)


def _with_running_balance(
    claims: DataFrame, account_key: str, order_by: str
) -> DataFrame:
    """Set ``balance`` to the account's running balance before each claim."""
    claim_struct = F.struct(
        order_by,
        *(name for name in claims.columns if name not in (order_by, "balance"))
    )
    grouped_claims = claims.groupBy(account_key).agg(
        F.sort_array(F.collect_list(claim_struct)).alias("queue"),
        F.max("balance").alias("opening"),
    )
    balances = F.aggregate(
        "queue",
        F.array("opening"),
        lambda acc, claim: F.array_append(
            acc, _balance_after_claim(F.element_at(acc, -1), claim["due"])
        ),
    )
    balances_before = F.slice(balances, 1, F.size("queue")).alias("balance")
    exploded_df = grouped_claims.select("queue", balances_before).select(
        F.inline(F.arrays_zip("queue", "balance"))
    )
    return exploded_df.select("queue.*", "balance")


def _settle_claim_prefix(
    claims: DataFrame, account_key: str, order_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split each account's claims into a resolved prefix and the remainder, with updated balances.

    Assumes a claim is paid if and only if it is at most half the balance. This holds until a small
    claim cannot be paid or a large one can. In either case, less than half the balance remains.
    """
    balance, due = F.col("balance"), F.col("due")
    is_small = (due <= balance) & (due * 2 <= balance)
    running_totals = with_sum_before(
        claims, [account_key], [order_by], F.when(is_small, due), "_spent"
    )
    tentative_df = checkpoint(
        running_totals.withColumns(
            {"_guess": is_small, "balance": to_money(balance - F.col("_spent"))}
        )
    )
    cutoff = F.struct(
        F.col(order_by).alias("at"), _balance_after_claim(balance, due).alias("balance")
    )
    mismatches = tentative_df.filter(F.col("_guess") != (due <= balance))
    cutoffs = checkpoint(
        mismatches.groupBy(account_key).agg(F.min(cutoff).alias("_turn"))
    )
    joined_df = join_salted(tentative_df, cutoffs, account_key, order_by, "left")
    is_after_cutoff = (F.col(order_by) > F.col("_turn.at")).eqNullSafe(True)
    pending_claims = joined_df.filter(is_after_cutoff).withColumn(
        "balance", F.col("_turn.balance")
    )
    return joined_df.filter(~is_after_cutoff).select(
        *claims.columns
    ), pending_claims.select(*claims.columns)
