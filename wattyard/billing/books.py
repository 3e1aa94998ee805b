"""Jobs that update orders and wallets: settling unpaid orders and expiring reservations.

They write to the *ledger*, a persisted copy of both tables, and never modify the source. Opening
the ledger syncs changes from the source. Each run is a single commit and only updates orders still
in the previous status, so reruns are idempotent.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.billing.occupancy import with_occupancy_fee
from wattyard.domain import (
    AWAITING_PAYMENT,
    CANCELLED,
    COMPLETED,
    RESERVATION_TIMEOUT,
    RESERVED,
)
from wattyard.functions.numbers import to_money
from wattyard.functions.orders import has_status, is_active
from wattyard.functions.times import (
    interval_literal,
    minutes_between,
    timestamp_literal,
)
from wattyard.operators.budgets import pay_in_order
from wattyard.plans.concurrency import run_concurrently
from wattyard.plans.lineage import checkpoint
from wattyard.sources.store import Table, TableStore
from wattyard.sources.tables import Business

ORDERS = Table("orders", bucket_by="id")
WALLETS = Table("wallets", bucket_by="id")
DEBITS = Table("debits", bucket_by="id")
LAST_SETTLEMENT = Table("last_settlement")


def open_ledger(
    spark: SparkSession,
    ledger_dir: str,
    orders: DataFrame,
    users: DataFrame | None = None,
) -> TableStore:
    """Open the ledger in ``ledger_dir`` and sync it with a snapshot of the source tables.

    New and changed orders are upserted, but an order completed or cancelled in the ledger never
    reverts to an earlier status. Each wallet holds the source balance, including top-ups, minus
    ledger debits for orders that the source still shows as unpaid.
    """
    ledger = TableStore(spark, ledger_dir)
    sources = {ORDERS: _drop_stale_orders(ledger, orders)}
    if users is not None:
        sources[WALLETS] = _wallets_after_debits(ledger, users, orders)

    def sync_table(table: Table) -> None:
        updates = sources[table]
        if ledger.has(table):
            updates = checkpoint(updates.subtract(ledger.read(table)))
        _upsert_by_id(ledger, table, updates)

    run_concurrently(spark, sources, sync_table)
    ledger.commit()
    return ledger


def compute_settlement_attempts(
    business: Business, tariffs: DataFrame, now: datetime
) -> DataFrame:
    """Simulate paying unpaid orders from each user's wallet in order ID sequence (dry run)."""
    unpaid = business.orders.filter(has_status(AWAITING_PAYMENT))
    wallets = business.users.select(
        F.col("id").alias("user_id"), to_money("wallet_balance").alias("balance")
    )
    amounts_due = (
        with_occupancy_fee(
            unpaid,
            minutes_between("ended_at", timestamp_literal(now)),
            business,
            tariffs,
        )
        .join(wallets, "user_id")
        .select(
            F.col("id").alias("order_id"),
            "user_id",
            "occupied_minutes",
            F.col("fee").alias("occupancy_fee"),
            to_money(to_money("amount") + F.col("fee")).alias("due"),
            "balance",
        )
    )
    return pay_in_order(amounts_due, "user_id", "order_id").withColumnRenamed(
        "paid", "settled"
    )


def settle_orders(
    ledger: TableStore, business: Business, tariffs: DataFrame, now: datetime
) -> DataFrame:
    """Complete orders with sufficient funds, debit the wallets and return all settlement attempts."""
    orders = ledger.read(ORDERS)
    wallets = ledger.read(WALLETS)
    ledger_snapshot = business.with_tables(charging_orders=orders, app_users=wallets)
    attempts = ledger.replace(
        LAST_SETTLEMENT, compute_settlement_attempts(ledger_snapshot, tariffs, now)
    )

    settled = attempts.filter("settled")
    fees = settled.selectExpr("order_id AS id", "double(occupancy_fee) AS fee")
    completed_orders = (
        orders.filter(has_status(AWAITING_PAYMENT))
        .join(fees, "id")
        .withColumns({"status": F.lit(COMPLETED), "occupancy_fee": F.col("fee")})
        .select(*orders.columns)
    )
    debited_wallets = settled.groupBy(F.col("user_id").alias("id")).agg(
        F.max_by("balance_after", "order_id").cast("double").alias("wallet_balance")
    )
    debits = settled.selectExpr("order_id AS id", "user_id", "due")
    updates = {ORDERS: completed_orders, WALLETS: debited_wallets, DEBITS: debits}
    run_concurrently(
        ledger.spark,
        updates,
        lambda table: _upsert_by_id(ledger, table, updates[table]),
    )
    ledger.commit(settled_at=now.isoformat())
    return attempts


def expire_reservations(ledger: TableStore, now: datetime) -> DataFrame:
    """Cancel expired reservations and return all previously open ones with their current status."""
    reserved = ledger.read(ORDERS).filter(has_status(RESERVED))
    expired = reserved.filter(
        F.col("created_at") < timestamp_literal(now - RESERVATION_TIMEOUT)
    )
    _upsert_by_id(ledger, ORDERS, expired.withColumn("status", F.lit(CANCELLED)))
    ledger.commit(expired_at=now.isoformat())
    return (
        ledger.read(ORDERS, ledger.buckets_of(ORDERS, reserved))
        .filter(has_status(RESERVED, CANCELLED))
        .join(reserved, "id", "left_semi")
        .select(
            F.col("id").alias("order_id"),
            "user_id",
            "pile_id",
            (F.col("created_at") + interval_literal(RESERVATION_TIMEOUT)).alias(
                "expires_at"
            ),
            "status",
        )
    )


def _upsert_by_id(ledger: TableStore, table: Table, updates: DataFrame) -> None:
    ledger.upsert(table, updates, updates.select("id"))


def _drop_stale_orders(ledger: TableStore, orders: DataFrame) -> DataFrame:
    """Filter out source orders that already have a later status in the ledger."""
    if not ledger.has(ORDERS):
        return orders
    ledger_status = F.col("booked")
    is_paid = (ledger_status == COMPLETED) & is_active()
    has_expired = (ledger_status == CANCELLED) & has_status(RESERVED)
    joined = orders.join(
        ledger.read(ORDERS).selectExpr("id", "status AS booked"), "id", "left"
    )
    return joined.filter(~(is_paid | has_expired).eqNullSafe(True)).select(
        *orders.columns
    )


def _wallets_after_debits(
    ledger: TableStore, users: DataFrame, orders: DataFrame
) -> DataFrame:
    wallets = users.select("id", "wallet_balance")
    if not ledger.has(DEBITS):
        return wallets
    pending_debits = (
        ledger.read(DEBITS)
        .join(orders.filter(is_active()), "id", "left_semi")
        .groupBy(F.col("user_id").alias("id"))
        .agg(F.sum("due").alias("due"))
    )
    balance = F.coalesce(
        (to_money("wallet_balance") - F.col("due")).cast("double"), "wallet_balance"
    )
    return wallets.join(pending_debits, "id", "left").select(
        "id", balance.alias("wallet_balance")
    )
