"""Tests for prices, bills and fees against hand-computed values, and for table update jobs."""

from datetime import datetime, timedelta

import pytest

from tests.support import business, settings, collect_sorted_tuples
from wattyard.billing import books
from wattyard.domain import LOCAL_OFFSET
from wattyard.sources.store import IDS_PER_BUCKET_SETTING, TableStore
from wattyard.sources.tables import Business, read_table

NOW = datetime(2026, 9, 16, 4)
STATION = {"id": 1, "price_per_kwh": 1.2, "status": "active"}


def local(hour: int, minute: int) -> datetime:
    return datetime(2026, 9, 10, hour, minute) - LOCAL_OFFSET


def make_business(
    spark, orders, power_kw: float = 60.0, balance: float = 0.0
) -> Business:
    return business(
        spark,
        charging_orders=[
            {"user_id": 1, "pile_id": 1, "amount": 0.0, **order} for order in orders
        ],
        charging_piles=[{"id": 1, "station_id": 1, "power_kw": power_kw}],
        charging_stations=[STATION],
        app_users=[
            {"id": 1, "wallet_balance": balance},
            {"id": 2, "wallet_balance": 1.005},
        ],
    )


def test_reopened_ledger_picks_up_new_reservations_and_started_orders(spark, tmp_path):
    def run_expiry(*statuses: str) -> list[tuple]:
        orders = [
            {"id": n, "status": s, "created_at": local(9, 0)}
            for n, s in enumerate(statuses)
        ]
        ledger = books.open_ledger(
            spark, str(tmp_path), make_business(spark, orders).orders
        )
        return collect_sorted_tuples(books.expire_reservations(ledger, NOW), "order_id")

    assert run_expiry("reserved", "reserved") == [(0,), (1,)]
    assert run_expiry("reserved", "charging", "reserved") == [(2,)]
    stored_orders = collect_sorted_tuples(
        TableStore(spark, str(tmp_path)).read(books.ORDERS), "id", "status"
    )
    assert stored_orders == [(0, "cancelled"), (1, "charging"), (2, "cancelled")]


def test_only_overdue_reservations_expire_and_only_once(spark, tmp_path):
    status_ages = [
        ("reserved", 900),
        ("reserved", 901),
        ("charging", 5_000),
        ("cancelled", 5_000),
    ]
    orders = [
        {
            "id": order_id,
            "status": status,
            "created_at": NOW - timedelta(seconds=age_seconds),
        }
        for order_id, (status, age_seconds) in enumerate(status_ages)
    ]
    with settings(spark, {IDS_PER_BUCKET_SETTING: "1"}):
        ledger = books.open_ledger(
            spark, str(tmp_path), make_business(spark, orders).orders
        )

    first_run_df, second_run_df = (
        books.expire_reservations(ledger, NOW) for _ in range(2)
    )

    assert collect_sorted_tuples(first_run_df, "order_id", "status") == [
        (0, "reserved"),
        (1, "cancelled"),
    ]
    assert collect_sorted_tuples(second_run_df, "order_id", "status") == [
        (0, "reserved")
    ]
    expected_statuses = ["reserved", "cancelled", "charging", "cancelled"]
    assert collect_sorted_tuples(ledger.read(books.ORDERS), "id", "status") == list(
        enumerate(expected_statuses)
    )
