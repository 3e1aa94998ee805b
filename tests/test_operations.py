"""Tests for parameter handling and empty inputs in the operational views."""

from datetime import date, datetime

import pytest

from tests.support import business, source, collect_sorted_tuples
from wattyard.operations import customers, overview


@pytest.mark.parametrize(("asked", "given"), [(1, 7), (12, 12), (365, 30)])
def test_revenue_trend_is_clamped_between_7_and_30_local_days(spark, asked, given):
    orders_df = source(
        spark,
        "charging_orders",
        {"status": "completed", "amount": 1.0, "created_at": datetime(2026, 1, 9, 16)},
        {
            "status": "completed",
            "amount": 2.0,
            "created_at": datetime(2026, 1, 10, 15, 59, 59),
        },
        {"status": "completed", "amount": 4.0, "created_at": datetime(2026, 1, 10, 16)},
    )

    *earlier_days, last_day = collect_sorted_tuples(
        overview.revenue_trend(orders_df, date(2026, 1, 10), asked)
    )

    assert last_day == (date(2026, 1, 10), 3.0)
    assert [revenue for _, revenue in earlier_days] == [0.0] * (given - 1)


@pytest.mark.parametrize(("asked", "given"), [(0, 1), (1_000, 200)])
def test_order_history_limit_is_clamped_between_1_and_200(spark, asked, given):
    orders = [{"id": order_id, "user_id": 1} for order_id in range(250)]

    history_df = customers.order_history(business(spark, charging_orders=orders), asked)

    assert collect_sorted_tuples(history_df, "rn", "order_id") == [
        (n + 1, 249 - n) for n in range(given)
    ]


def test_find_users_matches_phone_substring(spark):
    # The phone numbers are synthetic.
    users = [{"id": n, "phone": f"1390000{n % 2}999"} for n in range(500)]
    orders_df = source(
        spark, "charging_orders", {"user_id": 499, "created_at": datetime(2026, 1, 1)}
    )
    recharges_df = source(spark, "recharge_records")

    result_df = customers.find_users(
        source(spark, "app_users", *users), orders_df, recharges_df, "01"
    )

    assert collect_sorted_tuples(result_df, "user_id", "order_count") == [
        (n, n // 499) for n in range(101, 500, 2)
    ]


def test_empty_tables_produce_zero_metrics(spark):
    dashboard = overview.build_operator_dashboard(business(spark), date(2026, 1, 1))

    assert collect_sorted_tuples(dashboard["summary"]) == [(0,) * 14]
    assert dashboard["station_energy_top"].isEmpty()
    assert collect_sorted_tuples(overview.order_snapshot(business(spark))) == [
        (*[0] * 8, [], [])
    ]
