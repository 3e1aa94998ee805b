"""Small cases with hand-computed results. All users, stations and invalid rows are synthetic."""

import math
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import collect_sorted_tuples, write_table
from wattyard.geo import queries as geo
from wattyard.operations import queries as operations
from wattyard.quality import queries as quality
from wattyard.sessions import queries as sessions
from wattyard.sources.tables import SCHEMAS
from wattyard.sources.tables import SNAPSHOT_TIME as NOW
from wattyard.warehouse.legacy import run_legacy_reports
from wattyard.zones import queries as zones

STATION_DEFAULTS = {
    "address": "a",
    "city": "",
    "district": "",
    "price_per_kwh": 2.0,
    "status": "active",
}
STATIONS = [
    {
        **STATION_DEFAULTS,
        "id": 1,
        "name": "North EV Hub",
        "province": "甲",
        "longitude": 1.0,
        "latitude": 21.0,
    },
    {
        **STATION_DEFAULTS,
        "id": 2,
        "name": "Lake",
        "province": "b",
        "longitude": 5.0,
        "latitude": 25.0,
    },
    {
        **STATION_DEFAULTS,
        "id": 3,
        "name": "Border",
        "province": "",
        "longitude": 10.0,
        "latitude": 25.0,
    },
    {
        **STATION_DEFAULTS,
        "id": 4,
        "name": "Swapped",
        "province": "甲",
        "longitude": 1.0,
        "latitude": 121.0,
    },
]
PILES = [
    {
        "id": 1,
        "station_id": 1,
        "code": "N-1",
        "type": "fast",
        "power_kw": 60.0,
        "status": "idle",
    },
    {
        "id": 2,
        "station_id": 1,
        "code": "N-2",
        "type": "slow",
        "power_kw": 6.0,
        "status": "fault",
    },
    {
        "id": 3,
        "station_id": 2,
        "code": "-P002",
        "type": "slow",
        "power_kw": 6.0,
        "status": "fault",
    },
]
USERS = [{"id": 1, "phone": "13900000001", "wallet_balance": 7.0}]


def minutes_ago(minutes: int) -> datetime:
    return NOW - timedelta(minutes=minutes)


def order(
    order_id: int, pile_id: int, status: str, start: int, end: int | None, kwh: float
) -> dict:
    return {
        "id": order_id,
        "user_id": 1,
        "pile_id": pile_id,
        "status": status,
        "created_at": minutes_ago(start),
        "started_at": minutes_ago(start),
        "ended_at": None if end is None else minutes_ago(end),
        "energy_kwh": kwh,
        "amount": 2 * kwh,
        "occupancy_fee": 1.0,
    }


# NOW is noon local time, so the first order spans midnight (23:50 to 00:20).
ORDERS = [
    order(1, 1, "completed", 730, 700, 30.0),
    order(2, 1, "charging", 30, None, 18.0),
    order(1_234_567, 3, "cancelled", 10, 10, 0.0),
]


def square(west: float, south: float, side: float) -> list[tuple]:
    return [
        (west, south),
        (west + side, south),
        (west + side, south + side),
        (west, south + side),
    ]


@pytest.fixture
def folder(tmp_path):
    """Provide a factory that writes the sample tables, with overrides, and returns their directory."""
    tariff_defaults = {"station_id": 1, "enabled": True, "free_move_minutes": 0}
    tariff_defaults |= {"occupancy_fee_per_minute": 0.0, "occupancy_fee_cap": 0.0}
    polygons = [[square(0, 20, 10), square(4, 24, 2)], [square(3, 10, 1)]]
    default_tables = {
        "app_users": USERS,
        "charging_stations": STATIONS,
        "charging_piles": PILES,
        "charging_orders": ORDERS,
        "tariff_saves": [
            {
                **tariff_defaults,
                "save_id": 1,
                "saved_at": minutes_ago(30),
                "periods": [(690, 700, "flat", 9.0)],
            },
            {
                **tariff_defaults,
                "save_id": 2,
                "saved_at": NOW,
                "periods": [(10, 710, "valley", 0.5)],
            },
        ],
        "province_shapes": [
            {"feature_no": 1, "adcode": "11", "name": "甲省", "polygons": polygons}
        ],
    }

    def write_dataset(**overrides: list[dict]) -> str:
        for name in SCHEMAS:
            write_table(tmp_path, name, (default_tables | overrides).get(name, []))
        return str(tmp_path)

    return write_dataset


def make_top_ups(*records: tuple) -> list[dict]:
    columns = ("amount", "balance_before", "balance_after")
    return [
        dict(
            zip(columns, record),
            id=index,
            user_id=1,
            created_at=minutes_ago(100 - 10 * index),
        )
        for index, record in enumerate(records)
    ]


def test_wallet_replay_orders_by_time_with_credits_first(spark, folder):
    def make_payment(order_id: int, minutes: int, amount: int) -> dict:
        payment_fields = {
            "status": "completed",
            "event_time": minutes_ago(minutes),
            "amount": Decimal(amount),
        }
        return {
            "event_id": order_id,
            "order_id": order_id,
            "user_id": 1,
            **payment_fields,
        }

    # Balance changes: +10 and -10 at the same timestamp, then -3, then +20.
    events = [make_payment(1, 100, 10), make_payment(2, 95, 3), make_payment(2, 95, 3)]
    records = make_top_ups((10.0, 0.0, 10.0), (20.0, 0.0, 20.0))
    data_dir = folder(recharge_records=records, order_events=events)

    assert collect_sorted_tuples(quality.wallet_replay(spark, data_dir)) == [
        (1, 30, 13, -3, minutes_ago(95), -10)
    ]


def test_ledger_check_labels_top_ups_by_first_matching_rule(spark, folder):
    records = make_top_ups(
        (10.005, 0.0, 10.01), (5.0, 4.01, 9.0), (5.0, 12.0, 17.0), (0.0, 17.0, 18.0)
    )

    result = quality.recharge_ledger_check(spark, folder(recharge_records=records))

    assert collect_sorted_tuples(result.drop("user_id")) == [
        (0, 0, None, "ok"),
        (1, Decimal("-0.01"), 6, "bad_sum"),
        (2, 0, -3, "unexplained_rise"),
        (3, 1, 0, "bad_amount"),
    ]


def test_reconciles_extract_with_database(spark, folder):
    def stringify_values(row: dict) -> dict:
        return {
            name: None if value is None else str(value) for name, value in row.items()
        }

    rows = [
        ORDERS[0],
        ORDERS[1] | {"status": "completed", "amount": 37.5},
        ORDERS[0] | {"id": 9},
    ]

    mismatches = quality.extract_reconcile(
        spark, folder(order_extract=list(map(stringify_values, rows)))
    )

    assert collect_sorted_tuples(mismatches) == [
        (2, "differs", "status,amount", 1.5),
        (9, "only_warehouse", None, 60),
        (1_234_567, "only_database", None, 0),
    ]


def test_reports_constraint_violations_for_every_affected_row(spark, folder):
    orders = [*ORDERS, order(5, 9, "awaiting_payment", 5, None, -1.0)]

    violations = quality.source_constraint_audit(spark, folder(charging_orders=orders))

    assert collect_sorted_tuples(violations, "id", "rule") == [
        (2, "user_conflict"),
        (4, "bad_coordinate"),
        (5, "missing_time"),
        (5, "negative_value"),
        (5, "unknown_pile"),
        (5, "user_conflict"),
    ]


def test_load_estimate_falls_back_to_network_mean_without_recent_energy(spark, folder):
    assert collect_sorted_tuples(operations.load_estimate(spark, folder()))[:3] == [
        (1, 2, 2, 12, 48, 1, "正常"),
        (2, 1, 1.25, 7.5, 30, 0, "容量预警"),
        (3, 0, 0, 0, 0, 0, "正常"),
    ]


def test_order_status_overrides_pile_status_only_when_idle(spark, folder):
    data_dir = folder(
        charging_orders=[*ORDERS, order(5, 2, "reserved", 500, None, 0.0)]
    )

    assert collect_sorted_tuples(operations.pile_effective_status(spark, data_dir)) == [
        (1, 1, "idle", 2, "charging"),
        (2, 1, "fault", 5, "fault"),
        (3, 2, "fault", None, "fault"),
    ]


def test_any_order_blocks_station_deletion(spark, folder):
    assert collect_sorted_tuples(operations.station_delete_guard(spark, folder()))[
        :3
    ] == [
        (1, 2, 2, 1, "blocked_active"),
        (2, 1, 1, 0, "blocked_history"),
        (3, 0, 0, 0, "deletable"),
    ]


def test_order_search_matches_station_and_pile_case_insensitively(spark, folder):
    matches = operations.order_search(spark, folder()).filter("needle != ''")

    assert collect_sorted_tuples(matches, "needle", "order_no", "duration_seconds") == [
        ("-p002", "#1234567", 0),
        ("EV hub", "#000001", 1800),
        ("EV hub", "#000002", 1800),
    ]


def test_province_lookup_includes_polygon_boundary_and_excludes_holes(spark, folder):
    assert collect_sorted_tuples(geo.locate_province(spark, folder())) == [
        (1, "11", "confirmed"),
        (2, None, "none"),
        (3, "11", "geometry"),
        (4, "11", "hint"),
    ]


def test_aggregates_stations_by_province(spark, folder):
    assert collect_sorted_tuples(geo.province_rollup(spark, folder())) == [
        (None, 1, 1, 1, 1, 0, 0, 0),
        ("11", 3, 1, 1, 2, 2, 48, 61),
    ]


def test_southern_island_has_separate_bounding_box(spark, folder):
    assert collect_sorted_tuples(geo.region_bounds(spark, folder())) == [
        (1, "main", "11", "甲", 1, 0, 20, 10, 30),
        (1, "offshore", "11", "甲", 1, 3, 10, 4, 11),
    ]


def test_unassigned_region_option_sorts_last(spark, folder):
    provinces = geo.region_options(spark, folder()).filter("level = 1")

    options = collect_sorted_tuples(provinces, "position", "province", "stations")
    assert options == [(1, "b", 1), (2, "甲", 2), (3, "未分区", 1)]


def sheet(
    name: str, timestamps: list[datetime], **readings_by_zone: list[float]
) -> list[dict]:
    return [
        {
            "folder_id": 1,
            "sheet": name,
            "line_no": index,
            "time_text": str(timestamp),
            "cells": [
                (zone, values[index]) for zone, values in readings_by_zone.items()
            ],
        }
        for index, timestamp in enumerate(timestamps)
    ]


def test_infers_occupancy_unit_per_zone(spark, folder):
    readings = {"a": [0.5], "b": [3.0], "c": [5.0], "d": [2.5]}
    sheet_rows = sheet("volume", [NOW], **readings) + sheet(
        "occupancy", [NOW], **readings
    )
    stations = [{"location_id": f" {zone}.0", "device_count": 2} for zone in "abbccdd"]

    ratios = zones.zone_busy_ratio(
        spark, folder(zone_sheets=sheet_rows, history_stations=stations)
    )

    assert collect_sorted_tuples(ratios, "zone", "unit", "busy_ratio") == [
        ("a", "ratio", 0.5),
        ("b", "count", 0.75),
        ("c", "percent", 0.05),
        ("d", "percent", 0.025),
    ]
