"""Generators for a small charging network dataset in which nearly every row is an edge case.

All names, phone numbers and malformed strings are synthetic test data.
"""

import math
from datetime import datetime, timedelta
from decimal import Decimal
from random import Random

from tests.support import Rows, write_table
from wattyard.domain import ORDER_STATUSES, PILE_STATUSES
from wattyard.sources.tables import SNAPSHOT_TIME

NAN, INF = math.nan, math.inf
USERS, STATIONS, PILES = 14, 60, 40


def write_edge_case_network(data_dir: str, seed: int = 1) -> None:
    table_builders = (
        app_users,
        charging_stations,
        charging_piles,
        charging_orders,
        recharge_records,
        tariff_saves,
        order_extract,
        order_events,
        history_stations,
        history_sessions,
        history_bills,
        battery_readings,
        zone_sheets,
        province_shapes,
    )
    for builder in table_builders:
        write_table(
            data_dir, builder.__name__, builder(Random(f"{seed} {builder.__name__}"))
        )


def _maybe_edge_case(rng: Random, default, *edge_cases, rate: float = 0.1):
    return rng.choice(edge_cases) if rng.random() < rate else default


def _random_user_id(rng: Random) -> int:
    """Return a user ID skewed toward fleet account 1. The highest ID has no matching user."""
    return _maybe_edge_case(rng, rng.randint(2, USERS + 1), 1, rate=0.35)


def _random_recent_time(rng: Random) -> datetime:
    boundary_offsets = (0, 900, 901, 43_200, 43_201, 86_400, 86_401, -60)
    seconds = _maybe_edge_case(
        rng, rng.randrange(40 * 86_400), *boundary_offsets, rate=0.4
    )
    return SNAPSHOT_TIME - timedelta(seconds=seconds)


def app_users(rng: Random) -> Rows:
    bad_phones = (
        "13000000000",
        "13000000000\n",
        "12000000000",
        "１3000000000",
        "",
        "ev HUB",
    )
    return [
        {
            "id": user_id,
            "phone": _maybe_edge_case(
                rng, f"1390000{user_id + 9:04d}", *bad_phones, rate=0.5
            ),
            "nickname": rng.choice(["", "owl"]),
            "wallet_balance": rng.choice([0.0, 1.005, 35.5, 120.0, 900.0, -3.0]),
            "status": rng.choice(["active", "frozen"]),
            "created_at": datetime(2024, 3, 10, 2, 30),
        }
        for user_id in range(-1, USERS + 1)
    ]


def charging_stations(rng: Random) -> Rows:
    names = [
        "岚浔EV Hub",
        " 岚浔 ev hub ",
        "ＥＶ hub岚浔",
        'a,"b"|c',
        "two\r\nlines",
        "",
        " ",
        "长" * 101,
    ]
    coordinates = [
        *[(31.5, 113.5)] * 9,
        *[
            (31.500004, 113.5),
            (31.0, 113.0),
            (31.25, 114.0),
            (31.7, 113.7),
            (31.6, 113.65),
        ],
        *[
            (0.0, 179.99),
            (-0.0, -179.99),
            (0.1, 180.0),
            (0.1, -180.0),
            (0.0, 0.0),
            (-0.0, 0.0),
        ],
        *[
            (90.0, 0.0),
            (90.0, 77.0),
            (89.5, -120.0),
            (113.5, 31.5),
            (10.0, 181.0),
            (10.5, 110.5),
        ],
    ]
    while len(coordinates) < STATIONS:
        coordinates.append(
            (round(rng.gauss(31.5, 0.3), 2), round(rng.gauss(113.6, 0.4), 2))
        )
    rng.shuffle(coordinates)
    return [
        {
            "id": station_id,
            "name": rng.choice(names),
            "address": rng.choice(["岚浔市1号", "", "\\", "#EV HUB"]),
            "province": rng.choice(
                ["铎朔省", " 铎朔", "92", "岚渚", "岚渚壮族自治区", "", "无", "未分区"]
            ),
            "city": rng.choice(
                [
                    "岚浔市",
                    " 岚浔市",
                    "",
                    " ",
                    "未知区域",
                    "a",
                    "A",
                    "😀",
                    "～",
                    "城" * 51,
                ]
            ),
            "district": rng.choice(["", " ", "未分区", "b", "B"]),
            "latitude": latitude,
            "longitude": longitude,
            "price_per_kwh": rng.choice([1.0, 1.2, 1.5, 1.505, 0.0, -0.5]),
            "status": _maybe_edge_case(rng, "active", "disabled"),
            "created_at": datetime(2024, 11, 3, 1, 30),
        }
        for station_id, (latitude, longitude) in enumerate(coordinates, 1)
    ]


def charging_piles(rng: Random) -> Rows:
    power_ratings = [3.5, 7.0, 1.8, 60.0]
    return [
        {
            "id": pile_id,
            "station_id": _maybe_edge_case(rng, rng.randint(1, 14), 999),
            "code": f"ST{rng.randint(1, 9)}-P00{rng.randint(1, 4)}",
            "type": rng.choice(["fast", "slow"]),
            "power_kw": _maybe_edge_case(
                rng, rng.choice(power_ratings), 0.0, -7.0, 22.125, rate=0.2
            ),
            "status": _maybe_edge_case(rng, "idle", *PILE_STATUSES, rate=0.5),
        }
        for pile_id in range(1, PILES + 11)
    ]


def charging_orders(rng: Random) -> Rows:
    orders = []
    for order_id in [*range(1, 300), 1_234_567]:
        created_at = _random_recent_time(rng)
        started_at = created_at + timedelta(seconds=rng.choice([0, 59, 600]))
        duration_seconds = _maybe_edge_case(
            rng, rng.randrange(9_000), -700, -1, 0, 1, 59, 60, 200_000, rate=0.3
        )
        orders.append(
            {
                "id": order_id,
                "user_id": _random_user_id(rng),
                "pile_id": _maybe_edge_case(rng, rng.randint(1, PILES), 777, rate=0.04),
                "status": rng.choice(ORDER_STATUSES),
                "created_at": created_at,
                "started_at": _maybe_edge_case(rng, started_at, None),
                "ended_at": _maybe_edge_case(
                    rng, started_at + timedelta(seconds=duration_seconds), None
                ),
                "energy_kwh": _maybe_edge_case(
                    rng, 12.5, 0.0, 0.0, -1.0, 1.0005, 1e-7, 1e7, rate=0.5
                ),
                "amount": _maybe_edge_case(
                    rng, 15.0, 0.0, -4.0, 2.675, 0.1 + 0.2, 80.0, rate=0.4
                ),
                "occupancy_fee": _maybe_edge_case(rng, 0.0, 1.005, -1.0, rate=0.2),
            }
        )
    return orders


def recharge_records(rng: Random) -> Rows:
    records = []
    for record_id in rng.sample(range(1, 10**12), 120):
        balance_before = rng.choice([0.0, 10.005, 60.0])
        amount = rng.choice([50.0, 0.004, 0.005, -5.0, 200.0])
        records.append(
            {
                "id": record_id,
                "user_id": _random_user_id(rng),
                "amount": amount,
                "balance_before": balance_before,
                "balance_after": _maybe_edge_case(rng, balance_before + amount, 7.0),
                "created_at": SNAPSHOT_TIME - timedelta(minutes=5 * rng.randrange(300)),
            }
        )
    return records


def tariff_saves(rng: Random) -> Rows:
    prices = [0.8, 1.2, 0.0]

    def make_periods() -> list:
        bounds = sorted(rng.sample([0, 1, 480, 660, 720, 721, 1080, 1439, 1440], 5))
        periods = [
            {
                "start_minute": _maybe_edge_case(
                    rng, start, None, -1, start - 1, end, rate=0.04
                ),
                "end_minute": _maybe_edge_case(rng, end, None, 1441, 1440, rate=0.04),
                "period_type": _maybe_edge_case(
                    rng, rng.choice(["peak", "flat"]), "Peak", None, rate=0.03
                ),
                "price_per_kwh": _maybe_edge_case(
                    rng, rng.choice(prices), NAN, -1.0, None, rate=0.03
                ),
            }
            for start, end in zip(bounds, bounds[1:])
        ]
        return _maybe_edge_case(
            rng, rng.sample(periods, 3), None, [], [None], periods[:1] * 2, rate=0.25
        )

    return [
        {
            "save_id": save_id,
            "station_id": _maybe_edge_case(rng, rng.randint(1, 12), None, 999),
            "saved_at": SNAPSHOT_TIME - timedelta(days=rng.choice([0, 1, 1, 9, 30])),
            "enabled": _maybe_edge_case(rng, True, False, None, rate=0.3),
            "free_move_minutes": _maybe_edge_case(
                rng, rng.choice([0, 15]), None, -1, rate=0.05
            ),
            "occupancy_fee_per_minute": _maybe_edge_case(
                rng, rng.choice([0.5, 0.005]), INF, NAN, rate=0.05
            ),
            "occupancy_fee_cap": _maybe_edge_case(
                rng, rng.choice([0.0, 30.0, 2.675]), None, rate=0.05
            ),
            "periods": make_periods(),
        }
        for save_id in range(1, 80)
    ]


def order_extract(rng: Random) -> Rows:
    raw_ids = (
        "0",
        "007",
        "-1",
        "+5",
        "5.0",
        "5e0",
        " 9 ",
        "9\n",
        "５",
        "",
        None,
        str(2**63),
        "9" * 25,
    )
    raw_numbers = (
        " 1.25e+01 ",
        "1.0005",
        "0.005",
        "-0.0004",
        "-1",
        "5.",
        ".5",
        "+2",
        "1E2",
        "100.0001",
        "1e30",
        "1e-30",
        "NaN",
        "Infinity",
        "12,5",
        "5d",
        "0x10",
        ".",
        "1e",
        "\t5",
        "",
        None,
    )
    raw_timestamps = (
        "2026-03-08 02:30:00",
        "2026-09-12T23:30:00Z",
        " 2026-09-12 10:00:00.123456 ",
        "2026-09-12 10:00:00-00:30",
        "2026-09-12T10:00:00.5+0545",
        "2026-09-12 10:00:00-18:00",
        "2026-09-12 10:00:00+18:01",
        "2026-09-12 10:00:00+08",
        "2026-09-12 10:00:00.1234567",
        "2026-02-30 10:00:00",
        "2026-09-12 24:00:00",
        "2026-09-12 10:00:60",
        "2026-09-12",
        "2026-09-12 10:00:00\n",
        "2026-9-12 10:00:00",
        "0014-03-01 10:00:00",
        "0000-03-01 10:00:00",
        " ",
        "",
        None,
    )
    platforms = (
        "iOS",
        " IOS",
        "android",
        "WEB ",
        "İOS",
        "kiosk",
        "x" * 21,
        "a\0b",
        " ",
        None,
    )
    rows = []
    for _ in range(900):
        day = f"2026-09-{rng.randint(10, 13)}"
        rows.append(
            {
                "id": _maybe_edge_case(
                    rng,
                    str(_maybe_edge_case(rng, rng.randint(1, 320), 7, rate=0.3)),
                    *raw_ids,
                ),
                "user_id": _maybe_edge_case(
                    rng, str(_random_user_id(rng)), *raw_ids, rate=0.03
                ),
                "pile_id": _maybe_edge_case(
                    rng, str(rng.randint(1, PILES)), "777", *raw_ids, rate=0.05
                ),
                "status": _maybe_edge_case(
                    rng, rng.choice(ORDER_STATUSES), " charging ", "Completed", None
                ),
                "created_at": _maybe_edge_case(
                    rng, f"{day} 00:00:00", *raw_timestamps, rate=0.2
                ),
                "started_at": _maybe_edge_case(
                    rng,
                    f"{day} {rng.choice([10, 23])}:00:00",
                    *raw_timestamps,
                    rate=0.2,
                ),
                "ended_at": _maybe_edge_case(
                    rng, f"{day} 23:00:00", *raw_timestamps, rate=0.2
                ),
                "energy_kwh": _maybe_edge_case(rng, "12.5", *raw_numbers, rate=0.2),
                "amount": _maybe_edge_case(rng, "15", *raw_numbers, rate=0.2),
                "occupancy_fee": _maybe_edge_case(rng, "0", *raw_numbers),
                "platform": rng.choice(platforms),
                "soc": rng.choice(("0", "19.99", "20", "80", "100", *raw_numbers)),
            }
        )
    return rows + rng.choices(rows, k=150) + [{}]


def order_events(rng: Random) -> Rows:
    events = []
    for order_id in range(1, 160):
        event_time = SNAPSHOT_TIME - timedelta(minutes=5 * rng.randrange(300))
        user_id = _random_user_id(rng)
        pile_id = _maybe_edge_case(rng, rng.randint(1, PILES), 1, 777, rate=0.3)
        ordered_statuses = [*ORDER_STATUSES[: rng.randint(1, 4)]]
        random_statuses = rng.choices(
            [*ORDER_STATUSES, "paused"], k=rng.choice([1, 3, 6, 25])
        )
        for status in _maybe_edge_case(
            rng, ordered_statuses, random_statuses, rate=0.5
        ):
            event_time += timedelta(
                seconds=rng.choice([0, 0.5, 300, 900, 900.000001, 1500])
            )
            events.append(
                {
                    "order_id": order_id,
                    "user_id": _maybe_edge_case(rng, user_id, 2),
                    "pile_id": _maybe_edge_case(rng, pile_id, 2, 777),
                    "status": status,
                    "event_time": event_time,
                    "received_at": event_time
                    + timedelta(seconds=rng.choice([0, 3600, 3600.5, 250_000])),
                    "energy_kwh": rng.choice(
                        [Decimal("1.234"), Decimal("-2.000"), None]
                    ),
                    "amount": rng.choice([Decimal("19.99"), Decimal("90.00"), None]),
                    "occupancy_fee": rng.choice([Decimal("0.50"), None]),
                }
            )
    rng.shuffle(events)
    events_with_ids = [
        {"event_id": event_id, **event} for event_id, event in enumerate(events)
    ]
    return events_with_ids + rng.choices(events_with_ids, k=80)


def history_stations(rng: Random) -> Rows:
    addresses = (
        "铎朔省岚浔市高新区区路",
        " 铎朔省岚浔市区区1号",
        "铎朔省岚浔市区",
        "外省铎朔省岚浔市东区",
        None,
    )
    stations = [
        {
            "station_id": station_id,
            "station_name": _maybe_edge_case(rng, f" 站{station_id} ", "", None),
            "address": rng.choice(addresses),
            "location_id": rng.choice(["98", " 98.0", "100.0", "7.0.0", None]),
            "station_type": rng.choice(["公共", "住宅", None]),
            "device_count": {6: 0, 7: None, 8: -1}.get(
                station_id, rng.choice([1, 2, 5])
            ),
            "anchor_latitude": _maybe_edge_case(
                rng, 31.5, 89.0, 89.1, NAN, None, rate=0.3
            ),
            "anchor_longitude": _maybe_edge_case(rng, 113.5, -180.0, 181.0, rate=0.2),
        }
        for station_id in [*range(1, 20), None]
    ]
    return [*stations, stations[0], {**stations[4], "station_type": "rival"}]


def history_sessions(rng: Random) -> Rows:
    """Generate sessions. Station 2 opens after the training period; 3 closes before the test period."""
    active_day_ranges = {1: (-5, 280), 2: (215, 262), 3: (55, 225)}
    sessions = []
    for session_id in range(700):
        station_id = _maybe_edge_case(
            rng, rng.choice([1, 1, 2, 3, 4]), 5, 6, 7, 99, None
        )
        first_day, last_day = active_day_ranges.get(station_id, (190, 275))
        day = _maybe_edge_case(
            rng, rng.randint(first_day, last_day), 242, 211 if station_id == 1 else 220
        )
        start = datetime(2025, 1, 1) + timedelta(
            days=day, minutes=rng.choice([0, 150, 600, 1380])
        )
        duration_seconds = _maybe_edge_case(
            rng, rng.choice([1800, 3600, 5400]), 0, -60, 1, 86_400, 260_000, rate=0.2
        )
        year_prefix = rng.choice(["001", "201", "202"])
        created, ended = (
            year_prefix + str(ts)[3:]
            for ts in (start, start + timedelta(0, duration_seconds))
        )
        malformed_timestamps = (
            f" {created}",
            f"{created}Z",
            "2013" + created[4:],
            "0015-02-29 00:00:00",
            None,
        )
        sessions.append(
            {
                "session_id": _maybe_edge_case(rng, session_id, 3, None, rate=0.03),
                "station_id": station_id,
                "created": _maybe_edge_case(
                    rng, created, *malformed_timestamps, rate=0.05
                ),
                "ended": ended,
                "kwh_total": _maybe_edge_case(
                    rng, rng.randint(1, 400) / 10, 0.0, -1.0, NAN, INF, None
                ),
                "weekday": _maybe_edge_case(
                    rng, rng.choice(["Mon", "Sat"]), "mon", None, rate=0.04
                ),
                "charge_time_hrs": (
                    duration_seconds + _maybe_edge_case(rng, 0, 60, -60, 61)
                )
                / 3600,
            }
        )
    return sessions + rng.choices(sessions, k=40)


def history_bills(rng: Random) -> Rows:
    return [
        {
            "bill_id": bill_id,
            "session_id": _maybe_edge_case(rng, rng.randrange(720), None),
            "user_id": _maybe_edge_case(rng, _random_user_id(rng), None),
            "platform": rng.choice(["ios", " ANDROID ", "Web", "kiosk", " ", None]),
            "charging_fees": _maybe_edge_case(
                rng, rng.randrange(9_000) / 1_000, -0.001, NAN, 1e30, None
            ),
        }
        for bill_id in rng.sample(range(2_000), 900)
    ]


def battery_readings(rng: Random) -> Rows:
    readings = [
        {
            "session_id": _maybe_edge_case(rng, rng.randrange(720), 10, None),
            "record_time": _maybe_edge_case(
                rng, datetime(2015, 3, 8, 2, rng.randrange(3)), None
            ),
            "soc": _maybe_edge_case(
                rng, rng.randrange(101), -1.0, 255.0, NAN, None, rate=0.3
            ),
        }
        for _ in range(1_500)
    ]
    return readings + rng.choices(readings, k=100)


def zone_sheets(rng: Random) -> Rows:
    headers_by_folder = {
        1: ["98", " 100.0", "100", "7.0.0", "", None],
        2: ["98.0", "x"],
        3: [],
    }
    occupancy_values = {
        "98": [0.0, 1.0, 2.0],
        "98.0": [0.5, 1.0000005],
        "x": [-3.0, 55.5, 120.0],
    }
    weather_columns = ["T", " P0", "P", "U", "nRAIN", "T", "t"]
    hours = [
        datetime(2022, 9, 5) + timedelta(hours=hour)
        for hour in range(250)
        if hour != 30
    ]

    def make_cell(header: str | None) -> dict:
        value = rng.choice(occupancy_values.get(header, [-1.0, 0.9, 40.0]))
        return {"header": header, "value": _maybe_edge_case(rng, value, None, NAN, INF)}

    rows = []
    for folder_id, zones in headers_by_folder.items():
        for sheet in ("volume", "occupancy", "e_price", "s_price", "weather", "notes"):
            columns = {"weather": weather_columns, "s_price": ["only here"]}.get(
                sheet, zones
            )
            timestamps = [ts for ts in hours[rng.randrange(4) :] if rng.random() < 0.9]
            for line_no, ts in enumerate(timestamps + rng.sample(timestamps, 20)):
                recorded_at = ts + timedelta(
                    minutes=_maybe_edge_case(rng, 0, 30) if sheet != "volume" else 0
                )
                cells = [
                    make_cell(header) for header in rng.sample(columns, len(columns))
                ]
                raw_timestamps = (
                    str(recorded_at),
                    f"{recorded_at} ",
                    "2022-09-31 00:00",
                    "end",
                    None,
                )
                rows.append(
                    {
                        "folder_id": folder_id,
                        "sheet": sheet,
                        "line_no": line_no,
                        "time_text": _maybe_edge_case(
                            rng, str(recorded_at)[:16], *raw_timestamps
                        ),
                        "cells": _maybe_edge_case(
                            rng, cells, None, [], [None, *cells], rate=0.15
                        ),
                    }
                )
    return rows


def province_shapes(rng: Random) -> Rows:
    def make_ring(*vertices: tuple[float | None, float]) -> list:
        return [{"lng": lng, "lat": lat} for lng, lat in vertices]

    def make_box(west: float, south: float, east: float, north: float) -> list:
        return make_ring(
            (west, south), (east, south), (east, north), (west, north), (west, south)
        )

    mainland = make_box(113.0, 31.0, 114.0, 32.0)
    lake = make_box(113.6, 31.6, 113.8, 31.8)
    lake_island = make_box(113.65, 31.65, 113.75, 31.75)
    open_triangle = make_ring(
        (114.0, 30.5), (None, 31.0), (115.0, 31.5), (NAN, 1.0), (114.0, 32.5)
    )
    features = [
        ("90", "", [[make_box(100.0, 20.0, 120.0, 40.0)]]),
        (
            "91",
            "铎朔省",
            [[mainland, None, [], lake], [make_box(110.0, 10.0, 111.0, 17.7)]],
        ),
        (None, "岚渚壮族自治区", [None, [], [[], lake], [[None, *open_triangle]]]),
        (
            "92",
            " 省市湖心特别行政区",
            [[lake_island], [make_box(109.0, 9.0, 112.0, 17.8)]],
        ),
        ("91", "铎朔市", [[make_box(112.0, 30.0, 113.5, 31.5)]]),
        ("93", "无省", None),
        ("94", None, [[lake]]),
    ]
    indexed_features = list(enumerate(features, 1))
    return [
        {"feature_no": feature_no, "adcode": adcode, "name": name, "polygons": polygons}
        for feature_no, (adcode, name, polygons) in rng.sample(
            indexed_features, len(indexed_features)
        )
    ]
