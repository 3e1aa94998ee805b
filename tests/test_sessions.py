"""Tests for session cleaning, charge detail, battery audits and the history dashboard."""

import math
from datetime import datetime, timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import source, run_named_sql, collect_sorted_tuples, write_table
from wattyard.errors import DataError
from wattyard.sessions import cleaning, queries
from wattyard.sessions.battery import audit_readings
from wattyard.sessions.dashboard import history_dashboard
from wattyard.sessions.detail import History, charge_detail
from wattyard.sources.store import TableStore
from wattyard.sources.tables import SCHEMAS

STATION = {
    "station_id": 1,
    "station_name": "One",
    "station_type": "public",
    "device_count": 2,
}


def session(
    session_id: int, start: datetime, hours: float, kwh: float, station_id: int = 1
) -> dict:
    return {
        "session_id": session_id,
        "station_id": station_id,
        "created": str(start),
        "ended": str(start + timedelta(hours=hours)),
        "kwh_total": kwh,
        "weekday": "Sat",
        "charge_time_hrs": hours,
    }


def raw(spark, *sessions: dict):
    return source(spark, "history_sessions", *sessions), source(
        spark, "history_stations", STATION
    )


def test_supported_years_shift_at_most_once_and_others_parse_to_null(spark):
    years = {
        "0014": 2024,
        "2014": 2024,
        "2024": 2024,
        "0015": 2025,
        "2013": None,
        "0024": None,
    }

    shifted = (
        F.year(cleaning.parse_shifted_time(F.lit(f"{year}-11-18 15:40:26")))
        for year in years
    )

    assert list(spark.range(1).select(*shifted).first()) == list(years.values())


def test_strict_load_fails_on_any_rejected_row(spark, tmp_path):
    raw_tables = raw(spark, session(1, datetime(2025, 7, 1), 1, -1.0))

    with pytest.raises(DataError, match="negative_energy"):
        cleaning.load_sessions(
            TableStore(spark, str(tmp_path)), *raw_tables, strict=True
        )


@pytest.fixture(scope="module")
def two_sessions(spark) -> History:
    """Session 1 has two bills and valid readings; session 2 has no valid fee or reading."""
    sessions_df, stations_df = raw(
        spark, *(session(n, datetime(2025, 7, n, 9), 1, 5.0) for n in (1, 2))
    )
    bills = [
        (1, 1, 6, "web", 9.0),
        (2, 1, 7, " IOS ", 7.995),
        (3, 2, None, "ios", -0.001),
    ]
    noon = datetime(2015, 1, 1, 12)
    later = datetime(2015, 1, 1, 13)
    readings = [
        (1, later, 5.0),
        (1, noon, 30.0),
        (1, noon, 30.0),
        (1, noon, 31.0),
        (1, None, 1.0),
    ]
    readings += [(2, noon, 255.0), (9, noon, 50.0)]
    return History(
        sessions_df,
        stations_df,
        spark.createDataFrame(bills, SCHEMAS["history_bills"]),
        spark.createDataFrame(readings, SCHEMAS["battery_readings"]),
    )


def test_charge_detail_uses_latest_bill_and_earliest_reading(two_sessions):
    detail_df = charge_detail(two_sessions).drop(
        "station_id", "station_name", "charge_time"
    )

    assert collect_sorted_tuples(detail_df) == [
        (1, "public", "未知区域", 7, "iOS", 9, 1, 5, 8, 30.0),
        (2, "public", "未知区域", None, "iOS", 9, 1, 5, None, None),
    ]


def test_every_battery_reading_is_counted_once(two_sessions):
    clean_df = cleaning.clean_sessions(two_sessions.sessions, two_sessions.stations)

    assert collect_sorted_tuples(audit_readings(two_sessions.readings, clean_df)) == [
        (7, 2, 1, 1, 1, 1, 3, 1, 1)
    ]
    assert collect_sorted_tuples(
        audit_readings(two_sessions.readings.limit(0), clean_df)
    ) == [(0,) * 8 + (2,)]


def test_history_dashboard_reports_only_metrics_with_source_data(two_sessions):
    minimal_tables = history_dashboard(
        History(two_sessions.sessions, two_sessions.stations)
    ).tables
    full_tables = history_dashboard(two_sessions).tables

    assert collect_sorted_tuples(minimal_tables["ads_kpi_overview"]) == [
        (2, 10, None, 1, None)
    ]
    assert collect_sorted_tuples(minimal_tables["ads_station_type_eff"]) == [
        ("public", 100, 5, None)
    ]
    assert collect_sorted_tuples(
        minimal_tables["ads_week_compare"], "day_type", "sessions"
    ) == [("周末", 2), ("工作日", 0)]
    assert minimal_tables["ads_user_level_dist"].isEmpty()
    assert collect_sorted_tuples(full_tables["ads_kpi_overview"]) == [(2, 10, 8, 1, 50)]
    assert collect_sorted_tuples(full_tables["ads_platform_dist"]) == [("iOS", 2)]


def test_history_dashboard_counts_every_clean_session(spark, small_dir):
    (audit,) = run_named_sql("session_audit", small_dir)

    metrics_df = queries.history_profile_dashboard(spark, small_dir).filter(
        "metric = 'sessions'"
    )

    totals_df = metrics_df.groupBy("section").agg(F.sum("value").alias("sessions"))
    assert (
        collect_sorted_tuples(totals_df, "sessions") == [(audit["clean_sessions"],)] * 3
    )


@pytest.fixture(scope="module")
def shifting_demand_dir(tmp_path_factory) -> str:
    """Stations with alternating weeks of high and low demand that a weekly mean cannot capture."""
    rng, sessions = Random(2), []
    for station_id in range(1, 5):
        for day in range(260):
            midnight = datetime(2025, 1, 20) + timedelta(days=day)
            is_busy = (day // (15 + 2 * station_id) + station_id) % 2 == 0
            for hour in [8, 8, 13] if is_busy else [rng.randrange(20)]:
                start = midnight + timedelta(hours=hour, minutes=rng.randrange(30))
                sessions.append(
                    session(len(sessions), start, 4 if is_busy else 1, 8.0, station_id)
                )
    data_dir = tmp_path_factory.mktemp("shifting_demand")
    write_table(data_dir, "history_sessions", sessions)
    write_table(
        data_dir,
        "history_stations",
        [{**STATION, "station_id": n} for n in range(1, 5)],
    )
    return str(data_dir)
