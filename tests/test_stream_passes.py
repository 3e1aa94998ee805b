"""Tests that micro-batch merges limit input scans and look up and recompute only affected keys."""

import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    source,
    run_named_sql,
    collect_sorted_tuples,
    write_table,
)
from wattyard.sources.store import IDS_PER_BUCKET_SETTING, TableStore
from wattyard.streaming import conflicts, ingest, lifecycle
from wattyard.warehouse.dimensions import Dimensions

NOON = datetime(2026, 9, 1, 12)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    with settings(spark, {IDS_PER_BUCKET_SETTING: "64"}):
        return TableStore(spark, str(tmp_path / "tables"))


@pytest.fixture
def lookups(store, monkeypatch) -> dict[str, DataFrame]:
    """Record the keys used in the most recent lookup of each table."""
    keys_by_table = {}
    original_matching = store.matching

    def matching_spy(table, keys, *args, **kwargs):
        keys_by_table[table.name] = keys
        return original_matching(table, keys, *args, **kwargs)

    monkeypatch.setattr(store, "matching", matching_spy)
    return keys_by_table


def make_event(
    order_id: int | None, status: str | None, minutes: int | None, **overrides
) -> dict:
    """Build an event ``minutes`` after noon. Defaults to pile 1 and ``user_id == order_id``."""
    return {
        "event_id": (order_id or 0) * 100_000 + (minutes or 0),
        "order_id": order_id,
        "user_id": order_id,
        "pile_id": 1,
        "status": status,
        "event_time": None if minutes is None else NOON + timedelta(minutes=minutes),
    } | overrides


def count_batch_scans(batch_df: DataFrame, store: TableStore, merge_fn) -> float:
    """Return the number of times ``merge_fn`` scans ``batch_df``."""
    rows_read = store.spark.sparkContext.accumulator(0)
    instrumented_rdd = batch_df.coalesce(1).rdd.map(lambda row: rows_read.add(1) or row)
    merge_fn(store, store.spark.createDataFrame(instrumented_rdd, batch_df.schema))
    return rows_read.value / batch_df.count()


def merge_and_read_alerts(store: TableStore, *events: dict) -> list[tuple]:
    conflicts.track_conflicts(store, source(store.spark, "order_events", *events))
    return collect_sorted_tuples(
        store.read(conflicts.ALERTS), "scope", "order_id", "holder_id", "rivals"
    )


def test_track_conflicts_scans_batch_once_and_looks_up_only_affected_alerts(
    spark, store, lookups
):
    merge_and_read_alerts(
        store, make_event(1, "reserved", 0), make_event(200, "reserved", 100)
    )
    batch_df = source(
        spark,
        "order_events",
        make_event(2, "reserved", 5),
        make_event(3, "reserved", 50),
    )

    assert count_batch_scans(batch_df, store, conflicts.track_conflicts) == 1
    assert collect_sorted_tuples(lookups[conflicts.ALERTS.name]) == [("pile", 2)]
    assert collect_sorted_tuples(store.read(conflicts.ALERTS), "scope", "order_id") == [
        ("pile", 2)
    ]


def test_track_conflicts_handles_nulls_duplicates_and_empty_batches(store):
    null_key_events = [
        make_event(order_id, "reserved", 0, pile_id=None, user_id=None)
        for order_id in (3, 4)
    ]
    edge_cases = [
        *null_key_events,
        make_event(5, "reserved", None),
        make_event(5, "completed", 3),
        make_event(6, None, 1),
    ]
    conflicting = [make_event(1, "reserved", 0), make_event(2, "reserved", 5)]

    assert merge_and_read_alerts(store) == []
    assert merge_and_read_alerts(store, *edge_cases, *conflicting, *conflicting) == [
        ("pile", 2, 1, 1)
    ]
    assert (
        merge_and_read_alerts(
            store, *edge_cases, make_event(2, "reserved", 4, pile_id=9)
        )
        == []
    )


def test_track_conflicts_handles_out_of_order_reservation_updates(
    spark, store, tmp_path
):
    rng = random.Random(7)
    statuses = ["reserved"] * 4 + ["charging", "completed", "cancelled"]
    events = [
        make_event(
            order_id := rng.randrange(150),
            rng.choice(statuses),
            order_id // 50 * 1_440 + order_id % 50 * 5 + rng.randrange(8) * 5,
            event_id=event_id,
            user_id=rng.randrange(25),
            pile_id=rng.randrange(12),
        )
        for event_id in range(600)
    ]
    write_table(tmp_path, "order_events", events)

    for batch in (events[:300], events[250:560], events[560:]):
        conflicts.track_conflicts(store, source(spark, "order_events", *batch))

    expected = run_named_sql("stream_active_conflicts", str(tmp_path))
    assert_same_rows(collect_rows(store.read(conflicts.ALERTS)), expected)


def merge_and_read_states(store: TableStore, *events: dict) -> list[tuple]:
    lifecycle.track_states(store, source(store.spark, "order_events", *events))
    return collect_sorted_tuples(
        store.read(lifecycle.STATES), "order_id", "state", "accepted", "illegal"
    )


def test_track_states_looks_up_history_only_for_existing_orders(spark, store, lookups):
    merge_and_read_states(
        store, make_event(1, "charging", 5), make_event(200, "reserved", 0)
    )
    batch_df = source(
        spark,
        "order_events",
        make_event(1, "reserved", 0),
        make_event(201, "reserved", 0),
    )

    assert count_batch_scans(batch_df, store, lifecycle.track_states) <= 3
    for table in (lifecycle.HISTORY, lifecycle.ILLEGAL_EVENTS):
        assert collect_sorted_tuples(lookups[table.name]) == [(1,)]
    assert store.read(lifecycle.ILLEGAL_EVENTS).isEmpty()


def test_track_states_handles_nulls_duplicates_and_empty_batches(store):
    edge_cases = [make_event(1, None, 1), make_event(2, "charging", None)]

    assert merge_and_read_states(store) == []
    assert merge_and_read_states(store, *edge_cases, *edge_cases) == [
        (1, None, 0, 1),
        (2, None, 0, 1),
    ]
    late_event = make_event(1, "reserved", 0)
    assert merge_and_read_states(store, *edge_cases, late_event) == [
        (1, "reserved", 1, 1),
        (2, None, 0, 1),
    ]
    illegal_df = store.read(lifecycle.ILLEGAL_EVENTS)
    assert collect_sorted_tuples(illegal_df, "order_id", "status") == [
        (1, None),
        (2, "charging"),
    ]


def make_extract_row(order_id: str | None, **overrides: str | None) -> dict:
    """Build an order extract row from valid defaults, then apply ``overrides``."""
    row = {"id": order_id, "status": "completed", "created_at": "2026-09-01 12:00:00"}
    defaults = dict.fromkeys(
        ["user_id", "pile_id", "energy_kwh", "amount", "occupancy_fee"], "1"
    )
    return row | defaults | overrides


def merge_and_read_detail(store: TableStore, *rows: dict) -> list[tuple]:
    dimensions = Dimensions.conform(
        source(store.spark, "app_users", {"id": 1}),
        source(store.spark, "charging_piles", {"id": 1, "station_id": 1}),
        source(store.spark, "charging_stations", {"id": 1}),
    )
    ingest.merge_extract(store, source(store.spark, "order_extract", *rows), dimensions)
    return collect_sorted_tuples(store.read(ingest.DETAIL), "id", "kwh", "soc")


def test_merge_extract_looks_up_detail_only_for_updated_orders(store, lookups):
    merge_and_read_detail(store, make_extract_row("1"), make_extract_row("200"))
    batch = [
        make_extract_row("1", energy_kwh="2"),
        make_extract_row("200"),
        make_extract_row("201"),
    ]

    assert merge_and_read_detail(store, *batch) == [
        (1, 2, None),
        (200, 1, None),
        (201, 1, None),
    ]
    assert collect_sorted_tuples(lookups[ingest.DETAIL.name]) == [(1,)]


def test_merge_extract_handles_nulls_duplicates_and_compaction(store, monkeypatch):
    monkeypatch.setattr("wattyard.sources.store.MAX_FOLDERS_PER_BUCKET", 1)
    first_batch = [
        make_extract_row("1"),
        make_extract_row("2", soc="5"),
        make_extract_row("3"),
        make_extract_row(None),
    ]
    second_batch = [
        make_extract_row("1", soc="0"),
        make_extract_row("2"),
        make_extract_row("3", user_id="9"),
    ]

    assert merge_and_read_detail(store) == []
    assert merge_and_read_detail(store, *first_batch, *first_batch) == [
        (1, 1, None),
        (2, 1, 5),
        (3, 1, None),
    ]
    assert merge_and_read_detail(
        store, *second_batch, make_extract_row("2", status=None)
    ) == [(1, 1, 0), (2, 1, 5)]
    reasons = collect_sorted_tuples(store.read(ingest.QUARANTINE), "reason")
    assert reasons == [("bad_id",), ("bad_id",), ("bad_status",)]
