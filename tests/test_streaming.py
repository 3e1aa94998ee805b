"""Streaming results match batch results regardless of event order, batching, duplicates or restarts."""

from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    arrow_table,
    assert_same_rows,
    collect_rows,
    settings,
    run_named_sql,
    collect_sorted_tuples,
    watching_plans,
)
from wattyard.sources.store import IDS_PER_BUCKET_SETTING, TableStore
from wattyard.sources.tables import read_table
from wattyard.streaming import conflicts, feeds, ingest, lifecycle, timeouts, totals
from wattyard.streaming.folding import retractable_table, overwrite_rows
from wattyard.warehouse.queries import read_dimensions

NOON = datetime(2026, 9, 1, 12)

# Reference SQL query name -> (merge function, output table, whether it needs pile locations).
EVENT_JOBS = {
    "stream_event_ingest": (ingest.ingest_events, ingest.EVENTS, True),
    "stream_hourly_sessions": (
        totals.count_hourly_sessions,
        totals.HOURLY_SESSIONS.table,
        True,
    ),
    "stream_sliding_revenue": (
        totals.sum_weekly_revenue,
        totals.WEEKLY_REVENUE.table,
        True,
    ),
    "stream_live_snapshot": (
        totals.update_area_snapshot,
        totals.AREA_SNAPSHOT.table,
        True,
    ),
    "stream_order_state": (lifecycle.track_states, lifecycle.STATES, False),
    "stream_reservation_timeouts": (
        timeouts.track_timeouts,
        timeouts.CANCELLATIONS,
        False,
    ),
    "stream_active_conflicts": (conflicts.track_conflicts, conflicts.ALERTS, False),
}


class FeedRunner:
    """Writes batches to a feed directory and restarts the streaming job for each run."""

    def __init__(self, spark, base_dir: Path, table: str = "order_events") -> None:
        self.spark = spark
        self.table = table
        self.output = str(base_dir / "tables")
        self.files = base_dir / "feed"
        self.files.mkdir()

    def deliver(self, rows: pa.Table) -> None:
        pq.write_table(rows, self.files / f"{len(list(self.files.iterdir()))}.parquet")

    def run(self, merge: feeds.Merge) -> TableStore:
        stream = feeds.read_feed(
            self.spark, str(self.files), self.table, files_per_batch=1
        )
        return feeds.process_available(stream, merge, self.output)


@pytest.fixture(autouse=True)
def small_buckets(spark):
    with settings(spark, {IDS_PER_BUCKET_SETTING: "64"}):
        yield


def events(*transitions: tuple[int, str, int]) -> pa.Table:
    """Build an events table from (order ID, status, minutes after noon) tuples."""
    rows = (
        {
            "event_id": order_id * 1_000 + minute,
            "order_id": order_id,
            "user_id": order_id,
            "pile_id": 1,
            "status": status,
            "event_time": NOON + timedelta(minutes=minute),
        }
        for order_id, status, minute in transitions
    )
    return arrow_table("order_events", rows)


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_stream_matches_batch_with_late_and_duplicate_events(
    spark, odd_dir, tmp_path, name
):
    merge, table, needs_piles = EVENT_JOBS[name]
    if needs_piles:
        merge = partial(merge, piles=ingest.read_pile_locations(spark, odd_dir))
    history = (
        pq.read_table(f"{odd_dir}/order_events.parquet")
        .sort_by("event_time")
        .to_pylist()
    )
    late_events = [
        event for event in history[len(history) // 2 :: 2] if event["order_id"] < 64
    ]
    on_time_events = [event for event in history if event not in late_events]
    runner = FeedRunner(spark, tmp_path)

    for batch in (on_time_events[:400], on_time_events[350:], late_events):
        runner.deliver(arrow_table("order_events", batch))
        store = runner.run(merge)

    assert store.version == 3
    assert_same_rows(collect_rows(store.read(table)), run_named_sql(name, odd_dir))


def test_cancellation_is_emitted_on_timeout_and_retracted_by_late_start_event(
    spark, tmp_path
):
    runner = FeedRunner(spark, tmp_path)

    def merge_and_read_cancellations(*transitions) -> list[tuple]:
        runner.deliver(events(*transitions))
        return collect_sorted_tuples(
            runner.run(timeouts.track_timeouts).read(timeouts.CANCELLATIONS), "order_id"
        )

    assert merge_and_read_cancellations((1, "reserved", 0), (200, "paused", 15)) == []
    assert merge_and_read_cancellations((200, "paused", 16)) == [(1,)]
    assert merge_and_read_cancellations((1, "charging", 15)) == []


def test_alert_is_retracted_by_late_completion_of_conflicting_order(spark, tmp_path):
    runner = FeedRunner(spark, tmp_path)

    def merge_and_read_alerts(*transitions) -> list[tuple]:
        runner.deliver(events(*transitions))
        alerts = runner.run(conflicts.track_conflicts).read(conflicts.ALERTS)
        return collect_sorted_tuples(alerts, "scope", "order_id", "rivals")

    assert merge_and_read_alerts((1, "reserved", 0), (1, "charging", 1)) == []
    assert merge_and_read_alerts((200, "reserved", 500)) == [("pile", 200, 1)]
    assert merge_and_read_alerts((1, "completed", 500)) == []


def test_lost_checkpoint_fails_stream_instead_of_skipping_batches(spark, tmp_path):
    runner = FeedRunner(spark, tmp_path)
    runner.deliver(events((1, "reserved", 0)))
    TableStore(spark, runner.output).commit(batch=5)

    with pytest.raises(StreamingQueryException, match="older than its tables"):
        runner.run(lifecycle.track_states)


def test_detects_checkpoint_lost_after_first_batch(spark, tmp_path):
    runner = FeedRunner(spark, tmp_path)
    runner.deliver(events((1, "reserved", 0)))
    runner.run(lambda store, batch: None)
    Path(runner.output, "progress").rename(tmp_path / "mislaid")
    runner.deliver(events((2, "reserved", 0)))

    with pytest.raises(StreamingQueryException, match="is lost"):
        runner.run(lambda store, batch: None)


def count_rows_written(store: TableStore, merge: feeds.Merge, batch) -> int:
    def list_parquet_files() -> set[Path]:
        return set(Path(store.root).rglob("*.parquet"))

    existing_files = list_parquet_files()
    merge(store, batch)
    return sum(
        pq.read_metadata(file).num_rows
        for file in list_parquet_files() - existing_files
    )


@pytest.mark.parametrize("name", EVENT_JOBS)
def test_batch_writes_only_changed_rows(spark, small_dir, tmp_path, name):
    merge, _, needs_piles = EVENT_JOBS[name]
    if needs_piles:
        merge = partial(merge, piles=ingest.read_pile_locations(spark, small_dir))
    order_events = read_table(spark, small_dir, "order_events")
    late_event_id = order_events.filter("status = 'charging'").first().event_id
    store = TableStore(spark, str(tmp_path))

    assert (
        count_rows_written(
            store, merge, order_events.filter(f"event_id != {late_event_id}")
        )
        > 500
    )
    assert count_rows_written(store, merge, order_events) < 10
    assert count_rows_written(store, merge, order_events) == 0


@pytest.mark.parametrize("merge", [lifecycle.track_states, conflicts.track_conflicts])
def test_small_batch_filters_state_with_broadcast_semi_join(spark, tmp_path, merge):
    runner, plans = FeedRunner(spark, tmp_path), []
    runner.deliver(events((1, "reserved", 0), (2, "reserved", 1), (3, "paused", 0)))
    runner.deliver(events((1, "charging", 5)))

    with watching_plans(plans.append):
        runner.run(merge)

    semi_joins = [
        node for plan in plans for node in plan.splitlines() if "LeftSemi" in node
    ]
    assert semi_joins and all("BroadcastHashJoin" in node for node in semi_joins)


def test_redelivered_extract_writes_only_quarantined_rows(spark, small_dir, tmp_path):
    merge = partial(ingest.merge_extract, dimensions=read_dimensions(spark, small_dir))
    extract = read_table(spark, small_dir, "order_extract")
    store = TableStore(spark, str(tmp_path))
    merge(store, extract)
    quarantined_count = store.read(ingest.QUARANTINE).count()

    assert count_rows_written(store, merge, extract) == quarantined_count


def test_conflict_detection_does_not_scan_holds_from_earlier_days(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    week_minutes = 7 * 24 * 60
    earlier_events = events(
        (1, "reserved", 0),
        (2, "reserved", week_minutes),
        (3, "reserved", 2 * week_minutes),
    )
    conflicts.track_conflicts(store, spark.createDataFrame(earlier_events))
    for file in sorted(tmp_path.glob("ended_holds/*/*/*.parquet"))[:2]:
        file.write_text("deliberately unreadable")

    conflicts.track_conflicts(
        store, spark.createDataFrame(events((4, "reserved", 2 * week_minutes + 1)))
    )

    assert collect_sorted_tuples(store.read(conflicts.ALERTS), "scope", "order_id") == [
        ("pile", 4)
    ]


def test_compaction_removes_superseded_revisions(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("wattyard.sources.store.MAX_FOLDERS_PER_BUCKET", 2)
    store = TableStore(spark, str(tmp_path))
    table = retractable_table("items", bucket_by="id")

    for version in range(5):
        overwrite_rows(
            store,
            table,
            spark.range(2).selectExpr("id", f"{version} AS v"),
            spark.range(2),
        )
        assert collect_sorted_tuples(store.read(table)) == [(0, version), (1, version)]

    assert spark.read.parquet(*store.read(table).inputFiles()).count() == 2


def test_merges_run_with_adaptive_execution_for_skew_handling(spark, tmp_path):
    runner = FeedRunner(spark, tmp_path)
    runner.deliver(events((1, "reserved", 0)))

    def record_aqe_setting(store, batch):
        store.properties["adaptive"] = batch.sparkSession.conf.get(
            "spark.sql.adaptive.enabled"
        )

    assert runner.run(record_aqe_setting).properties["adaptive"] == "true"


def test_event_validation_matches_reference_for_long_histories(spark, odd_dir):
    columns = ["order_id", "event_id", "event_time", "status"]
    distinct_events = (
        read_table(spark, odd_dir, "order_events").select(*columns).distinct()
    )

    validated_events = lifecycle.validate_events(distinct_events, longest_history=3)

    reference_rows = run_named_sql("judged_events", odd_dir)
    expected = sorted((row["event_id"], row["verdict"]) for row in reference_rows)
    assert collect_sorted_tuples(validated_events, "event_id", "verdict") == expected
