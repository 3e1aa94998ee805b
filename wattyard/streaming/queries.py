"""Named streaming queries: replay a stored feed in several batches and return the final table."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from wattyard.plans.lineage import scratch_folder
from wattyard.sources.store import TableStore
from wattyard.streaming import conflicts, feeds, ingest, lifecycle, timeouts, totals
from wattyard.warehouse.queries import read_dimensions


def stream_event_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return deduplicated events enriched with pile, station and a late-arrival flag."""
    merge = partial(
        ingest.ingest_events, piles=ingest.read_pile_locations(spark, data_dir)
    )
    return _run_replay(spark, data_dir, merge).read(ingest.EVENTS)


def stream_extract_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaned order table, built by upserting each extract file."""
    merge = partial(ingest.merge_extract, dimensions=read_dimensions(spark, data_dir))
    detail = _run_replay(spark, data_dir, merge, "order_extract").read(ingest.DETAIL)
    return detail.select(
        "id",
        "user_id",
        "station_id",
        "status",
        "created_at",
        "charge_date",
        "kwh",
        "total_fee",
    )


def stream_hourly_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return session counts and energy by local start hour and pile type."""
    merge = partial(
        totals.count_hourly_sessions, piles=ingest.read_piles(spark, data_dir)
    )
    return _run_replay(spark, data_dir, merge).read(totals.HOURLY_SESSIONS.table)


def stream_sliding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per station over a seven-day window that slides by one day."""
    merge = partial(totals.sum_weekly_revenue, piles=ingest.read_piles(spark, data_dir))
    return _run_replay(spark, data_dir, merge).read(totals.WEEKLY_REVENUE.table)


def stream_live_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order counts, energy and settled revenue per area."""
    merge = partial(
        totals.update_area_snapshot, piles=ingest.read_pile_locations(spark, data_dir)
    )
    return _run_replay(spark, data_dir, merge).read(totals.AREA_SNAPSHOT.table)


def stream_order_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's state and its counts of accepted, retried and illegal events."""
    return _run_replay(spark, data_dir, lifecycle.track_states).read(lifecycle.STATES)


def stream_illegal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return events that violate the order lifecycle."""
    return _run_replay(spark, data_dir, lifecycle.track_states).read(
        lifecycle.ILLEGAL_EVENTS
    )


def stream_reservation_timeouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a cancellation for every reservation that timed out."""
    return _run_replay(spark, data_dir, timeouts.track_timeouts).read(
        timeouts.CANCELLATIONS
    )


def stream_active_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reservations made while the same pile or user had another active order."""
    return _run_replay(spark, data_dir, conflicts.track_conflicts).read(
        conflicts.ALERTS
    )


def _run_replay(
    spark: SparkSession, data_dir: str, merge: feeds.Merge, table: str = "order_events"
) -> TableStore:
    temp_dir = scratch_folder(spark, "stream")
    feed = feeds.replay_table(spark, data_dir, table, f"{temp_dir}/feed")
    return feeds.process_available(feed, merge, f"{temp_dir}/tables")
