"""Emit cancellations for reservations that were neither started nor cancelled in time.

Timeouts use the maximum event time seen so far, never wall-clock time. A cancellation is written
once its deadline has passed, and retracted if a late event shows that the order did start.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.domain import CANCELLED, CHARGING, RESERVATION_TIMEOUT, RESERVED
from wattyard.functions.events import event_if
from wattyard.functions.orders import has_status
from wattyard.functions.times import epoch_seconds, interval_literal, timestamp_literal
from wattyard.plans.lineage import checkpoint
from wattyard.sources.store import Table, TableStore
from wattyard.streaming.folding import retractable_table, overwrite_rows

EVIDENCE = Table(
    "reservation_evidence", "order_id", fold=lambda df: _compact_evidence(df)
)
PENDING = retractable_table("pending_reservations")
CANCELLATIONS = retractable_table("cancellations", bucket_by="order_id")


def track_timeouts(store: TableStore, batch: DataFrame) -> None:
    new_evidence = _extract_evidence(batch)
    batch_keys = batch.select("order_id").distinct()
    stored_evidence = store.matching(EVIDENCE, batch_keys, like=new_evidence)
    evidence = checkpoint(_compact_evidence(stored_evidence.unionByName(new_evidence)))
    store.append(EVIDENCE, evidence.subtract(stored_evidence))

    unresolved = _find_unresolved_reservations(evidence)
    unchanged = store.read_or_empty(PENDING, unresolved).join(
        batch_keys, "order_id", "left_anti"
    )
    pending = checkpoint(unresolved.unionByName(unchanged))
    is_expired = F.col("expired_at") < timestamp_literal(_advance_clock(store, batch))
    overwrite_rows(store, CANCELLATIONS, pending.filter(is_expired), batch_keys)
    overwrite_rows(store, PENDING, pending.filter(~is_expired))


def _advance_clock(store: TableStore, batch: DataFrame) -> datetime:
    previous_max = datetime.fromisoformat(
        store.properties.get("clock", datetime.min.isoformat())
    )
    max_event_time = max(
        previous_max, batch.agg(F.max("event_time")).first()[0] or previous_max
    )
    store.properties["clock"] = max_event_time.isoformat()
    return max_event_time


def _extract_evidence(events: DataFrame) -> DataFrame:
    resolved_at = F.when(has_status(CHARGING, CANCELLED), F.col("event_time"))
    return events.filter(has_status(RESERVED, CHARGING, CANCELLED)).select(
        "order_id",
        F.floor(
            epoch_seconds("event_time") / RESERVATION_TIMEOUT.total_seconds()
        ).alias("slot"),
        event_if(RESERVED, "user_id", "pile_id").alias("reservation"),
        resolved_at.alias("first_answer"),
        resolved_at.alias("last_answer"),
        F.when(has_status(CHARGING), F.col("event_time")).alias("last_start"),
    )


def _compact_evidence(evidence: DataFrame) -> DataFrame:
    """Aggregate to one row per order and time slot, regardless of the number of events.

    Slot length equals the timeout, so any timeout window spans the end of one slot and the start
    of the next. It contains a start or cancellation if and only if it contains a slot's first or
    last such event.
    """
    return evidence.groupBy("order_id", "slot").agg(
        *(F.min(name).alias(name) for name in ("reservation", "first_answer")),
        *(F.max(name).alias(name) for name in ("last_answer", "last_start")),
    )


def _find_unresolved_reservations(evidence: DataFrame) -> DataFrame:
    reserved_at = F.col("reservation.event_time")
    expired_at = reserved_at + interval_literal(RESERVATION_TIMEOUT)
    resolution_times = F.concat(
        F.collect_list("first_answer"), F.collect_list("last_answer")
    )
    return (
        evidence.groupBy("order_id")
        .agg(
            F.min("reservation").alias("reservation"),
            resolution_times.alias("answers"),
            F.max("last_start").alias("last_start"),
        )
        .filter(F.isnotnull("reservation"))
        .filter(~F.exists("answers", lambda ts: ts.between(reserved_at, expired_at)))
        .select(
            "order_id",
            "reservation.user_id",
            "reservation.pile_id",
            reserved_at.alias("reserved_at"),
            expired_at.alias("expired_at"),
            (F.col("last_start") > expired_at)
            .eqNullSafe(True)
            .alias("started_afterwards"),
        )
    )
