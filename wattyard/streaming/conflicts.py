"""Alert on reservations made while the same pile or user already had an active order."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.domain import (
    AWAITING_PAYMENT,
    CANCELLED,
    CHARGING,
    COMPLETED,
    RESERVATION_TIMEOUT,
    RESERVED,
)
from wattyard.functions.events import event_if
from wattyard.functions.orders import has_status
from wattyard.functions.times import interval_literal
from wattyard.operators.ordered import with_sum_before
from wattyard.operators.sets import constant_rows, union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import materialize
from wattyard.sources.store import TableStore
from wattyard.streaming.folding import (
    upsert_order_facts,
    net_changes,
    retractable_table,
    overwrite_rows,
)

ALERTS = retractable_table("conflict_alerts", bucket_by="order_id")

# Ended holds are bucketed by their last day so that later batches can prune them.
_LAST_DAY_EXPR = "unix_date(date(greatest(reserved_at, released_at)))"
ENDED_HOLDS = retractable_table("ended_holds", bucket_by=_LAST_DAY_EXPR, span=1)
OPEN_HOLDS = retractable_table("open_holds")

_HOLDER_KEY = ["scope", "holder_id"]
_HOLD_COLUMNS = ["order_id", "reserved_at", "released_at", *_HOLDER_KEY]


def track_conflicts(store: TableStore, batch: DataFrame) -> None:
    """Recompute conflicts for each pile and user a batch affects, from its earliest change on."""
    event_time = F.col("event_time")
    facts = batch.select(
        "order_id",
        event_if(RESERVED, "user_id", "pile_id").alias("reservation"),
        F.when(has_status(CHARGING, AWAITING_PAYMENT), event_time).alias("used_at"),
        F.when(has_status(COMPLETED, CANCELLED), event_time).alias("closed_at"),
    )
    changes = _derive_hold_changes(
        upsert_order_facts(store, batch, facts, F.min, condense=True)
    )
    affected = _affected_holds(store, changes)
    deltas = changes.select(*_HOLD_COLUMNS, "sign")
    store.append(OPEN_HOLDS, deltas.filter(F.isnull("released_at")))
    store.append(ENDED_HOLDS, deltas.filter(F.isnotnull("released_at")))

    counts = count_overlapping_holds(affected).filter("rivals >= min_rivals")
    alerts = materialize(
        counts.select("scope", "order_id", "holder_id", "reserved_at", "rivals")
    )
    keys = alerts.select("scope", "order_id")
    overwrite_rows(store, ALERTS, alerts.filter("rivals > 0"), keys, unique_keys=True)


def count_overlapping_holds(holds: DataFrame) -> DataFrame:
    """Count the earlier holds on the same pile or user that are active when each hold starts.

    Uses a sweep line instead of a self-join: each hold adds 1 to its holder's running count at
    its start and subtracts 1 at its end. This needs only a sort, even for a large fleet account.
    """
    weight = "int(released_at IS NULL OR released_at > reserved_at)"
    endpoints = f"stack(2, reserved_at, true, {weight}, released_at, false, -{weight})"
    deltas = holds.selectExpr("*", f"{endpoints} AS (at, begins, step)").filter(
        F.isnotnull("at")
    )
    timeline = deltas.drop("reserved_at", "released_at")
    order_by = ["at", "begins", "order_id"]
    counts = with_sum_before(timeline, _HOLDER_KEY, order_by, F.col("step"), "rivals")
    return (
        counts.filter("begins")
        .drop("begins", "step")
        .withColumnRenamed("at", "reserved_at")
    )


def _affected_holds(store: TableStore, changes: DataFrame) -> DataFrame:
    """Return the holds needed to recompute overlap counts, given ``changes`` not yet stored.

    New holds are always included and retract nothing, so they bypass the netting and the join.

    ``min_rivals`` is the lowest count that can change a hold's alert, or null if none can. A count
    of 0 matters only for retracting an alert, and counts decrease only after a hold is revised.
    """
    holders = materialize(_earliest_change_times(changes))
    revised = changes.filter("NOT is_new").select(*_HOLD_COLUMNS, "sign")
    open_holds = store.read_or_empty(OPEN_HOLDS.unfolded, like=revised)
    recent = net_changes(
        union_by_name(
            [revised, open_holds, _read_recently_ended_holds(store, holders, revised)]
        )
    )
    existing = join_lookup(recent, holders, _HOLDER_KEY).filter(
        _lasts_until(F.col("since"))
    )
    new = changes.filter("is_new AND holder_id IS NOT NULL")
    start = F.col("reserved_at")
    min_overlaps = F.when(start >= F.col("revised_since"), 0).when(
        start >= F.col("since"), 1
    )
    return union_by_name([existing, new]).select(
        *_HOLD_COLUMNS, min_overlaps.alias("min_rivals")
    )


def _earliest_change_times(changes: DataFrame) -> DataFrame:
    """Return each holder's earliest change (``since``) and hold revision (``revised_since``)."""
    return changes.groupBy(*_HOLDER_KEY).agg(
        F.min("since").alias("since"),
        F.min(F.when(~F.col("is_new"), F.col("since"))).alias("revised_since"),
        F.max(F.expr(_LAST_DAY_EXPR)).alias("last_day"),
    )


def _read_recently_ended_holds(
    store: TableStore, holders: DataFrame, like: DataFrame
) -> DataFrame:
    """Read unmerged ended holds, pruning buckets before the day of the earliest change."""
    first_change = F.unix_date(F.min("since").cast("date"))
    first_day, last_changed_day = holders.agg(first_change, F.max("last_day")).first()
    if first_day is None:
        return like.limit(0)
    last_day = max(last_changed_day, store.properties.get("last_day", last_changed_day))
    store.properties["last_day"] = last_day
    days = F.explode(F.sequence(F.lit(first_day), F.lit(last_day))).alias("day")
    date_columns = dict.fromkeys(
        ["reserved_at", "released_at"], F.date_from_unix_date("day")
    )
    day_keys = constant_rows(store.spark, days).withColumns(date_columns)
    return store.read_or_empty(
        ENDED_HOLDS.unfolded, like, store.buckets_of(ENDED_HOLDS, day_keys)
    )


def _lasts_until(cutoff: Column) -> Column:
    return F.isnull("released_at") | (
        F.greatest("reserved_at", "released_at") >= cutoff
    )


def _derive_hold_changes(order_facts: DataFrame) -> DataFrame:
    """Return the changed pile and user holds of reserved orders.

    A null ``released_at`` means the hold is open-ended. ``since`` is the hold's start, or its
    earlier end if only the end changed. ``is_new`` is true if the order had no prior reservation.
    """
    holders = F.expr(
        "stack(2, 'pile', reservation.pile_id, other.reservation.pile_id,"
        " 'user', reservation.user_id, other.reservation.user_id)"
    )
    holds = order_facts.filter(F.isnotnull("reservation")).select(
        F.col("sign").cast("long"),
        "order_id",
        holders.alias(*_HOLDER_KEY, "other_holder_id"),
        F.col("reservation.event_time").alias("reserved_at"),
        F.col("other.reservation.event_time").alias("other_reserved_at"),
        _release_time("reservation", "used_at", "closed_at").alias("released_at"),
        _release_time("other.reservation", "other.used_at", "other.closed_at").alias(
            "other_end"
        ),
        F.isnull("other.reservation").alias("is_new"),
    )
    same_start = F.expr(
        "NOT is_new AND holder_id <=> other_holder_id AND reserved_at <=> other_reserved_at"
    )
    changed = holds.filter(~(same_start & F.expr("released_at <=> other_end")))
    since = F.greatest(
        "reserved_at", F.when(same_start, F.least("released_at", "other_end"))
    )
    return changed.select(*_HOLD_COLUMNS, "sign", "is_new", since.alias("since"))


def _release_time(reservation: str, used_at: str, closed_at: str) -> Column:
    expires_at = F.col(f"{reservation}.event_time") + interval_literal(
        RESERVATION_TIMEOUT
    )
    return F.coalesce(closed_at, F.when(F.isnull(used_at), expires_at))
