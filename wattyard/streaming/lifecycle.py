"""Order lifecycle validation: classify events as accepted, retry or illegal."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.domain import AWAITING_PAYMENT, CANCELLED, CHARGING, COMPLETED, RESERVED
from wattyard.functions.columns import first_matching_label
from wattyard.functions.events import event_struct
from wattyard.functions.orders import has_status
from wattyard.operators.sets import count_copies
from wattyard.operators.skew import join_salted, split_hot_keys
from wattyard.plans.concurrency import run_concurrently
from wattyard.plans.lineage import checkpoint, materialize
from wattyard.sources.store import Table, TableStore
from wattyard.streaming.folding import (
    lookup_rows,
    retractable_table,
    overwrite_rows,
    replace_rows,
)

# Allowed state transitions. The initial state of every order is reserved.
TRANSITIONS = {
    RESERVED: (CHARGING, CANCELLED),
    CHARGING: (AWAITING_PAYMENT,),
    AWAITING_PAYMENT: (COMPLETED,),
}
_STEP_COLUMNS = [f"step_{number}" for number in range(len(TRANSITIONS) + 1)]

# Orders with more events than this are hot keys, replayed with joins instead of in a single task.
MAX_HISTORY_LENGTH = 10_000

HISTORY = Table("order_history", bucket_by="order_id")
STATES = retractable_table("order_states", bucket_by="order_id")
ILLEGAL_EVENTS = retractable_table("illegal_events", bucket_by="order_id")


def validate_events(
    events: DataFrame, longest_history: int = MAX_HISTORY_LENGTH
) -> DataFrame:
    """Add a ``verdict`` column to deduplicated events, validating each order by event time.

    ``events`` is read more than once, so pass a stored table or a checkpoint.
    """
    regular_events, hot_events = split_hot_keys(
        events, "order_id", "event_id", longest_history
    )
    validated = _validate_transitions(regular_events, _first_by_window)
    return (
        validated
        if hot_events is None
        else validated.unionByName(_validate_transitions(hot_events, _first_by_join))
    )


def order_states(validated: DataFrame) -> DataFrame:
    """Return each order's current state and its event counts by verdict."""
    verdict = F.col("verdict")
    last_accepted = F.max(F.when(verdict == "accepted", event_struct("status")))
    return validated.groupBy("order_id").agg(
        last_accepted["status"].alias("state"),
        last_accepted["event_time"].alias("state_since"),
        F.count_if(verdict == "accepted").alias("accepted"),
        F.count_if(verdict == "retry").alias("retries"),
        F.count_if(verdict == "illegal").alias("illegal"),
        F.min(F.when(verdict == "illegal", event_struct()))["event_id"].alias(
            "first_illegal_id"
        ),
    )


def track_states(store: TableStore, batch: DataFrame) -> None:
    """Replay each order in the batch, since a late event can make illegal events legal."""
    new_events = batch.select("order_id", "event_id", "event_time", "status")
    batch_keys = batch.select("order_id")
    previous_states = lookup_rows(store, STATES, batch_keys, like=batch_keys)
    # Only orders with a stored state have earlier events, so limit the other lookups to those keys.
    existing_keys = previous_states.select("order_id")
    stored_events = store.matching(
        HISTORY, existing_keys, like=new_events, unique_keys=True
    )
    history = checkpoint(count_copies(new_events, stored_events))
    validated = checkpoint(validate_events(history.select(*new_events.columns)))
    illegal_events = validated.filter("verdict = 'illegal'").drop("verdict")
    writes = (
        lambda: store.append(
            HISTORY, history.filter("right_copies = 0").select(*new_events.columns)
        ),
        lambda: replace_rows(store, STATES, previous_states, order_states(validated)),
        lambda: overwrite_rows(
            store, ILLEGAL_EVENTS, illegal_events, existing_keys, unique_keys=True
        ),
    )
    run_concurrently(store.spark, writes, lambda write: write())


def _validate_transitions(
    events: DataFrame, with_first_event: Callable[[DataFrame, Column, str], DataFrame]
) -> DataFrame:
    """Classify each order's events, accepting the earliest valid transition at each step.

    The state machine is acyclic, so a fixed number of steps replaces iterating over all events.
    """
    event = event_struct("status")
    source_state = first_matching_label(
        {state: has_status(*next_states) for state, next_states in TRANSITIONS.items()}
    )
    with_steps = with_first_event(
        events, F.when(has_status(RESERVED), event), _STEP_COLUMNS[0]
    )
    for previous, step in zip(_STEP_COLUMNS, _STEP_COLUMNS[1:]):
        is_allowed = (event > F.col(previous)) & (
            source_state == F.col(f"{previous}.status")
        )
        with_steps = with_first_event(with_steps, F.when(is_allowed, event), step)
    entry_event = F.coalesce(
        *(F.expr(f"IF({step}.status = status, {step}, NULL)") for step in _STEP_COLUMNS)
    )
    verdict = first_matching_label(
        {"accepted": event == entry_event, "retry": event > entry_event}, "illegal"
    )
    return with_steps.select(*events.columns, verdict.alias("verdict"))


def _first_by_window(events: DataFrame, candidate: Column, name: str) -> DataFrame:
    return events.withColumn(
        name, F.min(candidate).over(Window.partitionBy("order_id"))
    )


def _first_by_join(events: DataFrame, candidate: Column, name: str) -> DataFrame:
    first_events = checkpoint(
        events.groupBy("order_id").agg(F.min(candidate).alias(name))
    )
    return join_salted(events, first_events, "order_id", "event_id")
