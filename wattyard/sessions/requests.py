"""Serve batches of forecast requests from saved station models.

Requests are validated independently: an invalid request gets a ``status`` with the reason and
does not fail the rest of the batch.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.scoring import REPORTED_HORIZONS
from wattyard.functions.times import (
    HOUR,
    hour_number,
    hour_start,
    timestamp_literal,
    add_hours,
)
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import materialize
from wattyard.sessions import replay
from wattyard.sessions.baseline import with_seasonal
from wattyard.sessions.cleaning import SESSIONS, STATIONS
from wattyard.sessions.panel import station_spans
from wattyard.sessions.periods import HORIZON_HOURS, Periods
from wattyard.sessions.samples import features_at
from wattyard.sessions.training import BASELINE
from wattyard.sources.store import TableStore

MODE = "historical_replay"

_REQUEST_COLUMNS = ["station_id", "origin", "degraded", "horizon", "status"]


def serve_forecast_requests(artifacts: TableStore, requests: DataFrame) -> DataFrame:
    """Return one row per request and horizon, with its station, interval, models and warnings.

    ``requests`` must have a ``station_id``. If missing or null, ``origin`` falls back to the
    default replay day and ``horizons`` to 1, 6 and 24. Setting ``degraded`` serves the request as
    if the trained models had failed. ``status`` is the first that applies of ``bad_horizon``,
    ``bad_origin``, ``unknown_station``, ``not_observed`` and ``ok``. Only ``ok`` rows have
    predictions.
    """
    sessions = artifacts.read(SESSIONS)
    periods = Periods.from_json(artifacts.properties["periods"])
    spans = materialize(station_spans(sessions))

    def fill_default(name: str, default: Column) -> Column:
        return (
            F.coalesce(name, default) if name in requests.columns else default
        ).alias(name)

    normalized = requests.select(
        "station_id",
        fill_default(
            "origin", timestamp_literal(replay.default_origin(spans, periods))
        ),
        fill_default("horizons", F.lit(list(REPORTED_HORIZONS))),
        fill_default("degraded", F.lit(False)),
    )
    stations = artifacts.read(STATIONS).join(spans, "station_id", "left")
    validated = materialize(
        join_lookup(normalized, stations, "station_id", "left")
        .withColumn("status", _request_status(periods))
        .withColumn("horizon", F.explode_outer(F.array_distinct("horizons")))
    )

    accepted = validated.filter("status = 'ok'")
    origins = accepted.select(*spans.columns, "origin").distinct()
    features = features_at(sessions, origins, periods.test_start, periods.test_end)
    samples = join_lookup(
        accepted, features, ["station_id", "origin", "capacity"]
    ).withColumn("target_time", add_hours("origin", F.col("horizon") - 1))
    samples = with_seasonal(samples, artifacts.read(BASELINE))
    predictions = replay.predict(samples, artifacts, F.col("degraded")).select(
        *_REQUEST_COLUMNS,
        "station_name",
        F.col("device_count").alias("total_piles"),
        # The current device count may not reflect historical capacity.
        F.lit(False).alias("capacity_verified"),
        F.col("target_time").alias("interval_start"),
        add_hours("origin", "horizon").alias("interval_end"),
        *replay.FIGURES,
        *replay.MODEL_COLUMNS,
        "warnings",
    )
    rejected = validated.filter("status != 'ok'").select(*_REQUEST_COLUMNS)
    provenance = {"model_version": F.lit(artifacts.version), "mode": F.lit(MODE)}
    return union_by_name([predictions, rejected]).withColumns(provenance)


def _request_status(periods: Periods) -> Column:
    origin = F.col("origin")
    in_range = F.forall("horizons", lambda horizon: horizon.between(1, HORIZON_HOURS))
    last_origin = timestamp_literal(periods.test_end - HORIZON_HOURS * HOUR)
    in_test_period = origin.between(timestamp_literal(periods.test_start), last_origin)
    rejection_rules = {
        "bad_horizon": ~in_range.eqNullSafe(True) | (F.size("horizons") == 0),
        "bad_origin": ~in_test_period | (origin != hour_start(hour_number(origin))),
        "unknown_station": F.isnull("device_count"),
        "not_observed": ~replay.is_eligible(origin).eqNullSafe(True),
    }
    return first_matching_label(rejection_rules, default="ok")
