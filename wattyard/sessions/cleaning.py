"""Load historical sessions: shift their years, validate them and join station capacity."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label, with_columns_evaluated_once
from wattyard.functions.numbers import is_finite, sum_or_zero
from wattyard.functions.parsing import DATE, parse_timestamp
from wattyard.functions.times import SECONDS_PER_HOUR, hours_between, seconds_between
from wattyard.operators.guards import require_empty
from wattyard.operators.ranking import drop_conflicting_keys
from wattyard.operators.sets import merge_single_rows
from wattyard.operators.skew import join_lookup
from wattyard.plans.concurrency import run_concurrently
from wattyard.sources.store import Table, TableStore

# Maps each target year to the source year strings that are shifted to it.
YEAR_SPELLINGS = {"2024": ("0014", "2014", "2024"), "2025": ("0015", "2015", "2025")}

# Maximum difference between a session's computed and recorded durations.
DURATION_TOLERANCE_SECONDS = 60

SOURCE_COLUMNS = (
    "session_id",
    "station_id",
    "created",
    "ended",
    "kwh_total",
    "weekday",
    "charge_time_hrs",
)

SESSIONS = Table("sessions")
STATIONS = Table("stations")
REJECTED = Table("rejected_sessions")
AUDIT = Table("audit")


def parse_shifted_time(text: Column) -> Column:
    """Parse a timestamp shifted to its target year; null if invalid. The shift is idempotent."""
    source_year = F.substring(text, 1, 4)
    target_year = first_matching_label(
        {year: source_year.isin(*aliases) for year, aliases in YEAR_SPELLINGS.items()}
    )
    return parse_timestamp(F.overlay(text, target_year, 1), rf"{DATE} \d\d:\d\d:\d\d")


def get_valid_stations(stations: DataFrame) -> DataFrame:
    """Return stations with no conflicting records and at least one device."""
    return drop_conflicting_keys(stations, "station_id").filter(
        F.col("device_count") > 0
    )


def clean_sessions(sessions: DataFrame, stations: DataFrame) -> DataFrame:
    """Return one row per valid session, dropping extra source columns such as user data."""
    deduplicated_df = drop_conflicting_keys(
        sessions.select(*SOURCE_COLUMNS), "session_id"
    )
    capacities_df = get_valid_stations(stations).selectExpr(
        "station_id", "device_count AS capacity"
    )
    valid_df = _with_validation_error(deduplicated_df).filter(F.isnull("defect"))
    return join_lookup(valid_df, capacities_df, "station_id").select(
        "session_id",
        "station_id",
        F.col("start").alias("created"),
        F.col("end").alias("ended"),
        "kwh_total",
        hours_between("start", "end").alias("duration_hours"),
        F.dayname(F.col("start").cast("date")).alias("weekday"),
        "capacity",
        F.col("weekday").alias("source_weekday"),
    )


def rejected_sessions(
    sessions: DataFrame, stations: DataFrame, clean_df: DataFrame
) -> DataFrame:
    """Return the distinct source rows missing from ``clean_df``, with a rejection ``reason``."""
    valid_stations_df = get_valid_stations(stations).selectExpr(
        "station_id", "true AS station_usable"
    )
    # A valid row with a valid station can only have been rejected for a conflicting session ID.
    fallback_reason = first_matching_label(
        {"no_usable_station": F.isnull("station_usable")}, default="disputed_id"
    )
    distinct_df = sessions.select(*SOURCE_COLUMNS).distinct()
    rejected_df = join_lookup(distinct_df, clean_df, "session_id", "left_anti")
    annotated_df = join_lookup(
        _with_validation_error(rejected_df), valid_stations_df, "station_id", "left"
    )
    return annotated_df.select(
        *SOURCE_COLUMNS, F.coalesce("defect", fallback_reason).alias("reason")
    )


def audit(sessions: DataFrame, clean_df: DataFrame) -> DataFrame:
    """Return a single row of raw, duplicate and rejected counts, plus clean session statistics."""
    source_stats_df = (
        sessions.groupBy(*SOURCE_COLUMNS)
        .count()
        .agg(
            sum_or_zero("count").alias("raw_rows"), F.count("*").alias("distinct_rows")
        )
    )
    clean_stats_df = clean_df.agg(
        F.count("*").alias("clean_sessions"),
        F.count_distinct("station_id").alias("stations"),
        F.min("created").alias("date_start"),
        F.max("ended").alias("date_end"),
        F.count_if(F.col("kwh_total") == 0).alias("zero_energy"),
        F.count_if(F.col("duration_hours") > 24).alias("over_24h"),
        F.count_if(F.col("weekday") != F.col("source_weekday")).alias(
            "weekdays_replaced"
        ),
        sum_or_zero("kwh_total").alias("total_kwh"),
    )
    return merge_single_rows(source_stats_df, clean_stats_df).selectExpr(
        "raw_rows",
        "raw_rows - distinct_rows AS repeated_rows",
        "distinct_rows - clean_sessions AS rejected_rows",
        *clean_stats_df.columns,
    )


def load_sessions(
    store: TableStore, sessions: DataFrame, stations: DataFrame, strict: bool = False
) -> DataFrame:
    """Write the clean session, station, quarantine and audit tables without committing.

    Returns the stored clean sessions. With ``strict``, any rejected row fails the job.
    """
    clean_df = store.replace(SESSIONS, clean_sessions(sessions, stations))
    outputs = {
        STATIONS: get_valid_stations(stations).select(
            "station_id", "station_name", "device_count"
        ),
        REJECTED: rejected_sessions(sessions, stations, clean_df),
        AUDIT: audit(sessions, clean_df),
    }
    run_concurrently(
        store.spark, outputs, lambda table: store.replace(table, outputs[table])
    )
    if strict:
        require_empty(
            store.read(REJECTED).select("session_id", "reason"),
            "sessions were rejected",
        )
    return clean_df


def _with_validation_error(sessions: DataFrame) -> DataFrame:
    """Add the shifted ``start`` and ``end``, and the first row-level error as ``defect``."""
    parsed_df = with_columns_evaluated_once(
        sessions,
        {
            "start": parse_shifted_time(F.col("created")),
            "end": parse_shifted_time(F.col("ended")),
        },
    )
    duration_seconds = seconds_between("start", "end")
    # Subtract an epsilon so floating-point error doesn't reject a difference of exactly one minute.
    duration_diff = (
        F.abs(duration_seconds - F.col("charge_time_hrs") * SECONDS_PER_HOUR) - 1e-8
    )
    violation_conditions = {
        "missing_field": reduce(or_, (F.isnull(name) for name in SOURCE_COLUMNS)),
        "bad_number": ~is_finite("kwh_total") | ~is_finite("charge_time_hrs"),
        "bad_time": F.isnull("start") | F.isnull("end"),
        "end_not_after_start": duration_seconds <= 0,
        "duration_mismatch": duration_diff > DURATION_TOLERANCE_SECONDS,
        "negative_energy": F.col("kwh_total") < 0,
    }
    return parsed_df.withColumn("defect", first_matching_label(violation_conditions))
