"""Parse, validate and deduplicate the raw order extract into one row per order.

Invalid fact rows never fail a build: they are dropped, counted, and can be quarantined with a
rejection reason.
"""

from datetime import timedelta
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.domain import LOCAL_OFFSET
from wattyard.functions.columns import first_matching_label, with_columns_evaluated_once
from wattyard.functions.numbers import KWH, MONEY
from wattyard.functions.orders import (
    ends_before_start,
    has_known_status,
    is_session,
    settled_fee,
)
from wattyard.functions.parsing import (
    parse_decimal,
    parse_double,
    parse_id,
    parse_local_time,
)
from wattyard.functions.times import clock_text, weekend_flag
from wattyard.operators.ranking import first_per_key
from wattyard.operators.sets import merge_single_rows
from wattyard.operators.skew import join_lookup
from wattyard.warehouse.dimensions import Dimensions

# Display names of the ordering platforms, and the fallback label for any other platform.
PLATFORMS = ("iOS", "Android", "Web")
OTHER_PLATFORM = "其他"

# Displayed in place of a missing or unparseable timestamp.
MISSING_TIME_PLACEHOLDER = "—"

# Deduplication keeps each order's first row in descending order of these columns. They cover the
# whole row, so the result is deterministic regardless of file order or partitioning.
PRECEDENCE_COLUMNS = (
    "created_at",
    "kwh",
    "amount",
    "occupancy_fee",
    "status",
    "user_id",
    "pile_id",
    "started_at",
    "ended_at",
    "platform",
    "soc",
)

_ID_COLUMNS = ("id", "user_id", "pile_id")
_TIME_COLUMNS = ("created_at", "started_at", "ended_at")


def parse_orders(extract: DataFrame) -> DataFrame:
    """Parse the extract into typed columns, keeping the original strings in the ``raw`` struct.

    Timestamps without a time zone are treated as local. ``bad_time`` flags a start or end time
    that is present but unparseable.
    """
    df = extract.selectExpr(
        "*",
        "struct(*) AS raw",
        "trim(started_at) != '' AS has_start",
        "trim(ended_at) != '' AS has_end",
    )
    for columns in _build_parse_expressions(extract.sparkSession.sparkContext):
        df = with_columns_evaluated_once(df, columns)
    return df.selectExpr(
        *_ID_COLUMNS,
        "status",
        *_TIME_COLUMNS,
        "kwh",
        "amount",
        "occupancy_fee",
        "platform",
        "soc",
        "(has_start AND started_at IS NULL OR has_end AND ended_at IS NULL) IS TRUE AS bad_time",
        "raw",
    )


def display_times(extract: DataFrame) -> DataFrame:
    """Format the three timestamps as the live applications do, treating naive values as UTC."""
    formatted_times = (
        F.coalesce(
            clock_text(parse_local_time(F.trim(f"{event}_at"), timedelta(0))),
            F.lit(MISSING_TIME_PLACEHOLDER),
        ).alias(f"{event}_local")
        for event in ("created", "started", "ended")
    )
    return extract.select("id", *formatted_times)


def platform_name() -> Column:
    """Normalize ``platform`` to its display name, or null if it is null or blank."""
    normalized = F.lower(F.trim("platform"))
    conditions = {name: normalized == name.lower() for name in PLATFORMS}
    return first_matching_label({**conditions, OTHER_PLATFORM: normalized != ""})


def defect() -> Column:
    """Return the first row-level validation error of a parsed row, or null if it is valid."""
    return first_matching_label(
        {
            "bad_id": F.expr("id IS NULL OR user_id IS NULL OR pile_id IS NULL"),
            "bad_time": F.expr("created_at IS NULL OR bad_time"),
            "bad_status": ~has_known_status().eqNullSafe(True),
            "bad_number": F.expr(
                "(kwh >= 0 AND amount >= 0 AND occupancy_fee >= 0) IS NOT TRUE"
            ),
            "end_before_start": ends_before_start(),
        }
    )


def valid_orders(parsed: DataFrame) -> DataFrame:
    return parsed.filter(defect().isNull()).select("id", *PRECEDENCE_COLUMNS)


def winning_orders(valid: DataFrame) -> DataFrame:
    """Deduplicate orders by id, keeping the row with the highest precedence."""
    return first_per_key(valid, ["id"], _precedence_order())


def enrich_orders(orders: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Keep orders with a known user, pile and station; add dimension, calendar and fee columns."""
    charge_time = F.coalesce("started_at", "created_at")
    known_user_orders = join_lookup(orders, dimensions.users, "user_id", "left_semi")
    return join_lookup(known_user_orders, dimensions.placed_piles(), "pile_id").select(
        *_ID_COLUMNS,
        "station_id",
        "status",
        *_TIME_COLUMNS,
        "kwh",
        "amount",
        "occupancy_fee",
        "platform",
        "soc",
        "station_type",
        "station_name",
        "station_area",
        charge_time.alias("charge_time"),
        charge_time.cast("date").alias("charge_date"),
        F.hour(charge_time).alias("hour"),
        weekend_flag(charge_time).alias("is_weekend"),
        settled_fee().cast(MONEY).alias("total_fee"),
    )


def charge_detail(extract: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the cleaned order detail table."""
    return enrich_orders(
        winning_orders(valid_orders(parse_orders(extract))), dimensions
    )


def rejected_orders(extract: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Return the parsed rows that :func:`charge_detail` drops, with ``raw`` and ``reason``."""
    # Duplicates must be retained, so ranking cannot stop early. To avoid sending every row of a hot
    # key to one task, rank within each input partition first, then rank the top rows globally.
    validated = parse_orders(extract).withColumns(
        {"reason": defect(), "heat": F.spark_partition_id()}
    )
    locally_flagged = _mark_duplicates(validated, F.col("heat"))
    globally_flagged = _mark_duplicates(
        locally_flagged, F.when(F.col("reason").isNotNull(), F.col("heat"))
    )

    users = dimensions.users.select("user_id", F.lit(True).alias("user_known"))
    piles = dimensions.placed_piles().select("pile_id", F.lit(True).alias("pile_known"))
    unmatched_reason = first_matching_label(
        {"unknown_user": F.isnull("user_known"), "unknown_pile": F.isnull("pile_known")}
    )
    return (
        globally_flagged.join(users, "user_id", "left")
        .join(piles, "pile_id", "left")
        .withColumn("reason", F.coalesce("reason", unmatched_reason))
        .filter(F.col("reason").isNotNull())
        .select("id", "user_id", "pile_id", "status", "created_at", "reason", "raw")
    )


def quality_counters(extract: DataFrame, detail: DataFrame) -> DataFrame:
    """Return one row counting raw, valid and rejected rows, and sessions with optional fields."""
    valid_counts = detail.agg(
        F.count("*").alias("valid_count"),
        F.count_if(is_session() & F.isnotnull("platform")).alias("platform_rows"),
        F.count_if(is_session() & F.isnotnull("soc")).alias("soc_rows"),
    )
    return merge_single_rows(
        extract.agg(F.count("*").alias("raw_count")), valid_counts
    ).selectExpr(
        "raw_count",
        "valid_count",
        "raw_count - valid_count AS rejected_count",
        "platform_rows",
        "soc_rows",
    )


@lru_cache(maxsize=1)
def _build_parse_expressions(context: SparkContext) -> tuple[dict[str, Column], ...]:
    """Build the parse expressions in three groups: attributes, timestamps and measures.

    Streams need them for every micro-batch, so they are cached for the lifetime of ``context``.
    """
    soc = parse_double(F.trim("soc"))
    attributes = {name: parse_id(F.trim(name)) for name in _ID_COLUMNS}
    attributes |= {"status": F.trim("status"), "platform": platform_name()}
    timestamps = {
        name: parse_local_time(F.trim(name), LOCAL_OFFSET) for name in _TIME_COLUMNS
    }
    measures = {
        "kwh": parse_decimal(F.trim("energy_kwh"), KWH),
        "amount": parse_decimal(F.trim("amount"), MONEY),
        "occupancy_fee": parse_decimal(F.trim("occupancy_fee"), MONEY),
        "soc": F.when(soc.between(0, 100), soc),
    }
    return attributes, timestamps, measures


def _precedence_order() -> list[Column]:
    return [F.desc_nulls_last(name) for name in PRECEDENCE_COLUMNS]


def _mark_duplicates(df: DataFrame, partition_key: Column) -> DataFrame:
    """Mark all but the top-ranked unrejected row per id and ``partition_key`` as duplicates."""
    window = Window.partitionBy("id", partition_key).orderBy(
        F.asc_nulls_first("reason"), *_precedence_order()
    )
    duplicate_reason = F.when(F.row_number().over(window) > 1, "duplicate")
    return df.withColumn("reason", F.coalesce("reason", duplicate_reason))
