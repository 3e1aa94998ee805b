"""Ingest feeds into the deduplicated events table and the cleaned orders table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions.text import area_name
from wattyard.functions.times import HOUR, interval_literal
from wattyard.plans.lineage import materialize
from wattyard.sources.store import Table, TableStore
from wattyard.sources.tables import read_table
from wattyard.streaming.folding import lookup_rows, retractable_table, overwrite_rows
from wattyard.warehouse import cleaning
from wattyard.warehouse.dimensions import Dimensions

LATENESS_THRESHOLD = HOUR

EVENTS = Table("events", bucket_by="event_id")

# The highest-precedence row seen per id. It is retained even if the detail table excludes it for
# an unknown user or pile, because it must still supersede lower-precedence rows that arrive later.
DEDUPLICATED_ORDERS = Table(
    "winning_orders", bucket_by="id", fold=cleaning.winning_orders
)
DETAIL = retractable_table("charge_detail", bucket_by="id")
QUARANTINE = Table("invalid_rows", bucket_by="batch", span=16)


def read_piles(spark: SparkSession, data_dir: str) -> DataFrame:
    piles = read_table(spark, data_dir, "charging_piles")
    return piles.selectExpr("id AS pile_id", "station_id", "type AS pile_type")


def read_pile_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every pile with its type, station and area (null if the station is unknown).

    Joined and materialized once at stream startup rather than in every micro-batch.
    """
    areas = read_table(spark, data_dir, "charging_stations").select(
        F.col("id").alias("station_id"), area_name("city").alias("station_area")
    )
    return materialize(read_piles(spark, data_dir).join(areas, "station_id", "left"))


def ingest_events(store: TableStore, batch: DataFrame, piles: DataFrame) -> None:
    """Deduplicate events and append new ones with their pile location and a late-arrival flag."""
    existing = store.matching(EVENTS, batch.select("event_id"), like=batch)
    new_events = (
        batch.select(
            "event_id", "order_id", "pile_id", "status", "event_time", "received_at"
        )
        .distinct()
        .join(existing.select("event_id"), "event_id", "left_anti")
        .join(piles, "pile_id", "left")
        .select(
            "event_id",
            "order_id",
            "status",
            "event_time",
            "station_id",
            "pile_type",
            "station_area",
            (
                F.col("received_at")
                > F.col("event_time") + interval_literal(LATENESS_THRESHOLD)
            ).alias("is_late"),
        )
    )
    store.append(EVENTS, new_events)


def merge_extract(store: TableStore, batch: DataFrame, dimensions: Dimensions) -> None:
    """Quarantine invalid rows and upsert valid ones into the stored orders by precedence."""
    parsed = materialize(cleaning.parse_orders(batch))
    validated = parsed.select(
        "raw.*", cleaning.defect().alias("reason"), F.lit(store.version).alias("batch")
    )
    store.append(QUARANTINE, validated.filter(F.isnotnull("reason")))

    valid = cleaning.valid_orders(parsed)
    existing = lookup_rows(store, DEDUPLICATED_ORDERS, valid.select("id"), like=valid)
    changed = store.append_and_read(
        DEDUPLICATED_ORDERS, _select_upserts(cleaning.winning_orders(valid), existing)
    )
    # Only previously stored orders can already have a row in the detail table.
    updated_ids = materialize(changed.select("id").join(existing, "id", "semi"))
    overwrite_rows(
        store,
        DETAIL,
        cleaning.enrich_orders(changed, dimensions),
        updated_ids,
        unique_keys=True,
    )


def _select_upserts(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return ``incoming`` rows that have a new id or take precedence over the ``existing`` row."""
    precedence = F.struct(*cleaning.PRECEDENCE_COLUMNS)
    joined = incoming.join(
        existing.select("id", precedence.alias("to_beat")), "id", "left"
    )
    return joined.filter(F.isnull("to_beat") | (precedence > F.col("to_beat"))).drop(
        "to_beat"
    )
