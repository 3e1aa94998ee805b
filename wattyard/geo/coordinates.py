"""Synthetic coordinates for historical stations that have a street address but no GPS data.

Each station is offset a few hundred metres from its street's anchor point, in a direction derived
from a hash of its id and name. The coordinates are deterministic, but for display only.
"""

import logging
import math
import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from wattyard.domain import PILE_STATUSES, UNKNOWN_AREA
from wattyard.errors import DataError
from wattyard.functions.columns import first_matching_label
from wattyard.functions.text import trimmed_or_null
from wattyard.operators.ranking import drop_conflicting_keys
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import checkpoint
from wattyard.sources.csv_files import read_csv, with_defaults, write_csv
from wattyard.sources.store import Table, TableStore

logger = logging.getLogger(__name__)

# The province and city prefix of the historical addresses.
HOME_CITY = "铎朔省岚浔市"

# Offsets from the anchor range from LEAST_OFFSET to LEAST_OFFSET + OFFSET_RANGE degrees.
LEAST_OFFSET, OFFSET_RANGE = 0.0015, 0.0055
COORDINATE_METHOD = "synthetic_street_anchor"

COORDINATES = Table("station_coordinates")
REJECTED_STATIONS = Table("refused_stations")

_LIST_FIELDS = (
    "station_id station_name address location_id station_type device_count".split()
)
_ANCHOR_COLUMNS = ("anchor_latitude", "anchor_longitude")
_DEGREES = DecimalType(10, 6)


def read_station_list(
    spark: SparkSession, stations_tsv: str, anchors_csv: str
) -> DataFrame:
    """Read stations from a headerless six-column TSV and join each address to its anchor.

    Fields are trimmed and blanks become null; JSON string fields are decoded without trimming.
    ``anchors_csv`` has the header ``address,anchor_latitude,anchor_longitude``. A row with a value
    in the optional ``station_id`` column overrides the anchor for that station only.
    """
    lines = spark.read.text(stations_tsv).filter(F.col("value").rlike(r"\S"))
    fields = lines.select(F.split("value", "\t").alias("fields"))
    if not fields.filter(F.size("fields") != len(_LIST_FIELDS)).isEmpty():
        raise DataError(
            f"every line of {stations_tsv} must have {len(_LIST_FIELDS)} fields"
        )

    def decode_field(field: Column) -> Column:
        as_json = F.from_json(F.format_string("[%s]", field), "array<string>")
        is_json_string = field.startswith('"') & (F.size(as_json) == 1)
        return F.when(is_json_string, as_json[0]).otherwise(trimmed_or_null(field))

    columns = (
        decode_field(F.col("fields")[index]).alias(name)
        for index, name in enumerate(_LIST_FIELDS)
    )
    stations = fields.select(*columns).withColumns(
        {
            "station_id": _parse_integer("station_id", "long"),
            "device_count": _parse_integer("device_count", "int"),
        }
    )
    raw_anchors = read_csv(spark, anchors_csv, ["address", *_ANCHOR_COLUMNS])
    anchors = with_defaults(raw_anchors, {"station_id": None}).select(
        _street(),
        _parse_integer("station_id", "long").alias("station_id"),
        F.struct(
            *(F.col(name).try_cast("double").alias(name) for name in _ANCHOR_COLUMNS)
        ).alias("anchor"),
    )
    street_anchors = drop_conflicting_keys(
        anchors.filter(F.isnull("station_id")).drop("station_id"), "street"
    )
    overrides = (
        anchors.dropna(subset="station_id")
        .distinct()
        .withColumnRenamed("anchor", "own")
    )
    joined = join_lookup(
        stations.select("*", _street()), street_anchors, "street", "left"
    )
    joined = join_lookup(joined, overrides, ["street", "station_id"], "left")
    joined = joined.withColumn("anchor", F.coalesce("own", "anchor"))
    return joined.select(*_LIST_FIELDS, "anchor.*")


def write_station_list(
    stations: DataFrame, stations_tsv: str, anchors_csv: str
) -> None:
    """Write stations and anchors so that they round-trip through :func:`read_station_list`."""

    def encode_field(text: Column) -> Column:
        as_json = F.btrim(F.to_json(F.array(text)), F.lit("[]"))
        return F.when(text.rlike(r'^[ "]|[\t\r\n]| \z|^\z'), as_json).otherwise(text)

    fields = F.array(*(F.col(name).cast("string") for name in _LIST_FIELDS))
    stations.select(
        F.array_join(F.transform(fields, encode_field), "\t", "")
    ).write.text(stations_tsv)
    anchors = stations.select(_street(), *_ANCHOR_COLUMNS, "station_id")
    street_anchors = drop_conflicting_keys(anchors.drop("station_id"), "street")
    overrides = join_lookup(anchors, street_anchors, "street", "left_anti").dropna(
        subset="station_id"
    )
    write_csv(
        union_by_name([street_anchors, overrides]).withColumnRenamed(
            "street", "address"
        ),
        anchors_csv,
    )


def validate_stations(stations: DataFrame) -> DataFrame:
    """Deduplicate rows and add a rejection ``reason``, which is null for valid rows."""
    conflict_free_ids = drop_conflicting_keys(stations, "station_id").selectExpr(
        "station_id", "true AS undisputed"
    )
    rejection_rules = {
        "missing_field": F.expr(
            "station_id IS NULL OR station_name IS NULL OR address IS NULL"
        ),
        "disputed_id": F.isnull("undisputed"),
        "bad_device_count": F.expr("(device_count >= 0) IS NOT TRUE"),
        "no_anchor": F.expr(
            "(abs(anchor_latitude) <= 89 AND abs(anchor_longitude) <= 180) IS NOT TRUE"
        ),
    }
    joined = join_lookup(stations.distinct(), conflict_free_ids, "station_id", "left")
    return joined.select(
        *stations.columns, first_matching_label(rejection_rules).alias("reason")
    )


def with_coordinates(stations: DataFrame, home_city: str = HOME_CITY) -> DataFrame:
    """Compute display coordinates for valid stations and extract the district from the address."""
    name = F.trim("station_name")
    address = F.trim("address")
    digest = F.sha2(F.concat_ws("|", "station_id", name), 256)
    angle_frac, radius_frac = (
        F.conv(F.substring(digest, pos, 8), 16, 10).cast("long") / 2**32
        for pos in (1, 9)
    )
    angle = angle_frac * math.tau
    radius = LEAST_OFFSET + radius_frac * OFFSET_RANGE
    lat_offset = radius * F.sin(angle)
    lng_offset = radius * F.cos(angle) / F.cos(F.radians("anchor_latitude"))
    district = F.regexp_extract(address, f"(?s)^{re.escape(home_city)}(.+?区)", 1)
    return stations.select(
        "station_id",
        name.alias("station_name"),
        F.when(district != "", district).otherwise(UNKNOWN_AREA).alias("district"),
        "device_count",
        (F.col("anchor_latitude") + lat_offset).cast(_DEGREES).alias("latitude"),
        (F.col("anchor_longitude") + lng_offset).cast(_DEGREES).alias("longitude"),
        address.alias("address"),
        "station_type",
        F.lit(COORDINATE_METHOD).alias("coordinate_method"),
    )


def publish_coordinates(
    stations: DataFrame,
    store: TableStore | None,
    expected_count: int | None = None,
    strict: bool = False,
    home_city: str = HOME_CITY,
) -> DataFrame:
    """Validate the stations and overwrite the published table; a dry run if ``store`` is None."""
    validated = checkpoint(validate_stations(stations))
    rejection_counts = dict(validated.groupBy("reason").count().collect())
    accepted_count = rejection_counts.pop(None, 0)
    if rejection_counts and strict:
        raise DataError(f"stations were refused: {rejection_counts}")
    if rejection_counts:
        logger.warning("Stations refused: %s", rejection_counts)
    if expected_count not in (None, accepted_count):
        raise DataError(
            f"expected {expected_count} stations but accepted {accepted_count}"
        )

    coordinates = with_coordinates(validated.filter(F.isnull("reason")), home_city)
    if store is None:
        return coordinates
    store.replace(REJECTED_STATIONS, validated.filter(F.isnotnull("reason")))
    published = store.replace(COORDINATES, coordinates)
    store.commit()
    return published


def to_map_rows(coordinates: DataFrame) -> DataFrame:
    """Convert published stations to historical map rows, with every device's status unknown."""
    return coordinates.select(
        "station_id",
        F.col("station_name").alias("name"),
        "district",
        "latitude",
        "longitude",
        "coordinate_method",
        F.lit("historical").alias("status"),
        F.col("device_count").alias("pile_count"),
        *(F.lit(0).alias(status) for status in PILE_STATUSES),
        F.col("device_count").alias("unknown"),
    )


def _street() -> Column:
    return F.coalesce(F.trim("address"), F.lit("")).alias("street")


def _parse_integer(column_name: str, data_type: str) -> Column:
    return F.when(
        F.col(column_name).rlike(r"^-?\d+\z"), F.col(column_name).try_cast(data_type)
    )
