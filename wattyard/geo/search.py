"""Station search: proximity search for customers and region filters for operators."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import all_matching_labels
from wattyard.functions.sphere import great_circle_km, has_valid_coordinates
from wattyard.functions.text import any_contains
from wattyard.operations.piles import effective_status, is_bookable
from wattyard.operations.stations import get_active_stations
from wattyard.operators.ordered import with_position
from wattyard.sources.tables import Business

NO_LIMIT = -1

REGION_LEVELS = ("province", "city", "district")
# Filter value that matches stations with no region assigned at a given level.
UNASSIGNED = "未分区"


@dataclass(frozen=True)
class Limits:
    """An inclusive range. A maximum of ``NO_LIMIT`` means no upper bound."""

    minimum: float = 0
    maximum: float = NO_LIMIT

    def __post_init__(self) -> None:
        if not 0 <= self.minimum <= self._upper_end:
            raise ValueError(
                f"{self.minimum} to {self.maximum} is not a range of amounts"
            )

    @property
    def _upper_end(self) -> float:
        return math.inf if self.maximum == NO_LIMIT else self.maximum

    def contain(self, column: str) -> Column:
        return F.col(column).between(self.minimum, self._upper_end)


@dataclass(frozen=True)
class NearbySearch:
    """Search criteria. If ``pile_type`` and ``bookable`` are set, the same pile must match both."""

    distance_km: Limits | None = None
    price_per_kwh: Limits | None = None
    pile_type: str | None = None
    bookable: bool = False

    def accepts_station(self) -> Column:
        condition = F.lit(True)
        for column in ("distance_km", "price_per_kwh"):
            if limits := getattr(self, column):
                condition &= limits.contain(column)
        pile_types = F.col("bookable_types" if self.bookable else "pile_types")
        if self.pile_type is not None:
            return condition & F.array_contains(pile_types, self.pile_type)
        return condition & (F.size(pile_types) > 0) if self.bookable else condition


@dataclass(frozen=True)
class RegionFilter:
    """Optional filters: a substring of the name or address, and a value for each region level."""

    needle: str | None = None
    province: str | None = None
    city: str | None = None
    district: str | None = None

    def accepts_station(self) -> Column:
        condition = (
            any_contains(self.needle, "name", "address") if self.needle else F.lit(True)
        )
        for level in REGION_LEVELS:
            if (region := getattr(self, level)) is not None:
                condition &= F.col(level) == ("" if region == UNASSIGNED else region)
        return condition


def search_nearby(
    business: Business,
    position: tuple[float, float],
    city: str,
    searches: Mapping[str, NearbySearch],
) -> DataFrame:
    """Return active stations in ``city`` matching each search, ranked nearest to ``position`` first."""
    latitude, longitude = position
    if not (abs(latitude) <= 90 and abs(longitude) <= 180):
        raise ValueError(f"{position} is not a latitude and longitude")
    station_pile_types = (
        effective_status(business.piles, business.orders)
        .groupBy("station_id")
        .agg(
            F.collect_set("type").alias("pile_types"),
            F.collect_set(F.when(is_bookable(), F.col("type"))).alias("bookable_types"),
        )
    )
    distance = great_circle_km(
        F.lit(latitude), F.lit(longitude), "latitude", "longitude"
    )
    labels = all_matching_labels(
        {name: search.accepts_station() for name, search in searches.items()}
    )
    matches = (
        get_active_stations(business.stations)
        .filter(
            has_valid_coordinates()
            & (F.col("name").contains(city) | F.col("address").contains(city))
        )
        .withColumn("distance_km", distance)
        .join(station_pile_types, "station_id", "left")
        .select(
            F.explode(labels).alias("search"),
            F.round("distance_km", 6).alias("nearness"),
            "station_id",
            "distance_km",
            "price_per_kwh",
        )
    )
    ranked = with_position(
        matches, ["search"], ["nearness", "station_id"], "rn", start=1
    )
    return ranked.select("search", "station_id", "rn", "distance_km", "price_per_kwh")


def filter_by_region(
    stations: DataFrame, filters: Mapping[str, RegionFilter]
) -> DataFrame:
    """Return the stations that match each named filter, including inactive ones."""
    labels = all_matching_labels(
        {name: spec.accepts_station() for name, spec in filters.items()}
    )
    return stations.select(
        F.explode(labels).alias("filter_name"),
        F.col("id").alias("station_id"),
        "name",
        *REGION_LEVELS,
    )


def region_options(stations: DataFrame) -> DataFrame:
    """Return the options for the three cascading region menus, with position and station count."""
    regions = stations.select(*REGION_LEVELS).replace("", UNASSIGNED)
    path = F.array_compact(F.array(*REGION_LEVELS))
    options = (
        regions.groupingSets(
            [REGION_LEVELS[:depth] for depth in (1, 2, 3)], *REGION_LEVELS
        )
        .agg(F.count("*").alias("stations"))
        .withColumns({"level": F.size(path), "own": F.element_at(path, -1)})
    )
    menu_window = Window.partitionBy(F.slice(path, 1, F.col("level") - 1)).orderBy(
        F.col("own") == UNASSIGNED, F.lower("own"), "own"
    )
    position = F.row_number().over(menu_window).alias("position")
    return options.select("level", *REGION_LEVELS, position, "stations")
