"""Named geospatial queries over a data directory."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from wattyard.geo import coordinates, neighbours, network, regions, search
from wattyard.geo.search import UNASSIGNED, Limits, NearbySearch, RegionFilter
from wattyard.plans.lineage import scratch_folder
from wattyard.sources.store import TableStore
from wattyard.sources.tables import Business, read_table

# The default search origin, followed by the saved searches and filters.
HOME_POSITION, HOME_CITY = (31.5, 113.5), "岚浔"
SAVED_SEARCHES = {
    "any": NearbySearch(),
    "free_nearby": NearbySearch(distance_km=Limits(maximum=10), bookable=True),
    "fast_budget": NearbySearch(
        Limits(1, 50), Limits(1.0, 1.5), pile_type="fast", bookable=True
    ),
}
SAVED_FILTERS = {
    "text": RegionFilter(needle="EV hub"),
    "city": RegionFilter(province="铎朔省", city="岚浔市"),
    "unassigned": RegionFilter(needle=HOME_CITY, district=UNASSIGNED),
}


def region_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's id, short name and bounding boxes."""
    return regions.region_bounds(read_table(spark, data_dir, "province_shapes"))


def locate_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each station a province based on its coordinates and declared province."""
    shapes = read_table(spark, data_dir, "province_shapes")
    return regions.assign_regions(
        read_table(spark, data_dir, "charging_stations"), shapes
    )


def province_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stations, piles, stations needing attention, energy and revenue by province."""
    shapes = read_table(spark, data_dir, "province_shapes")
    return regions.aggregate_by_province(Business.read(spark, data_dir), shapes)


def station_search(
    spark: SparkSession,
    data_dir: str,
    position: tuple[float, float] = HOME_POSITION,
    city: str = HOME_CITY,
    searches: Mapping[str, NearbySearch] = SAVED_SEARCHES,
) -> DataFrame:
    """Return open stations near a position, nearest first, for each named search."""
    return search.search_nearby(
        Business.read(spark, data_dir), position, city, searches
    )


def station_region_filter(
    spark: SparkSession,
    data_dir: str,
    filters: Mapping[str, RegionFilter] = SAVED_FILTERS,
) -> DataFrame:
    """Return the stations matching each named text and region filter."""
    return search.filter_by_region(
        read_table(spark, data_dir, "charging_stations"), filters
    )


def region_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the province, city and district options in display order."""
    return search.region_options(read_table(spark, data_dir, "charging_stations"))


def station_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's six nearest neighbours within 150 km."""
    return neighbours.find_nearest_neighbours(
        read_table(spark, data_dir, "charging_stations")
    )


def station_neighbours_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's six approximate nearest neighbours within 150 km."""
    return neighbours.find_approximate_neighbours(
        read_table(spark, data_dir, "charging_stations")
    )


def proximity_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return links between nearby stations, at most three per station."""
    return network.build_proximity_links(
        read_table(spark, data_dir, "charging_stations")
    )


def station_coordinates_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish display coordinates for the historical stations and return them."""
    return _published_coordinates(spark, data_dir).select(
        "station_id",
        "station_name",
        "district",
        "device_count",
        "latitude",
        "longitude",
    )


def history_station_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the historical stations as map rows."""
    return coordinates.to_map_rows(_published_coordinates(spark, data_dir))


def _published_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the stations as TSV and their anchors as CSV, then publish from the staged files."""
    staging_dir = scratch_folder(spark, "coordinates")
    paths = f"{staging_dir}/stations", f"{staging_dir}/anchors"
    coordinates.write_station_list(
        read_table(spark, data_dir, "history_stations"), *paths
    )
    stations = coordinates.read_station_list(spark, *paths)
    return coordinates.publish_coordinates(
        stations, TableStore(spark, f"{staging_dir}/published")
    )
