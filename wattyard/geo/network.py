"""A sparse proximity graph that links nearby stations for display on the map."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattyard.geo.lattice import with_lattice_position
from wattyard.geo.neighbours import (
    RANKED_DECIMALS,
    limit_stations_per_location,
    find_nearest_neighbours,
)
from wattyard.operators.matching import match_links_greedily
from wattyard.plans.lineage import checkpoint

MAX_LINKS = 3


def build_proximity_links(stations: DataFrame, max_links: int = MAX_LINKS) -> DataFrame:
    """Link stations greedily, shortest link first, with at most ``max_links`` per station.

    Candidate links connect each station to its ``2 * max_links`` nearest neighbours.
    """
    candidate_count = 2 * max_links
    # Co-located stations share the same candidates and are matched in id order. Only the first few
    # are candidates for other stations, and each further one that is linked uses up capacity at a
    # shared neighbour. The rest can never be linked, so pruning them does not change the result.
    linkable = checkpoint(
        limit_stations_per_location(
            stations, candidate_count + candidate_count * max_links
        )
    )
    positions = with_lattice_position(linkable)
    links = (
        find_nearest_neighbours(linkable, candidate_count)
        .groupBy(
            F.least("station_id", "neighbour_id").alias("a"),
            F.greatest("station_id", "neighbour_id").alias("b"),
        )
        .agg(F.min("km").alias("km"))
        .withColumn("cost", F.round("km", RANKED_DECIMALS))
        .join(positions.selectExpr("id AS a", "curve AS place_a"), "a")
        .join(positions.selectExpr("id AS b", "curve AS place_b"), "b")
    )
    return match_links_greedily(links, max_links).selectExpr(
        "a AS station_a", "b AS station_b", "km"
    )
