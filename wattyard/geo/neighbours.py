"""K-nearest-neighbour search for stations that avoids all-pairs joins within a city or hub.

A fixed search radius would pair every station in a city with every other. Instead each location
gets an adaptive radius:

1. Stations with identical coordinates are deduplicated into one *location* and queried once.
2. Locations are sorted along a Z-order curve. The closest of the stations near a location on the
   curve are its *initial candidates* (the ``guesses`` column) and form the approximate result.
3. The farthest initial candidate bounds the distance to the true neighbours. The exact search
   probes only the lattice cells, at most eight, that cover this radius at a matching cell size.
4. *Dense* level-0 cells are subdivided iteratively. Each iteration tightens the radius and prunes
   subcells entirely outside it or entirely within ``SAME_SITE_KM`` of the query point, leaving a
   thin ring. In a dense cell of n stations, a query point visits about sqrt(n) subcells.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import with_columns_evaluated_once
from wattyard.functions.numbers import integer_divide
from wattyard.functions.sphere import (
    chord_to_arc_km,
    great_circle_km,
    has_valid_coordinates,
)
from wattyard.geo import lattice
from wattyard.operators.ordered import with_sum_before
from wattyard.operators.ranking import top_per_key
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import checkpoint

NEIGHBOUR_COUNT = 6
# Neighbours must be more than SAME_SITE_KM and at most REACH_KM apart.
SAME_SITE_KM, REACH_KM = 0.001, 150.0

# Distances are rounded to this many decimals for ranking, so ids break ties deterministically.
RANKED_DECIMALS = 6
# Pads each bound to include distances that exceed it but tie with it after rounding.
_MARGIN_KM = 2 * 10**-RANKED_DECIMALS

# Initial candidates come from a location's own block of the curve and the two adjacent blocks.
BLOCK_LENGTH = 16

# A level-0 cell with more locations than this is dense. After _MAX_SUBDIVISIONS its subcells are
# below coordinate precision, so each remaining station becomes its own subcell.
MAX_LOCATIONS_PER_CELL = 64
_MAX_SUBDIVISIONS = 32
# Exceeds the floating-point error of a distance calculation.
_EPSILON_KM = 1e-10

_POSITION_COLUMNS = ["latitude", "longitude"]
_QUERY_POINT_COLUMNS = [*_POSITION_COLUMNS, *lattice.AXES, "radius"]


def select_valid_positions(stations: DataFrame) -> DataFrame:
    return stations.filter(has_valid_coordinates()).select("id", *_POSITION_COLUMNS)


def limit_stations_per_location(stations: DataFrame, count: int) -> DataFrame:
    """Keep the ``count`` stations with the lowest ids at each location."""
    return top_per_key(
        select_valid_positions(stations), _POSITION_COLUMNS, ["id"], count
    ).drop("rn")


def find_nearest_neighbours(
    stations: DataFrame, count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Return exact nearest neighbours as ``station_id``, ``rn``, ``neighbour_id`` and ``km``."""
    locations = _locations_with_candidates(stations, count)
    return _expand_to_stations(
        _search_exact_neighbours(locations, locations, count), stations
    )


def find_approximate_neighbours(
    stations: DataFrame, count: int = NEIGHBOUR_COUNT
) -> DataFrame:
    """Like :func:`find_nearest_neighbours`, but use initial candidates where there are enough."""
    locations = _locations_with_candidates(stations, count)
    has_enough_candidates = F.size("guesses") == count
    approximate = locations.filter(has_enough_candidates).select(
        *_POSITION_COLUMNS, F.inline("guesses")
    )
    exact = _search_exact_neighbours(
        locations.filter(~has_enough_candidates), locations, count
    )
    return _expand_to_stations(approximate.unionByName(exact), stations)


def _locations_with_candidates(stations: DataFrame, count: int) -> DataFrame:
    """Return each location with its lowest ``ids`` and up to ``count`` candidates (``guesses``)."""
    # Ties are broken by lowest id, so the other stations at a location can never be neighbours.
    points = lattice.with_lattice_position(limit_stations_per_location(stations, count))
    locations = points.groupBy(*_POSITION_COLUMNS, *lattice.AXES, "curve").agg(
        F.min("id").alias("id"), F.collect_list("id").alias("ids")
    )
    # Sample only a few stations per level-0 cell (flagged ``is_post``). A cluster of near-identical
    # positions would otherwise fill whole blocks with stations too close to be neighbours.
    samples = top_per_key(points, ["curve"], ["id"], count).drop("rn")
    combined = union_by_name([locations, samples]).withColumn(
        "is_post", F.isnull("ids")
    )
    is_sample = F.col("is_post")
    sort_keys = ["curve", "id", "is_post"]
    indexed = with_sum_before(
        combined, [], sort_keys, is_sample.cast("int"), "posts_before"
    )
    block = integer_divide("posts_before", max(BLOCK_LENGTH, 2 * count))
    with_blocks = checkpoint(indexed.withColumn("block", block))

    nearby_blocks = F.explode(F.expr("sequence(block - 1, block + 1)")).alias("block")
    candidates = with_blocks.filter(is_sample).select(
        nearby_blocks, _candidate_struct(F.array("id"))
    )
    locations = with_blocks.filter(~is_sample)
    initial_candidates = (
        _best(locations.join(candidates, "block"), count)
        .groupBy(*_POSITION_COLUMNS)
        .agg(F.collect_list(F.struct("rn", "neighbour_id", "km")).alias("guesses"))
    )
    joined = locations.join(initial_candidates, _POSITION_COLUMNS, "left")
    return checkpoint(joined.withColumn("guesses", F.coalesce("guesses", F.array())))


def _search_exact_neighbours(
    query_points: DataFrame, locations: DataFrame, count: int
) -> DataFrame:
    """Find the exact nearest stations to each query point among all ``locations``."""
    max_candidate_km = F.when(F.size("guesses") == count, F.array_max("guesses.km"))
    radius = F.coalesce(max_candidate_km, F.lit(REACH_KM)) + _MARGIN_KM
    query_points = query_points.select(
        *_POSITION_COLUMNS, *lattice.AXES, radius.alias("radius")
    )
    cells = checkpoint(
        locations.groupBy("curve").agg(*_bounding_box(), F.count("*").alias("size"))
    )
    is_dense = F.col("size") > MAX_LOCATIONS_PER_CELL
    candidates = locations.select("curve", _candidate_struct(F.col("ids")))
    sparse_pairs = join_lookup(
        _find_candidate_cells(query_points, cells.filter(~is_dense)),
        candidates,
        "curve",
    )
    pairs = [sparse_pairs.filter(_chord_distance("{0} - other.{0}") <= F.col("radius"))]
    if not (dense_cells := cells.filter(is_dense)).isEmpty():
        dense_locations = join_lookup(locations, dense_cells, "curve", "left_semi")
        pairs += _dense_cell_pairs(
            _find_candidate_cells(query_points, dense_cells), dense_locations, count
        )
    return _best(union_by_name(pairs), count)


def _dense_cell_pairs(
    query_cells: DataFrame, locations: DataFrame, count: int
) -> list[DataFrame]:
    """Pair query points with their candidate nearest stations in dense cells.

    A subcell is a leaf once it has at most ``count`` stations, or all of them tie in distance so
    that only its lowest ids matter.
    """
    stations = checkpoint(
        locations.withColumn("id", F.explode("ids")).select(
            "id", "curve", *lattice.AXES, _candidate_struct(F.array("id"))
        )
    )
    km = great_circle_km(
        *_POSITION_COLUMNS, F.expr("first[0].latitude"), F.expr("first[0].longitude")
    )
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    distance_window = (
        Window.partitionBy(*_POSITION_COLUMNS)
        .orderBy("km")
        .rowsBetween(*unbounded_frame)
    )
    radius_bound = (
        F.nth_value("km", count, ignoreNulls=True).over(distance_window) + _MARGIN_KM
    )
    min_km = chord_to_arc_km(_min_box_distance()) - _EPSILON_KM
    max_km = chord_to_arc_km(_max_box_distance()) + _EPSILON_KM
    all_tied = F.round(min_km, RANKED_DECIMALS) == F.round(max_km, RANKED_DECIMALS)
    is_leaf = (F.col("size") <= count) | (
        (min_km > SAME_SITE_KM) & (max_km <= REACH_KM) & all_tied
    )

    pairs = []
    frontier = query_cells.select(*_QUERY_POINT_COLUMNS, _part(0).alias("whole"))
    for depth in range(1, _MAX_SUBDIVISIONS + 2):
        subdivided = stations.withColumns(
            {"whole": _part(depth - 1), "part": _part(depth)}
        )
        boxes = subdivided.groupBy("whole", "part").agg(
            *_bounding_box(), F.count("*").alias("size")
        )
        lowest_ids = top_per_key(subdivided, ["part"], ["id"], count).groupBy("part")
        subcells = boxes.join(
            lowest_ids.agg(F.collect_list("other").alias("first")), "part"
        )
        matches = checkpoint(
            join_lookup(frontier, subcells, "whole")
            .filter(_box_in_range())
            .withColumn("km", F.when(km > SAME_SITE_KM, km))
            .withColumn("radius", F.least("radius", radius_bound))
            .filter(_box_in_range())
            .select(
                *_QUERY_POINT_COLUMNS,
                "part",
                F.when(is_leaf, F.col("first")).alias("settled"),
            )
        )
        pairs.append(
            matches.select(*_QUERY_POINT_COLUMNS, F.explode("settled").alias("other"))
        )
        frontier = matches.filter(F.isnull("settled")).select(
            *_QUERY_POINT_COLUMNS, F.col("part").alias("whole")
        )
        if frontier.isEmpty():
            break
    return pairs


def _part(depth: int) -> Column:
    """Return the key of the subcell containing a station at subdivision ``depth``."""
    if not 0 < depth <= _MAX_SUBDIVISIONS:
        return F.array("id" if depth else "curve")
    return F.array(
        *(lattice.subcell_index(F.col(axis), depth) for axis in lattice.AXES)
    )


def _find_candidate_cells(query_points: DataFrame, cells: DataFrame) -> DataFrame:
    """Pair each query point with the ``curve`` of every level-0 cell that may contain a neighbour.

    Cells are filtered by the bounding box of their locations. This prunes a cluster of locations
    that are all too close to the query point in one check, regardless of its size.
    """
    level, radius = F.col("level"), F.col("radius")
    probes = query_points.withColumn("level", lattice.level_for_width(2 * radius))
    levels = probes.agg(F.collect_set("level")).scalar()
    for axis in lattice.AXES:
        bounds = (lattice.cell(F.col(axis) + sign * radius, level) for sign in (-1, 1))
        probes = probes.withColumn(f"{axis}_cell", F.explode(F.sequence(*bounds)))

    cell_keys = {
        f"{axis}_cell": lattice.cell(F.col(f"min_{axis}"), level)
        for axis in lattice.AXES
    }
    cells_by_level = cells.withColumn("level", levels).withColumn(
        "level", F.explode("level")
    )
    matches = join_lookup(
        probes, cells_by_level.withColumns(cell_keys), ["level", *cell_keys]
    )
    return matches.filter(_box_in_range()).select(*_QUERY_POINT_COLUMNS, "curve")


def _bounding_box() -> list[Column]:
    bounds = (
        f"{agg}({axis}) AS {agg}_{axis}"
        for axis in lattice.AXES
        for agg in ("min", "max")
    )
    return list(map(F.expr, bounds))


def _min_box_distance() -> Column:
    return _chord_distance("greatest(min_{0} - {0}, {0} - max_{0}, 0)")


def _max_box_distance() -> Column:
    return _chord_distance("greatest({0} - min_{0}, max_{0} - {0})")


def _box_in_range() -> Column:
    return (_min_box_distance() <= F.col("radius")) & (
        _max_box_distance() > SAME_SITE_KM - _EPSILON_KM
    )


def _chord_distance(delta_template: str) -> Column:
    """Compute Euclidean distance from a per-axis SQL template. It never exceeds the arc length."""
    squares = (
        f"({delta_template}) * ({delta_template})".format(axis) for axis in lattice.AXES
    )
    return F.sqrt(F.expr(" + ".join(squares)))


def _candidate_struct(ids: Column) -> Column:
    return F.struct(*_POSITION_COLUMNS, *lattice.AXES, ids.alias("ids")).alias("other")


def _best(pairs: DataFrame, count: int) -> DataFrame:
    """Select each location's ``count`` nearest in-range stations from its ``other`` candidates."""
    km = great_circle_km(*_POSITION_COLUMNS, "other.latitude", "other.longitude")
    candidates = (
        with_columns_evaluated_once(
            pairs.select(*_POSITION_COLUMNS, "other"), {"km": km}
        )
        .filter((F.col("km") > SAME_SITE_KM) & (F.col("km") <= REACH_KM))
        .select(*_POSITION_COLUMNS, F.explode("other.ids").alias("neighbour_id"), "km")
    )
    sort_keys = [F.round("km", RANKED_DECIMALS), "neighbour_id"]
    return top_per_key(candidates, _POSITION_COLUMNS, sort_keys, count)


def _expand_to_stations(
    location_neighbours: DataFrame, stations: DataFrame
) -> DataFrame:
    per_station = join_lookup(
        select_valid_positions(stations), location_neighbours, _POSITION_COLUMNS
    )
    return per_station.selectExpr("id AS station_id", "rn", "neighbour_id", "km")
