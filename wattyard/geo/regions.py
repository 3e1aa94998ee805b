"""Extract province polygons from a boundary file and assign stations to provinces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import first_matching_label
from wattyard.functions.numbers import clamp, is_finite, sum_or_zero
from wattyard.functions.orders import has_status, is_session, settled_fee
from wattyard.functions.sphere import has_valid_coordinates
from wattyard.operations.piles import order_sums_by_station
from wattyard.operators.sets import with_totals
from wattyard.plans.lineage import materialize
from wattyard.sources.tables import Business

# Administrative suffixes stripped from a province name to get its short name.
ADMINISTRATIVE_SUFFIXES = "维吾尔自治区|壮族自治区|回族自治区|特别行政区|自治区|省|市"

# Polygons entirely south of this latitude are drawn in the map's offshore inset.
OFFSHORE_LATITUDE = 17.8

# A point lies on an edge if their cross product is smaller than this.
EDGE_TOLERANCE = 1e-10

# Edges are indexed by latitude band, so a station is joined only to edges that cross its band.
BANDS_PER_DEGREE = 32


def short_name(column_name: str) -> Column:
    return F.trim(F.regexp_replace(column_name, ADMINISTRATIVE_SUFFIXES, ""))


def extract_region_polygons(shapes: DataFrame) -> DataFrame:
    """Return one row per non-empty polygon of each named feature, with its exterior ring first."""

    def filter_finite_points(ring: Column) -> Column:
        return F.filter(ring, lambda point: is_finite(point.lng) & is_finite(point.lat))

    return (
        shapes.filter(F.col("name") != "")
        .select(
            "feature_no",
            F.coalesce("adcode", "name").alias("region_id"),
            short_name("name").alias("short_name"),
            F.posexplode("polygons").alias("polygon", "rings"),
        )
        .withColumn("rings", F.transform("rings", filter_finite_points))
        .filter(F.size(F.get("rings", 0)) > 0)
        .withColumn("rings", F.array_compact("rings"))
    )


def region_bounds(shapes: DataFrame) -> DataFrame:
    """Return the bounding boxes of each region's main and offshore polygons."""
    is_offshore = F.array_max(F.col("rings")[0]["lat"]) < OFFSHORE_LATITUDE
    points = F.flatten("rings")
    return (
        extract_region_polygons(shapes)
        .withColumn(
            "portion", first_matching_label({"offshore": is_offshore}, default="main")
        )
        .groupBy("feature_no", "portion", "region_id", "short_name")
        .agg(
            F.count("*").cast("int").alias("polygon_count"),
            *(
                F.min(F.array_min(points[axis])).alias(f"min_{axis}")
                for axis in ("lng", "lat")
            ),
            *(
                F.max(F.array_max(points[axis])).alias(f"max_{axis}")
                for axis in ("lng", "lat")
            ),
        )
    )


def assign_regions(stations: DataFrame, shapes: DataFrame) -> DataFrame:
    """Return each station's ``region_id`` and the ``method`` used to assign it.

    The declared province is only a hint. It takes precedence when the coordinates confirm it,
    which breaks ties on shared borders, and is the fallback when no region contains the station.
    """
    polygons = extract_region_polygons(shapes)
    region = F.struct("feature_no", "region_id")
    by_name = polygons.groupBy("short_name").agg(F.min(region).alias("named"))
    by_code = polygons.groupBy(F.expr("region_id AS province")).agg(
        F.min(region).alias("coded")
    )
    points = stations.withColumnRenamed("id", "station_id")
    hint = F.least("named", "coded")
    containing_regions = F.col("containing")
    matches = {
        "confirmed": F.when(F.array_contains(containing_regions, hint), hint),
        "geometry": F.array_min(containing_regions),
        "hint": hint,
    }
    method = first_matching_label(
        {name: match.isNotNull() for name, match in matches.items()}, "none"
    )
    return (
        points.withColumn("short_name", short_name("province"))
        .join(by_name, "short_name", "left")
        .join(by_code, "province", "left")
        .join(_find_containing_regions(points, polygons), "station_id", "left")
        .withColumns({"region": F.coalesce(*matches.values()), "method": method})
        .select("station_id", "region.region_id", "method")
    )


def aggregate_by_province(business: Business, shapes: DataFrame) -> DataFrame:
    """Aggregate stations, piles, stations needing attention, energy and revenue by region.

    Unassigned stations are grouped under a null ``region_id``.
    """
    pile_counts = business.piles.groupBy("station_id").agg(
        F.count("*").alias("piles"),
        F.count_if(has_status("fault", "offline")).alias("troubled"),
    )
    order_totals = order_sums_by_station(
        business.orders.filter(is_session()),
        business.piles,
        sessions=F.lit(1),
        energy_kwh=F.col("energy_kwh"),
        revenue=settled_fee(),
    )
    coordinate_flags = business.stations.select(
        F.expr("id AS station_id"), has_valid_coordinates().alias("mapped")
    )
    stations = assign_regions(business.stations, shapes).join(
        coordinate_flags, "station_id"
    )
    return (
        with_totals(stations, "station_id", pile_counts, order_totals)
        .groupBy("region_id")
        .agg(
            F.count("*").alias("stations"),
            F.count_if(F.expr("NOT mapped OR region_id IS NULL")).alias("unlocated"),
            F.count_if(F.col("troubled") > 0).alias("attention_stations"),
            *(
                sum_or_zero(name).alias(name)
                for name in ("piles", "sessions", "energy_kwh", "revenue")
            ),
        )
    )


def _latitude_band(latitude: Column) -> Column:
    return F.floor(clamp(latitude, -90.0, 90.0) * BANDS_PER_DEGREE)


def _banded_edges(polygons: DataFrame) -> DataFrame:
    """Explode rings into edges ``(x0, y0)`` to ``(x1, y1)``, one row per latitude band spanned."""
    ring = F.col("ring")
    ring_keys = ["feature_no", "region_id", "polygon", "ring_no"]
    next_vertices = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))
    segments = F.zip_with(
        ring, next_vertices, lambda a, b: F.struct(a.lng, a.lat, b.lng, b.lat)
    )
    edges = polygons.select("*", F.posexplode("rings").alias("ring_no", "ring")).select(
        *ring_keys, F.array_min(ring["lng"]).alias("west"), segments.alias("sides")
    )
    edges = edges.select(
        *ring_keys, "west", F.inline("sides").alias("x0", "y0", "x1", "y1")
    )
    bands = F.sequence(
        _latitude_band(F.least("y0", "y1")), _latitude_band(F.greatest("y0", "y1"))
    )
    return edges.withColumn("band", F.explode(bands))


def _find_containing_regions(points: DataFrame, polygons: DataFrame) -> DataFrame:
    """Return each station's regions in the array ``containing``, omitting unmatched stations.

    Uses ray casting: a point is inside a ring if it is on an edge, or if an eastward ray crosses an
    odd number of edges. The edges are materialized first, so that Spark decides whether to
    broadcast them based on their actual size.
    """
    x, y = F.col("longitude"), F.col("latitude")
    x0, y0, x1, y1 = (F.col(name) for name in ("x0", "y0", "x1", "y1"))
    in_y_range = y.between(F.least(y0, y1), F.greatest(y0, y1))
    # A ray starting west of a ring crosses it an even number of times, so the ring is skipped.
    in_x_range = x.between(F.col("west"), F.greatest(x0, x1))
    crosses_edge = F.when(
        (y0 > y) != (y1 > y), x < x0 + (y - y0) * (x1 - x0) / (y1 - y0)
    )
    abs_cross_product = F.abs((x - x0) * (y1 - y0) - (y - y0) * (x1 - x0))
    is_on_edge = (x >= F.least(x0, x1)) & (abs_cross_product < EDGE_TOLERANCE)
    group_keys = ["station_id", "feature_no", "region_id", "polygon"]
    return (
        points.filter(has_valid_coordinates())
        .withColumn("band", _latitude_band(y))
        .join(materialize(_banded_edges(polygons)), "band")
        .filter(in_y_range & in_x_range)
        .groupBy(*group_keys, "ring_no")
        .agg(
            (F.bool_or(is_on_edge) | (F.count_if(crosses_edge) % 2 == 1)).alias(
                "inside"
            )
        )
        .filter("inside")
        .repartition("station_id")
        .groupBy(*group_keys)
        .agg(F.max("ring_no").alias("innermost_ring"))
        .filter("innermost_ring = 0")
        .groupBy("station_id")
        .agg(F.collect_set(F.struct("feature_no", "region_id")).alias("containing"))
    )
