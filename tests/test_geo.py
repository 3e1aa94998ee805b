"""Tests for nearest neighbours and edges (against brute force), search and display coordinates."""

from collections import defaultdict
from random import Random

import pytest

from tests.support import (
    assert_same_rows,
    collect_rows,
    sequential_greedy_links,
    settings,
    source,
    run_named_sql,
    collect_sorted_tuples,
    write_table,
)
from wattyard.errors import DataError
from wattyard.geo import coordinates, neighbours, queries
from wattyard.geo.neighbours import find_approximate_neighbours
from wattyard.geo.search import Limits, NearbySearch
from wattyard.sources.store import TableStore
from wattyard.sources.tables import read_table


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Skewed stations: a dense city with co-located and sub-metre clusters, plus sparse areas."""
    rng = Random(4)

    def sample_cluster(
        count: int, latitude: float, longitude: float, stddev: float
    ) -> list[tuple]:
        return [
            (rng.gauss(latitude, stddev), rng.gauss(longitude, stddev))
            for _ in range(count)
        ]

    positions = [
        *sample_cluster(250, 31.5, 113.5, 0),
        *sample_cluster(90, 31.501, 113.501, 0.000003),
        *sample_cluster(250, 31.5, 113.5, 0.01),
        *sample_cluster(200, 31.5, 113.5, 4),
        *(
            (lat, (lon + 180) % 360 - 180)
            for lat, lon in sample_cluster(30, 0, 180, 0.5)
        ),
        *((90 - rng.random(), rng.uniform(-180, 180)) for _ in range(30)),
        *((-20.0, 0.00001 * step**2) for step in range(150)),
    ]
    rng.shuffle(positions)
    data_dir = tmp_path_factory.mktemp("crowded")
    stations = (
        {"id": station_id, "latitude": latitude, "longitude": longitude}
        for station_id, (latitude, longitude) in enumerate(positions)
    )
    write_table(data_dir, "charging_stations", stations)
    return str(data_dir)


@pytest.mark.usefixtures("many_partitions")
def test_neighbours_are_exact_in_dense_clusters_and_near_pole_and_antimeridian(
    spark, crowded_dir
):
    neighbours_df = queries.station_neighbours(spark, crowded_dir)

    assert_same_rows(
        collect_rows(neighbours_df), run_named_sql("station_neighbours", crowded_dir)
    )


def test_candidate_pairs_grow_subquadratically_in_dense_clusters(
    spark, tmp_path, monkeypatch
):
    rng = Random(6)
    original_best = neighbours._best
    pair_counts = {}

    def best_spy(candidates, wanted):
        pair_counts[len(stations)] = candidates.count()
        return original_best(candidates, wanted)

    monkeypatch.setattr(neighbours, "_best", best_spy)
    for size in (1_000, 2_000):
        # A 4 m by 4 m area containing two micrometre-wide clusters whose distances all tie.
        extents = [(31.5, 0.00004)] * 8 + [(31.50001, 1e-11), (31.50003, 1e-11)]
        stations = [
            dict(
                id=n,
                latitude=lat + rng.random() * span,
                longitude=82 + lat + rng.random() * span,
            )
            for n, (lat, span) in enumerate(rng.choices(extents, k=size))
        ]
        write_table(tmp_path, "charging_stations", stations)
        neighbours_df = queries.station_neighbours(spark, str(tmp_path))

    assert (
        pair_counts[2_000] < 3 * pair_counts[1_000] and pair_counts[2_000] < 100 * 2_000
    )
    assert_same_rows(
        collect_rows(neighbours_df), run_named_sql("station_neighbours", str(tmp_path))
    )


@pytest.mark.parametrize("folder", ["crowded_dir", "odd_dir", "medium_dir"])
def test_approximate_neighbours_are_valid_complete_and_within_rank_tolerance(
    spark, request, folder
):
    data_dir = request.getfixturevalue(folder)
    in_radius = defaultdict(dict)
    exact_ranks = defaultdict(list)
    for row in run_named_sql("stations_in_reach", data_dir):
        in_radius[row["station_id"]][row["neighbour_id"]] = row

    for station, rn, neighbour, km in collect_sorted_tuples(
        queries.station_neighbours_approx(spark, data_dir)
    ):
        exact_ranks[station].append(in_radius[station][neighbour]["rn"])
        assert rn == len(exact_ranks[station])
        assert km == pytest.approx(in_radius[station][neighbour]["km"])

    for station, candidates in in_radius.items():
        assert exact_ranks[station] == sorted(set(exact_ranks[station]))
        assert len(exact_ranks[station]) == min(len(candidates), 6)
    within_tolerance = [
        max(exact_ranks[station]) <= 12 + len(in_radius[station]) / 4
        for station in in_radius
    ]
    assert sum(within_tolerance) >= 0.95 * len(within_tolerance)


def test_approximate_neighbours_ignore_row_order_and_partitioning(spark, crowded_dir):
    stations_df = read_table(spark, crowded_dir, "charging_stations")
    expected = collect_sorted_tuples(find_approximate_neighbours(stations_df))

    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert (
            collect_sorted_tuples(
                find_approximate_neighbours(stations_df.repartition(5, "longitude"))
            )
            == expected
        )


@pytest.mark.parametrize("folder", ["crowded_dir", "odd_dir"])
def test_proximity_edges_match_sequential_greedy_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    candidate_edges = {
        (round(row["km"], 6), *sorted((row["station_id"], row["neighbour_id"])))
        for row in run_named_sql("station_neighbours", data_dir)
    }

    edges_df = queries.proximity_edges(spark, data_dir)

    assert collect_sorted_tuples(
        edges_df, "station_a", "station_b"
    ) == sequential_greedy_links(list(candidate_edges), 3)


@pytest.mark.parametrize("limits", [(-1, 5), (5, 4), (0, -2), (float("nan"), 1)])
def test_invalid_search_limits_are_rejected(limits):
    with pytest.raises(ValueError):
        Limits(*limits)


def test_search_allows_unbounded_maximum(spark, odd_dir):
    searches = {
        "all": NearbySearch(),
        "far": NearbySearch(distance_km=Limits(1_000, -1)),
    }

    result_df = queries.station_search(spark, odd_dir, city="", searches=searches)

    far_stations = collect_sorted_tuples(
        result_df.filter("search = 'far'"), "station_id"
    )
    assert far_stations
    assert far_stations == collect_sorted_tuples(
        result_df.filter("search = 'all' AND distance_km >= 1000"), "station_id"
    )


def test_station_list_is_validated_before_publishing(spark, tmp_path):
    stations_path = tmp_path / "stations.tsv"
    anchors_path = tmp_path / "anchors.csv"
    anchors_path.write_text(
        "address,anchor_latitude,anchor_longitude\n某市东区一街,34.8,113.5\n"
    )
    row_prefixes = ["1\t A \t某市东区一街", "2\tB\t别处", "x\tC\t某市东区一街"]
    stations_path.write_text(
        "".join(f"{prefix}\t5\t公共\t2\n\n" for prefix in row_prefixes)
    )
    stations_df = coordinates.read_station_list(
        spark, str(stations_path), str(anchors_path)
    )

    def open_store() -> TableStore:
        return TableStore(spark, str(tmp_path / "store"))

    for options in ({"strict": True}, {"expected_count": 3}):
        with pytest.raises(DataError):
            coordinates.publish_coordinates(stations_df, open_store(), **options)
    assert open_store().version == 0
    coordinates.publish_coordinates(
        stations_df, open_store(), expected_count=1, home_city="某市"
    )

    (published,) = collect_rows(open_store().read(coordinates.COORDINATES))
    assert (published["station_name"], published["district"]) == ("A", "东区")
    position = (float(published["latitude"]), float(published["longitude"]))
    assert position == pytest.approx((34.8, 113.5), abs=0.01)
    reasons = collect_sorted_tuples(
        open_store().read(coordinates.REJECTED_STATIONS), "reason"
    )
    assert reasons == [("missing_field",), ("no_anchor",)]

    stations_path.write_text("1\tA\n")
    with pytest.raises(DataError, match="6 fields"):
        coordinates.read_station_list(spark, str(stations_path), str(anchors_path))


def test_station_list_round_trips_nulls_and_special_characters(spark, tmp_path):
    # The malformed names are synthetic.
    names = [" a ", "", None, "tab\tand\r\nbreak", '"quoted"', "[x]\\ ", "plain"]
    rows = [
        dict(
            station_id=n - 1,
            station_name=name,
            address=names[n % 2],
            anchor_latitude=n // 3,
        )
        for n, name in enumerate(names)
    ]
    stations_df = source(
        spark, "history_stations", *rows, {"station_id": 9, "address": "a"}
    )
    paths = str(tmp_path / "stations"), str(tmp_path / "anchors")

    coordinates.write_station_list(stations_df, *paths)

    assert collect_sorted_tuples(
        coordinates.read_station_list(spark, *paths)
    ) == collect_sorted_tuples(stations_df)
