"""Tests for generic operators on skewed data against plain Python reference implementations."""

from collections import defaultdict
from decimal import Decimal
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import sequential_greedy_links, collect_sorted_tuples
from wattyard.operators import ordered
from wattyard.operators.budgets import pay_in_order
from wattyard.operators.matching import match_links_greedily
from wattyard.operators.series import fill_gaps, windows
from wattyard.operators.skew import find_duplicate_key_rows, split_hot_keys

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def lopsided() -> list[tuple]:
    """Rows of (key, step, value) with a hot key, a null key and long runs of null values."""
    rng = Random(5)
    keys = [1] * 12 + [None] * 4 + [2, 3]
    return [
        (
            rng.choice(keys),
            step,
            None if 100 < step < 450 else rng.choice([None, 3, -2]),
        )
        for step in range(600)
    ]


@pytest.fixture
def lopsided_table(spark, lopsided):
    return spark.createDataFrame(lopsided, "key int, step int, value long")


def test_running_sum_carries_across_partitions(lopsided, lopsided_table):
    running_sums, expected = defaultdict(int), []
    for key, step, value in lopsided:
        expected.append((step, running_sums[key]))
        running_sums[key] += value or 0

    result_df = ordered.with_sum_before(
        lopsided_table, ["key"], ["step"], F.col("value"), "sum"
    )

    assert collect_sorted_tuples(result_df, "step", "sum") == expected


def test_last_value_carries_across_all_null_partitions(lopsided, lopsided_table):
    last_values, expected = {}, []
    for key, step, value in lopsided:
        expected.append((step, last_values.get(key)))
        if value is not None:
            last_values[key] = value

    result_df = ordered.with_last_before(
        lopsided_table, ["key"], ["step"], F.col("value"), "last"
    )

    assert collect_sorted_tuples(result_df, "step", "last") == expected


def test_global_row_numbering_uses_multiple_partitions(lopsided_table):
    numbered_df = ordered.with_position(lopsided_table, [], ["step"], "place", start=1)

    assert collect_sorted_tuples(numbered_df, "step", "place") == [
        (step, step + 1) for step in range(600)
    ]
    assert (
        numbered_df.select("place", F.spark_partition_id())
        .toPandas()
        .iloc[:, 1]
        .nunique()
        > 2
    )


def test_as_of_join_picks_latest_version_and_breaks_ties_by_highest_id(spark):
    df = spark.createDataFrame(
        [(1, 4, 1), (1, 5, 2), (1, 99, 3), (2, 9, 4)], ["k", "t", "id"]
    )
    versions_df = spark.createDataFrame(
        [(1, 5, 70), (1, 5, 71), (1, 6, 60)], "k int, t int, v int"
    )

    joined_df = ordered.with_version_as_of(df, versions_df, "k", "t", "id", "v")

    assert collect_sorted_tuples(joined_df, "id", "v") == [
        (1, None),
        (2, 71),
        (3, 60),
        (4, None),
    ]


def test_duplicate_keys_are_found_across_salts(spark):
    df = spark.createDataFrame(
        [(1, "a"), (2, "b"), (3, "a"), (4, "A")], "id int, key string"
    )

    assert collect_sorted_tuples(find_duplicate_key_rows(df, "key", "id")) == [
        (1, "a"),
        (3, "a"),
    ]


def test_only_hot_keys_are_split_off(lopsided_table):
    df = lopsided_table.dropna(subset="key")

    regular_df, hot_df = split_hot_keys(df, "key", "step", most_rows=100)

    assert collect_sorted_tuples(hot_df.select("key").distinct()) == [(1,)]
    assert regular_df.count() + hot_df.count() == df.count()
    assert split_hot_keys(df, "key", "step", most_rows=600)[1] is None


@pytest.mark.parametrize("longest_fold", [1_000, 20])
def test_pay_in_order_matches_sequential_reference(spark, longest_fold):
    rng = Random(8)
    balances = {1: Decimal(700), 2: Decimal(-5), 3: Decimal(60)}
    amounts = [
        Decimal(due) for due in ("0", "0.01", "7.5", "30", "30", "45", "400", "9000")
    ]
    claims = [
        (rng.choice([1] * 8 + [2, 2, 3]), seq, rng.choice(amounts))
        for seq in range(130)
    ]
    claims += [(1, 130, Decimal(-20)), (1, 131, Decimal(20)), (2, -1, Decimal(-50))]
    claims_df = spark.createDataFrame(
        [(*claim, balances[claim[0]]) for claim in claims],
        "account int, turn int, due decimal(18,2), balance decimal(18,2)",
    )
    expected = []
    for account, seq, due in sorted(claims, key=lambda claim: claim[1]):
        paid = due <= balances[account]
        balances[account] -= due if paid else 0
        expected.append((seq, paid, balances[account]))

    result_df = pay_in_order(claims_df, "account", "turn", longest_fold)

    assert collect_sorted_tuples(result_df, "turn", "paid", "balance_after") == expected


def distributed_greedy_links(spark, edges: list[tuple], max_degree: int) -> list[tuple]:
    edges_df = spark.createDataFrame(edges, "cost double, a long, b long")
    positioned_df = edges_df.selectExpr("*", "a AS place_a", "b AS place_b")
    return collect_sorted_tuples(
        match_links_greedily(positioned_df, max_degree, len(edges) // 6 + 1), "a", "b"
    )


def test_greedy_matching_equals_sequential_reference(spark):
    rng = Random(3)
    pairs = {(a, a + rng.randint(1, 12)) for a in range(120) for _ in range(5)}
    edges = [(float(rng.randint(1, 9)), a, b) for a, b in sorted(pairs)]

    assert distributed_greedy_links(spark, edges, 3) == sequential_greedy_links(
        edges, 3
    )


def test_greedy_matching_resolves_long_dependency_chain(spark):
    chain = [(float(node), node, node + 1) for node in range(3_000)]

    assert distributed_greedy_links(spark, chain, 1) == sequential_greedy_links(
        chain, 1
    )


def test_limiting_hubs_to_cheapest_candidate_edges_preserves_matching(
    spark, monkeypatch
):
    monkeypatch.setattr("wattyard.operators.matching.LINKS_PER_NODE", 3)
    rng = Random(5)
    edges = [(rng.random(), hub, node) for hub in range(4) for node in range(10, 90)]
    edges += [
        (rng.random() / 4, node, node + step)
        for node in range(10, 90)
        for step in (1, 2)
    ]

    assert distributed_greedy_links(spark, edges, 2) == sequential_greedy_links(
        edges, 2
    )


def test_greedy_matching_handles_empty_input(spark):
    assert distributed_greedy_links(spark, [], 3) == []


def test_leading_interior_and_trailing_gaps_are_filled(spark):
    sparse_df = spark.createDataFrame(
        [(1, 1, 5, "a"), (1, 3, 7, "b")], ["k", "t", "n", "s"]
    )

    dense_df = fill_gaps(sparse_df, ["k"], "t", {"n": 0}, bounds=(0, 4))

    assert collect_sorted_tuples(dense_df, "t", "n", "s") == list(
        zip(range(5), [0, 5, 0, 7, 0], "aaabb")
    )


def test_windows_are_complete_across_block_boundaries(spark):
    series_df = spark.range(1_300).selectExpr("1 AS k", "int(id) AS t", "id * 2 AS v")

    windows_df = windows(
        series_df, ["k"], "t", before=3, after=2, is_origin=F.lit(True)
    )

    expected = [
        (t, [2 * step for step in range(t - 3, t + 2)]) for t in range(3, 1_299)
    ]
    assert collect_sorted_tuples(windows_df, "t", "window.v") == expected
