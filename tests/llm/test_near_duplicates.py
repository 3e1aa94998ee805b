"""Tests that signatures follow SuperMinHash and near-duplicate groups match an all-pairs search."""

from itertools import count
from random import Random

import numpy as np
import pytest

from tests.llm import brute_force, corpora
from tests.support import collect_sorted_tuples
from wattyard.llm import near_duplicates, queries, shingles
from wattyard.llm.blocks import Block, sizes_to_bounds, splitmix64
from wattyard.llm.components import find_component_roots
from wattyard.llm.near_duplicates import (
    Similarity,
    drop_near_duplicates,
    with_near_duplicates,
)


def random_hashes(seed: int, *shape: int) -> np.ndarray:
    return np.random.default_rng(seed).integers(2**64, size=shape, dtype=np.uint64)


def apply_random_edits(text: str, rng: Random, n_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def collect_groups(result) -> dict[int, tuple[int, int]]:
    return {
        row[0]: row[1:]
        for row in collect_sorted_tuples(result, "doc_id", "n_shingles", "component_id")
    }


def texts_sharing_first_band(
    suffixes: list[str], similarity: Similarity
) -> dict[int, str]:
    """Build same-prefix texts that collide in LSH band 0, so no other bucket yields candidates."""
    for seed in count(100):
        texts = [f"{corpora.prose(seed, 300)} {suffix}" for suffix in suffixes]
        block = Block("".join(texts).encode(), sizes_to_bounds(list(map(len, texts))))
        hashes, bounds = shingles.shingle_hashes(block, similarity.shingle_words)
        signatures = shingles.super_min_hash(
            hashes, bounds, similarity.bands * similarity.band_rows
        )
        if len(set(shingles.band_keys(signatures, similarity.bands)[:, 0])) == 1:
            return dict(enumerate(texts))


def test_early_termination_matches_full_permutation_signatures():
    size = 16
    bounds = sizes_to_bounds([1, 0, 3, 40, 200])
    hashes = random_hashes(0, bounds[-1])

    expected = np.full((5, size), 2**64 - 1, np.uint64)
    for i, element in enumerate(hashes):
        slots = list(range(size))
        signature = expected[np.searchsorted(bounds, i, "right") - 1]
        draws = splitmix64(
            element
            + np.arange(1, size + 1, dtype=np.uint64) * shingles._GOLDEN_RATIO_64
        )
        for rank, draw in enumerate(draws.tolist()):
            swap_index = rank + draw % 2**24 * (size - rank) // 2**24
            slots[rank], slots[swap_index] = slots[swap_index], slots[rank]
            signature[slots[rank]] = min(
                int(signature[slots[rank]]), rank * 2**56 + draw // 256
            )

    assert (shingles.super_min_hash(hashes, bounds, size) == expected).all()


def test_signatures_estimate_jaccard_with_lower_variance_than_minhash():
    elements = random_hashes(1, 600, 60)
    bounds = sizes_to_bounds([45] * 600)
    size = 128
    subsets = (elements[:, :45].ravel(), elements[:, 15:].ravel())

    left, right = (shingles.super_min_hash(subset, bounds, size) for subset in subsets)

    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.var() < 0.7 * 0.5 * 0.5 / size


def test_bitmap_hamming_distance_is_bounded_by_set_difference():
    hashes = random_hashes(2, 3_000)
    for n_shared, n_extra in [(1, 0), (100, 3), (120, 30), (500, 2_500)]:
        small, large = (
            shingles.parity_bitmap(hashes[:n]) for n in (n_shared, n_shared + n_extra)
        )
        diff = shingles.fold_bitmap(small, len(small)) ^ shingles.fold_bitmap(
            large, len(small)
        )
        assert n_extra / 3 <= np.bitwise_count(diff).sum() <= n_extra


def test_connected_components_of_chains_stars_and_self_loops(
    spark, many_partitions, small_batches
):
    nodes = Random(0).sample(range(-500, 500), 260)
    edges = list(zip(nodes[:120], nodes[1:121])) + [
        (max(nodes[130:]), n) for n in nodes[130:]
    ]
    edges_df = spark.createDataFrame(
        Random(1).sample(edges * 2, 2 * len(edges)), "a bigint, b bigint"
    )

    roots = find_component_roots(edges_df, links_per_task=10)

    expected = brute_force.connected_components(nodes, edges)
    assert collect_sorted_tuples(roots) == sorted(
        pair for pair in expected.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize(
    "similarity", [Similarity(2), Similarity(2, tile_side=4, growth=4)]
)
def test_dense_clusters_near_threshold_match_brute_force(
    spark, small_batches, similarity
):
    rng = Random(3)
    base = corpora.prose(1, 90)
    chain = [corpora.prose(2, 140)]
    for _ in range(25):
        chain.append(apply_random_edits(chain[-1], rng, rng.randint(5, 9)))
    variants = [apply_random_edits(base, rng, rng.randint(2, 5)) for _ in range(90)]
    suffixes = [corpora.prose(n, rng.randint(5, 16)) for n in range(40)]
    same_prefix = [f"{corpora.prose(3, 70)} {suffix}" for suffix in suffixes]
    texts = dict(
        zip(
            rng.sample(range(1_000), 161),
            [*chain, *variants, *same_prefix, *variants[:5]],
        )
    )

    grouped = with_near_duplicates(corpora.documents(spark, texts.items()), similarity)

    expected = brute_force.near_duplicate_groups(texts, 2)
    assert collect_groups(grouped) == expected
    assert 20 < len({group for _, group in expected.values()}) < 120


def test_lower_similarity_edge_merges_two_high_similarity_pairs(spark):
    suffixes = [
        f"{corpora.prose(pair, 25)} end{n}" for pair in (1, 2) for n in range(2)
    ]
    texts = texts_sharing_first_band(suffixes, Similarity())

    grouped = with_near_duplicates(corpora.documents(spark, texts.items()))

    expected = brute_force.near_duplicate_groups(texts, 5)
    assert {group for _, group in expected.values()} == {0}
    assert collect_groups(grouped) == expected


def test_single_document_connects_two_large_components(spark):
    suffixes = [
        f"{corpora.prose(group, 50)} end{n}" for group in (1, 2) for n in range(12)
    ]
    texts = texts_sharing_first_band([*suffixes, ""], Similarity())
    docs = corpora.documents(spark, texts.items())

    disconnected = brute_force.near_duplicate_groups(
        {n: texts[n] for n in range(24)}, 5
    )
    assert {group for _, group in disconnected.values()} == {0, 12}
    assert collect_groups(
        with_near_duplicates(docs)
    ) == brute_force.near_duplicate_groups(texts, 5)
    assert collect_sorted_tuples(drop_near_duplicates(docs), "doc_id") == [(0,)]


def test_non_duplicates_sharing_a_passage_are_pruned_from_hot_buckets(
    spark, monkeypatch
):
    texts = {
        n: f"{corpora.prose(0, 120)} {corpora.prose(n, 40)}" for n in range(1, 300)
    }
    texts |= {-n: f"{texts[n]} {corpora.prose(n + 500, 38)}" for n in range(1, 30)}
    original_best_pairs = near_duplicates.best_pairs
    max_outsider_counts = []

    def best_pairs_spy(members, *args):
        max_outsider_counts.append(members.selectExpr("max(outsiders)").first()[0] or 0)
        return original_best_pairs(members, *args)

    monkeypatch.setattr(near_duplicates, "best_pairs", best_pairs_spy)
    docs = corpora.documents(spark, texts.items())
    grouped = with_near_duplicates(docs, Similarity(tile_side=2, growth=4))

    assert collect_groups(grouped) == brute_force.near_duplicate_groups(texts, 5)
    assert max_outsider_counts[0] > 50 and max(max_outsider_counts[1:]) <= 8


def test_threshold_is_inclusive_and_short_texts_form_one_shingle(spark):
    texts = [
        "a b c d e",
        "A  b\tc d\ne f",
        "a b c d x",
        "one",
        "ONE",
        "one one",
        "É",
        "é",
    ]

    grouped = with_near_duplicates(
        corpora.documents_from_texts(spark, texts), Similarity(2)
    )

    assert [group for _, group in collect_groups(grouped).values()] == [
        0,
        0,
        2,
        3,
        3,
        5,
        6,
        7,
    ]


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force.near_duplicate_groups(corpora.texts_by_id(medium_dir), 2)

    assert collect_groups(queries.near_duplicates(spark, medium_dir)) == expected


def test_handles_edge_case_rows(spark):
    near_duplicate_rows = [
        (20, corpora.prose(7, 39_000)),
        (21, corpora.prose(3, 80) + " more"),
    ]
    docs = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows() + near_duplicate_rows), "kept"
    )

    rows = corpora.collect_checking_passthrough(with_near_duplicates(docs))
    deduplicated = corpora.collect_checking_passthrough(drop_near_duplicates(docs))

    assert len(rows) == len(corpora.edge_case_rows()) + 2
    dropped = {(row["doc_id"], row["component_id"]) for row in rows if not row["kept"]}
    assert dropped == {(20, 7), (None, 21)}
    assert {row["doc_id"] for row in rows if row["n_shingles"] == 0} == {None, 4, 5, 6}
    assert sorted(row["doc_id"] or 0 for row in deduplicated) == [
        -9,
        0,
        1,
        1,
        4,
        5,
        6,
        7,
        8,
        21,
    ]
    assert with_near_duplicates(corpora.documents(spark, [])).collect() == []
