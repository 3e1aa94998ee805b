"""Tests for water-filling allocation and how closely sampling meets the per-source targets."""

from collections import defaultdict
from itertools import cycle

import pytest
from pyspark.sql import functions as F

from tests.llm import brute_force, corpora
from tests.support import collect_rows, collect_sorted_tuples
from wattyard.errors import DataError
from wattyard.llm import queries
from wattyard.llm.mixing import (
    MixConfig,
    explode_copies,
    round_robin_weights,
    with_mix_allocation,
    word_count,
)


def sources(spark, **doc_counts: int):
    names = [name for name, count in doc_counts.items() for _ in range(count)]
    return corpora.documents(
        spark, [(n, "word", None, name) for n, name in enumerate(names)]
    )


def weights(spark, **by_source: float):
    return spark.createDataFrame(
        list(by_source.items()), "source string, weight double"
    )


@pytest.mark.parametrize(
    ("budget", "targets"),
    [
        # Capping source a at 20 redistributes its excess, pushing b over its cap of 44 too.
        (1.5, {"a": 20, "b": 44, "c": 86, "d": 0}),
        (0.16, {"a": 10, "b": 4, "c": 2, "d": 0}),
        (9.0, {"a": 20, "b": 44, "c": 120, "d": 0}),
    ],
)
def test_targets_match_expected_values(spark, many_partitions, budget, targets):
    docs = sources(spark, a=10, b=22, c=60, d=8)
    weights_df = weights(spark, a=5.0, b=2.0, c=1.0)

    mixed = with_mix_allocation(docs, weights_df, word_count(), MixConfig(budget))

    assert dict(collect_sorted_tuples(mixed, "source", "target")) == pytest.approx(
        targets
    )
    sampled_counts = dict(explode_copies(mixed).groupBy("source").count().collect())
    assert sampled_counts | {"d": 0} == targets


def test_query_meets_targets_within_half_max_document_size(spark, medium_dir):
    texts = corpora.texts_by_id(medium_dir)
    by_source = defaultdict(list)
    for row in collect_rows(queries.source_mix(spark, medium_dir)):
        assert row["size"] == len(
            brute_force.split_on_whitespace(texts.pop(row["doc_id"]))
        )
        by_source[row["source"]].append(row)

    sizes = {
        source: sum(row["size"] for row in rows) for source, rows in by_source.items()
    }
    targets = brute_force.water_filling(
        sizes, dict(zip(sorted(sizes), cycle([5, 2, 1]))), 1.5, 2
    )
    assert not texts
    for source, rows in by_source.items():
        abs_error = abs(sum(row["taken"] for row in rows) - targets[source])
        assert abs_error <= max(row["size"] for row in rows) / 2
        for row in rows:
            assert row["source_size"] == sizes[source]
            assert row["target"] == pytest.approx(targets[source])
            assert abs(row["copies"] - targets[source] / sizes[source]) < 1


def test_sampling_depends_on_seed_not_partitioning(spark, many_partitions):
    docs = sources(spark, a=200)

    def get_copy_counts(df, seed: int) -> list[tuple]:
        mixed = with_mix_allocation(
            df, weights(spark, a=1.0), F.lit(3), MixConfig(seed=seed)
        )
        return collect_sorted_tuples(mixed, "doc_id", "copies")

    assert (
        get_copy_counts(docs.repartition(5), 1)
        == get_copy_counts(docs, 1)
        != get_copy_counts(docs, 2)
    )


@pytest.mark.parametrize("weight", [-1.0, float("nan")])
def test_rejects_invalid_weights(spark, weight):
    with pytest.raises(DataError, match="finite and not negative"):
        with_mix_allocation(sources(spark, a=1), weights(spark, a=weight), word_count())


def test_handles_edge_case_rows(spark):
    docs = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows()), "size", "weight"
    )
    weights_df = round_robin_weights(docs, [5, 2, 1])
    empty_docs = corpora.documents(spark, [])

    rows = corpora.collect_checking_passthrough(
        with_mix_allocation(docs, weights_df, word_count())
    )

    assert collect_sorted_tuples(weights_df) == [
        (None, 5),
        ("", 5),
        ("books", 2),
        ("web", 1),
    ]
    assert len(rows) == len(corpora.edge_case_rows())
    targets = {row["source"]: row["target"] for row in rows}
    assert targets == {None: 2, "": 10, "web": 480, "books": 1.5 * 40_326 - 492}
    assert {row["copies"] for row in rows if row["source"] != "books"} == {2}
    assert (
        with_mix_allocation(
            empty_docs, round_robin_weights(empty_docs, [1]), word_count()
        ).collect()
        == []
    )
