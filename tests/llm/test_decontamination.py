"""Tests for benchmark overlap detection and decontamination thresholds. All items are synthetic."""

from random import Random

import pytest

from tests.llm import brute_force, corpora
from tests.support import (
    assert_same_rows,
    collect_rows,
    settings,
    run_named_sql,
    collect_sorted_tuples,
)
from wattyard.llm import queries
from wattyard.llm.decontamination import MatchConfig, decontaminate, with_contamination

QUESTION = "Which of these twelve rivers runs through the old town of Velm?"


def benchmark(spark, *items: tuple):
    return spark.createDataFrame(list(items), "item_id bigint, text string")


@pytest.mark.parametrize(
    ("window", "shard_bytes"), [(1, 10_000), (4, 10_000), (5, 120)]
)
def test_overlap_matches_brute_force_on_small_vocabulary(
    spark, small_batches, window, shard_bytes
):
    rng = Random(window)

    def make_text(max_words: int) -> str:
        words = ["a ", "A, ", "b-", "é ", "É\n", "c_"]
        return "".join(rng.choices(words, k=rng.randint(0, max_words)))

    items = [(i % 11 or None, make_text(12)) for i in range(14)] + [
        (20, None),
        (21, "?!"),
    ]
    texts = [make_text(30) + "zz " + make_text(30) for _ in range(60)]

    config = MatchConfig(window, shard_bytes=shard_bytes)
    result = with_contamination(
        corpora.documents_from_texts(spark, texts), benchmark(spark, *items), config
    )

    expected = [
        (n, *brute_force.find_overlap(text, items, window))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted_tuples(result, "doc_id", "n_words", "n_hit", "item_ids")
        == expected
    )


def test_query_matches_reference_sql(spark, medium_dir):
    rows = collect_rows(queries.benchmark_overlap(spark, medium_dir))

    assert_same_rows(rows, run_named_sql("benchmark_overlap", medium_dir))
    assert 0 < sum(row["contaminated"] for row in rows) < len(rows) / 4


@pytest.mark.parametrize(
    ("coverage", "longest"), [(1.0, [0, 0, 0, 11]), (0.5, [0, 6, 9, 11])]
)
def test_match_requires_minimum_length_or_item_coverage(spark, coverage, longest):
    quotes = [
        f"He asked: {' '.join(QUESTION.split()[:n_words])} ..."
        for n_words in (5, 6, 9, 11)
    ]

    result = with_contamination(
        corpora.documents_from_texts(spark, quotes),
        benchmark(spark, (1, QUESTION)),
        MatchConfig(10, coverage),
    )

    assert collect_sorted_tuples(result, "doc_id", "longest_match") == list(
        enumerate(longest)
    )


def test_removes_matched_spans_and_drops_heavily_contaminated_documents(spark):
    prefix = f"Né {corpora.prose(1, 40)} "
    suffix = f" {corpora.prose(2, 40)}"
    texts = [prefix, f"So, {QUESTION}", prefix + QUESTION.upper() + suffix, None]
    single_partition_docs = corpora.documents_from_texts(spark, texts).coalesce(1)

    cleaned = decontaminate(single_partition_docs, benchmark(spark, (1, QUESTION)))

    expected = [(0, prefix), (2, f"{prefix}\n?{suffix}"), (3, None)]
    assert collect_sorted_tuples(cleaned, "doc_id", "text") == expected


def test_overlapping_matches_across_shards_are_counted_once(spark):
    docs = corpora.documents_from_texts(
        spark, [f"{'x ' * n}a b c d" for n in range(9)]
    ).coalesce(1)
    items = benchmark(spark, (1, "a b c"), (2, "b c d"))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = with_contamination(docs, items, MatchConfig(shard_bytes=4))
        hits = collect_sorted_tuples(result, "doc_id", "n_hit", "hit_spans")

    assert hits == [(n, 4, [(2 * n, 2 * n + 7)]) for n in range(9)]


def test_handles_edge_case_rows(spark):
    docs = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows()), "n_hit"
    )
    items = [(1, corpora.prose(1, 80)), (1, corpora.prose(1, 80)), (None, "字 😀")]

    rows = corpora.collect_checking_passthrough(
        with_contamination(docs, benchmark(spark, *items))
    )
    clean_rows = corpora.collect_checking_passthrough(
        decontaminate(docs, benchmark(spark, *items), max_coverage=0)
    )

    assert len(rows) == len(corpora.edge_case_rows()) == len(clean_rows) + 3
    for row in rows:
        overlap = row["n_words"], row["n_hit"], row["item_ids"]
        assert overlap == brute_force.find_overlap(row["text"], items, 10)
    assert decontaminate(docs, benchmark(spark), max_coverage=0).count() == len(rows)
    assert with_contamination(
        corpora.documents(spark, []), benchmark(spark, *items)
    ).isEmpty()
