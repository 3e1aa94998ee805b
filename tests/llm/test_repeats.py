"""Tests that repeated substring detection is exact regardless of how the sort is partitioned."""

import os
from hashlib import sha256
from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import brute_force, corpora
from tests.support import collect_sorted_tuples
from wattyard.llm import queries, suffix_runs
from wattyard.llm.repeats import (
    SortLimits,
    remaining_bytes,
    remaining_text,
    with_repeats,
)
from wattyard.llm.suffix_runs import Suffix, decode, encode, merge, build_sorted_run

STRINGS = st.text("ab\0", max_size=6).map(str.encode)
NUMBERS = st.integers(-(2**63), 2**63 - 1)
RUNS = st.lists(
    st.builds(Suffix, STRINGS, STRINGS, *[NUMBERS] * 4), min_size=1, max_size=9
)


def make_texts_with_repeats(seed: int, window: int) -> list[str]:
    """Generate texts mixing roughly window-sized shared spans, random words and periodic runs."""
    rng = Random(seed)
    shared = corpora.prose(seed, window).replace("a", "ä")

    def make_segment() -> str:
        start = rng.randrange(len(shared))
        length = rng.randint(window - 12, window + 30)
        filler = corpora.prose(rng.getrandbits(32), rng.randint(0, 9))
        periodic = ("xyz"[: rng.randint(1, 3)] * length)[:length]
        return rng.choice(
            [shared[start : start + length], shared[:45], filler, filler, periodic]
        )

    texts = [
        "".join(make_segment() for _ in range(rng.randint(0, 7))) for _ in range(70)
    ]
    return texts + texts[:3]


@settings(database=None, deadline=None)
@given(st.lists(RUNS, min_size=1, max_size=7))
def test_encoded_runs_merge_in_sorted_order_with_correct_lcps(runs):
    merged = list(merge([decode(encode(build_sorted_run(run))) for run in runs]))

    sorted_suffixes = sorted(suffix for run in runs for suffix in run)
    tails = [b"", *(suffix.tail for suffix in sorted_suffixes)]
    lcps = [len(os.path.commonprefix(pair)) for pair in zip(tails, tails[1:])]
    assert merged == list(zip(lcps, sorted_suffixes))


def test_loser_tree_does_not_rescan_known_prefixes(monkeypatch):
    rng = Random(0)
    original_common_prefix = suffix_runs.common_prefix
    match_lengths = []
    tails = [b"p" * 100 + bytes(rng.choices(b"ab", k=20)) for _ in range(400)]
    runs = [
        build_sorted_run(Suffix(tail, b"", 0, 0, 0, 0) for tail in tails[n::16])
        for n in range(16)
    ]

    def common_prefix_spy(left: bytes, right: bytes, known: int) -> int:
        match_lengths.append(original_common_prefix(left, right, known) - known)
        return known + match_lengths[-1]

    monkeypatch.setattr(suffix_runs, "common_prefix", common_prefix_spy)
    merged_lcp_sum = sum(lcp for lcp, _ in merge(list(map(iter, runs))))

    assert sum(match_lengths) == merged_lcp_sum - sum(
        lcp for run in runs for lcp, _ in run
    )


@pytest.mark.parametrize(
    ("window", "limits"),
    [
        (200, SortLimits()),
        (32, SortLimits(piece_bytes=50)),
        # Limits small enough to force multi-level merges and oversized seed groups.
        (60, SortLimits(run_suffixes=16, fan_out=6, piece_bytes=97)),
        (200, SortLimits(run_suffixes=12, fan_out=30, piece_bytes=300)),
    ],
)
def test_repeats_match_brute_force(spark, small_batches, window, limits):
    texts = make_texts_with_repeats(window, window)

    repeats_df = with_repeats(
        corpora.documents_from_texts(spark, texts), window, limits
    )

    results = collect_sorted_tuples(
        repeats_df.select("doc_id", "repeats", remaining_bytes().alias("kept"))
    )
    assert [row[1:] for row in results] == brute_force.remove_repeated_spans(
        texts, window
    )


def test_repeat_requires_full_window_within_one_document(spark):
    passage = corpora.prose(1, 60)[:200]
    texts = [
        f"<{passage}>",
        f"({passage[:199]})",
        passage[:100],
        passage[100:],
        "z" * 201,
    ]

    repeats_df = with_repeats(corpora.documents_from_texts(spark, texts))

    assert collect_sorted_tuples(
        repeats_df.filter("size(repeats) > 0"), "doc_id", "repeats"
    ) == [(4, [(0, 201)])]


def test_remaining_text_drops_partial_utf8_characters(spark):
    passage = corpora.prose(1, 60)
    texts = [f"one é{passage}ä two", f"three ©{passage}ö four", "� stays", None]

    deduplicated_df = with_repeats(
        corpora.documents_from_texts(spark, texts)
    ).withColumn("text", remaining_text())

    expected = ["one  two", "three  four", *texts[2:]]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "text") == list(
        enumerate(expected)
    )


def test_query_matches_brute_force(spark, small_dir):
    texts = corpora.texts_by_id(small_dir)
    sizes = [len(text.encode()) for text in texts.values()]
    expected = brute_force.remove_repeated_spans(list(texts.values()), 200)

    assert collect_sorted_tuples(queries.repeated_passages(spark, small_dir)) == [
        (doc_id, size, size - len(remaining), len(spans), sha256(remaining).hexdigest())
        for doc_id, size, (spans, remaining) in zip(texts, sizes, expected)
    ]


def test_handles_edge_case_rows(spark):
    docs_df = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows()), "repeats", "part"
    )

    rows = corpora.collect_checking_passthrough(with_repeats(docs_df))

    expected = brute_force.remove_repeated_spans([row["text"] for row in rows], 200)
    assert len(rows) == len(corpora.edge_case_rows())
    for row, (expected_spans, _) in zip(rows, expected):
        assert [
            (span["start"], span["end"]) for span in row["repeats"]
        ] == expected_spans
    assert with_repeats(corpora.documents(spark, [])).collect() == []
