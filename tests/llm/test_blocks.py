"""Tests for the byte-level helpers and span expressions shared by the operators."""

from random import Random

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from wattyard.llm import spans
from wattyard.llm.blocks import iter_blocks

TEXTS = st.lists(st.text("ab\0 \né", max_size=30).map(str.encode), max_size=8)


@settings(database=None, deadline=None)
@given(TEXTS, st.integers(1, 40))
def test_blocks_contain_each_text_once_and_words_respect_text_boundaries(
    texts, block_bytes
):
    seen = []
    for row_slice, block in iter_blocks(
        pa.array([b"skipped", *texts])[1:], block_bytes
    ):
        words = block.words()
        expected = [text.split() for text in texts[row_slice]]
        tokens = words.array().to_pylist()
        assert tokens == sum(expected, [])
        assert np.diff(words.bounds).tolist() == list(map(len, expected))
        assert (
            len(set(zip(tokens, words.hashes())))
            == len(set(tokens))
            == len({*words.hashes()})
        )
        assert len(block) == 1 or len(block.data) <= block_bytes
        seen += block.texts()
    assert seen == texts


def test_merged_spans_preserve_coverage_and_remove_only_covered_bytes(spark):
    rng = Random(0)
    text = "abcdefghijklmnopqrstuvwxyz"
    cases = [
        [
            (start, start + rng.randint(1, 5))
            for start in rng.choices(range(22), k=i % 7)
        ]
        for i in range(60)
    ]
    merged_col = spans.merge_spans(F.col("spans"))

    result = spark.createDataFrame(
        [(case,) for case in cases], f"spans {spans.SPANS_TYPE}"
    ).select(
        "spans",
        merged_col,
        spans.total_length(merged_col),
        spans.segments_outside_spans(F.lit(text.encode()), merged_col),
    )

    for case, merged, length, segments in result.collect():
        covered = sorted({pos for start, end in case for pos in range(start, end)})
        assert [pos for start, end in merged for pos in range(start, end)] == covered
        assert all(left.end < right.start for left, right in zip(merged, merged[1:]))
        assert length == len(covered)
        assert "".join(segments) == "".join(
            c for pos, c in enumerate(text) if pos not in covered
        )
