"""Detect and remove benchmark contamination in training documents.

Benchmark items are compiled into a suffix automaton that is shipped to every task, so documents
are scanned without a shuffle. A benchmark too large for one automaton is processed shard by shard.

Matching is word-level and ASCII case-insensitive. Every non-alphanumeric ASCII character is a word
separator.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from wattyard.functions.columns import unique_column_name
from wattyard.llm import spans
from wattyard.llm.blocks import Block, WordOffsets, sizes_to_bounds, apply_block_udf
from wattyard.llm.documents import (
    text_bytes,
    text_digest,
    with_struct_fields,
    with_lookup,
)
from wattyard.llm.suffix_automaton import SuffixAutomaton
from wattyard.operators.ordered import with_sum_before
from wattyard.plans.lineage import materialize

SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())

_OVERLAP_SCHEMA = f"""
    n_words bigint, longest_match bigint, item_ids array<string>,
    word_spans {spans.SPANS_TYPE}, byte_spans {spans.SPANS_TYPE}"""


@dataclass(frozen=True)
class MatchConfig:
    """Matching thresholds. A match must span ``window_words`` words or the ``item_coverage``
    fraction of an item, whichever is shorter. An item's n-grams of that length are its windows.

    ``shard_bytes`` limits the item text per automaton, though the last item may exceed the limit.
    Building an automaton takes about 150 bytes of memory per input byte; each task holds about 10.
    """

    window_words: int = 10
    item_coverage: float = 1.0
    shard_bytes: int = 4 << 20

    def __post_init__(self) -> None:
        if (
            self.window_words < 1
            or self.shard_bytes < 1
            or not 0 < self.item_coverage <= 1
        ):
            raise ValueError(
                f"sizes must be positive and the coverage at most 1: {self}"
            )

    def window_length(self, item_words: int) -> int:
        return min(
            self.window_words, math.ceil(Fraction(str(self.item_coverage)) * item_words)
        )


def with_contamination(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig = MatchConfig()
) -> DataFrame:
    """Add columns describing each document's overlap with ``benchmark`` (``item_id``, ``text``).

    ``n_words`` is the word count and ``n_hit`` the number of words inside a matched window.
    ``hit_spans`` holds the matched byte ranges and ``item_ids`` the distinct matched items as
    sorted strings. ``longest_match`` is the most consecutive words shared with a single item,
    measured up to the end of a matched window.

    Null texts have no words, and items without words never match. A null item id is reported as
    the empty string, and an empty benchmark produces no matches. Each row is evaluated
    independently on its full text, so ids may be null or duplicated, and empty input gives empty
    output. Existing columns with the output names are replaced; all others pass through.
    """
    overlap_col = unique_column_name(docs, "_overlap")
    return with_struct_fields(
        _with_overlap(docs, benchmark, config, overlap_col), F.col(overlap_col)
    ).drop(overlap_col)


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    config: MatchConfig = MatchConfig(),
    max_coverage: float = 0.2,
) -> DataFrame:
    """Drop documents with over ``max_coverage`` of their words matched; strip matches elsewhere.

    Each removed span is replaced by a newline. Matches are computed on the input, and the cleaned
    text is not rescanned. Documents without a match, including null texts, are unchanged.
    """
    overlap_col = unique_column_name(docs, "_overlap")
    overlap = F.col(overlap_col)
    clean_text = F.array_join(
        spans.segments_outside_spans(text_bytes(), overlap["hit_spans"]), "\n"
    )
    return (
        _with_overlap(docs, benchmark, config, overlap_col)
        .filter(overlap["n_hit"] <= max_coverage * overlap["n_words"])
        .withColumn(
            "text", F.when(overlap["n_hit"] > 0, clean_text).otherwise(F.col("text"))
        )
        .drop(overlap_col)
    )


def _with_overlap(
    docs: DataFrame, benchmark: DataFrame, config: MatchConfig, output_col: str
) -> DataFrame:
    """Merge the scan results of all shards into the struct column ``output_col``."""
    shards = _iter_shards(benchmark, config.shard_bytes)
    scans = (
        apply_block_udf(_Scanner(items, config), _OVERLAP_SCHEMA) for items in shards
    )
    shard_results = F.array(next(scans))
    if extra_hits := [_materialize_shard_hits(docs, scan) for scan in scans]:
        by_text = reduce(DataFrame.union, extra_hits).groupBy("key")
        docs = with_lookup(
            docs, text_digest(), by_text.agg(F.collect_list("found").alias(output_col))
        )
        shard_results = F.concat(shard_results, F.coalesce(output_col, F.array()))
    results = F.col(output_col)
    overlap = F.struct(
        results[0]["n_words"].alias("n_words"),
        spans.total_length(spans.merge_spans(F.flatten(results["word_spans"]))).alias(
            "n_hit"
        ),
        spans.merge_spans(F.flatten(results["byte_spans"])).alias("hit_spans"),
        F.sort_array(F.array_distinct(F.flatten(results["item_ids"]))).alias(
            "item_ids"
        ),
        F.array_max(results["longest_match"]).alias("longest_match"),
    )
    return docs.withColumn(output_col, shard_results).withColumn(output_col, overlap)


def _materialize_shard_hits(docs: DataFrame, scan: Column) -> DataFrame:
    """Materialize one shard's scan result for each distinct text with a match."""
    hits = docs.select("text", scan.alias("found")).filter("found.longest_match > 0")
    return materialize(
        hits.select(text_digest().alias("key"), "found").dropDuplicates(["key"])
    )


def _iter_shards(benchmark: DataFrame, shard_bytes: int) -> Iterator[list[Row]]:
    """Yield the items in one or more size-limited shards, collecting one shard at a time."""
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit(""))
    items = benchmark.filter("text != ''").select(
        item_id.alias("id"), text_bytes().alias("text")
    )
    item_bytes = F.octet_length("text") + F.octet_length("id")
    total_bytes = items.agg(F.sum(item_bytes)).first()[0] or 0
    if total_bytes <= shard_bytes:
        yield items.collect()
        return
    with_offsets = materialize(
        with_sum_before(items, [], ["id", "text"], item_bytes, "offset")
    )
    for start in range(0, total_bytes, shard_bytes):
        if shard := with_offsets.filter(
            F.col("offset").between(start, start + shard_bytes - 1)
        ).collect():
            yield shard


class _Scanner:
    """Scans the texts of a block against the suffix automaton of one benchmark shard."""

    def __init__(self, items: Sequence[Row], config: MatchConfig) -> None:
        texts = [item.text for item in items]
        words = (
            Block(b"".join(texts), sizes_to_bounds(list(map(len, texts))))
            .lower()
            .words(SEPARATORS)
        )
        encoded = words.array().dictionary_encode()
        word_ids = encoded.indices.to_pylist()
        sequences = [word_ids[start:end] for start, end in pairwise(words.bounds)]
        window_lengths = [config.window_length(len(sequence)) for sequence in sequences]
        self._item_ids = [item.id for item in items]
        self._vocabulary = encoded.dictionary
        self._shortest_window = min(filter(None, window_lengths), default=1)
        self._automaton = SuffixAutomaton(sequences, window_lengths)

    def __call__(self, block: Block) -> Sequence:
        words = block.lower().words(SEPARATORS)
        word_ids = pc.index_in(words.array(), self._vocabulary).fill_null(-1).to_numpy()
        is_hit = np.zeros(len(word_ids), bool)
        longest_match = [0] * len(block)
        windows_by_doc = defaultdict(set)
        # An out-of-vocabulary word resets the automaton, so scan only runs of known words.
        for doc_idx, run_start, run_end in _find_flagged_runs(
            word_ids >= 0, words, self._shortest_window
        ):
            for start, end, window, match_length in self._automaton.scan(
                word_ids[run_start:run_end].tolist()
            ):
                is_hit[run_start + start : run_start + end] = True
                longest_match[doc_idx] = max(longest_match[doc_idx], match_length)
                windows_by_doc[doc_idx].add(window)

        item_ids, word_spans, byte_spans = (
            [[] for _ in longest_match] for _ in range(3)
        )
        for doc_idx, windows in windows_by_doc.items():
            item_indices = set().union(*map(self._automaton.items_with, windows))
            item_ids[doc_idx] = [self._item_ids[item_idx] for item_idx in item_indices]
        for doc_idx, run_start, run_end in _find_flagged_runs(is_hit, words):
            word_offset = words.bounds[doc_idx]
            byte_offset = block.bounds[doc_idx]
            word_spans[doc_idx].append((run_start - word_offset, run_end - word_offset))
            byte_spans[doc_idx].append(
                (
                    words.starts[run_start] - byte_offset,
                    words.ends[run_end - 1] - byte_offset,
                )
            )
        return np.diff(words.bounds), longest_match, item_ids, word_spans, byte_spans


def _find_flagged_runs(
    flags: np.ndarray, words: WordOffsets, min_length: int = 1
) -> Iterator[tuple[int, int, int]]:
    """Return (document index, start, end) for each run of at least ``min_length`` flagged words.

    Runs never cross document boundaries.
    """
    runs = Block(flags.tobytes(), words.bounds).words(separators=b"\0")
    is_long_enough = runs.lengths >= min_length
    starts = runs.starts[is_long_enough]
    ends = runs.ends[is_long_enough]
    doc_indices = np.searchsorted(words.bounds, starts, "right") - 1
    return zip(doc_indices.tolist(), starts.tolist(), ends.tolist())
