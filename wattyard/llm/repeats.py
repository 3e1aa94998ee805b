"""Exact substring deduplication using a distributed merge sort of suffixes.

Removes every long byte string that occurs more than once:

1. Each task sorts the anchored suffixes (:mod:`wattyard.llm.anchors`) of a bounded amount of text
   into one run per bucket, and front-codes the runs. Identical suffixes are recorded as repeats
   and deduplicated before the shuffle, so a large group of duplicates is cheap.
2. Spark shuffles the runs by bucket, and a loser tree merges them. With very many buckets, runs
   would be too short to compress well, so they are merged in several levels.
3. The LCPs of the merged order identify repeated windows, whose spans are joined to the documents.

Suffixes are bucketed by seed. A hot seed has too many distinct contexts, such as one in a very
common line. To avoid skew, its windows are sorted individually and bucketed by their full content.
"""

import math
import zlib
from array import array
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from wattyard.llm import spans
from wattyard.llm.anchors import SEED_BYTES, find_anchors, repeated_extents
from wattyard.llm.blocks import iter_blocks
from wattyard.llm.documents import text_bytes, with_lookup
from wattyard.llm.suffix_runs import (
    Entry,
    Suffix,
    decode,
    encode,
    merge,
    build_sorted_run,
)

# Every task holds the hot seeds in memory. Seeds beyond this limit only make their bucket larger.
MAX_HOT_SEEDS = 500_000

# Expected number of occurrences of a hot seed in the sample used to detect it.
_SAMPLES_PER_HOT_SEED = 200
_BLOCK_BYTES = 1 << 17
_MERGE_CHUNK_SCHEMA = "merge int, is_run boolean, payload binary"
_SPAN_COLUMNS = ["doc_id", "text_hash", "start", "end"]


@dataclass(frozen=True)
class SortLimits:
    """Partitioning limits for the sort. They bound task memory and never affect the result.

    A run or bucket holds about ``run_suffixes`` suffixes. A task writes at most ``fan_out`` runs
    per batch of suffixes, and long texts are read in overlapping chunks of ``piece_bytes``.
    """

    run_suffixes: int = 100_000
    fan_out: int = 4096
    piece_bytes: int = 1 << 16


def with_repeats(
    docs: DataFrame, min_bytes: int = 200, limits: SortLimits = SortLimits()
) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges covered by substrings of ``min_bytes`` that also
    occur elsewhere, in the same or another row. Occurrences may overlap but never cross rows.

    Null, empty and short texts have no repeats. IDs may be null or duplicated; duplicate rows count
    as repeats. Texts may be any length, and empty input returns no rows. An existing ``repeats``
    column is replaced, and all other columns pass through.
    """
    if min_bytes < SEED_BYTES:
        raise ValueError(f"a repeat must have at least {SEED_BYTES} bytes")
    doc_id = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(0))
    join_key = F.struct(
        doc_id.alias("doc_id"), F.xxhash64(text_bytes()).alias("text_hash")
    )
    text_chunks = _split_texts(docs, join_key, min_bytes, limits.piece_bytes)
    sort_plan = _Sort.planned(text_chunks, min_bytes, limits)

    # A deterministic input order ensures that a retried task produces identical runs.
    sorted_chunks = text_chunks.sortWithinPartitions("doc_id", "text_hash", "offset")
    merge_chunks = sorted_chunks.mapInArrow(sort_plan.form_runs, _MERGE_CHUNK_SCHEMA)
    for width in sort_plan.widths[1:]:
        merge_chunks = sort_plan.exchanged(merge_chunks).applyInArrow(
            sort_plan.refining(width), _MERGE_CHUNK_SCHEMA
        )
    repeat_spans = sort_plan.exchanged(merge_chunks).applyInArrow(
        lambda bucket: sort_plan.judge(bucket),
        ", ".join(f"{name} bigint" for name in _SPAN_COLUMNS),
    )
    repeats = repeat_spans.groupBy(F.struct("doc_id", "text_hash").alias("key")).agg(
        spans.merge_spans(F.collect_set(F.struct("start", "end"))).alias("repeats")
    )
    return with_lookup(docs, join_key, repeats).withColumn(
        "repeats", F.coalesce("repeats", F.array())
    )


def remaining_bytes() -> Column:
    """Return the bytes outside ``repeats``. Span boundaries may split a multibyte character."""
    segments = spans.segments_outside_spans(text_bytes(), F.col("repeats"))
    return F.array_join(segments, "").cast("binary")


def remaining_text() -> Column:
    """Return the text outside ``repeats``, dropping partial characters. Nulls are preserved."""

    def trim_partial_characters(segment: Column) -> Column:
        trimmed = F.btrim(
            F.make_valid_utf8(segment), F.lit("\N{REPLACEMENT CHARACTER}")
        )
        return F.coalesce(F.try_validate_utf8(segment), trimmed)

    segments = F.transform(
        spans.segments_outside_spans(text_bytes(), F.col("repeats")),
        trim_partial_characters,
    )
    return F.when(F.col("text").isNotNull(), F.array_join(segments, ""))


def _split_texts(
    docs: DataFrame, join_key: Column, window: int, chunk_bytes: int
) -> DataFrame:
    """Split texts into overlapping chunks so that exactly one chunk fully contains each window."""
    last_start = F.octet_length("text") - window
    return (
        docs.filter(last_start >= 0)
        .select(join_key.alias("key"), text_bytes().alias("text"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), last_start, F.lit(chunk_bytes)))
        )
        .withColumn(
            "text", F.substring("text", F.col("offset") + 1, chunk_bytes + window - 1)
        )
        .select("key.*", "offset", "text")
    )


@dataclass(frozen=True)
class _Sort:
    """Partitioning plan and task functions for one distributed suffix sort.

    A run at level ``i`` covers a partition of ``widths[i]`` buckets. That partition's runs are
    spread over ``widths[i]`` merge groups, so each group receives about one bucket of data.
    """

    window: int
    run_suffixes: int
    buckets: int
    widths: list[int]
    crowded: frozenset[int]

    @classmethod
    def planned(
        cls, text_chunks: DataFrame, window: int, limits: SortLimits
    ) -> "_Sort":
        n_windows = (
            text_chunks.agg(F.sum(F.octet_length("text") - window + 1)).first()[0] or 0
        )
        hot_seeds = _find_hot_seeds(text_chunks, window, limits.run_suffixes // 2)
        estimated_suffixes = 2 * n_windows / (window - SEED_BYTES + 2) + sum(
            hot_seeds.values()
        )
        parallelism = text_chunks.sparkSession.sparkContext.defaultParallelism
        n_buckets = max(
            parallelism, math.ceil(estimated_suffixes / limits.run_suffixes)
        )
        n_levels = max(1, math.ceil(math.log(n_buckets, limits.fan_out)))
        fan_out = math.ceil(n_buckets ** (1 / n_levels))
        widths = [fan_out**level for level in reversed(range(n_levels))]
        return cls(window, limits.run_suffixes, n_buckets, widths, frozenset(hot_seeds))

    def exchanged(self, merge_chunks: DataFrame) -> GroupedData:
        """Assign merge groups to tasks round-robin, since hash partitioning would cause skew."""
        n_partitions = int(
            merge_chunks.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return merge_chunks.repartitionById(
            min(n_partitions, self.buckets), "merge"
        ).groupBy("merge")

    def form_runs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        distinct, repeat_spans = {}, _Spans()
        for suffix in self._suffixes(batches):
            first_seen = distinct.setdefault(suffix[:2], suffix)
            if first_seen is not suffix:
                repeat_spans.add_twins(first_seen, suffix)
            if max(len(distinct), len(repeat_spans)) >= self.run_suffixes:
                yield self._parcels(distinct.values(), repeat_spans, self.widths[0])
                distinct, repeat_spans = {}, _Spans()
        yield self._parcels(distinct.values(), repeat_spans, self.widths[0])

    def refining(self, width: int) -> Callable[[pa.Table], pa.Table]:
        """Return a function that merges runs and splits them into ``width``-bucket partitions."""

        def merge_and_split(merge_chunks: pa.Table) -> pa.Table:
            repeat_spans = _Spans()
            suffixes = [suffix for _, suffix in _merge_runs(merge_chunks, repeat_spans)]
            return pa.Table.from_batches([self._parcels(suffixes, repeat_spans, width)])

        return merge_and_split

    def judge(self, merge_chunks: pa.Table) -> pa.Table:
        """Return a bucket's repeated spans. Only suffixes that share a seed are kept in memory."""
        repeat_spans = _Spans()
        candidates = []
        previous = None
        for entry in _merge_runs(merge_chunks, repeat_spans):
            if entry[0] >= SEED_BYTES:
                candidates += (
                    [entry]
                    if candidates and candidates[-1] is previous
                    else [previous, entry]
                )
            previous = entry
        for suffix, before, after in (
            repeated_extents(candidates, self.window) if candidates else ()
        ):
            repeat_spans.add(suffix, before, after)
        return pa.table(list(repeat_spans.joined().T), _SPAN_COLUMNS)

    def _suffixes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Suffix]:
        window = self.window
        n_buckets = self.buckets
        hot_seeds = self.crowded
        for tail, lead, doc_id, text_hash, position, seed in _extract_anchors(
            batches, window
        ):
            if seed not in hot_seeds:
                yield Suffix(tail, lead, doc_id, text_hash, position, seed % n_buckets)
                continue
            context, start = lead + tail, position - len(lead)
            for offset in range(len(context) - window + 1):
                substring = context[offset : offset + window]
                yield Suffix(
                    substring,
                    b"",
                    doc_id,
                    text_hash,
                    start + offset,
                    zlib.crc32(substring) % n_buckets,
                )

    def _parcels(
        self, suffixes: Iterable[Suffix], repeat_spans: "_Spans", width: int
    ) -> pa.RecordBatch:
        """Encode one run per partition, and route the spans found so far to one run's group."""
        partitions = defaultdict(list)
        for suffix in suffixes:
            partitions[suffix.bucket // width].append(suffix)
        rows = []
        for partition_id, partition_suffixes in partitions.items():
            run = encode(build_sorted_run(partition_suffixes))
            merge_id = partition_id * width + zlib.crc32(run) % width
            rows.append(dict(merge=merge_id, is_run=True, payload=run))
        if len(repeat_spans):
            payload = repeat_spans.joined().tobytes()
            rows.append(
                rows[zlib.crc32(payload) % len(rows)]
                | dict(is_run=False, payload=payload)
            )
        types = dict(merge=pa.int32(), is_run=pa.bool_(), payload=pa.binary())
        return pa.RecordBatch.from_pylist(rows, pa.schema(types))


class _Spans:
    """A buffer of repeated byte ranges, stored as flattened rows of the four span columns."""

    def __init__(self) -> None:
        self.values = array("q")

    def __len__(self) -> int:
        return len(self.values) // 4

    def add(self, suffix: Suffix, before: int, after: int) -> None:
        position = suffix.position
        self.values.extend(
            (suffix.doc_id, suffix.text_hash, position - before, position + after)
        )

    def add_twins(self, *duplicates: Suffix) -> None:
        """Record the full range of each duplicate suffix, since all of its windows repeat."""
        for suffix in duplicates:
            self.add(suffix, len(suffix.lead), len(suffix.tail))

    def joined(self) -> np.ndarray:
        """Merge each text's overlapping or adjacent ranges, as in :func:`spans.merge_spans`."""
        doc_ids, hashes, starts, ends = (
            np.frombuffer(self.values, np.int64).reshape(-1, 4).T
        )
        rows = np.column_stack([doc_ids, hashes, starts])[
            np.lexsort([starts, hashes, doc_ids])
        ]
        ends = ends[np.lexsort([ends, hashes, doc_ids])]
        is_gap = np.ones(len(rows) + 1, bool)
        is_gap[1:-1] = (rows[1:, :2] != rows[:-1, :2]).any(axis=1) | (
            rows[1:, 2] > ends[:-1]
        )
        return np.column_stack([rows[is_gap[:-1]], ends[is_gap[1:]]])


def _merge_runs(merge_chunks: pa.Table, repeat_spans: _Spans) -> Iterator[Entry]:
    """Yield sorted distinct suffixes, adding duplicates and upstream spans to ``repeat_spans``."""
    runs, previous = [], None
    for is_run, payload in zip(
        merge_chunks["is_run"].to_pylist(), merge_chunks["payload"].to_pylist()
    ):
        if is_run:
            runs.append(decode(payload))
        else:
            repeat_spans.values.frombytes(payload)
    for lcp, suffix in merge(runs):
        if lcp == len(suffix.tail) and suffix.lead == previous.lead:
            repeat_spans.add_twins(previous, suffix)
        else:
            yield lcp, (previous := suffix)


def _extract_anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Yield (tail, lead, document ID, text hash, position, seed hash) for each anchor."""
    for batch in batches:
        source_columns = [
            batch[name].to_numpy() for name in ("doc_id", "text_hash", "offset")
        ]
        for rows, block in iter_blocks(batch["text"], _BLOCK_BYTES):
            text_ids, anchor_offsets, starts, ends, seeds = find_anchors(block, window)
            doc_ids, hashes, chunk_offsets = (
                column[rows][text_ids] for column in source_columns
            )
            positions = chunk_offsets + anchor_offsets - block.bounds[text_ids]
            data, tail_starts = block.data, anchor_offsets.tolist()
            tails = [data[start:end] for start, end in zip(tail_starts, ends.tolist())]
            leads = [
                data[start:end] for start, end in zip(starts.tolist(), tail_starts)
            ]
            metadata = (
                column.tolist() for column in (doc_ids, hashes, positions, seeds)
            )
            yield from zip(tails, leads, *metadata)


def _find_hot_seeds(
    text_chunks: DataFrame, window: int, max_contexts: int
) -> dict[int, int]:
    """Return the window count of each seed with more than ``max_contexts`` distinct contexts.

    Like range partition bounds, the seeds and counts are estimated from a sample and only affect
    partitioning. All suffixes are sorted regardless.
    """

    def extract_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in iter_blocks(batch["text"], _BLOCK_BYTES):
                *_, starts, ends, seeds = find_anchors(block, window)
                hashes = [
                    zlib.crc32(block.data[start:end])
                    for start, end in zip(starts, ends)
                ]
                columns = [
                    seeds,
                    pa.array(hashes, pa.int64()),
                    ends - starts - window + 1,
                ]
                yield pa.record_batch(columns, ["seed", "context", "windows"])

    sampling_factor = max(1, max_contexts // _SAMPLES_PER_HOT_SEED)
    hot_seeds = (
        text_chunks.filter(F.xxhash64("doc_id", "offset") % sampling_factor == 0)
        .mapInArrow(extract_contexts, "seed bigint, context bigint, windows bigint")
        .distinct()
        .groupBy("seed")
        .agg(F.count("*").alias("contexts"), F.sum("windows").alias("windows"))
        .filter(F.col("contexts") * sampling_factor > max_contexts)
        .orderBy(F.desc("contexts"), "seed")
        .limit(MAX_HOT_SEEDS)
    )
    return {row.seed: row.windows * sampling_factor for row in hot_seeds.collect()}
