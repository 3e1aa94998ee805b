"""Column expressions for arrays of spans, each a struct of ``start`` and exclusive ``end``."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<start bigint, end bigint>>"


def merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent ``spans`` and return them in sorted order.

    With starts and ends sorted separately, a merged span ends wherever an end is less than the
    next start, so no running maximum is needed.
    """

    def merge_sorted(pairs: Column) -> Column:
        def is_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(pairs, index - 1)["end"] < F.get(pairs, index)["start"],
                F.lit(True),
            )

        start_pairs = F.filter(pairs, lambda _, index: is_gap_before(index))
        end_pairs = F.filter(pairs, lambda _, index: is_gap_before(index + 1))
        return _zip_spans(start_pairs["start"], end_pairs["end"])

    return _evaluate_once(
        _zip_spans(F.sort_array(spans["start"]), F.sort_array(spans["end"])),
        merge_sorted,
    )


def total_length(spans: Column) -> Column:
    zero = F.lit(0).cast("bigint")
    return F.aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def segments_outside_spans(data: Column, merged_spans: Column) -> Column:
    """Return the segments outside the spans from :func:`merge_spans`, without UTF-8 validation."""
    starts = F.array_prepend(merged_spans["end"], F.lit(0).cast("bigint"))
    ends = F.array_append(merged_spans["start"], F.octet_length(data).cast("bigint"))

    def extract_segments(source: Column) -> Column:
        def slice_segment(start: Column, end: Column) -> Column:
            return F.substring(source, start + 1, end - start).cast("string")

        return F.zip_with(starts, ends, slice_segment)

    return _evaluate_once(data, extract_segments)


def _zip_spans(starts: Column, ends: Column) -> Column:
    return F.zip_with(starts, ends, lambda start, end: F.struct(start, end)).cast(
        SPANS_TYPE
    )


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)`` without Spark re-evaluating ``value`` for each array element."""
    return F.transform(F.array(value), lambda evaluated: func(evaluated))[0]
