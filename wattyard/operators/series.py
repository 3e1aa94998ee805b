"""Resample intervals and sparse readings into regular time series."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.times import SECONDS_PER_HOUR, epoch_seconds

_BLOCK_ORIGINS = 512


def explode_by_hour(df: DataFrame, start_col: str, end_col: str) -> DataFrame:
    """Explode each interval into one row per clock hour that it overlaps.

    Expects whole-second times with ``end_col`` (exclusive) after ``start_col``. Adds
    ``hour_number``, the overlap in ``seconds``, its ``share`` of the interval, and
    ``covers_start``, which indicates whether the interval contains the start of the hour.
    """
    start, end = F.col("_begin"), F.col("_finish")
    hours = F.sequence(
        F.floor(start / SECONDS_PER_HOUR), F.floor((end - 1) / SECONDS_PER_HOUR)
    )
    hour_start = F.col("hour_number") * SECONDS_PER_HOUR
    overlap_seconds = F.least(end, hour_start + SECONDS_PER_HOUR) - F.greatest(
        start, hour_start
    )
    return (
        df.withColumns(
            {"_begin": epoch_seconds(start_col), "_finish": epoch_seconds(end_col)}
        )
        .withColumn("hour_number", F.explode(hours))
        .select(
            *df.columns,
            "hour_number",
            overlap_seconds.alias("seconds"),
            (overlap_seconds / (end - start)).alias("share"),
            (start <= hour_start).alias("covers_start"),
        )
    )


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    fill_values: Mapping[str, Column | float | None],
    bounds: tuple[int, int] | None = None,
) -> DataFrame:
    """Fill gaps so that each series has a row for every integer value of ``step_col``.

    A series spans the inclusive ``bounds``, defaulting to its own first and last steps. Generated
    rows use ``fill_values`` where given. Other columns are copied from the previous row, or from
    the first row for a leading gap.

    Expects at most one row per key and step, so the time range bounds the size of each series.
    Only input rows are shuffled; missing rows are generated after the shuffle.
    """
    series_window = Window.partitionBy(*keys).orderBy(step_col)
    source_step = F.col(step_col)
    first_step, last_step = (
        (F.lit(bound) for bound in bounds) if bounds else (source_step, source_step)
    )
    ranges_df = df.select(
        "*",
        F.when(F.lag(step_col).over(series_window).isNull(), first_step)
        .otherwise(source_step)
        .alias("_from"),
        F.coalesce(F.lead(step_col).over(series_window) - 1, last_step).alias("_to"),
    )
    exploded_df = ranges_df.withColumn("_step", F.explode(F.sequence("_from", "_to")))
    is_generated = F.col("_step") != source_step
    filled_columns = {
        name: F.when(is_generated, fill_values[name]).otherwise(F.col(name))
        for name in fill_values
    }
    return exploded_df.withColumns({**filled_columns, step_col: F.col("_step")}).select(
        *df.columns
    )


def forward_backward_fill(column: str, keys: Sequence[str], step_col: str) -> Column:
    """Forward-fill ``column`` within each series, then backfill any leading nulls."""
    series_window = Window.partitionBy(*keys).orderBy(step_col)
    running_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return F.coalesce(
        F.last(column, ignorenulls=True).over(running_window),
        F.first(column, ignorenulls=True).over(full_window),
    )


def windows(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    before: int,
    after: int,
    is_origin: Column,
) -> DataFrame:
    """Build sliding windows over series of contiguous, non-negative steps.

    Returns the keys, ``step_col`` and ``window`` for each step that satisfies ``is_origin`` and has
    a complete window: ``before`` preceding rows, then ``after`` rows starting at that step. Rows
    are collected once into overlapping blocks and windows are sliced from those, which is much
    cheaper than collecting each window separately.
    """
    step, block = F.col(step_col), F.col("_block")
    origin_bounds = (step - after + 1, step + before)
    blocks = F.sequence(*(F.floor(origin / _BLOCK_ORIGINS) for origin in origin_bounds))
    entry = F.struct(step_col, *df.drop(step_col, *keys).columns)
    origins = F.sequence(block * _BLOCK_ORIGINS, (block + 1) * _BLOCK_ORIGINS - 1)
    start_offset = step - before - F.col("_rows")[0][step_col]
    return (
        df.withColumn("_block", F.explode(blocks))
        .groupBy(*keys, "_block")
        .agg(F.sort_array(F.collect_list(entry)).alias("_rows"))
        .withColumn(step_col, F.explode(origins.cast("array<int>")))
        .filter(is_origin & start_offset.between(0, F.size("_rows") - before - after))
        .select(
            *keys,
            step_col,
            F.slice("_rows", start_offset + 1, before + after).alias("window"),
        )
    )
