"""Running aggregates for skewed keys that are too large for one task.

A window function sends all rows of a key to one task. These operators instead range-partition by
the key and sort columns, which splits a hot key across balanced partitions. Each partition is
scanned independently, then combined with the key's aggregate from the preceding partitions.

``order_by`` lists ascending sort columns that should uniquely identify a row within its key. Rows
that tie on all of them stay in one partition and are scanned in nondeterministic order.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.numbers import coalesce_zero
from wattyard.plans.lineage import checkpoint

_VALUE = "_value"
_SLICE = "_slice"
_OWN = "_own"
_CARRIED = "_carried"


def with_sum_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the running sum of ``value`` over each key's preceding rows, or 0 for its first row."""
    scanned_df = _prefix_scan(
        df.withColumn(_VALUE, value), keys, order_by, F.sum, F.sum(_VALUE)
    )
    return scanned_df.select(
        *df.columns, (coalesce_zero(_OWN) + coalesce_zero(_CARRIED)).alias(output_col)
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    start: int = 0,
) -> DataFrame:
    """Add a row number from ``start`` within each key, or globally if ``keys`` is empty."""
    numbered_df = with_sum_before(df, keys, order_by, F.lit(1), output_col)
    return numbered_df.withColumn(output_col, F.col(output_col) + start)


def with_last_before(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add the last non-null ``value`` among each key's preceding rows."""
    partition_last = F.max_by(
        _VALUE, F.when(F.col(_VALUE).isNotNull(), F.struct(*order_by))
    )
    scanned_df = _prefix_scan(
        df.withColumn(_VALUE, value), keys, order_by, _last_known, partition_last
    )
    return scanned_df.select(*df.columns, F.coalesce(_OWN, _CARRIED).alias(output_col))


def with_version_as_of(
    df: DataFrame,
    versions: DataFrame,
    key: str,
    time_col: str,
    row_id: str,
    version_id: str,
) -> DataFrame:
    """As-of join: add the ``version_id`` of the key's latest version at or before ``time_col``.

    Both tables must have the ``key`` and ``time_col`` columns. Ties between versions are broken by
    the highest id. The two sides are unioned into one timeline, so the cost is that of a sort even
    when a key is heavily skewed on both sides.
    """
    timeline = df.withColumns(
        {"_is_row": F.lit(True), "_id": F.col(row_id)}
    ).unionByName(
        versions.select(
            key, time_col, F.lit(False).alias("_is_row"), F.col(version_id).alias("_id")
        ),
        allowMissingColumns=True,
    )
    version = F.when(~F.col("_is_row"), F.col("_id"))
    matched_df = with_last_before(
        timeline, [key], [time_col, "_is_row", "_id"], version, version_id
    )
    return matched_df.filter("_is_row").select(*df.columns, version_id)


def _last_known(column: str) -> Column:
    return F.last(column, ignorenulls=True)


def _prefix_scan(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[str], Column],
    partition_agg: Column,
) -> DataFrame:
    """Aggregate preceding values separately for each row's partition and for earlier partitions."""
    if not keys:
        df = df.withColumn("_all", F.lit(0))
        keys = ["_all"]
    # Range boundaries are sampled, so checkpoint to ensure both reads see the same partitions.
    partitioned_df = checkpoint(
        df.repartitionByRange(*keys, *order_by).withColumn(
            _SLICE, F.spark_partition_id()
        )
    )
    preceding_frame = (Window.unboundedPreceding, -1)
    row_window = (
        Window.partitionBy(*keys, _SLICE)
        .orderBy(*order_by)
        .rowsBetween(*preceding_frame)
    )
    partition_window = (
        Window.partitionBy(*keys).orderBy(_SLICE).rowsBetween(*preceding_frame)
    )
    join_key = F.struct(*keys, _SLICE).alias("_part")
    carryover_df = (
        partitioned_df.groupBy(*keys, _SLICE)
        .agg(partition_agg.alias(_VALUE))
        .select(join_key, agg_func(_VALUE).over(partition_window).alias(_CARRIED))
        .filter(F.col(_CARRIED).isNotNull())
    )
    local_scan_df = partitioned_df.select(
        "*", join_key, agg_func(_VALUE).over(row_window).alias(_OWN)
    )
    # Only a partition's first key can carry over, so the broadcast has at most one row per partition.
    return local_scan_df.join(F.broadcast(carryover_df), "_part", "left")
