"""Top-N selection and deduplication, per group or across a table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import ColumnOrName


def top_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, numbered from 1 in ``rn``.

    Spark applies a rank limit of up to 1,000 before the shuffle, so a hot key shuffles at most
    ``limit`` rows from each input partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rn", row_number).filter(F.col("rn") <= limit)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    return top_per_key(df, keys, order_by, 1).drop("rn")


def top_rows(df: DataFrame, order_by: Sequence[ColumnOrName], limit: int) -> DataFrame:
    """Return the first ``limit`` rows of the whole table, numbered from 1 in ``rn``.

    ``order_by`` always sorts ascending. Negate a numeric column to rank it in descending order.
    """
    entry = F.struct(
        F.struct(*order_by).alias("rank"), F.struct(*df.columns).alias("row")
    )
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(F.sort_array(F.collect_list(entry)).alias("entries"))
        .select(F.posexplode("entries"))
        .select((F.col("pos") + 1).alias("rn"), "col.row.*")
    )


def drop_conflicting_keys(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate by ``key``, dropping null keys and keys whose rows are not all identical."""
    row = F.struct(*df.columns)
    return (
        df.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.min(row).alias("lowest"), F.max(row).alias("highest"))
        .filter(F.col("lowest") == F.col("highest"))
        .select("lowest.*")
    )


def with_global_aggregates(categories: DataFrame, **aggregates: Column) -> DataFrame:
    """Add global aggregates to each row of a small table of fixed categories.

    All rows are collected into one array, so use this only when the row count is bounded
    regardless of data volume, such as one row per hour of the day.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    aggregated_df = categories.agg(
        F.collect_list(F.struct(*categories.columns)).alias("_rows"), *agg_exprs
    )
    return aggregated_df.select(F.inline("_rows"), *aggregates)
