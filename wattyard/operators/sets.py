"""Union, comparison and merge operations on DataFrames, with multiset semantics."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.functions.numbers import coalesce_zero


def constant_rows(spark: SparkSession, *columns: Column) -> DataFrame:
    """Evaluate literal ``columns``, such as a list of categories, without a Python worker."""
    return spark.range(0, 1, numPartitions=1).select(*columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null.

    A union followed by an aggregation can replace an outer join plus a group-by. It needs only
    one shuffle of partial aggregates, so it is not affected by key skew.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def count_copies(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count each distinct row as ``left_copies`` and ``right_copies``, treating nulls as equal."""
    tagged_df = union_by_name(
        [left.withColumn("_left", F.lit(True)), right.withColumn("_left", F.lit(False))]
    )
    return tagged_df.groupBy(*left.columns).agg(
        F.count_if("_left").alias("left_copies"),
        F.count_if(~F.col("_left")).alias("right_copies"),
    )


def merge_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Merge single-row DataFrames with different columns into one row, without a join."""
    unioned_df = union_by_name(single_row_dfs)
    return unioned_df.agg(*(F.max(name).alias(name) for name in unioned_df.columns))


def with_totals(df: DataFrame, key: str, *totals_dfs: DataFrame) -> DataFrame:
    """Left join per-key counts and sums to ``df``, filling missing totals with 0."""
    for totals_df in totals_dfs:
        zero_filled_columns = {
            name: coalesce_zero(name) for name in totals_df.columns if name != key
        }
        df = df.join(totals_df, key, "left").withColumns(zero_filled_columns)
    return df
