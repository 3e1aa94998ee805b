"""Joins and splits that mitigate data skew by spreading hot keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import unique_column_name
from wattyard.plans.lineage import checkpoint


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a possibly skewed ``df`` to an unskewed ``lookup_df`` of any size.

    Spark broadcasts a small lookup table. For a large one it applies skew join optimization, but
    only if both sides come directly from a shuffle and no later step relies on the join's
    partitioning. Adding a hash of the keys to the join keys guarantees both, since no other step
    is partitioned by that hash.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    hash_column = unique_column_name(df, "_key_hash")
    left, right = (
        side.withColumn(hash_column, F.xxhash64(*join_keys)) for side in (df, lookup_df)
    )
    return left.join(right, [*join_keys, hash_column], how).drop(hash_column)


def join_salted(
    df: DataFrame, small_df: DataFrame, key: str, id_column: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``small_df``, salting the join key to spread each key over all partitions."""
    salts = F.sequence(F.lit(0), F.lit(_salt_count(df) - 1))
    replicated_df = small_df.withColumn("_salt", F.explode(salts))
    return (
        _with_salt(df, id_column).join(replicated_df, [key, "_salt"], how).drop("_salt")
    )


def split_hot_keys(
    df: DataFrame, key: str, id_column: str, most_rows: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``df`` into rows whose key occurs at most ``most_rows`` times and rows with hot keys.

    The first result is safe to group by key; the second is ``None`` if there are no hot keys.
    ``df`` is read more than once, so pass a stored table or a checkpoint.
    """
    key_counts_df = df.groupBy(key).count()
    hot_keys_df = checkpoint(
        key_counts_df.filter(F.col("count") > most_rows).select(key)
    )
    if hot_keys_df.isEmpty():
        return df, None
    unskewed_df = join_salted(df, hot_keys_df, key, id_column, "left_anti")
    return unskewed_df, join_salted(df, hot_keys_df, key, id_column, "left_semi")


def find_duplicate_key_rows(df: DataFrame, key: str, id_column: str) -> DataFrame:
    """Return all rows whose ``key`` occurs more than once.

    Rows are counted and joined by key and salt, so only a key's partial counts are shuffled to a
    single task.
    """
    salted_df = _with_salt(df, id_column)
    duplicate_keys_df = (
        salted_df.groupBy(key, "_salt")
        .count()
        .withColumn("_rows", F.sum("count").over(Window.partitionBy(key)))
        .filter("_rows > 1")
    )
    return salted_df.join(duplicate_keys_df, [key, "_salt"], "left_semi").select(
        *df.columns
    )


def _salt_count(df: DataFrame) -> int:
    return 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _with_salt(df: DataFrame, id_column: str) -> DataFrame:
    """Add a ``_salt`` column, hashed from the row ID so that task retries are deterministic."""
    return df.withColumn("_salt", F.pmod(F.hash(id_column), F.lit(_salt_count(df))))
