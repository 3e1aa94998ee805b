"""Helpers for reading text tables and joining results to documents with arbitrary extra columns."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import unique_column_name
from wattyard.operators.skew import join_lookup
from wattyard.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def text_bytes() -> Column:
    """Return the ``text`` column as UTF-8 bytes, treating null as empty."""
    return F.coalesce("text", F.lit("")).cast("binary")


def text_digest() -> Column:
    """Return the 32-byte SHA-256 digest of :func:`text_bytes`."""
    return F.unhex(F.sha2(text_bytes(), 256))


def row_key(digest: Column, id_col: str = "doc_id") -> Column:
    """Build a composite (id, digest) key that works even with null or duplicate ids.

    Identical texts with different ids get different keys.
    """
    return F.struct(F.col(id_col).alias("doc_id"), digest.alias("digest"))


def with_struct_fields(docs: DataFrame, struct: Column) -> DataFrame:
    """Add each field of ``struct`` as a column, evaluating the struct once."""
    tmp_col = unique_column_name(docs, "_fields")
    with_struct = docs.withColumn(tmp_col, struct)
    fields = with_struct.schema[tmp_col].dataType.names
    return with_struct.withColumns(
        {field: F.col(tmp_col)[field] for field in fields}
    ).drop(tmp_col)


def with_lookup(docs: DataFrame, join_key: Column, lookup: DataFrame) -> DataFrame:
    """Left-join ``lookup`` where its ``key`` equals ``join_key``, adding its other columns.

    Keys must be unique in ``lookup``; any number of documents may share one.
    """
    key_col = unique_column_name(docs, "_key")
    keyed = docs.withColumn(key_col, join_key).drop(*lookup.drop("key").columns)
    return join_lookup(
        keyed, lookup.withColumnRenamed("key", key_col), key_col, "left"
    ).drop(key_col)


def select_by_row_key(docs: DataFrame, selected_keys: DataFrame) -> DataFrame:
    """Return one document per distinct :func:`row_key` in the ``key`` column of ``selected_keys``.

    Other columns of ``selected_keys`` are added. Rows with the same id and text are deduplicated,
    keeping the one whose other columns sort first as JSON. Spark drops most of the duplicates
    before the shuffle.
    """
    key_col = unique_column_name(docs, "_key")
    rank_col = unique_column_name(docs, "_rank")
    tiebreak_cols = [
        f"`{name.replace('`', '``')}`" for name in docs.drop("text").columns
    ]
    dedup_window = Window.partitionBy(key_col).orderBy(
        F.to_json(F.struct(*tiebreak_cols))
    )
    return (
        docs.withColumn(key_col, row_key(text_digest()))
        .withColumn(rank_col, F.row_number().over(dedup_window))
        .filter(F.col(rank_col) == 1)
        .join(selected_keys.withColumnRenamed("key", key_col), key_col)
        .drop(key_col, rank_col)
    )
