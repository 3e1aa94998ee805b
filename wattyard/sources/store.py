"""Versioned Parquet tables with atomic multi-table commits.

Every change is written to a new folder. A commit is a small manifest listing each table's
folders, so readers see either all of a change or none of it, and an interrupted run leaves
only unreferenced folders behind. Earlier versions remain readable.
"""

import uuid
from collections import Counter
from collections.abc import Callable, Collection
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wattyard.errors import ConflictError, DataError
from wattyard.functions.numbers import integer_divide
from wattyard.operators.skew import join_lookup
from wattyard.sources.records import Record, RecordLog, list_subfolders

# Number of consecutive ids per bucket. The value is fixed when a store is created.
IDS_PER_BUCKET_SETTING = "spark.wattyard.idsPerBucket"
DEFAULT_IDS_PER_BUCKET = 1_000_000

# These limits bound the size of commit records and bucket lists.
MAX_BUCKETS = 4096
MAX_FOLDERS_PER_BUCKET = 16

WRITERS_PER_BUCKET = 8

Buckets = Collection[int] | None

_BUCKET_COLUMN = "bucket"


@dataclass(frozen=True)
class Table:
    """A table definition, optionally bucketed so that a change rewrites only affected buckets.

    ``bucket_by`` is a SQL expression returning a non-null integer. Ids and day numbers work well
    because changes cluster around recent values. ``span`` overrides the values per bucket.

    A table with a ``fold`` is merge-on-read: changes are appended, and ``fold`` reduces them to
    the current state on every read and during bucket compaction.
    """

    name: str
    bucket_by: str | None = None
    span: int | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def unfolded(self) -> "Table":
        """This table without merge-on-read, for callers that merge its raw rows with others."""
        return Table(self.name, self.bucket_by, self.span)


class TableStore:
    """The latest snapshot of the tables in a folder, plus this instance's uncommitted changes."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.spark = spark
        self.root = root
        self._commits = RecordLog(spark, f"{root}/commits")
        self.version = self._commits.last_number()
        commit = self._commits.read(self.version) if self.version else {}
        self.properties: Record = commit.get("properties", {})
        self._tables: dict[str, Record] = commit.get("tables", {})
        self._ids_per_bucket = commit.get("ids_per_bucket") or int(
            spark.conf.get(IDS_PER_BUCKET_SETTING, str(DEFAULT_IDS_PER_BUCKET))
        )

    def has(self, table: Table) -> bool:
        return table.name in self._tables

    def buckets_of(self, table: Table, df: DataFrame) -> Buckets:
        """Return the buckets ``df`` maps to, or ``None`` (all) if pruning would not help."""
        if len(set(self._folders(table).values())) <= 1:
            return None
        return df.agg(F.collect_set(self._bucket(table))).first()[0]

    def read(self, table: Table, buckets: Buckets = None) -> DataFrame:
        """Read a snapshot of the table or the given buckets, unaffected by later changes."""
        df = self._stored(table, buckets)
        return table.fold(df) if table.fold else df

    def matching(
        self, table: Table, keys: DataFrame, like: DataFrame, unique_keys: bool = False
    ) -> DataFrame:
        """Return the rows matching ``keys``. A missing table is empty, with the schema of ``like``.

        Only the keys' buckets are read. If Spark knows ``keys`` is small, it broadcasts it and
        filters during the scan. Set ``unique_keys`` to skip the shuffle that deduplicates the keys.
        """
        if not self.has(table):
            return like.limit(0)
        stored = self._stored(table, self.buckets_of(table, keys))
        distinct_keys = keys if unique_keys else keys.distinct()
        matched = join_lookup(stored, distinct_keys, keys.columns, "semi").select(
            *stored.columns
        )
        return table.fold(matched) if table.fold else matched

    def read_or_empty(
        self, table: Table, like: DataFrame, buckets: Buckets = None
    ) -> DataFrame:
        """Like :meth:`read`, but treat a missing table as empty, with the schema of ``like``."""
        return self.read(table, buckets) if self.has(table) else like.limit(0)

    def replace(
        self, table: Table, df: DataFrame, buckets: Buckets = None
    ) -> DataFrame:
        """Overwrite the table, or the given buckets, with ``df`` and read the result back."""
        self._swap(table, df, buckets, df.schema)
        return self.read(table, buckets)

    def append(self, table: Table, df: DataFrame) -> list[str]:
        """Append ``df`` and compact any buckets that exceed the folder limit.

        Returns the paths containing only the appended rows. They remain readable after compaction.
        """
        existing = self._folders(table)
        self._swap(table, df, (), df.schema)
        new_paths = [
            f"{self.root}/{name}"
            for name in self._folders(table)
            if name not in existing
        ]
        counts = Counter(self._folders(table).values())
        to_compact = [
            bucket for bucket, count in counts.items() if count > MAX_FOLDERS_PER_BUCKET
        ]
        if to_compact:
            self._swap(table, self.read(table, to_compact), to_compact, df.schema)
        return new_paths

    def append_and_read(self, table: Table, df: DataFrame) -> DataFrame:
        """Append ``df`` and read the appended rows back, avoiding an intermediate copy."""
        paths = self.append(table, df)
        return (
            self.spark.read.schema(df.schema).parquet(*paths) if paths else df.limit(0)
        )

    def upsert(self, table: Table, df: DataFrame, keys: DataFrame) -> None:
        """Delete the stored rows matching ``keys`` and insert ``df``.

        ``keys`` must be distinct, cover every row of ``df`` and include the bucketing column.
        """
        buckets = self.buckets_of(table, keys)
        stored = self.read_or_empty(table, df, buckets)
        unchanged = join_lookup(stored, keys, keys.columns, "left_anti")
        self.replace(table, df.unionByName(unchanged), buckets)

    def commit(self, **properties: Any) -> None:
        """Commit all changes atomically. Raise ``ConflictError`` if another run committed first."""
        self.properties = self.properties | properties
        commit = {
            "properties": self.properties,
            "ids_per_bucket": self._ids_per_bucket,
            "tables": self._tables,
        }
        if not self._commits.create(self.version + 1, commit):
            raise ConflictError(f"{self.root} was changed by another run")
        self.version += 1

    def _stored(self, table: Table, buckets: Buckets) -> DataFrame:
        if not self.has(table):
            raise DataError(f"{self.root} holds no table {table.name}")
        schema = StructType.fromJson(self._tables[table.name]["schema"])
        paths = [f"{self.root}/{folder}" for folder in self._folders(table, buckets)]
        if not paths:
            return self.spark.createDataFrame([], schema).limit(0)
        return self.spark.read.schema(schema).parquet(*paths)

    def _swap(
        self, table: Table, df: DataFrame, buckets: Buckets, schema: StructType
    ) -> None:
        folders = self._folders(table)
        replaced = self._folders(table, buckets)
        retained = {
            name: bucket for name, bucket in folders.items() if name not in replaced
        }
        self._tables[table.name] = {
            "schema": schema.jsonValue(),
            "folders": retained | self._write(table, df),
        }

    def _bucket(self, table: Table) -> Column:
        span = table.span or self._ids_per_bucket
        return F.pmod(integer_divide(F.expr(table.bucket_by), span), F.lit(MAX_BUCKETS))

    def _folders(self, table: Table, buckets: Buckets = None) -> dict[str, int]:
        folders = self._tables[table.name]["folders"] if self.has(table) else {}
        selected_buckets = set(folders.values() if buckets is None else buckets)
        return {
            name: bucket
            for name, bucket in folders.items()
            if bucket in selected_buckets
        }

    def _write(self, table: Table, df: DataFrame) -> dict[str, int]:
        """Write ``df`` to new folders and return a mapping from folder to bucket."""
        folder = f"{table.name}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        if table.bucket_by is None:
            df.write.parquet(path)
            return {folder: 0}
        # Rebalancing coalesces small partitions into one task and splits large ones across tasks.
        salt = F.pmod(F.xxhash64(F.expr(table.bucket_by)), F.lit(WRITERS_PER_BUCKET))
        salted = df.withColumns({_BUCKET_COLUMN: self._bucket(table), "_piece": salt})
        salted.hint("rebalance", _BUCKET_COLUMN, "_piece").drop("_piece").write.parquet(
            path, partitionBy=_BUCKET_COLUMN
        )
        parts = list_subfolders(self.spark, path)
        return {
            f"{folder}/{part}": int(part.removeprefix(f"{_BUCKET_COLUMN}="))
            for part in parts
        }
