"""Incremental exact deduplication of each delivery (batch of documents) against earlier ones.

The index is a Parquet table of text digests, bucketed and sorted by digest. A delivery's distinct
digests are anti-joined to the index with a sort-merge join, and the new ones are appended. The
index is never shuffled, and these steps carry only digests, not text.

Texts are compared byte for byte, with null treated as empty. The canonical document for a text is
the one with the largest ``doc_id`` in the first delivery that contains it. Null ids sort lowest.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.errors import ConflictError, DataError
from wattyard.llm.documents import select_by_row_key, row_key, text_digest, with_lookup
from wattyard.plans.lineage import materialize
from wattyard.sources.records import Record, RecordLog

# Data subdirectory used until a compaction commits a new one to the log.
_INITIAL_DATA_DIR = "digests"


class DigestIndex:
    """A persistent digest index at ``path``, created if it does not exist.

    ``buckets`` is fixed at creation and limits the parallelism of later deliveries, so size it for
    the expected corpus. It defaults to the session's shuffle partitions.

    Appended rows are tagged with an attempt id and become visible only once that id is committed
    to the log. A delivery that fails midway therefore affects no results and is safe to retry.
    """

    def __init__(
        self, spark: SparkSession, path: str, buckets: int | None = None
    ) -> None:
        self._spark, self._folder = spark, path
        self._log = RecordLog(spark, f"{path}/log")
        n_buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        self._log.create(1, {"buckets": n_buckets, "deliveries": {}})
        self.buckets = self._log.read(1)["buckets"]

    def add(self, docs: DataFrame, delivery: str) -> DataFrame:
        """Index the documents of a named delivery and return one row per distinct text.

        The columns are ``digest``, ``keep_id``, ``group_size`` (row count in this delivery) and
        ``is_new`` (absent from all earlier deliveries). Rerunning a delivery is idempotent;
        reusing its name for different documents raises ``DataError``.
        """
        digests = materialize(
            docs.groupBy(text_digest().alias("digest")).agg(
                F.max("doc_id").cast("bigint").alias("keep_id"),
                F.count("*").alias("group_size"),
            )
        )
        checksum = digests.agg(F.bit_xor(F.xxhash64(*digests.columns))).first()[0]
        version = self._log.last_number()
        record = self._log.read(version)
        deliveries = {delivery: {"attempt": uuid.uuid4().hex, "content": checksum}}
        deliveries |= record["deliveries"]
        if deliveries[delivery]["content"] != checksum:
            raise DataError(
                f"delivery {delivery} was indexed before with other documents"
            )
        attempt_id = deliveries[delivery]["attempt"]
        new_record = record | {"deliveries": deliveries}

        # Match the index's bucketing so that the joins do not shuffle the index.
        digests = digests.repartition(self.buckets, "digest")
        if delivery not in record["deliveries"]:
            new_digests = digests.join(self._entries(new_record), "digest", "left_anti")
            self._append(
                new_digests.withColumn("attempt", F.lit(attempt_id)),
                version + 1,
                new_record,
            )
        return (
            digests.drop("keep_id")
            .join(self._entries(new_record), "digest")
            .withColumn("is_new", F.col("attempt") == attempt_id)
            .select("digest", "keep_id", "group_size", "is_new")
        )

    def compact(self) -> str:
        """Rewrite each bucket as one sorted file, without a shuffle, and return the new directory.

        Every delivery adds a file to each bucket, so run this periodically. It removes rows from
        failed attempts without changing any results. Old directories are kept for active readers.
        If a compaction and a delivery run concurrently, the later commit fails and can be retried.
        """
        version = self._log.last_number()
        record = self._log.read(version)
        new_record = record | {"files": f"{_INITIAL_DATA_DIR}-{uuid.uuid4().hex}"}
        # Digests are already unique; dropDuplicates makes Spark read each bucket in one task.
        self._append(
            self._entries(record).dropDuplicates(["digest"]), version + 1, new_record
        )
        return self._location(new_record)

    def _append(self, entries: DataFrame, version: int, record: Record) -> None:
        """Write ``entries`` to the data directory of ``record``, then commit it to the log."""
        with self._catalog_table(record) as table:
            entries.select("digest", "keep_id", "attempt").write.insertInto(table)
        if not self._log.create(version, record):
            raise ConflictError(f"{self._folder} was changed by another run")

    def _entries(self, record: Record) -> DataFrame:
        attempt_ids = [entry["attempt"] for entry in record["deliveries"].values()]
        with self._catalog_table(record) as table:
            return (
                self._spark.table(table)
                .filter(F.col("attempt").isin(attempt_ids))
                .hint("merge")
            )

    def _location(self, record: Record) -> str:
        return f"{self._folder}/{record.get('files', _INITIAL_DATA_DIR)}"

    @contextmanager
    def _catalog_table(self, record: Record) -> Iterator[str]:
        """Temporarily register the data files as a catalog table and yield its name.

        Spark reads bucketing metadata only from the catalog. The table is external, so dropping
        it does not delete the files.
        """
        table = f"digest_index_{uuid.uuid4().hex}"
        location = self._location(record).replace("\\", "\\\\").replace("'", "\\'")
        self._spark.sql(
            f"""CREATE TABLE {table} (digest binary, keep_id bigint, attempt string) USING parquet
                CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS
                LOCATION '{location}'"""
        )
        try:
            yield table
        finally:
            self._spark.sql(f"DROP TABLE {table}")


def with_exact_duplicates(
    docs: DataFrame, index: DigestIndex, delivery: str
) -> DataFrame:
    """Index a delivery and add ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Rows with the same id and text each count towards ``group_size`` and get identical results.
    Texts are hashed in full regardless of length, and an empty delivery gives empty output.
    Existing columns with the output names are replaced; all others pass through.
    """
    lookup = index.add(docs, delivery).select(
        F.col("digest").alias("key"),
        "keep_id",
        "group_size",
        F.col("is_new").alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
    is_canonical = F.col("kept") & F.col("doc_id").eqNullSafe(F.col("keep_id"))
    return with_lookup(docs, text_digest(), lookup).withColumn("kept", is_canonical)


def drop_exact_duplicates(
    docs: DataFrame, index: DigestIndex, delivery: str
) -> DataFrame:
    """Index a delivery and return exactly one row for each text that was new to the index."""
    new_digests = index.add(docs, delivery).filter("is_new")
    return select_by_row_key(
        docs, new_digests.select(row_key(F.col("digest"), "keep_id").alias("key"))
    )
