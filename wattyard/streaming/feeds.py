"""Read Parquet file streams and apply each micro-batch exactly once."""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from wattyard.errors import JobError
from wattyard.sources.store import TableStore
from wattyard.sources.tables import SCHEMAS, read_table

# Stages a micro-batch's changes in the store; the caller commits them.
Merge = Callable[[TableStore, DataFrame], None]

REPLAY_BATCHES = 3
MAX_ROWS_PER_REPLAY_FILE = 100_000


def read_feed(
    spark: SparkSession, feed_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files arriving in ``feed_dir``, using the declared schema of ``table``."""
    options = {} if files_per_batch is None else {"maxFilesPerTrigger": files_per_batch}
    return spark.readStream.schema(SCHEMAS[table]).options(**options).parquet(feed_dir)


def replay_table(
    spark: SparkSession,
    data_dir: str,
    table: str,
    feed_dir: str,
    num_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay a table through ``feed_dir`` in about ``num_batches`` batches, as in a backfill."""
    df = read_table(spark, data_dir, table)
    rows_per_file = min(math.ceil(df.count() / num_batches), MAX_ROWS_PER_REPLAY_FILE)
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(feed_dir)
    num_files = len(spark.read.schema(df.schema).parquet(feed_dir).inputFiles())
    return read_feed(spark, feed_dir, table, math.ceil(num_files / num_batches))


def start(
    feed: DataFrame, merge: Merge, output_dir: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Merge available data and stop, or keep running at an interval such as ``"1 minute"``.

    Each batch's changes are committed with its batch id. If the query stops before Spark
    checkpoints the batch, the retried batch is recognised and skipped. A query that has lost its
    checkpoint restarts from batch 0 with a new query id, and fails on the id mismatch.
    """
    spark = feed.sparkSession

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        store = TableStore(spark, output_dir)
        last_batch_id = store.properties.get("batch", -1)
        stream_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        if store.properties.setdefault("stream_id", stream_id) != stream_id:
            raise JobError(
                f"the progress of the stream that wrote {output_dir} is lost"
            )
        if batch_id < last_batch_id:
            raise JobError(
                f"the stream's progress in {output_dir} is older than its tables"
            )
        if batch_id > last_batch_id:
            merge(store, batch)
            store.commit(batch=batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = feed.writeStream.foreachBatch(process_batch).trigger(**trigger)
    return writer.start(checkpointLocation=f"{output_dir}/progress")


def process_available(feed: DataFrame, merge: Merge, output_dir: str) -> TableStore:
    """Merge all data that has arrived since the last run and return the updated store."""
    start(feed, merge, output_dir).awaitTermination()
    return TableStore(feed.sparkSession, output_dir)
