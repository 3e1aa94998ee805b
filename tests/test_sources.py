"""Tests for files, record logs and table stores. All edge-case strings are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace

import pytest

from tests.support import settings, collect_sorted_tuples
from wattyard.errors import ConflictError, JobError
from wattyard.plans.lineage import shared_folder
from wattyard.session import build_session
from wattyard.sources.records import RecordLog
from wattyard.sources.store import (
    IDS_PER_BUCKET_SETTING,
    MAX_FOLDERS_PER_BUCKET,
    Table,
    TableStore,
)

ITEMS = Table("items", bucket_by="id", span=10)
NOTES = Table("notes")


def test_only_one_concurrent_writer_creates_a_record(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path))

    with ThreadPoolExecutor(8) as pool:
        created = list(
            pool.map(lambda writer_id: log.create(1, {"writer": writer_id}), range(8))
        )

    assert created.count(True) == 1
    assert log.read(1) == {"writer": created.index(True)}


def test_last_record_number_is_correct_for_any_log_length(spark, tmp_path):
    log = RecordLog(spark, str(tmp_path))
    for record_number in range(1, 11):
        assert log.last_number() == record_number - 1
        log.create(record_number, {})


def test_readers_see_only_committed_snapshots(spark, tmp_path):
    writer = TableStore(spark, str(tmp_path))
    writer.replace(ITEMS, spark.range(3))
    writer.commit(label="first")
    early_reader = TableStore(spark, str(tmp_path))

    writer.replace(ITEMS, spark.range(5))
    writer.replace(NOTES, spark.range(1))
    assert TableStore(spark, str(tmp_path)).read(ITEMS).count() == 3
    assert not TableStore(spark, str(tmp_path)).has(NOTES)

    writer.commit()
    late_reader = TableStore(spark, str(tmp_path))
    assert (late_reader.read(ITEMS).count(), late_reader.properties) == (
        5,
        {"label": "first"},
    )
    assert early_reader.read(ITEMS).count() == 3


def test_stale_writer_commit_raises_conflict(spark, tmp_path):
    first_writer = TableStore(spark, str(tmp_path))
    stale_writer = TableStore(spark, str(tmp_path))
    first_writer.commit()

    with pytest.raises(ConflictError):
        stale_writer.commit()


def test_upsert_rewrites_only_affected_buckets(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    before_df = store.replace(ITEMS, spark.range(30).selectExpr("id", "'old' AS text"))

    store.upsert(
        ITEMS,
        spark.range(12, 13).selectExpr("id", "'new' AS text"),
        spark.range(12, 14),
    )

    after_df = store.read(ITEMS)
    expected = [(key, "new" if key == 12 else "old") for key in range(30) if key != 13]
    assert collect_sorted_tuples(after_df) == expected
    assert all(
        "bucket=1" in file
        for file in set(before_df.inputFiles()) ^ set(after_df.inputFiles())
    )


def test_appends_are_compacted_when_folder_limit_is_exceeded(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    for note_id in range(MAX_FOLDERS_PER_BUCKET + 1):
        store.append(NOTES, spark.range(note_id, note_id + 1, numPartitions=1))

    notes_df = store.read(NOTES)
    assert collect_sorted_tuples(notes_df) == [
        (note_id,) for note_id in range(MAX_FOLDERS_PER_BUCKET + 1)
    ]
    assert len({file.rsplit("/", 1)[0] for file in notes_df.inputFiles()}) == 1


def test_store_persists_initial_bucket_size(spark, tmp_path):
    table = Table("items", bucket_by="id")
    with settings(spark, {IDS_PER_BUCKET_SETTING: "10"}):
        store = TableStore(spark, str(tmp_path))
        store.replace(table, spark.range(30))
        store.commit()

    assert TableStore(spark, str(tmp_path)).buckets_of(table, spark.range(25, 26)) == [
        2
    ]


def test_cluster_session_requires_shared_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})

    with pytest.raises(JobError, match="spark.checkpoint.dir"):
        shared_folder(session)
