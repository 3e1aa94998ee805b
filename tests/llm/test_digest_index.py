"""Tests for exact deduplication within and across ingestion batches (deliveries)."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_named_sql,
    collect_sorted_tuples,
    watching_plans,
)
from wattyard.errors import ConflictError, DataError
from wattyard.llm import queries
from wattyard.llm.digest_index import (
    DigestIndex,
    drop_exact_duplicates,
    with_exact_duplicates,
)
from wattyard.sources.records import RecordLog


def test_query_matches_reference_sql(spark, medium_dir):
    rows = collect_rows(queries.exact_duplicates(spark, medium_dir))

    assert_same_rows(rows, run_named_sql("exact_duplicates", medium_dir))


def test_reopened_index_deduplicates_across_batches_and_replays_idempotently(
    spark, tmp_path
):
    monday = corpora.documents(spark, [(1, "a"), (2, "a"), (3, "b")])
    tuesday = corpora.documents(spark, [(3, "b"), (4, "a"), (5, "A"), (6, "a ")])

    def ingest(docs, batch_id: str) -> list[tuple]:
        result = with_exact_duplicates(
            docs, DigestIndex(spark, f"{tmp_path}/o'dd", 4), batch_id
        )
        return collect_sorted_tuples(result, "doc_id", "keep_id", "kept")

    first = ingest(monday, "monday")
    second = ingest(tuesday, "tuesday")

    assert first == [(1, 2, False), (2, 2, True), (3, 3, True)]
    assert second == [(3, 3, False), (4, 2, False), (5, 5, True), (6, 6, True)]
    assert ingest(monday, "monday") == first
    assert spark.read.parquet(f"{tmp_path}/o'dd/digests").count() == 4
    with pytest.raises(DataError, match="other documents"):
        ingest(tuesday, "monday")


def test_uncommitted_batch_is_ignored(spark, tmp_path, monkeypatch):
    index = DigestIndex(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(ConflictError):
        patch.setattr(RecordLog, "create", lambda *_: False)
        index.add(corpora.documents(spark, [(1, "a")]), "lost")

    deduplicated = drop_exact_duplicates(
        corpora.documents(spark, [(2, "a")]), index, "next"
    )

    assert collect_sorted_tuples(deduplicated, "doc_id") == [(2,)]


def test_index_uses_bucketed_sort_merge_join(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=5)
    index.add(corpora.documents_from_texts(spark, "abc"), "first")

    plans = []
    with watching_plans(plans.append):
        index.add(corpora.documents_from_texts(spark, "bcd"), "second")

    (append_plan,) = [plan for plan in plans if "LeftAnti" in plan]
    assert "SortMergeJoin" in append_plan and "Bucketed: true" in append_plan
    assert append_plan.count("Exchange") == 1


def test_compaction_writes_one_sorted_file_per_bucket_and_preserves_results(
    spark, tmp_path, monkeypatch
):
    index = DigestIndex(spark, str(tmp_path), buckets=3)

    def ingest(start_id: int) -> list[tuple]:
        docs = corpora.documents(
            spark, [(n, str(n)) for n in range(start_id, start_id + 40)]
        )
        return collect_sorted_tuples(
            drop_exact_duplicates(docs, index, str(start_id)), "doc_id"
        )

    results_before = [ingest(0), ingest(20)]
    with monkeypatch.context() as patch, pytest.raises(ConflictError):
        patch.setattr(RecordLog, "create", lambda *_: False)
        ingest(40)

    plans = []
    with watching_plans(plans.append):
        files = list(Path(index.compact()).glob("*.parquet"))

    buckets = [pq.read_table(file)["digest"].to_pylist() for file in files]
    assert len(buckets) == 3 and sum(map(len, buckets)) == 60
    assert all(digests == sorted(digests) for digests in buckets)
    assert plans and not any("Exchange" in plan for plan in plans)
    assert [ingest(0), ingest(20)] == results_before
    assert ingest(40) == [(doc_id,) for doc_id in range(60, 80)]


def test_compaction_preserves_concurrently_committed_batch(
    spark, tmp_path, monkeypatch
):
    index = DigestIndex(spark, str(tmp_path), buckets=2)
    index.compact()
    index.add(corpora.documents(spark, [(1, "a")]), "overtaking")

    with monkeypatch.context() as patch, pytest.raises(ConflictError):
        patch.setattr(RecordLog, "last_number", lambda _: 2)
        index.compact()

    assert drop_exact_duplicates(
        corpora.documents(spark, [(2, "a")]), index, "next"
    ).isEmpty()


def test_handles_edge_case_rows(spark, tmp_path):
    docs = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows()), "kept", "attempt"
    )
    index = DigestIndex(spark, str(tmp_path))

    rows = corpora.collect_checking_passthrough(
        with_exact_duplicates(docs, index, "odd")
    )
    deduplicated = corpora.collect_checking_passthrough(
        drop_exact_duplicates(docs, index, "odd")
    )

    by_text = {
        row["text"]: (row["keep_id"], row["group_size"], row["kept"]) for row in rows
    }
    assert len(rows) == len(corpora.edge_case_rows())
    assert (by_text[None], by_text[""]) == ((5, 3, False), (5, 3, True))
    assert by_text[corpora.prose(1, 80)] == (1, 2, True)
    assert by_text[corpora.prose(3, 80)] == (None, 1, True)
    assert sorted(row["text"] for row in deduplicated) == sorted(set(by_text) - {None})
    assert (
        drop_exact_duplicates(corpora.documents(spark, []), index, "empty").collect()
        == []
    )
