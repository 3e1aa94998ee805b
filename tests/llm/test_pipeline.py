"""Tests that each pipeline stage removes exactly the documents injected for that stage."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import corpora
from tests.support import collect_sorted_tuples
from wattyard.plans.lineage import materialize

CLEAN_IDS = range(100, 160)


@pytest.fixture(scope="module")
def planted_dir(tmp_path_factory) -> str:
    """Write a synthetic corpus that includes corrupted, duplicate and contaminated documents."""
    benchmark_text = corpora.prose(999, 30)
    texts = {doc_id: corpora.prose(doc_id, doc_id) for doc_id in CLEAN_IDS}
    texts |= {
        n: corpora.prose(n, n - 100).upper().replace(" ", "!! ")
        for n in range(200, 230)
    }
    texts[50] = texts[100]
    texts[300] = texts[101] + " Bace di."
    texts[301] = f"{corpora.prose(301, 100)} {benchmark_text}"
    data_dir = tmp_path_factory.mktemp("planted")
    rows = [
        (doc_id, text, "en", f"src{doc_id % 3}", len(text))
        for doc_id, text in texts.items()
    ]
    labeled_ids = [*CLEAN_IDS[:40], *range(200, 220)]
    tables = {
        "documents": corpora.table(rows),
        "labels": pa.table(
            {
                "doc_id": labeled_ids,
                "quality": [int(n in CLEAN_IDS) for n in labeled_ids],
            }
        ),
        "benchmark": pa.table({"item_id": [1], "text": [benchmark_text]}),
    }
    for name, table in tables.items():
        pq.write_table(table, data_dir / f"{name}.parquet")
    return str(data_dir)


def test_each_stage_removes_only_its_target_documents(spark, planted_dir):
    docs_df, removed_ids = spark.read.parquet(f"{planted_dir}/documents.parquet"), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = materialize(stage(spark, docs_df, planted_dir))
        assert (
            filtered_df.schema == docs_df.schema
            and filtered_df.exceptAll(docs_df).isEmpty()
        )
        removed_ids.append(
            [
                doc_id
                for (doc_id,) in collect_sorted_tuples(
                    docs_df.exceptAll(filtered_df), "doc_id"
                )
            ]
        )
        docs_df = filtered_df

    assert removed_ids == [list(range(200, 230)), [50], [300], [301]]


def test_run_upsamples_clean_documents_to_budget(spark, planted_dir):
    mix = collect_sorted_tuples(
        corpus_pipeline.run(spark, planted_dir), "doc_id", "epoch", "size"
    )

    assert len(set(mix)) == len(mix)
    assert all(doc_id in CLEAN_IDS and epoch in (1, 2) for doc_id, epoch, _ in mix)
    assert sum(size for *_, size in mix) == pytest.approx(
        1.5 * sum(CLEAN_IDS), abs=max(CLEAN_IDS)
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_handles_edge_case_rows(spark, planted_dir, name, stage):
    docs_df = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows())
    )

    rows = corpora.collect_checking_passthrough(stage(spark, docs_df, planted_dir))

    expected = {"quality": 8, "exact_dedup": 8, "near_dedup": 10, "decontamination": 11}
    assert len(rows) == expected[name] if name in expected else 20 <= len(rows) <= 22
    assert stage(spark, corpora.documents(spark, []), planted_dir).collect() == []
