"""Tests for the CRF quality model: exact inference, per-line labels and held-out accuracy."""

from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import corpora
from tests.support import collect_rows, collect_sorted_tuples
from wattyard.llm import queries
from wattyard.llm.crf import ChainModel, fit_crf
from wattyard.llm.quality import (
    TrainingConfig,
    drop_low_quality,
    train_quality_model,
    with_quality_scores,
)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by corrupting synthetic prose."""
    return corpora.prose(seed, words).upper().replace(" ", "$$ ")


def labels(spark, *rows: tuple):
    return spark.createDataFrame(list(rows), "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        (corpora.prose if seed % 2 else junk)(seed, 30 + 3 * seed) for seed in range(80)
    ]
    labels_df = labels(spark, *((seed, seed % 2) for seed in range(80)))
    return train_quality_model(corpora.documents_from_texts(spark, texts), labels_df)


@pytest.mark.parametrize("length", [1, 2, 5, 8])
def test_marginals_match_brute_force_enumeration(length):
    rng = np.random.default_rng(length)
    crf = ChainModel(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(length, 3))
    is_first = np.arange(length) % 5 == 0

    paths = np.array(list(product([0, 1], repeat=length)))
    transition_scores = crf.transitions[np.roll(paths, 1, axis=1), paths] @ ~is_first
    weights = np.exp(paths @ features @ crf.weights + transition_scores)

    assert np.allclose(
        crf.marginals(features, is_first), weights @ paths / weights.sum()
    )


def test_label_transitions_improve_accuracy_on_noisy_features():
    rng = np.random.default_rng(0)
    y_true = np.repeat(rng.integers(2, size=400), 10)
    features = rng.normal(y_true - 0.5)[:, None]
    is_first = np.arange(4_000) % 100 == 0

    crf = fit_crf(features[:2_000], y_true[:2_000], is_first[:2_000], 1.0, 50)

    y_pred = crf.marginals(features, is_first) > 0.5
    assert np.mean((features[:, 0] > 0) == y_true) < 0.72
    assert np.mean((y_pred == y_true)[2_000:]) > 0.85


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    lines = [
        corpora.prose(100, 36),
        corpora.prose(101, 36),
        junk(102, 36),
        junk(103, 30),
    ]

    row = with_quality_scores(
        corpora.documents_from_texts(spark, ["\n\n".join(lines)]), model
    ).first()

    assert [round(score) for score in row.line_scores] == [1, 1, 0, 0]
    assert row.score == pytest.approx(
        np.average(row.line_scores, weights=list(map(len, lines)))
    )


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    label_rows = corpora.read_parquet_rows(medium_dir, "labels")
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(queries.quality_scores(spark, medium_dir))
    }
    held_out = [
        label for label in label_rows if rows_by_id[label["doc_id"]]["held_out"]
    ]
    is_correct = [
        rows_by_id[label["doc_id"]]["predicted"] == label["quality"]
        for label in held_out
    ]
    assert np.mean(is_correct) > 0.97

    for label in held_out:
        label["quality"] ^= 1
    pq.write_table(pa.Table.from_pylist(label_rows), tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")

    retrained_scores = dict(
        collect_sorted_tuples(
            queries.quality_scores(spark, str(tmp_path)), "doc_id", "score"
        )
    )
    assert retrained_scores == pytest.approx(
        {doc_id: row["score"] for doc_id, row in rows_by_id.items()}
    )


def test_lines_score_one_half_without_eligible_training_documents(spark):
    docs_df = corpora.documents_from_texts(spark, ["one\ntwo\nthree"])

    untrained_model = train_quality_model(
        docs_df, labels(spark, (0, 1), (7, 0)), TrainingConfig(max_lines=2)
    )

    assert with_quality_scores(
        docs_df, untrained_model
    ).first().line_scores == pytest.approx([0.5] * 3)


def test_handles_edge_case_rows(spark, model):
    docs_df = corpora.documents(
        spark, [*corpora.edge_case_rows(), (10, "Ba ce di.\n" * 50_000)]
    )
    docs_df = corpora.with_clashing_columns(docs_df, "score")
    empty_df = corpora.documents(spark, [])
    labels_df = labels(
        spark, (1, 1), (1, 0), (None, 1), (4, 1), (5, 0), (6, None), (7, 1), (8, 3)
    )

    rows = corpora.collect_checking_passthrough(
        with_quality_scores(docs_df, train_quality_model(docs_df, labels_df))
    )
    filtered_rows = corpora.collect_checking_passthrough(
        drop_low_quality(docs_df, model, 0.3)
    )

    assert len(rows) == len(corpora.edge_case_rows()) + 1
    assert all(0 <= row["score"] <= bool(row["text"]) for row in rows)
    assert [row["score"] for row in filtered_rows if row["doc_id"] == 1] == ["mine"] * 3
    assert all(row["text"] for row in filtered_rows)
    assert (
        with_quality_scores(
            empty_df, train_quality_model(empty_df, labels(spark))
        ).collect()
        == []
    )
