"""Tests for PPM code lengths and language identification on held-out documents."""

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm import brute_force, corpora
from tests.support import collect_rows, collect_sorted_tuples
from wattyard.errors import DataError
from wattyard.llm import language, queries
from wattyard.llm.blocks import Block
from wattyard.llm.language import train_language_model, with_language

SAMPLES = {
    "en": ["the cat and the dog", "that is the thing", ""],
    "de": ["der Hund und die Katze", "das ist schön"],
}


def samples(spark):
    rows = [(0, text, lang) for lang, texts in SAMPLES.items() for text in texts]
    return corpora.documents(spark, [*rows, (1, "no language", None), (2, None, "xx")])


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_brute_force(spark, small_batches, order):
    texts = ["the dog is", "die Katze ist schön", "Zürich 字", "t"]

    result = with_language(
        corpora.documents_from_texts(spark, texts),
        train_language_model(samples(spark), order),
    )

    for row in collect_rows(result):
        bits = {
            lang: brute_force.ppm_bits(SAMPLES[lang], row["text"], order)
            for lang in SAMPLES
        }
        assert row["lang_pred"] == min(bits, key=bits.get)
        assert row["code_bits"] == pytest.approx(min(bits.values()))
        assert 1 / row["score"] == pytest.approx(1 + 2 ** -abs(bits["en"] - bits["de"]))


def test_noisy_labels_do_not_cause_ngram_pruning(spark):
    training_text = corpora.prose(1, 6_000)
    text = corpora.prose(2, 40)
    noisy_rows = [(n, "?", f"stray{n}") for n in range(500)]
    model = train_language_model(
        corpora.documents(spark, [(-1, training_text, "xx"), *noisy_rows])
    )

    [row] = collect_rows(
        with_language(corpora.documents_from_texts(spark, [text]), model)
    )

    assert row["code_bits"] == pytest.approx(
        brute_force.ppm_bits([training_text], text, 4)
    )


@pytest.mark.parametrize("order, shard_grams", [(2, 100), (6, 200)])
def test_sharded_model_matches_brute_force(spark, order, shard_grams):
    texts = ["the dog is", "die Katze ist schön", "Zürich 字", "t", "t", "", None]
    docs = corpora.with_clashing_columns(
        corpora.documents_from_texts(spark, texts), "score"
    )
    model = train_language_model(samples(spark), order, shard_grams=shard_grams)

    rows = sorted(
        corpora.collect_checking_passthrough(with_language(docs, model)),
        key=lambda row: row["doc_id"],
    )

    assert model.n_shards > 1
    assert [(row["lang_pred"], row["code_bits"]) for row in rows[5:]] == [
        ("und", None)
    ] * 2
    for row in rows[:5]:
        bits = {
            lang: brute_force.ppm_bits(SAMPLES[lang], row["text"], order)
            for lang in SAMPLES
        }
        assert row["lang_pred"] == min(bits, key=bits.get)
        assert row["code_bits"] == pytest.approx(min(bits.values()))
        assert 1 / row["score"] == pytest.approx(1 + 2 ** -abs(bits["en"] - bits["de"]))


def test_pruned_tree_respects_max_grams_and_kraft_inequality(spark):
    docs = corpora.documents(spark, [(1, corpora.prose(1, 3_000), "xx")])

    model = train_language_model(docs, order=3, max_grams=300)

    tree = model.trees["xx"]
    assert 100 < sum(len(level.grams) for level in tree._levels) <= 300
    for context in (b"bac", b"a c", b"zzz"):
        ngrams = np.arange(256) << 24 | int.from_bytes(context, "little")
        assert 0.9 < np.exp2(-tree.code_lengths(ngrams)).sum() < 1 + 1e-9
    with pytest.raises(DataError, match="too many"):
        train_language_model(samples(spark), max_grams=300)


def test_code_lengths_are_independent_of_block_size(spark, monkeypatch):
    model = train_language_model(samples(spark))
    block = Block(b"the dog ist", np.array([0, 0, 8, 11]))
    expected = model.code_lengths(block)

    monkeypatch.setattr(language, "_BLOCK_BYTES", 3)

    assert np.allclose(model.code_lengths(block), expected)


def test_classifies_held_out_documents_without_label_leakage(
    spark, medium_dir, tmp_path
):
    docs = corpora.read_parquet_rows(medium_dir, "documents")
    rows = {
        row["doc_id"]: row for row in collect_rows(queries.languages(spark, medium_dir))
    }
    held_out = [doc for doc in docs if rows[doc["doc_id"]]["held_out"]]
    assert (
        np.mean([rows[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out])
        > 0.98
    )

    for doc in held_out:
        doc["lang"] = "leak"
    pq.write_table(pa.Table.from_pylist(docs), tmp_path / "documents.parquet")

    new_predictions = collect_sorted_tuples(
        queries.languages(spark, str(tmp_path)), "doc_id", "lang_pred"
    )
    assert dict(new_predictions) == {
        doc_id: row["lang_pred"] for doc_id, row in rows.items()
    }


def test_breaks_ties_by_language_name(spark):
    docs = corpora.documents(spark, [(1, "same", "b"), (2, "same", "a")])

    result = with_language(docs, train_language_model(docs))

    assert collect_sorted_tuples(result, "lang_pred", "score") == [("a", 0.5)] * 2


def test_handles_edge_case_rows(spark):
    docs = corpora.documents(
        spark, [*corpora.edge_case_rows(), (10, "12 + 3 😀", "en")]
    )
    docs = corpora.with_clashing_columns(docs, "score", "gram")
    empty_docs = corpora.documents(spark, [])
    model = train_language_model(docs)

    rows = corpora.collect_checking_passthrough(with_language(docs, model))

    predictions = {row["doc_id"]: (row["lang_pred"], row["score"]) for row in rows}
    assert len(rows) == len(corpora.edge_case_rows()) + 1
    assert {predictions[doc_id] for doc_id in (4, 5, 6, 10)} == {("und", 0.0)}
    assert (predictions[7], predictions[8]) == (("en", 1.0), ("fr", 1.0))
    assert with_language(empty_docs, model).collect() == []
    assert set(
        collect_sorted_tuples(
            with_language(docs, train_language_model(empty_docs)), "lang_pred"
        )
    ) == {("und",)}
