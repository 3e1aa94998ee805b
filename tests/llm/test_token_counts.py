"""Tests that token counts match greedy longest-match-first tokenization."""

import os
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from tests.llm import brute_force, corpora
from tests.support import collect_sorted_tuples
from wattyard.llm import queries
from wattyard.llm.token_counts import (
    MAX_VOCABULARY_BYTES,
    LongestMatchAutomaton,
    with_token_counts,
)
from wattyard.llm.vocabularies import Vocabulary, load_vocabulary

PIECES = st.text("abc", max_size=5).map(str.encode)


def load_public_vocabulary(filename: str) -> Vocabulary:
    return load_vocabulary(Path(os.environ["TOKENIZER_DIR"], filename))


@settings(max_examples=500, database=None, deadline=None)
@given(
    st.frozensets(PIECES),
    st.frozensets(PIECES.filter(bool)),
    st.text("abc", min_size=1),
)
def test_automaton_count_matches_greedy_tokenization(initial, continuing, word):
    vocabulary = Vocabulary(initial | {b"a"}, continuing | {b"a", b"b"})

    token_count = LongestMatchAutomaton(vocabulary).count(word.encode())

    assert token_count == brute_force.count_wordpieces(word.encode(), vocabulary)


def test_counts_match_wordpiece_tokenizer(spark, tmp_path):
    pieces = "[UNK] ba bace ce di fo gu Ba ##ba ##ce ##cedifo ##di ##fo ##gu ##. ##é é".split()
    (tmp_path / "vocab.txt").write_text("\n".join(pieces), encoding="utf-8")
    tokenizer = Tokenizer(models.WordPiece.from_file(str(tmp_path / "vocab.txt")))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    texts = [corpora.prose(0, 2_000), "dicedigu dicedifo éé baé."]

    vocabulary = load_vocabulary(tmp_path / "vocab.txt")
    counts_df = with_token_counts(
        corpora.documents_from_texts(spark, texts), vocabulary
    )

    tokenized_docs = [tokenizer.encode(text).tokens for text in texts]
    expected = [
        (doc_id, len(tokens), tokens.count("[UNK]"))
        for doc_id, tokens in enumerate(tokenized_docs)
    ]
    assert (
        collect_sorted_tuples(counts_df, "doc_id", "n_tokens", "n_unknown") == expected
    )


def test_query_counts_tokens_for_every_document(spark, small_dir):
    vocabulary = load_public_vocabulary(queries.DEFAULT_VOCABULARY)
    expected = []
    for doc_id, text in corpora.texts_by_id(small_dir).items():
        words = [word.encode() for word in brute_force.split_on_whitespace(text)]
        token_count = sum(
            brute_force.count_wordpieces(word, vocabulary) for word in words
        )
        expected.append((doc_id, len(words), token_count, 0))

    assert collect_sorted_tuples(queries.token_counts(spark, small_dir)) == expected


def test_sentencepiece_falls_back_to_word_boundary_marker_and_bytes():
    automaton = LongestMatchAutomaton(load_public_vocabulary("piece_bpe_32k.model"))

    assert [automaton.count(word.encode()) for word in ("the", "\U000f0000")] == [1, 5]


def test_tokenizer_json_loads_same_vocabulary_as_other_formats(tmp_path):
    token_to_id = {"[UNK]": 0, "é": 1, "++é": 2}
    tokenizer = Tokenizer(models.WordPiece(token_to_id, continuing_subword_prefix="++"))
    tokenizer.add_special_tokens(["[UNK]"])
    tokenizer.save(str(tmp_path / "tokenizer.json"))

    pieces = frozenset(["é".encode()])
    assert load_vocabulary(tmp_path / "tokenizer.json") == Vocabulary(pieces, pieces)
    assert load_public_vocabulary("byte_bpe_50k.json") == load_public_vocabulary(
        "byte_bpe_50k.tiktoken"
    )


def test_rejects_unsupported_vocabularies():
    with pytest.raises(ValueError, match="is not a"):
        load_vocabulary("merges.bpe")
    with pytest.raises(ValueError, match="where words start"):
        load_public_vocabulary("word_bpe_49k.json")
    with pytest.raises(ValueError, match="may have"):
        LongestMatchAutomaton(
            Vocabulary({bytes(MAX_VOCABULARY_BYTES + 1)}, frozenset())
        )


def test_handles_edge_case_rows(spark):
    vocabulary = Vocabulary(frozenset(["é".encode()]), frozenset(["ééé".encode()]))
    docs_df = corpora.with_clashing_columns(
        corpora.documents(spark, corpora.edge_case_rows()), "n_tokens"
    )

    rows = corpora.collect_checking_passthrough(with_token_counts(docs_df, vocabulary))

    counts = {
        row["doc_id"]: (row["n_words"], row["n_tokens"], row["n_unknown"])
        for row in rows
    }
    assert len(rows) == len(corpora.edge_case_rows())
    assert counts[4] == counts[5] == counts[6] == (0, 0, 0)
    assert (counts[7], counts[8]) == ((40_000,) * 3, (1, 1 + 69_999 // 3, 0))
    assert with_token_counts(corpora.documents(spark, []), vocabulary).collect() == []
