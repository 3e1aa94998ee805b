"""Count greedy WordPiece tokens in linear time, without materializing the tokens.

The vocabulary is a trie with two roots, one for the start of a word and one for its continuation.
When a byte has no edge, greedy matching pops tokens off the front of the consumed input until the
remainder is a trie path again. Both the number of popped tokens and the remainder's node depend
only on the current node, so they are precomputed and no byte is read twice (Song et al.,
"Fast WordPiece Tokenization", 2021).
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame

from wattyard.llm.blocks import Block, apply_block_udf, sum_by_group
from wattyard.llm.documents import with_struct_fields
from wattyard.llm.vocabularies import Vocabulary

# Every task holds the automaton in memory, with at most one node per byte of the vocabulary.
MAX_VOCABULARY_BYTES = 8 << 20

# Each distinct word in a block is matched once, so large blocks save work.
_BLOCK_BYTES = 8 << 20

_WORD_START, _CONTINUATION, _NO_LINK = 0, 1, -1


def with_token_counts(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Add ``n_words``, ``n_tokens`` and ``n_unknown`` in one pass, without a shuffle.

    Words are split on ASCII whitespace and may be any length. A word that greedy matching cannot
    tokenize counts as one token and is included in ``n_unknown``. Null or empty texts get zeros.
    Rows are processed independently, so IDs may be null or duplicated, and empty input returns no
    rows. Existing columns with these three names are replaced, and all others pass through.
    """
    automaton = LongestMatchAutomaton(vocabulary)

    def count_tokens(block: Block) -> Sequence[np.ndarray]:
        words = block.words()
        encoded = words.array().dictionary_encode()
        dictionary_counts = np.fromiter(
            map(automaton.count, encoded.dictionary.to_pylist()), np.int64
        )
        token_counts = dictionary_counts[encoded.indices.to_numpy()]
        n_unknown = sum_by_group(token_counts == 0, words.bounds)
        return (
            np.diff(words.bounds),
            sum_by_group(token_counts, words.bounds) + n_unknown,
            n_unknown,
        )

    schema = "n_words bigint, n_tokens bigint, n_unknown bigint"
    return with_struct_fields(docs, apply_block_udf(count_tokens, schema, _BLOCK_BYTES))


class LongestMatchAutomaton:
    """A vocabulary trie with a failure link and a count of popped tokens at every node."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        size = sum(map(len, vocabulary.initial)) + sum(map(len, vocabulary.continuing))
        if size > MAX_VOCABULARY_BYTES:
            raise ValueError(
                f"a vocabulary may have {MAX_VOCABULARY_BYTES} bytes, not {size}"
            )
        self._edges: dict[int, int] = {}
        depths, terminal_nodes = [0, 0], set()
        tokens_by_root = {
            _WORD_START: vocabulary.initial,
            _CONTINUATION: vocabulary.continuing - {b""},
        }
        for root, tokens in tokens_by_root.items():
            terminal_nodes.update(self._insert(root, token, depths) for token in tokens)

        self._pops = [int(node in terminal_nodes) for node in range(len(depths))]
        self._failure = [_CONTINUATION if pops else _NO_LINK for pops in self._pops]
        for edge, node in sorted(
            self._edges.items(), key=lambda entry: depths[entry[1]]
        ):
            if node not in terminal_nodes:
                self._link(node, *divmod(edge, 256))

    def count(self, word: bytes) -> int:
        """Return the number of tokens in ``word``, or 0 if greedy matching cannot tokenize it."""
        edges = self._edges
        failure = self._failure
        pops = self._pops
        node, n_tokens = _WORD_START, 0
        for byte in word:
            while (child := edges.get(node << 8 | byte)) is None:
                n_tokens = n_tokens + pops[node]
                node = failure[node]
                if node == _NO_LINK:
                    return 0
            node = child
        while node not in (_CONTINUATION, _NO_LINK):
            n_tokens = n_tokens + pops[node]
            node = failure[node]
        return n_tokens if node == _CONTINUATION else 0

    def _insert(self, node: int, token: bytes, depths: list[int]) -> int:
        for depth, byte in enumerate(token, 1):
            node = self._edges.setdefault(node << 8 | byte, len(depths))
            if node == len(depths):
                depths.append(depth)
        return node

    def _link(self, node: int, parent: int, byte: int) -> None:
        """Set the failure link and pop count of ``node``.

        Follows the parent's failure links until a node has an edge for ``byte``.
        """
        pops = self._pops[parent]
        fallback = self._failure[parent]
        while fallback != _NO_LINK and (fallback << 8 | byte) not in self._edges:
            pops = pops + self._pops[fallback]
            fallback = self._failure[fallback]
        if fallback != _NO_LINK:
            self._pops[node], self._failure[node] = (
                pops,
                self._edges[fallback << 8 | byte],
            )
