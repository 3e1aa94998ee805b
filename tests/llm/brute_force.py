"""Brute-force reference implementations of the corpus operators in pure Python."""

import math
import re
import string
from collections import Counter, defaultdict
from collections.abc import Mapping, Sequence
from itertools import combinations

from wattyard.llm.vocabularies import Vocabulary

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def normalized_words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER)
    )


def count_wordpieces(word: bytes, vocabulary: Vocabulary) -> int:
    """Count WordPiece tokens by greedy longest match; return 0 if the word cannot be tokenized."""
    n_pieces, candidates = 0, vocabulary.initial
    while word:
        match_lengths = [
            n for n in range(min(len(word), 200) + 1) if word[:n] in candidates
        ]
        if not match_lengths:
            return 0
        n_pieces, candidates, word = (
            n_pieces + 1,
            vocabulary.continuing,
            word[match_lengths[-1] :],
        )
    return n_pieces


def find_overlap(
    text: str | None, items: Sequence[tuple], window: int
) -> tuple[int, int, list[str]]:
    """Return the word count, the count covered by benchmark n-grams, and the matching item IDs."""
    ngram_index = defaultdict(set)
    for item_id, item_text in items:
        words = normalized_words(item_text)
        item_key = "" if item_id is None else str(item_id)
        width = min(window, len(words))
        for start in range(len(words) - width + 1) if words else ():
            ngram_index[tuple(words[start : start + width])].add(item_key)
    words = normalized_words(text)
    matched_positions = set()
    matched_ids = set()
    for width in set(map(len, ngram_index)):
        for start in range(len(words) - width + 1):
            if ids := ngram_index.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_ids |= ids
    return len(words), len(matched_positions), sorted(matched_ids)


def remove_repeated_spans(
    texts: Sequence[str | None], window: int
) -> list[tuple[list[tuple], bytes]]:
    """For each text, return the spans covered by duplicate windows and the remaining bytes."""
    encoded = [(text or "").encode() for text in texts]
    starts = [range(len(data) - window + 1) for data in encoded]
    counts = Counter(
        data[i : i + window] for data, offsets in zip(encoded, starts) for i in offsets
    )
    results = []
    for data, offsets in zip(encoded, starts):
        mask = bytearray(len(data))
        for i in offsets:
            if counts[data[i : i + window]] > 1:
                mask[i : i + window] = b"x" * window
        spans = [match.span() for match in re.finditer(b"x+", mask)]
        results.append(
            (spans, bytes(byte for byte, masked in zip(data, mask) if not masked))
        )
    return results


def shingles(text: str | None, width: int) -> set[tuple]:
    words = split_on_whitespace((text or "").translate(_LOWER))
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def connected_components(
    nodes: Sequence[int], edges: Sequence[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        merged = components[left] | components[right]
        components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}


def near_duplicate_groups(
    texts: Mapping[int, str | None], width: int
) -> dict[int, tuple[int, int]]:
    """Map each ID to its shingle count and component ID, using all-pairs Jaccard >= 0.8."""
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            shingle_sets.items(), 2
        )
        if 0
        < 4 * max(len(left_set), len(right_set))
        <= 5 * min(len(left_set), len(right_set))
        and 9 * len(left_set & right_set) >= 4 * (len(left_set) + len(right_set))
    ]
    components = connected_components(list(shingle_sets), edges)
    return {
        doc_id: (len(shingle_sets[doc_id]), components[doc_id])
        for doc_id in shingle_sets
    }


def ppm_bits(training_texts: Sequence[str], text: str, order: int) -> float:
    """Return the PPM-C code length of a text in bits, tracking excluded bytes in a set."""

    def context_byte_pairs(sample: str) -> list[tuple[bytes, int]]:
        padded = b"\xff" * order + sample.encode()
        return [(padded[i - order : i], padded[i]) for i in range(order, len(padded))]

    context_counts = defaultdict(Counter)
    for context, byte in (
        pair for sample in training_texts for pair in context_byte_pairs(sample)
    ):
        for start in range(order + 1):
            context_counts[context[start:]][byte] += 1
    bits = 0.0
    for context, byte in context_byte_pairs(text):
        excluded = set()
        for counts in filter(
            None, (context_counts[context[start:]] for start in range(order + 1))
        ):
            total = len(counts) + sum(
                n for symbol, n in counts.items() if symbol not in excluded
            )
            bits -= math.log2((counts[byte] or len(counts)) / total)
            if counts[byte]:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


def water_filling(
    sizes: Mapping, weights: Mapping, budget: float, max_epochs: float
) -> dict:
    """Allocate the budget by weight, capping sources that exceed ``max_epochs`` one at a time."""
    targets, remaining, uncapped = {}, budget * sum(sizes.values()), set(sizes)
    while uncapped:
        total_weight = sum(weights[source] for source in uncapped) or 1
        shares = {
            source: remaining * weights[source] / total_weight for source in uncapped
        }
        over_cap = [
            source for source in uncapped if shares[source] > max_epochs * sizes[source]
        ]
        if not over_cap:
            return targets | shares
        targets[over_cap[0]] = max_epochs * sizes[over_cap[0]]
        remaining, uncapped = remaining - targets[over_cap[0]], uncapped - {over_cap[0]}
    return targets
