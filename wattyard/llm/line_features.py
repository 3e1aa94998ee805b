"""Language-independent features for each line of a text."""

import string
from typing import NamedTuple

import numpy as np
import pandas as pd

from wattyard.llm.blocks import (
    WHITE_SPACE,
    Block,
    bounds_to_group_ids,
    splitmix64,
    sum_by_group,
)

# Byte classes whose per-line frequencies are used as features. Unlisted bytes form an extra class.
BYTE_KINDS = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITE_SPACE,
    "pause": b".,;:",
    "exclamation": b"!?",
    "enclosure": b"\"'()-",
    "symbol": b"#$%&*+/<=>@[\\]^_`{|}~",
}
SHORT_WORD_BYTES = 3

N_FEATURES = len(BYTE_KINDS) + 11

_KIND_OF_BYTE = bytes(
    next(
        (kind for kind, codes in enumerate(BYTE_KINDS.values(), 1) if code in codes), 0
    )
    for code in range(256)
)


class Lines(NamedTuple):
    """Features and lengths of a block's non-empty lines. ``bounds`` groups them by text."""

    features: np.ndarray
    lengths: np.ndarray
    bounds: np.ndarray


def describe_lines(block: Block) -> Lines:
    lines = block.words(separators=b"\n\r")
    words = block.lower().words()
    lengths = lines.lengths
    line_text_ids = bounds_to_group_ids(lines.bounds)
    codes = np.frombuffer(block.data, np.uint8)
    kinds = np.frombuffer(block.data.translate(_KIND_OF_BYTE, b"\n\r"), np.uint8)
    n_kinds = len(BYTE_KINDS) + 1
    bin_ids = np.repeat(n_kinds * np.arange(len(lengths)), lengths) + kinds
    kind_counts = np.bincount(bin_ids, minlength=n_kinds * len(lengths)).reshape(
        -1, n_kinds
    )

    word_bounds = np.append(
        np.searchsorted(words.starts, lines.starts), len(words.starts)
    )
    n_words = np.diff(word_bounds).clip(1)
    hashes = words.hashes()
    # Salt each word hash with its text index so that words only match within the same text.
    word_keys = splitmix64(hashes + bounds_to_group_ids(words.bounds).view(np.uint64))
    prev_keys = np.concatenate([np.zeros(1, np.uint64), word_keys])
    prev_keys[word_bounds] = 0
    bigrams = splitmix64(prev_keys[:-1]) + word_keys

    def word_fraction(mask: np.ndarray) -> np.ndarray:
        return sum_by_group(mask, word_bounds) / n_words

    features = np.column_stack(
        [
            np.sqrt(kind_counts / lengths[:, None]),
            np.log(n_words),
            np.log(lengths / n_words),
            np.log(sum_by_group(lengths, lines.bounds)[line_text_ids]),
            word_fraction(words.lengths <= SHORT_WORD_BYTES),
            word_fraction(word_keys == prev_keys[:-1]),
            word_fraction(pd.Index(word_keys).duplicated()),
            word_fraction(pd.Index(bigrams).duplicated(keep=False)),
            pd.Index(
                sum_by_group(bigrams, word_bounds) + line_text_ids.view(np.uint64)
            ).duplicated(),
            np.isin(codes[lines.starts], list(BYTE_KINDS["lower"])),
            np.isin(codes[lines.ends - 1], list(b'.?"')),
        ]
    )
    return Lines(features, lengths, lines.bounds)


def with_neighbour_features(features: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Stack a bias term with the features of each line and of its previous and next lines.

    The first and last lines of a text use their own features for the missing neighbour.
    """
    line_ids = np.arange(len(features))
    text_ids = bounds_to_group_ids(bounds)
    prev_ids = np.maximum(line_ids - 1, bounds[text_ids])
    next_ids = np.minimum(line_ids + 1, bounds[text_ids + 1] - 1)
    return np.column_stack(
        [np.ones(len(line_ids)), features, features[prev_ids], features[next_ids]]
    )
