"""Word shingling: exact shingle sets, SuperMinHash signatures and parity bitmaps.

Texts are split on ASCII whitespace, and only A-Z are lowercased. A text with fewer words than the
shingle width produces a single shingle of all its words, and a text with no words produces none.
"""

from itertools import pairwise

import numpy as np

from wattyard.llm.blocks import Block, sizes_to_bounds, bounds_to_group_ids, splitmix64

MAX_SIGNATURE_SIZE = 256

_GOLDEN_RATIO_64 = 0x9E3779B97F4A7C15
_EMPTY_SLOT = np.iinfo(np.uint64).max
_BITS_PER_SHINGLE = 4


def shingle_set(text: bytes, width: int) -> set[tuple[bytes, ...]]:
    words = text.lower().split()
    return set(zip(*(words[start:] for start in range(min(width, len(words))))))


def shingle_hashes(block: Block, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text bounds."""
    words = block.lower().words()
    word_hashes = np.append(words.hashes(), np.uint64(0))
    n_words = np.diff(words.bounds)
    bounds = sizes_to_bounds(np.maximum(n_words - width + 1, n_words > 0))
    text_ids = bounds_to_group_ids(bounds)
    shingle_starts = np.arange(bounds[-1]) + (words.bounds - bounds)[text_ids]
    text_ends = words.bounds[1:][text_ids]
    hashes = np.zeros(len(text_ids), np.uint64)
    for word_indices in (shingle_starts + offset for offset in range(width)):
        hashes = splitmix64(
            hashes + word_hashes[np.where(word_indices < text_ends, word_indices, -1)]
        )

    for start, stop in pairwise(bounds.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (hashes[1:] != hashes[:-1]) | (text_ids[1:] != text_ids[:-1])
    return hashes[is_first], sizes_to_bounds(is_first)[bounds]


def super_min_hash(hashes: np.ndarray, bounds: np.ndarray, size: int) -> np.ndarray:
    """Compute a signature of ``size`` slots for each set (Ertl, "SuperMinHash", 2017).

    Each element seeds a permutation of the slots and gives the slot at rank j a candidate value of
    j plus a random fraction. Each slot keeps its minimum. An element that supplies one slot's
    minimum is less likely to supply another's, which gives lower variance than independent hashes.

    All permutations advance together, one rank at a time. Once all of a set's slots are filled,
    higher ranks cannot lower them, so the set stops early; large sets stop after a single rank.
    """
    signatures = np.full((len(bounds) - 1, size), _EMPTY_SLOT)
    set_ids = bounds_to_group_ids(bounds)
    row_offsets = np.arange(len(hashes))
    permutations = None
    for rank in range(size):
        random_bits = splitmix64(
            hashes + np.uint64(_GOLDEN_RATIO_64 * (rank + 1) % 2**64)
        )
        slots = swap_indices = rank + (
            (random_bits & 0xFFFFFF) * (size - rank) >> 24
        ).view(np.int64)
        if rank > 0:
            slots, permutations[row_offsets + swap_indices] = (
                permutations[row_offsets + swap_indices],
                permutations[row_offsets + rank],
            )
        candidates = random_bits >> 8 | np.uint64(rank << 56)
        np.minimum.at(signatures.reshape(-1), set_ids * size + slots, candidates)

        is_active = (signatures == _EMPTY_SLOT).any(axis=1)[set_ids]
        hashes = hashes[is_active]
        set_ids = set_ids[is_active]
        row_offsets = row_offsets[is_active]
        if not len(hashes):
            break
        if rank == 0:
            # Only elements of small sets reach this point and need their permutation stored.
            row_offsets = size * np.arange(len(hashes))
            permutations = np.tile(np.arange(size, dtype=np.uint8), len(hashes))
            permutations[row_offsets + swap_indices[is_active]] = 0
    return signatures


def band_keys(signatures: np.ndarray, n_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive slots to a 64-bit key, salted with the band index."""
    keys = np.arange(n_bands, dtype=np.uint64)
    for values in np.moveaxis(signatures.reshape(len(signatures), n_bands, -1), 2, 0):
        keys = splitmix64(keys + values)
    return keys.view(np.int64)


def parity_bitmap(hashes: np.ndarray) -> bytes:
    """Build a bitmap of power-of-two length in which each element of the set flips one bit.

    Shared elements cancel out, so the Hamming distance between equal-length bitmaps is at most the
    size of the sets' symmetric difference. This prunes dissimilar pairs with no false negatives.
    """
    n_bits = max(512, 1 << (_BITS_PER_SHINGLE * len(hashes)).bit_length())
    flip_counts = np.bincount((hashes % n_bits).view(np.int64), minlength=n_bits)
    return np.packbits(flip_counts & 1).tobytes()


def fold_bitmap(bitmap: bytes, n_bytes: int) -> np.ndarray:
    """XOR-fold a parity bitmap into the same set's bitmap of length ``n_bytes``."""
    return np.bitwise_xor.reduce(
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_bytes // 8)
    )
