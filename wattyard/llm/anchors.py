"""Select the suffixes to sort, and find every repeated window from their sorted order.

A window is a substring of the minimum length that counts as a repeat. Its anchor is its minimizer:
the leftmost 32-byte seed with the smallest hash. This depends only on the window's bytes, so equal
windows have their anchors at equal offsets, and the suffixes at those anchors share the seed.
Consecutive windows usually share an anchor: about 85 of them for 200-byte windows.

Each suffix stores exactly the bytes of the windows anchored at it, so the result is exact.
"""

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd

from wattyard.llm.blocks import Block, sliding_uint64, splitmix64
from wattyard.llm.suffix_runs import Entry, Suffix, common_prefix

SEED_BYTES = 32


class Anchors(NamedTuple):
    """Per-anchor arrays for a block: text index, offset, byte range of its windows, seed hash."""

    texts: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    seed_hashes: np.ndarray


def find_anchors(block: Block, window: int) -> Anchors:
    hashes = sliding_uint64(block.data)
    for span in (8, 16):
        hashes = splitmix64(splitmix64(hashes[:-span]) + hashes[span:])
    # Pack the offset into the low 32 bits so hash ties resolve to the leftmost seed.
    minima = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
    span, num_seeds = 1, window - SEED_BYTES + 1
    while span < num_seeds:
        step = min(span, num_seeds - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step

    # Group windows by anchor, splitting groups where windows start or stop fitting in a text.
    last_starts = block.bounds[1:] - window
    changes = np.flatnonzero(minima[1:] != minima[:-1]) + 1
    splits = np.unique(
        np.concatenate([changes, block.bounds, last_starts + 1]).clip(0, len(minima))
    )
    text_ids = np.searchsorted(block.bounds, splits[:-1], "right") - 1
    in_bounds = splits[:-1] <= last_starts[text_ids]
    starts = splits[:-1][in_bounds]
    ends = splits[1:][in_bounds] - 1 + window
    offsets = (minima[starts] & 0xFFFFFFFF).astype(np.int64)
    return Anchors(
        text_ids[in_bounds], offsets, starts, ends, hashes[offsets].view(np.int64)
    )


def repeated_extents(
    run: Sequence[Entry], window: int
) -> Iterator[tuple[Suffix, int, int]]:
    """Yield each suffix that shares a window, with the byte counts covered before and after it.

    Two suffixes share the window that starts ``offset`` bytes before them if their leads end in
    the same ``offset`` bytes and their tails match for the rest. Both checks use longest common
    prefix (LCP) arrays, of the tails and of the reversed leads, to avoid pairwise comparison.
    """
    tail_lcps = np.array([0, *(lcp for lcp, _ in run[1:])])
    seed_groups = np.cumsum(tail_lcps < SEED_BYTES).tolist()
    leads = [
        group.to_bytes(4) + suffix.lead[::-1]
        for group, (_, suffix) in zip(seed_groups, run)
    ]
    lead_order = sorted(range(len(run)), key=leads.__getitem__)
    leads = [leads[i] for i in lead_order]
    lead_lcps = np.fromiter(map(common_prefix, [b"", *leads], leads), np.int64) - 4
    lead_rank = np.argsort(lead_order)

    max_tail_lcp = np.maximum(tail_lcps, np.append(tail_lcps[1:], 0))
    max_lead_lcp = np.maximum(lead_lcps, np.append(lead_lcps[1:], -1))[lead_rank]
    before = np.zeros(len(run), np.int64)
    after = np.zeros(len(run), np.int64)
    for offset in range(window - SEED_BYTES + 1):
        candidates = np.flatnonzero(
            (max_lead_lcp >= offset) & (max_tail_lcp >= window - offset)
        )
        tail_class = np.cumsum(tail_lcps < window - offset)[candidates]
        lead_class = np.cumsum(lead_lcps < offset)[lead_rank[candidates]]
        matches = candidates[
            pd.Index(tail_class << 32 | lead_class).duplicated(keep=False)
        ]
        before[matches], after[matches] = offset, np.maximum(
            after[matches], window - offset
        )
    return ((run[i][1], int(before[i]), int(after[i])) for i in np.flatnonzero(after))
