"""Sorted suffix runs: front coding for the shuffle, and k-way merging with a loser tree.

A run stores each suffix with its LCP, the length of its longest common prefix with the previous
suffix.
"""

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Runs dominate the shuffle size. Higher compression levels cost much more for negligible gain.
_CODEC, _LEVEL = "zstd", 5
_NUMBERS_PER_SUFFIX = 7


class Suffix(NamedTuple):
    """A suffix at ``position`` (``tail``) and its left context (``lead``), both truncated.

    ``doc_id`` and ``text_hash`` identify the text; ``bucket`` determines which task checks the
    suffix for repeats.
    """

    tail: bytes
    lead: bytes
    doc_id: int
    text_hash: int
    position: int
    bucket: int


Entry = tuple[int, Suffix]


def common_prefix(left: bytes, right: bytes, known: int = 0) -> int:
    """Return the LCP of two byte strings, assuming their first ``known`` bytes match."""
    end = min(len(left), len(right))
    difference = int.from_bytes(left[known:end]) ^ int.from_bytes(right[known:end])
    return end - (difference.bit_length() + 7) // 8


def build_sorted_run(suffixes: Iterable[Suffix]) -> list[Entry]:
    sorted_suffixes = sorted(suffixes)
    tails = [suffix.tail for suffix in sorted_suffixes]
    return list(zip(map(common_prefix, [b"", *tails], tails), sorted_suffixes))


def encode(run: Sequence[Entry]) -> bytes:
    """Serialize a non-empty run, front-coding each tail as its LCP and the remaining bytes."""
    lcps, suffixes = zip(*run)
    tails, leads, *metadata = zip(*suffixes)
    int_fields = np.array(
        [lcps, list(map(len, tails)), list(map(len, leads)), *metadata], "<i8"
    )
    # Splitting the integers into byte planes lets their unused high bytes compress away.
    planes = int_fields.view(np.uint8).reshape(-1, 8).T.tobytes()
    text = b"".join([lead + tail[lcp:] for lcp, tail, lead in zip(lcps, tails, leads)])
    compressed = [
        pa.Codec(_CODEC, _LEVEL).compress(part, asbytes=True) for part in (planes, text)
    ]
    return b"".join(
        [
            np.array([len(planes), len(text), len(compressed[0])], "<u4").tobytes(),
            *compressed,
        ]
    )


def decode(payload: bytes) -> Iterator[Entry]:
    plane_bytes, text_bytes, text_offset = np.frombuffer(payload, "<u4", 3).tolist()
    planes = np.frombuffer(
        pa.decompress(payload[12 : 12 + text_offset], plane_bytes, _CODEC), np.uint8
    )
    text = pa.decompress(payload[12 + text_offset :], text_bytes, _CODEC, asbytes=True)
    int_fields = (
        planes.reshape(8, -1).T.copy().view("<i8").reshape(_NUMBERS_PER_SUFFIX, -1)
    )
    tail, end = b"", 0
    for lcp, tail_length, lead_length, *metadata in zip(*int_fields.tolist()):
        start, lead_end = end, end + lead_length
        end = lead_end + tail_length - lcp
        tail = tail[:lcp] + text[lead_end:end]
        yield lcp, Suffix(tail, text[start:lead_end], *metadata)


def merge(runs: Sequence[Iterator[Entry]]) -> Iterator[Entry]:
    """Merge one or more runs with an LCP-aware loser tree.

    Each node stores the loser of its comparison and that loser's LCP with the winner. All LCPs on
    the last output's path are therefore relative to that output, as is the LCP of the next suffix
    in its run. Of two candidates, the one with the larger LCP sorts first, with no byte comparison.
    Bytes are compared only when the LCPs are equal, starting after the known common prefix.
    """
    sentinel = (-1, None)
    losers: list[tuple[int, Suffix | None, int] | None] = [None] * len(runs)

    def sift_up(run_index: int) -> tuple[int, Suffix | None, int] | None:
        """Sift a run's next suffix up to the root, stopping early at an empty node."""
        lcp, suffix = next(runs[run_index], sentinel)
        node = (len(runs) + run_index) >> 1
        while node:
            stored = losers[node]
            if stored is None:
                losers[node] = lcp, suffix, run_index
                return None
            if stored[0] > lcp:
                losers[node] = lcp, suffix, run_index
                lcp, suffix, run_index = stored
            elif stored[0] == lcp >= 0:
                _, other, other_run_index = stored
                pair_lcp = common_prefix(suffix.tail, other.tail, lcp)
                suffix_byte = suffix.tail[pair_lcp : pair_lcp + 1]
                other_byte = other.tail[pair_lcp : pair_lcp + 1]
                if suffix_byte < other_byte or (
                    suffix_byte == other_byte and suffix[1:] <= other[1:]
                ):
                    losers[node] = pair_lcp, other, other_run_index
                else:
                    losers[node] = pair_lcp, suffix, run_index
                    suffix, run_index = other, other_run_index
            node >>= 1
        return lcp, suffix, run_index

    *_, (lcp, suffix, run_index) = map(sift_up, range(len(runs)))
    while suffix is not None:
        yield lcp, suffix
        lcp, suffix, run_index = sift_up(run_index)
