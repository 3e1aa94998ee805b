"""Tiled candidate pair generation for LSH buckets of any size, without materializing all pairs.

Within a tile, parity bitmaps prune pairs that cannot reach the similarity threshold. A pair that
collides in several bands is handled only by the first band's bucket.
"""

import heapq
import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wattyard.llm import shingles
from wattyard.operators.ranking import top_per_key
from wattyard.operators.skew import join_lookup

_ROWS_PER_BATCH = 10_000
_PAIR_SCHEMA = "distance double, node bigint, other bigint, root bigint, other_root bigint, more boolean"

# A cluster usually spans many tiles, so each tile emits only this fraction of its pair limit.
_TILE_SHARE = 0.25


def best_pairs(
    members: DataFrame, sketches: DataFrame, threshold: float, side: int, allowance: int
) -> DataFrame:
    """Return up to ``allowance`` of each cluster's closest candidate pairs with other clusters.

    If a cluster has further candidates, ``more`` is true for at least one of its pairs.
    """
    pairs = (
        join_lookup(_assign_tiles(members, side, allowance), sketches, "node")
        .select(*_TileMember._fields)
        .repartition("bucket", "tile")
        .sortWithinPartitions("bucket", "tile", "n_shingles", "node")
        .mapInArrow(
            partial(_compare_tiles, threshold, math.ceil(allowance * _TILE_SHARE)),
            _PAIR_SCHEMA,
        )
    )
    top_pairs = top_per_key(
        pairs, ["root"], ["distance", "node", "other"], allowance + 1
    )
    exceeds_limit = F.count("*").over(Window.partitionBy("root")) > allowance
    return top_pairs.withColumn("more", F.col("more") | exceeds_limit).filter(
        F.col("rn") <= allowance
    )


def _assign_tiles(members: DataFrame, side: int, allowance: int) -> DataFrame:
    """Explode ``members`` into one row per member and assigned tile.

    Insiders belong to the bucket's largest cluster; all other members are outsiders. Each bucket
    is hashed into shards of at most ``allowance`` outsider slices, and is fully compared only when
    it fits in one shard. A shard's insider slices are numbered after its outsider slices, and a
    tile is a pair of slices, at least one of which holds outsiders.
    """
    n_shards = F.ceil(F.col("outsiders") / (allowance * side))
    n_outsider_slices = F.ceil(F.col("outsiders") / (n_shards * side))
    # If there are too few insiders to fill a slice, they are assigned to the outsider slices.
    n_insider_slices = F.floor(F.col("insiders") / (n_shards * side))
    shard_hash, slice_hash = (
        F.xxhash64("bucket", "node", F.lit(salt)) for salt in (allowance, 0)
    )
    in_largest_cluster = F.col("root") == F.col("largest")
    in_insider_slice = in_largest_cluster & (n_insider_slices > 0)
    own_slice = F.when(
        in_insider_slice, n_outsider_slices + F.pmod(slice_hash, n_insider_slices)
    ).otherwise(F.pmod(slice_hash, n_outsider_slices))
    paired_slices = F.sequence(
        F.lit(0),
        F.when(in_insider_slice, n_outsider_slices).otherwise(
            n_outsider_slices + n_insider_slices
        )
        - 1,
    )
    tile_key = F.array(
        F.pmod(shard_hash, n_shards),
        F.least("own", "facing"),
        F.greatest("own", "facing"),
    )
    sliced = members.withColumns({"is_inside": in_largest_cluster, "own": own_slice})
    return sliced.withColumn("facing", F.explode(paired_slices)).withColumn(
        "tile", tile_key
    )


class _TileMember(NamedTuple):
    """A node in a tile. ``own`` is its slice, and ``facing`` is the slice it is compared with."""

    bucket: int
    tile: list[int]
    own: int
    facing: int
    is_inside: bool
    node: int
    root: int
    n_shingles: int
    bands: bytes
    bitmap: bytes


def _compare_tiles(
    threshold: float, most: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    members = chain.from_iterable(
        map(_TileMember, *batch.to_pydict().values()) for batch in batches
    )
    tiles = (
        list(tile) for _, tile in groupby(members, lambda row: (row.bucket, row.tile))
    )
    pairs = chain.from_iterable(
        _find_closest_pairs(tile, threshold, most) for tile in tiles
    )
    while rows := list(islice(pairs, _ROWS_PER_BATCH)):
        yield pa.record_batch(
            list(map(pa.array, zip(*rows))), _PAIR_SCHEMA.split()[::2]
        )


def _find_closest_pairs(
    tile: Sequence[_TileMember], threshold: float, most: int
) -> Iterator[tuple]:
    """Return each outsider cluster's closest pairs that pass the bitmap filter.

    ``tile`` must be sorted by shingle count.
    """
    bands = np.frombuffer(b"".join(row.bands for row in tile), ">i4").reshape(
        len(tile), -1
    )
    earlier_bands = bands[:, : np.argmax(bands[0] == tile[0].bucket >> 32)]
    if (earlier_bands == earlier_bands[0]).all(axis=0).any():
        return iter(())

    sizes, roots, slices = np.array(
        [(row.n_shingles, row.root, row.own) for row in tile]
    ).T
    # Maximum symmetric difference as a fraction of the sets' total size, plus a rounding tolerance.
    max_distance = (1 - threshold) / (1 + threshold) + 1e-9
    starts, ends = np.searchsorted(
        sizes, [sizes * threshold - 0.5, sizes / threshold + 0.5]
    )
    outsider_indices = (i for i, member in enumerate(tile) if not member.is_inside)
    pairs_by_root = defaultdict(list)
    for n_bytes, indices in groupby(
        outsider_indices, lambda i: len(tile[starts[i]].bitmap)
    ):
        indices = list(indices)
        start, end = starts[indices[0]], ends[indices[-1]]
        bitmaps = np.array(
            [shingles.fold_bitmap(row.bitmap, n_bytes) for row in tile[start:end]]
        )
        for i in indices:
            member, size_matches = tile[i], np.arange(starts[i], ends[i])
            candidates = size_matches[
                (roots[size_matches] != member.root)
                & (slices[size_matches] == member.facing)
            ]
            hamming_distances = np.bitwise_count(
                bitmaps[candidates - start] ^ bitmaps[i - start]
            ).sum(axis=1)
            distances = hamming_distances / (sizes[candidates] + member.n_shingles)
            eligible = np.flatnonzero(distances <= max_distance)
            eligible = eligible[
                (earlier_bands[candidates[eligible]] != earlier_bands[i]).all(axis=1)
            ]
            # Keep one extra pair to detect whether the cluster has more and needs another pass.
            closest = eligible[np.argsort(distances[eligible], stable=True)[: most + 1]]
            new_pairs = (
                (
                    distance,
                    member.node,
                    tile[candidate].node,
                    member.root,
                    tile[candidate].root,
                )
                for distance, candidate in zip(distances[closest], candidates[closest])
            )
            pairs_by_root[member.root] = list(
                islice(heapq.merge(pairs_by_root[member.root], new_pairs), most + 1)
            )
    return (
        (*pair, len(pairs) > most)
        for pairs in pairs_by_root.values()
        for pair in pairs[:most]
    )
