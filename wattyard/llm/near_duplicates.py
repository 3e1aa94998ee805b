"""Near-duplicate detection with SuperMinHash, LSH banding, exact verification and union-find.

Identical texts collapse into one node. Nodes whose signatures match in a band share a bucket, and
the resulting components are the same as if every pair in every bucket were verified. Bucket size
is not capped, but a bucket's pairs are never fully enumerated. Components are merged in passes,
as in Borůvka's algorithm:

1. Search buckets that span multiple components for candidate pairs (:mod:`wattyard.llm.tiles`).
2. Verify each component's best pairs and merge the components they link.

The first pass has a budget of one pair per component and one tile per node and bucket, which
merges most of even a very large component at linear cost. The budget then grows until a pass
leaves no candidates unprocessed.

A bucket that is still oversized after the first pass holds texts that only share a passage. Its
members are re-bucketed by their rarest shingles (prefix filtering), which guarantees that similar
texts still share a bucket.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.llm import shingles
from wattyard.llm.blocks import Block, apply_block_udf
from wattyard.llm.components import find_component_roots, remap_roots
from wattyard.llm.documents import (
    select_by_row_key,
    row_key,
    text_bytes,
    text_digest,
    with_struct_fields,
    with_lookup,
)
from wattyard.llm.tiles import best_pairs
from wattyard.operators.sets import union_by_name
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import materialize

# Keep blocks small, since each shingle may need its own permutation of the signature slots.
_BLOCK_BYTES = 1 << 18


@dataclass(frozen=True)
class Similarity:
    """Settings for linking texts whose shingle Jaccard similarity is at least ``threshold``.

    The default bands have a false negative rate of about five per million at similarity 0.8, and
    effectively zero at 0.9. ``tile_side`` bounds the work per task, and ``growth`` multiplies the
    budget after each pass; neither affects recall.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    bands: int = 40
    band_rows: int = 6
    tile_side: int = 512
    growth: int = 32

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_rows,
            self.tile_side,
            self.growth - 1,
        )
        if min(sizes) < 1 or not 0 < self.threshold <= 1:
            raise ValueError(f"a size or the threshold is out of range: {self}")
        if self.bands * self.band_rows > shingles.MAX_SIGNATURE_SIZE:
            raise ValueError(
                f"a signature has at most {shingles.MAX_SIGNATURE_SIZE} slots"
            )


def with_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Add ``n_shingles``, ``component_id`` (the component's smallest ``doc_id``) and ``kept``.

    A text with no words is never linked, even to its exact duplicates. Rows that share an id are
    evaluated on their own texts, and duplicate rows get the same result. ``component_id`` is null
    only if all ids in the component are null. Texts are never truncated, and empty input yields
    empty output. Existing columns with the added names are overwritten, and all others pass
    through.
    """
    clusters = _cluster_texts(docs, similarity)
    lookup = clusters.select(
        F.col("key.digest").alias("key"),
        "n_shingles",
        F.col("keeper.doc_id").alias("component_id"),
    )
    component_id = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return (
        with_lookup(docs, text_digest(), lookup)
        .withColumn("component_id", component_id)
        .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per :func:`with_near_duplicates` component."""
    representatives = _cluster_texts(docs, similarity).filter(
        "key = keeper AND n_shingles > 0"
    )
    blank_docs = docs.filter(F.isnull("text") | ~F.col("text").rlike(r"\S"))
    blank_keys = blank_docs.select(row_key(text_digest())).distinct()
    return select_by_row_key(docs, representatives.select("key").union(blank_keys))


def _cluster_texts(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Return each distinct text's first row ``key``, ``n_shingles`` and component's first key."""
    docs = docs.select("doc_id", "text")
    nodes = materialize(_compute_signatures(docs, similarity))
    members = nodes.filter("n_shingles > 0").selectExpr(
        "explode(buckets) AS bucket", "node", "node AS root"
    )
    members = _filter_unresolved_buckets(members, members.withColumn("count", F.lit(1)))
    texts = materialize(
        _prepare_candidate_texts(docs, nodes.join(members, "node", "semi"), similarity)
    )
    roots = _find_connected_components(members, texts, similarity)

    node_roots = nodes.join(roots, "node", "left").withColumn(
        "root", F.coalesce("root", "node")
    )
    min_key = F.min_by("key", F.struct(F.isnull("key.doc_id"), "key"))
    representatives = node_roots.groupBy("root").agg(min_key.alias("keeper"))
    return join_lookup(node_roots, representatives, "root").select(
        "key", "n_shingles", "keeper"
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return ``node`` and ``root`` for every node connected to a node with a smaller id."""

    def refresh_buckets(updated_members: DataFrame) -> DataFrame:
        component_counts = updated_members.groupBy("bucket", "root").count()
        return _filter_unresolved_buckets(
            updated_members.select("bucket", "node", "root"), component_counts
        )

    roots, tile_side = None, similarity.tile_side
    is_oversized = F.col("outsiders") > similarity.growth * tile_side
    for budget in (similarity.growth**power for power in count()):
        pairs = materialize(
            best_pairs(members, texts, similarity.threshold, tile_side, budget)
        )
        merges = find_component_roots(_verify_pairs(pairs, texts, similarity))
        roots = merges if roots is None else remap_roots(roots, merges).union(merges)
        pending = members.filter(F.col("outsiders") > budget * tile_side)
        if pairs.filter("more").isEmpty() and pending.isEmpty():
            return roots
        members = refresh_buckets(remap_roots(members, merges))
        if budget == 1 and not members.filter(is_oversized).isEmpty():
            rebucketed = _bucket_by_rarest_shingles(
                members.filter(is_oversized), texts, similarity
            )
            members = refresh_buckets(
                union_by_name([members.filter(~is_oversized), rebucketed])
            )


def _compute_signatures(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute a ``node`` id and LSH buckets per distinct text. Materialize to keep ids stable."""

    def compute_band_keys(block: Block) -> Sequence:
        hashes, bounds = shingles.shingle_hashes(block, similarity.shingle_words)
        signatures = shingles.super_min_hash(
            hashes, bounds, similarity.bands * similarity.band_rows
        )
        return np.diff(bounds), list(shingles.band_keys(signatures, similarity.bands))

    hashed_docs = with_struct_fields(
        docs,
        apply_block_udf(
            compute_band_keys, "size bigint, buckets array<bigint>", _BLOCK_BYTES
        ),
    )
    distinct_texts = hashed_docs.groupBy(text_digest().alias("digest")).agg(
        F.min("doc_id").alias("doc_id"),
        F.first("size").alias("n_shingles"),
        F.first("buckets").alias("buckets"),
    )
    node_id = F.monotonically_increasing_id()
    key = row_key(F.col("digest"))
    return distinct_texts.select(
        node_id.alias("node"), key.alias("key"), "n_shingles", "buckets"
    )


def _filter_unresolved_buckets(
    members: DataFrame, component_counts: DataFrame
) -> DataFrame:
    """Keep the members of buckets that span multiple components.

    ``component_counts`` holds member counts by bucket and root. Adds the root of each bucket's
    ``largest`` component, its member count (``insiders``), and the count of all other members
    (``outsiders``).
    """
    # Break ties by hash so that the result is deterministic across task retries.
    sort_key = F.col("count") + F.xxhash64("root") / 2.0**64
    bucket_stats = component_counts.groupBy("bucket").agg(
        F.max_by("root", sort_key).alias("largest"),
        F.max("count").alias("insiders"),
        (F.sum("count") - F.max("count")).alias("outsiders"),
    )
    unresolved = join_lookup(members, bucket_stats.filter("outsiders > 0"), "bucket")
    # Only a small fraction of each partition remains, so rebalance to avoid many small files.
    return materialize(unresolved.hint("rebalance", "node"))


def _bucket_by_rarest_shingles(
    members: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Assign each node to one ``bucket`` for each of its rarest shingles (prefix filtering).

    Two similar sets differ in only a small fraction of their shingles. Under any fixed ordering,
    their first common shingle is therefore preceded by at most that fraction of either set.
    """

    def hash_shingles(block: Block) -> Sequence:
        hashes, bounds = shingles.shingle_hashes(block, similarity.shingle_words)
        return [pa.ListArray.from_arrays(bounds, hashes.view(np.int64))]

    nodes = texts.join(members.select("node", "root").distinct(), "node")
    shingle_sets = with_struct_fields(
        nodes, apply_block_udf(hash_shingles, "hashes array<bigint>")
    )
    node_shingles = materialize(
        shingle_sets.selectExpr(
            "explode(hashes) AS bucket", "node", "root", "n_shingles"
        )
    )
    rarity_rank = (
        F.row_number().over(Window.partitionBy("node").orderBy("count", "bucket")) - 1
    )
    ranked = join_lookup(
        node_shingles, node_shingles.groupBy("bucket").count(), "bucket"
    ).withColumn("rarer", rarity_rank)
    is_in_prefix = (
        F.col("rarer") <= F.col("n_shingles") * (1 - similarity.threshold) + 0.5
    )
    return ranked.filter(is_in_prefix & (F.col("count") > 1)).select(
        "bucket", "node", "root"
    )


def _prepare_candidate_texts(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return each node's text, parity ``bitmap`` and ``bands`` (its bucket keys' upper 32 bits)."""

    def upper_bits_to_hex(bucket: Column) -> Column:
        return F.format_string("%08x", F.shiftrightunsigned(bucket, 32))

    def compute_bitmaps(block: Block) -> Sequence:
        hashes, bounds = shingles.shingle_hashes(block, similarity.shingle_words)
        return [
            [
                shingles.parity_bitmap(hashes[start:end])
                for start, end in pairwise(bounds)
            ]
        ]

    bands = F.unhex(F.array_join(F.transform("buckets", upper_bits_to_hex), "")).alias(
        "bands"
    )
    texts = select_by_row_key(docs, nodes.select("key", "node", "n_shingles", bands))
    with_bitmaps = with_struct_fields(
        texts, apply_block_udf(compute_bitmaps, "bitmap binary")
    )
    candidates = with_bitmaps.select(
        "node", "n_shingles", "bands", "bitmap", text_bytes().alias("text")
    )
    return candidates.hint("rebalance", "node")


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Return both roots of each pair whose full, unhashed shingle sets meet the threshold."""
    threshold = Fraction(str(similarity.threshold))

    def is_similar(*text_pair: pa.Scalar) -> bool:
        left, right = (
            shingles.shingle_set(text.as_py(), similarity.shingle_words)
            for text in text_pair
        )
        n_shared = len(left & right)
        return n_shared >= threshold * (len(left) + len(right) - n_shared)

    def verify_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mask = list(map(is_similar, batch["node_text"], batch["other_text"]))
            yield batch.select(["root", "other_root"]).filter(mask)

    for side in ("other", "node"):
        pairs = join_lookup(
            pairs, texts.selectExpr(f"node AS {side}", f"text AS {side}_text"), side
        )
    return pairs.mapInArrow(verify_batches, "root bigint, other_root bigint")
