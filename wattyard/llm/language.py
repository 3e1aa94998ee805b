"""Language identification using prediction by partial matching (PPM, method C with exclusion).

Each language has a tree of byte contexts. A byte is encoded in the longest context it was observed
in, after an escape from each longer one, and the language with the shortest total code length is
predicted. The model is static: scoring a text never updates its statistics.

A gram (byte n-gram) is a byte plus its context, packed into a little-endian integer. The encoded
byte is the most significant, so shifting a gram right by 8 bits drops the oldest context byte.

A model too large for one task is processed shard by shard. Contexts are partitioned by suffix and
the shortest are replicated to every shard, so a shard encodes its bytes exactly as the full model
would.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.errors import DataError
from wattyard.llm.blocks import (
    Block,
    iter_blocks,
    sliding_uint64,
    apply_block_udf,
    sum_by_group,
)
from wattyard.llm.documents import (
    text_bytes,
    text_digest,
    with_struct_fields,
    with_lookup,
)
from wattyard.operators.sets import union_by_name
from wattyard.plans.lineage import materialize

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_LANGUAGES = 1000

# Start-of-text padding. This byte never occurs in valid UTF-8.
_PADDING = b"\xff"
_BLOCK_BYTES = 2 << 20
# Number of trailing context bytes used as the shard key.
_ENDING_BYTES = 2


@dataclass(frozen=True)
class _ContextLevel:
    """Contexts of one length and the bytes observed after them, stored as sorted arrays.

    For each context, ``escapes`` is the number of distinct following bytes and ``totals`` is their
    total count plus ``escapes``. ``excluded`` is their total count in the next shorter context.
    """

    grams: np.ndarray
    counts: np.ndarray
    contexts: np.ndarray
    escapes: np.ndarray
    totals: np.ndarray
    excluded: np.ndarray


class ContextTree:
    """Static PPM statistics for one language, built from (``order``, ``gram``, ``count``) rows."""

    def __init__(self, table: pa.Table, order: int) -> None:
        self._order, self._levels = order, []
        for length in range(pc.max(table["order"]).as_py() + 1):
            level_rows = table.filter(pc.field("order") == length).sort_by("gram")
            grams = level_rows["gram"].to_numpy()
            counts = level_rows["count"].to_numpy()
            contexts, context_idx = np.unique(grams % 256**length, return_inverse=True)
            escapes = np.bincount(context_idx)
            excluded = np.zeros(len(contexts))
            if self._levels:
                parent = self._levels[-1]
                parent_counts = parent.counts[np.searchsorted(parent.grams, grams >> 8)]
                excluded = np.bincount(context_idx, parent_counts)
            totals = np.bincount(context_idx, counts) + escapes
            self._levels.append(
                _ContextLevel(grams, counts, contexts, escapes, totals, excluded)
            )

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of the last byte of each full-order gram."""
        bits = np.zeros(len(grams))
        excluded = np.zeros(len(grams))
        is_pending = np.ones(len(grams), bool)
        for length, level in reversed(list(enumerate(self._levels))):
            idx = np.flatnonzero(is_pending)
            truncated = grams[idx] >> 8 * (self._order - length)
            context_idx, has_context = _search_sorted(
                level.contexts, truncated % 256**length
            )
            idx = idx[has_context]
            context_idx = context_idx[has_context]
            gram_idx, has_gram = _search_sorted(level.grams, truncated[has_context])
            counts = np.where(
                has_gram, level.counts[gram_idx], level.escapes[context_idx]
            )
            bits[idx] -= np.log2(counts / (level.totals[context_idx] - excluded[idx]))
            excluded[idx], is_pending[idx] = level.excluded[context_idx], ~has_gram
        n_unseen_bytes = max(256 - len(self._levels[0].grams), 1)
        return bits + is_pending * np.log2(n_unseen_bytes)


@dataclass(frozen=True)
class LanguageModel:
    """One context tree per language, sorted by language name.

    When it is one ``shard`` of a larger model, it scores only bytes whose contexts belong to it.
    """

    order: int
    trees: Mapping[str, ContextTree]
    shard: int = 0
    n_shards: int = 1

    def code_lengths(self, block: Block) -> np.ndarray:
        """Return the code length in bits of each text (rows) in each language (columns)."""
        bits = np.zeros((len(block), len(self.trees)))
        for grams, bounds in _iter_grams(block, self.order):
            codes, unique_grams = pd.factorize(grams, sort=True)
            in_shard = (
                _assign_shards(unique_grams, self.order, self.n_shards) == self.shard
            )
            local_grams = unique_grams[in_shard]
            gram_bits = np.zeros(len(unique_grams))
            for lang_idx, tree in enumerate(self.trees.values()):
                gram_bits[in_shard] = tree.code_lengths(local_grams)
                bits[:, lang_idx] += sum_by_group(gram_bits[codes], bounds)
        return bits


@dataclass(frozen=True)
class ShardedModel:
    """A model whose ``counts`` stay in a DataFrame and are loaded one shard at a time."""

    order: int
    languages: Sequence[str]
    counts: DataFrame
    n_shards: int

    def shards(self) -> Iterator[LanguageModel]:
        padded_gram = F.expr(f"shiftleft(gram, 8 * ({self.order} - order))")
        shard_id = _assign_shards(padded_gram, self.order, self.n_shards)
        for shard in range(self.n_shards):
            counts = self.counts.where(
                (F.col("order") < _ENDING_BYTES) | (shard_id == shard)
            )
            yield LanguageModel(
                self.order,
                _build_context_trees(counts, self.order),
                shard,
                self.n_shards,
            )


def train_language_model(
    docs: DataFrame,
    order: int = 4,
    max_grams: int | None = None,
    shard_grams: int = 2_000_000,
) -> LanguageModel | ShardedModel:
    """Train on contexts of up to ``order`` bytes from every ``text`` with a non-null ``lang``.

    All grams are kept by default. A model with more than ``shard_grams`` is split into shards of
    that average size, each needing its own scoring pass. Duplicate rows are counted every time.

    Set ``max_grams`` for a smaller, approximate model. The budget is split evenly across
    languages, and a language that exceeds its share keeps only its most frequent grams.
    """
    if shard_grams < 1:
        raise ValueError("a shard must hold at least one gram")
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"the order must be from 0 to {MAX_ORDER}")
    labelled = docs.where("lang IS NOT NULL").select("lang", text_bytes().alias("text"))
    counts = materialize(
        labelled.mapInArrow(
            partial(_count_grams, order), "lang string, gram bigint, count bigint"
        )
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .withColumn("order", F.explode(F.sequence(F.lit(0), F.lit(order))))
        .groupBy(
            "lang",
            "order",
            F.expr(f"shiftright(gram, 8 * ({order} - order))").alias("gram"),
        )
        .agg(F.sum("count").alias("count"))
    )
    languages = counts.where("order = 0").select("lang").distinct()
    n_languages = languages.count()
    if n_languages > MAX_LANGUAGES:
        raise DataError(
            f"{n_languages} languages are too many; a model has up to {MAX_LANGUAGES}"
        )
    if max_grams is not None:
        counts = _prune_rare_grams(counts, n_languages, max_grams)
    n_shards = math.ceil(counts.count() / shard_grams)
    if n_shards <= 1 or order < _ENDING_BYTES:
        return LanguageModel(order, _build_context_trees(counts, order))
    return ShardedModel(
        order, sorted(languages.toArrow()["lang"].to_pylist()), counts, n_shards
    )


def with_language(docs: DataFrame, model: LanguageModel | ShardedModel) -> DataFrame:
    """Add ``lang_pred``, its ``code_bits``, and its posterior ``score`` under a uniform prior.

    Ties go to the first language by name. If a text is null or has no letters, or the model has no
    languages, the result is ``und`` with a score of 0 and null bits. Each row is scored
    independently on its full text, so duplicate rows get identical results and empty input gives
    empty output. Only a sharded model requires a shuffle. Existing columns with the output names
    are replaced; all others pass through.
    """

    def predict(block: Block) -> Sequence[np.ndarray]:
        languages = np.array(list(model.trees), object)
        bits = model.code_lengths(block)
        min_bits = bits.min(axis=1)
        return (
            languages[bits.argmin(axis=1)],
            1 / np.exp2(min_bits[:, None] - bits).sum(axis=1),
            min_bits,
        )

    defaults = {
        "lang_pred": F.lit(UNDETERMINED),
        "score": F.lit(0.0),
        "code_bits": F.lit(None).cast("double"),
    }
    if isinstance(model, ShardedModel):
        scored = with_lookup(docs, text_digest(), _predict_sharded(docs, model))
    elif model.trees:
        prediction = apply_block_udf(
            predict, "lang_pred string, score double, code_bits double", _BLOCK_BYTES
        )
        scored = with_struct_fields(docs, prediction)
    else:
        return docs.withColumns(defaults)
    has_letter = F.col("text").rlike(r"\p{L}")
    return scored.withColumns(
        {
            name: F.when(has_letter, F.col(name)).otherwise(value)
            for name, value in defaults.items()
        }
    )


def _predict_sharded(docs: DataFrame, model: ShardedModel) -> DataFrame:
    """Predict the language of each distinct text by summing its code lengths across shards."""
    by_text = union_by_name(
        [_materialize_shard_bits(docs, shard) for shard in model.shards()]
    ).groupBy("key")
    # Sort the partial results so the floating-point sum does not depend on arrival order.
    partials = by_text.agg(F.sort_array(F.collect_list("bits")).alias("parts"))
    zeros = F.array_repeat(F.lit(0.0), len(model.languages))
    bits = F.aggregate(
        "parts", zeros, lambda acc, x: F.zip_with(acc, x, lambda a, b: a + b)
    )
    totals = partials.withColumn("bits", bits).withColumn(
        "code_bits", F.array_min("bits")
    )
    min_bits = F.col("code_bits")
    best_lang = F.get(
        F.lit(list(model.languages)), F.array_position("bits", min_bits).cast("int") - 1
    )
    normaliser = F.aggregate(
        "bits", F.lit(0.0), lambda acc, x: acc + F.pow(2.0, min_bits - x)
    )
    return totals.select(
        "key", best_lang.alias("lang_pred"), (1 / normaliser).alias("score"), min_bits
    )


def _materialize_shard_bits(docs: DataFrame, shard: LanguageModel) -> DataFrame:
    """Materialize one shard's per-language code lengths (``bits``) for each distinct text."""
    code_lengths = apply_block_udf(
        lambda block: [list(shard.code_lengths(block))],
        "bits array<double>",
        _BLOCK_BYTES,
    )
    scored = with_struct_fields(docs.select("text"), code_lengths).select(
        text_digest().alias("key"), "bits"
    )
    return materialize(scored.dropDuplicates(["key"]))


def _assign_shards(
    grams: np.ndarray | Column, order: int, n_shards: int
) -> np.ndarray | Column:
    """Assign each full-order gram to a shard by hashing the suffix of its context."""
    suffix = grams % 256**order - grams % 256 ** max(order - _ENDING_BYTES, 0)
    return suffix % 65_537 * 40_503 % 65_537 % n_shards


def _build_context_trees(counts: DataFrame, order: int) -> dict[str, ContextTree]:
    table = counts.toArrow()
    languages = sorted(table["lang"].unique().to_pylist())
    return {
        lang: ContextTree(table.filter(pc.field("lang") == lang), order)
        for lang in languages
    }


def _prune_rare_grams(counts: DataFrame, n_languages: int, max_grams: int) -> DataFrame:
    """Drop grams below a per-language count threshold, found by histogram rather than by ranking.

    A gram is never more frequent than its lower-order suffix, so the result is still a tree.
    """
    binned = counts.withColumn("grade", F.floor(4 * F.log2("count")))
    histogram = binned.groupBy("lang", "grade").agg(F.count("*").alias("grams"))
    if n_languages > max_grams // 256:
        raise DataError(
            f"{n_languages} languages are too many for a model of {max_grams} grams"
        )
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("grade"))
    retained_bins = (
        histogram.withColumn("grams", F.sum("grams").over(frequency_window))
        .where(F.col("grams") * n_languages <= max_grams)
        .select("lang", "grade")
    )
    # Safe to broadcast: 64-bit counts span at most 256 bins, and n_languages was checked above.
    return binned.join(F.broadcast(retained_bins), ["lang", "grade"]).drop("grade")


def _count_grams(
    order: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for lang in batch["lang"].unique():
            texts = batch["text"].filter(pc.equal(batch["lang"], lang))
            for _, block in iter_blocks(texts, _BLOCK_BYTES):
                for grams, _ in _iter_grams(block, order):
                    unique_grams, counts = np.unique(grams, return_counts=True)
                    columns = [pa.repeat(lang, len(unique_grams)), unique_grams, counts]
                    yield pa.record_batch(columns, ["lang", "gram", "count"])


def _iter_grams(block: Block, order: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the gram ending at each byte in size-limited chunks, each with its text boundaries."""
    padding = _PADDING * order
    windows = sliding_uint64(padding + padding.join(block.texts())).view("<i8")
    for start in range(0, len(block.data), _BLOCK_BYTES):
        bounds = np.clip(block.bounds - start, 0, _BLOCK_BYTES)
        offsets = np.repeat(start + order * np.arange(len(block)), np.diff(bounds))
        yield windows[offsets + np.arange(bounds[-1])] & (
            256 ** (order + 1) - 1
        ), bounds


def _search_sorted(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Binary-search sorted ``keys`` for ``values``; return the indices and an exact-match mask."""
    idx = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return idx, keys[idx] == values
