"""Mix the sources of a corpus to target weights using capped water-filling.

The budget is allocated to sources by weight. A source that would exceed the epoch limit is capped
and its excess is redistributed to the others by weight, until no source is over its cap. Each
source is then repeated for as many full epochs as fit its target, and a seeded sample of its
documents fills the remainder.

All data stays in Spark, so there is no limit on the number or size of sources.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wattyard.functions.columns import unique_column_name
from wattyard.llm.documents import with_lookup
from wattyard.operators.guards import require_empty
from wattyard.operators.ordered import with_position, with_sum_before
from wattyard.operators.skew import join_lookup
from wattyard.plans.lineage import materialize


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``budget`` times the corpus size, up to ``max_epochs`` per source."""

    budget: float = 1.5
    max_epochs: float = 2.0
    seed: int = 0

    def __post_init__(self) -> None:
        if not (self.budget >= 0 and self.max_epochs >= 0):
            raise ValueError(f"the budget and the epochs must not be negative: {self}")


def word_count() -> Column:
    """Count the words in ``text``, split on ASCII whitespace. Null text counts as 0."""
    n_words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    return F.coalesce(n_words, F.lit(0)).cast("bigint")


def round_robin_weights(docs: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the ``pattern`` weights round-robin to sources, sorted by code point, nulls last."""
    sources = docs.select("source", F.isnull("source").alias("is_null")).distinct()
    ranked = with_position(sources, [], ["is_null", "source"], "rank")
    weight = F.lit([float(weight) for weight in pattern])[F.col("rank") % len(pattern)]
    return ranked.select("source", weight.alias("weight"))


def with_mix_allocation(
    docs: DataFrame, weights: DataFrame, size: Column, config: MixConfig = MixConfig()
) -> DataFrame:
    """Add ``size``, the ``source_size`` and ``target`` of the row's ``source``, and ``copies``.

    ``weights`` has the columns ``source`` and ``weight``. Weights of duplicate sources are summed,
    and missing sources default to 0. Null is treated as a regular source, and a null or negative
    size counts as 0. Any budget left once all sources are capped stays unused.

    Each source's allocation is within half a document of its target. Sampling depends only on the
    seed, ids and sizes. Within a source, rows with the same id (including null) count as one
    document. Empty input yields empty output. Existing columns with the added names are
    overwritten, and all others pass through.
    """
    sized_docs = docs.withColumn("size", F.greatest(size.cast("bigint"), F.lit(0)))
    source_key = F.struct("source")
    sample_hash = F.xxhash64(F.lit(config.seed), "doc_id")
    doc_sizes = materialize(
        sized_docs.groupBy(source_key.alias("key"), sample_hash.alias("draw")).agg(
            F.sum("size").alias("size")
        )
    )
    plans = _with_sampling_cutoff(
        _compute_source_targets(doc_sizes, weights, config), doc_sizes
    )

    plan_col = unique_column_name(docs, "_plan")
    plan = F.col(plan_col)
    # Materialize the plans so that Spark has size statistics to decide whether to broadcast them.
    plan_lookup = materialize(
        plans.select("key", F.struct(*plans.drop("key").columns).alias(plan_col))
    )
    is_sampled = F.coalesce(sample_hash <= plan["last_draw"], F.lit(False))
    new_columns = {
        "source_size": plan["source_size"],
        "target": plan["target"],
        "copies": plan["epochs"] + is_sampled.cast("bigint"),
    }
    return (
        with_lookup(sized_docs, source_key, plan_lookup)
        .withColumns(new_columns)
        .drop(plan_col)
    )


def explode_copies(allocated_docs: DataFrame) -> DataFrame:
    """Explode :func:`with_mix_allocation` output to one row per copy, with a 1-based ``epoch``."""
    epochs = F.explode(F.sequence(F.lit(1), "copies"))
    return allocated_docs.filter("copies > 0").withColumn("epoch", epochs)


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Compute each source's size, its target, and the number of full epochs within the target."""
    by_source = weights.groupBy(F.struct("source").alias("key"))
    sources = materialize(
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .join(
            by_source.agg(F.sum("weight").cast("double").alias("weight")), "key", "left"
        )
        .withColumn("weight", F.coalesce("weight", F.lit(0.0)))
    )
    weight = F.col("weight")
    size = F.col("source_size")
    is_invalid = (weight < 0) | (weight >= float("inf"))
    require_empty(sources.filter(is_invalid), "weights must be finite and not negative")
    cap = size * float(config.max_epochs)
    target = F.least(cap, weight * _solve_weight_scale(sources, cap, config.budget))
    epochs = F.coalesce(F.floor(F.try_divide(target, size)), F.lit(0))
    return sources.select("key", size, target.alias("target"), epochs.alias("epochs"))


def _solve_weight_scale(sources: DataFrame, cap: Column, budget: float) -> float:
    """Solve for the target size per unit of weight of the uncapped sources.

    Each iteration caps the sources that exceed their limit at the current scale and redistributes
    the remaining budget, which raises the scale. It stops when no additional source is capped.
    """
    scale, prev_n_capped = 0.0, -1
    while True:
        exceeds_cap = F.col("weight") * scale > cap
        n_capped, remaining_budget, uncapped_weight = sources.agg(
            F.count_if(exceeds_cap),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(exceeds_cap, cap).otherwise(0)),
            F.sum(F.when(~exceeds_cap, F.col("weight"))),
        ).first()
        if n_capped <= prev_n_capped or not uncapped_weight:
            return scale
        scale = remaining_budget / uncapped_weight
        prev_n_capped = n_capped


def _with_sampling_cutoff(targets: DataFrame, doc_sizes: DataFrame) -> DataFrame:
    """Add ``last_draw``, the sampling hash cutoff that best fills each source's partial epoch."""
    remainder = F.col("target") - F.col("epochs") * F.col("source_size")
    cumulative_sizes = with_sum_before(
        doc_sizes, ["key"], ["draw"], F.col("size"), "before"
    )
    cutoffs = (
        join_lookup(
            cumulative_sizes, targets.select("key", remainder.alias("rest")), "key"
        )
        .filter("before + size / 2 < rest")
        .groupBy("key")
        .agg(F.max("draw").alias("last_draw"))
    )
    return targets.join(cutoffs, "key", "left")
