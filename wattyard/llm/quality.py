"""Score document quality with a conditional random field (CRF) that labels lines good or bad.

A line's label depends on its own features and on the features and labels of its neighbours. A
document's score is the expected fraction of its bytes that are in good lines.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattyard.functions.columns import unique_column_name
from wattyard.llm.blocks import (
    Block,
    sizes_to_bounds,
    bounds_to_group_ids,
    apply_block_udf,
    sum_by_group,
)
from wattyard.llm.crf import ChainModel, fit_crf
from wattyard.llm.documents import with_struct_fields
from wattyard.llm.line_features import (
    N_FEATURES,
    describe_lines,
    with_neighbour_features,
)
from wattyard.plans.lineage import materialize

# Number of labelled documents concatenated per chain, so that chains contain label transitions.
DOCUMENTS_PER_CHAIN = 4


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. The seeded sample is capped by both ``max_documents`` and ``max_lines``."""

    max_documents: int = 5_000
    max_lines: int = 100_000
    penalty: float = 1.0
    iterations: int = 80
    seed: int = 0


@dataclass(frozen=True)
class QualityModel:
    """A linear-chain CRF over line features standardised by ``means`` and ``scales``."""

    means: np.ndarray
    scales: np.ndarray
    chain: ChainModel

    def __call__(self, block: Block) -> Sequence:
        """Return each text's score and the probability that each of its lines is good."""
        features, lengths, bounds = describe_lines(block)
        inputs = with_neighbour_features((features - self.means) / self.scales, bounds)
        line_scores = self.chain.marginals(
            inputs, _indices_to_mask(bounds, len(lengths))
        ).clip(0, 1)
        scores = sum_by_group(line_scores * lengths, bounds) / sum_by_group(
            lengths, bounds
        ).clip(1)
        return scores.clip(0, 1), pa.ListArray.from_arrays(bounds, line_scores)


def train_quality_model(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> QualityModel:
    """Fit the model to ``labels`` (``doc_id``, ``quality``); lines inherit their document's label.

    Labels other than 0 and 1 are ignored, and conflicting labels resolve to 0. Documents are
    deduplicated by id. With no labelled lines, the model predicts 0.5 for every line.
    """
    sample = _sample_labelled_docs(docs, labels, config)

    def extract_features(block: Block) -> Sequence:
        lines = describe_lines(block)
        return [
            pa.ListArray.from_arrays(lines.bounds * N_FEATURES, lines.features.ravel())
        ]

    with_features = with_struct_fields(
        sample, apply_block_udf(extract_features, "features array<double>")
    )
    table = with_features.drop("text").toArrow().sort_by("draw")
    doc_features = table["features"].combine_chunks()
    features = doc_features.flatten().to_numpy().reshape(-1, N_FEATURES)
    bounds = sizes_to_bounds(doc_features.value_lengths().to_numpy() // N_FEATURES)

    means = np.zeros(N_FEATURES)
    scales = np.ones(N_FEATURES)
    if len(features):
        means = features.mean(axis=0)
        scales = features.std(axis=0).clip(0.05)
    crf = fit_crf(
        with_neighbour_features((features - means) / scales, bounds),
        table["quality"].to_numpy()[bounds_to_group_ids(bounds)],
        _indices_to_mask(bounds[::DOCUMENTS_PER_CHAIN], len(features)),
        config.penalty,
        config.iterations,
    )
    return QualityModel(means, scales, crf)


def with_quality_scores(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, from 0 to 1, and ``line_scores`` for the non-empty lines.

    Null texts and texts with no non-empty lines score 0. Each row is scored independently on its
    full text, without a shuffle, so duplicate rows get the same score and empty input yields empty
    output. Existing columns with the added names are overwritten, and all others pass through.
    """
    return with_struct_fields(docs, _score_texts(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float
) -> DataFrame:
    """Return the rows that score at least ``min_score``, unchanged."""
    quality_col = unique_column_name(docs, "_quality")
    return (
        docs.withColumn(quality_col, _score_texts(model))
        .filter(F.col(quality_col)["score"] >= min_score)
        .drop(quality_col)
    )


def _score_texts(model: QualityModel) -> Column:
    return apply_block_udf(model, "score double, line_scores array<double>")


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig
) -> DataFrame:
    """Sample labelled documents by smallest seeded hash (``draw``), with ``text`` and ``quality``."""
    sampled_labels = (
        labels.filter("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.min("quality").cast("int").alias("quality"))
        .join(docs.select("doc_id").distinct(), "doc_id", "semi")
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "doc_id"))
        .orderBy("draw")
        .limit(config.max_documents)
    )
    texts = materialize(
        docs.select("doc_id", "text")
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy("draw", "quality")
        .agg(F.min("text").alias("text"))
        .withColumn("lines", F.regexp_count("text", F.lit(r"[^\n\r]+")))
    )
    # The unpartitioned window is safe: it only sees line counts for at most max_documents rows.
    cumulative_lines = F.sum("lines").over(Window.orderBy("draw"))
    running_totals = texts.filter(F.col("lines") <= config.max_lines).withColumn(
        "lines", cumulative_lines
    )
    within_limit = running_totals.filter(F.col("lines") <= config.max_lines).select(
        "draw"
    )
    return texts.join(F.broadcast(within_limit), "draw").drop("lines")


def _indices_to_mask(indices: np.ndarray, length: int) -> np.ndarray:
    return np.isin(np.arange(length), indices)
