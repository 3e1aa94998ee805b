"""From raw documents to a training mix: filter, deduplicate, decontaminate and weigh.

Each stage takes the Spark session, the previous stage's output, and the data directory containing
the ``labels`` and ``benchmark`` tables. All but the last preserve the ``documents`` schema.
Each handles nulls, duplicate rows and other edge cases as documented by its operator, passes extra
columns through, and returns an empty DataFrame for empty input.

Run it with ``spark-submit corpus_pipeline.py DATA OUTPUT``.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from wattyard.llm import mixing
from wattyard.llm.decontamination import decontaminate
from wattyard.llm.digest_index import DigestIndex, drop_exact_duplicates
from wattyard.llm.documents import read_table
from wattyard.llm.near_duplicates import Similarity, drop_near_duplicates
from wattyard.llm.quality import drop_low_quality, train_quality_model
from wattyard.llm.queries import MIN_QUALITY, SOURCE_WEIGHTS, is_held_out
from wattyard.plans.lineage import materialize, scratch_folder
from wattyard.session import build_session


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier, including those without text."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out())
    return drop_low_quality(docs, train_quality_model(docs, labels), MIN_QUALITY)


def remove_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the row with the largest ID."""
    index = DigestIndex(spark, scratch_folder(spark, "digest-index"))
    return drop_exact_duplicates(docs, index, delivery=sf_dir)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates, keeping the row with the smallest ID in each group."""
    return drop_near_duplicates(docs, Similarity(shingle_words=5, threshold=0.8))


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop entire documents that overlap a benchmark item, since its answer may appear nearby."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"), max_coverage=0)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per sampled copy of a document, with its ``epoch`` and source statistics."""
    weights = mixing.round_robin_weights(docs, SOURCE_WEIGHTS)
    return mixing.explode_copies(
        mixing.with_mix_allocation(docs, weights, mixing.word_count())
    )


STAGES = [
    ("quality", filter_quality),
    ("exact_dedup", remove_copies),
    ("near_dedup", remove_near_copies),
    ("decontamination", remove_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each as Parquet in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="the folder with documents, labels and benchmark")
    parser.add_argument("output", help="a new folder for the mix")
    args = parser.parse_args()
    run(build_session("corpus pipeline"), args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
