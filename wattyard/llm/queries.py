"""Named queries that run each corpus operator on its full input table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wattyard.llm import spans
from wattyard.llm.decontamination import with_contamination
from wattyard.llm.digest_index import DigestIndex, with_exact_duplicates
from wattyard.llm.documents import read_table, text_bytes
from wattyard.llm.language import train_language_model, with_language
from wattyard.llm.mixing import round_robin_weights, with_mix_allocation, word_count
from wattyard.llm.near_duplicates import Similarity, with_near_duplicates
from wattyard.llm.pii import replace_personal_data
from wattyard.llm.quality import train_quality_model, with_quality_scores
from wattyard.llm.repeats import remaining_bytes, with_repeats
from wattyard.llm.token_counts import with_token_counts
from wattyard.llm.vocabularies import load_vocabulary
from wattyard.plans.lineage import materialize, scratch_folder

DEFAULT_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
MIN_QUALITY = 0.3
SOURCE_WEIGHTS = (5, 2, 1)

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_KEY_SETTING = "spark.wattyard.surrogateSecret"


def is_held_out() -> Column:
    """Flag the 20% of documents that are held out from training for evaluation."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def token_counts(
    spark: SparkSession, data_dir: str, vocabulary: str | None = None
) -> DataFrame:
    """Count words and greedy subword tokens per document.

    ``vocabulary`` defaults to a file in ``TOKENIZER_DIR``.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    counts = with_token_counts(_read_documents(spark, data_dir), load_vocabulary(path))
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarise the matched items."""
    benchmark = read_table(spark, data_dir, "benchmark")
    return with_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace personal data and credentials in each text with surrogates.

    Set ``spark.wattyard.surrogateSecret``: the default key is public, so anyone could check a
    guessed value against its surrogate.
    """
    key = spark.conf.get(SURROGATE_KEY_SETTING, "public").encode()
    docs = _read_documents(spark, data_dir).select("doc_id", "text")
    return replace_personal_data(docs, key).withColumn(
        "entity_kinds", F.array_join("entity_kinds", ",")
    )


def exact_duplicates(
    spark: SparkSession, data_dir: str, index_dir: str | None = None
) -> DataFrame:
    """Map each document to the copy retained by exact deduplication.

    A persistent ``index_dir`` also deduplicates against previously indexed data directories.
    """
    index = DigestIndex(spark, index_dir or scratch_folder(spark, "digest-index"))
    annotated_docs = with_exact_duplicates(
        read_table(spark, data_dir, "documents"), index, data_dir
    )
    return annotated_docs.select(
        "doc_id", "keep_id", "group_size", "kept", "text_sha256"
    )


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained without the held-out documents."""
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out())
    predictions = with_language(docs, train_language_model(docs.filter("NOT held_out")))
    return predictions.select("doc_id", "held_out", "lang_pred", "score", "code_bits")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained without the held-out labels."""
    docs = _read_documents(spark, data_dir)
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~is_held_out())
    )
    return with_quality_scores(docs, model).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (F.col("score") >= MIN_QUALITY).cast("int").alias("predicted"),
        F.size("line_scores").alias("n_lines"),
        F.size(F.filter("line_scores", lambda score: score < 0.5)).alias("n_bad_lines"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each document after removing all 200-byte substrings that occur more than once."""
    return with_repeats(_read_documents(spark, data_dir), min_bytes=200).select(
        "doc_id",
        F.octet_length(text_bytes()).cast("bigint").alias("n_bytes"),
        spans.total_length(F.col("repeats")).alias("n_removed"),
        F.size("repeats").cast("bigint").alias("n_spans"),
        F.sha2(remaining_bytes(), 256).alias("kept_sha256"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents, linking pairs whose word-bigram Jaccard similarity is at least 0.8."""
    clustered_docs = with_near_duplicates(
        _read_documents(spark, data_dir), Similarity(shingle_words=2)
    )
    return clustered_docs.select("doc_id", "n_shingles", "component_id", "kept")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix of 1.5x the corpus, capped at 2 epochs."""
    docs = _read_documents(spark, data_dir)
    sizes = materialize(docs.select("doc_id", "source", word_count().alias("size")))
    allocated_docs = with_mix_allocation(
        sizes, round_robin_weights(sizes, SOURCE_WEIGHTS), F.col("size")
    )
    return allocated_docs.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents, repartitioning only if there are too few partitions to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        docs
        if docs.rdd.getNumPartitions() >= parallelism
        else docs.repartition(parallelism, "doc_id")
    )
