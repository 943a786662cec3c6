"""Jobs over a folder of text tables, each running one operator on its whole table with production settings."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carbonlake.llm import (
    decontamination,
    fill_in_middle,
    language_id,
    mixing,
    near_duplicates,
    prefix_trie,
    quality_classifier,
    quality_rules,
    repeated_text,
    sharding,
    token_counts,
    toxicity,
)

SHARDS = [f"shard-{i:03d}" for i in range(64)]
MAX_TOKENS = 1_024


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, from a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 80% of their two-word shingles."""
    return near_duplicates.near_duplicates(_table(spark, folder, "documents"), shingle_size=2)


def run_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule statistics of every document and whether it passes the rules and the isolation forest."""
    return quality_rules.rate_documents(_table(spark, folder, "documents"), _table(spark, folder, "labels"))


def run_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document."""
    return sharding.assign_shards(_table(spark, folder, "documents").select("doc_id", "source", "n_chars"), SHARDS)


def run_decontamination(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the place and the similarity."""
    return decontamination.benchmark_matches(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in a mix that favours small sources."""
    documents = _table(spark, folder, "documents")
    return mixing.mixing_plan(documents, mixing.flattened_weights(documents))


def run_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out fold."""
    documents, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    examples = toxicity.learn_examples(documents, _table(spark, folder, "labels").where(~held_out))
    return toxicity.score_toxicity(documents, examples).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "votes")


def run_language_id(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out fold."""
    documents, held_out = _table(spark, folder, "documents"), _fold(4) == 2
    model = language_id.train(documents.where(~held_out))
    return language_id.identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def run_quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality."""
    documents = _table(spark, folder, "documents")
    return quality_classifier.classify(documents, quality_classifier.train(documents, _table(spark, folder, "labels")))


def run_token_counts(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 1,024."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return token_counts.count_tokens(_table(spark, folder, "documents"), file).withColumn("over_limit", F.col("n_tokens") > MAX_TOKENS)


def run_fill_in_middle(spark: SparkSession, folder: str) -> DataFrame:
    """Form and checksum of every document's fill-in-the-middle text, and of the document rebuilt from it."""
    made = fill_in_middle.fill_in_middle(_table(spark, folder, "documents"))
    rebuilt = fill_in_middle.restored(F.col("form"), F.col("output"))
    return made.select("doc_id", F.col("n_lines").alias("n"), "form", "prefix_chars", "middle_chars",
                       F.sha2("output", 256).alias("output_sha256"), F.sha2(rebuilt, 256).alias("restored_sha256"))


def run_repeated_text(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document lies in strings of 400 bytes found elsewhere too, and a checksum of the rest."""
    return repeated_text.without_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def prefix_trie_report(conversations: DataFrame) -> DataFrame:
    """Every node of the conversations' prefix trie, with a checksum of the conversations that end there."""
    nodes, endings = prefix_trie.prefix_trie(conversations)
    both = nodes.join(prefix_trie.ending_digests(endings), prefix_trie.NODE, "left")
    longs = [F.col(c).cast("long").alias(c) for c in ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves")]
    return both.select(*longs, F.col("saved_bytes").cast("long").alias("saved_tokens"),
                       F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
