"""The operators applied to whole tables: each takes (spark, tables_dir)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payoutwatch.llm import (
    centroids,
    embedding_dedup,
    line_dedup,
    packing,
    pieces,
    quality,
    sharding,
    simhash,
    substring_dedup,
    toxicity,
    warc,
    whitening,
    window_dedup,
)
from payoutwatch.sources.tables import read_table


def tokenizer_file(name: str) -> bytes:
    """A tokenizer's file from the folder that TOKENIZER_DIR names; tasks get its content."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word and line counts of every document and whether it passes the quality rules."""
    return quality.quality_report(read_table(spark, tables_dir, "documents"))


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place in eight shards of near-equal bytes."""
    return sharding.shard_by_bytes(read_table(spark, tables_dir, "documents"))


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    return simhash.near_duplicate_groups(read_table(spark, tables_dir, "documents"))


def lines_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that repeat or nearly repeat an earlier line."""
    return line_dedup.drop_repeated_lines(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's tokens placed in windows of 2048 tokens."""
    tokenizer = tokenizer_file("word_bpe_49k.json").decode()
    return packing.pack_documents(read_table(spark, tables_dir, "documents"), tokenizer)


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to WARC archives and read back, payloads stored once."""
    found = warc.archived_pages(spark, read_table(spark, tables_dir, "pages"))
    return found.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def piece_round_trips(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's SentencePiece ids and decoded text, as digests."""
    return pieces.round_trip_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels outside a held-out fold."""
    labels = read_table(spark, tables_dir, "labels")
    return toxicity.toxicity_scores(read_table(spark, tables_dir, "documents"), labels)


def near_duplicate_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links and group among vectors of cosine 0.9 or more."""
    return embedding_dedup.near_duplicate_vectors(read_table(spark, tables_dir, "embeddings"))


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without passages of 400 bytes that recur."""
    return substring_dedup.passage_report(read_table(spark, tables_dir, "documents"))


def whitened_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's first four whitened principal components."""
    return whitening.whitened_components(read_table(spark, tables_dir, "embeddings"))


def windows_deduplicated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without windows of 50 words that an earlier one holds."""
    left = window_dedup.drop_repeated_windows(read_table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "text")


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster among 40, after five rounds."""
    return centroids.clustered_vectors(read_table(spark, tables_dir, "embeddings"))
