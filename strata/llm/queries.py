"""The corpus operators with production settings, each over a whole stored table.

Each function takes the session and a folder of Parquet tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.llm import centroids, curriculum, decontaminate, html_wrappers, jaccard_join, language_id, line_dedup, order_minhash, secrets, sharding, token_alignment, token_files, url_rules


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def remove_repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document without the multi-line passages that an earlier one has."""
    return line_dedup.without_repeated_passages(_table(spark, source_dir, "documents"))


def group_near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Groups of documents that share 90 % of their three-word shingles."""
    return jaccard_join.near_duplicate_groups(_table(spark, source_dir, "documents"), jaccard_join.Similarity(90, 100), 3)


def fingerprint_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Order-sensitive fingerprints of all documents, compared with an edited text and the next document."""
    return order_minhash.fingerprint_edits(_table(spark, source_dir, "documents"))


def find_benchmark_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each document shares word for word with the benchmark."""
    return decontaminate.benchmark_matches(_table(spark, source_dir, "documents"), _table(spark, source_dir, "benchmark"))


def mix_sources(spark: SparkSession, source_dir: str) -> DataFrame:
    """When training reads each document, and how much of it, under drifting source weights."""
    return curriculum.training_positions(_table(spark, source_dir, "documents"))


def judge_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Whether the URL rules allow or block each page."""
    return url_rules.judge_urls(_table(spark, source_dir, "pages"))


def identify_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of each document; a quarter of them is held out from training."""
    return language_id.identify_held_out(_table(spark, source_dir, "documents"))


def assign_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """The shard of each document, and where it would be with one shard more."""
    return sharding.shard_documents(_table(spark, source_dir, "documents"))


def extract_articles(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of each web page."""
    return html_wrappers.extract_main_text(_table(spark, source_dir, "pages"))


def write_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token files of all documents, and what reading them back gives."""
    return token_files.token_round_trip(_table(spark, source_dir, "documents"))


def align_tokenizers(spark: SparkSession, source_dir: str) -> DataFrame:
    """How the tokens of two tokenizers match in each document, and how common their matches are."""
    return token_alignment.score_links(_table(spark, source_dir, "documents"))


def cluster_embeddings(spark: SparkSession, source_dir: str) -> DataFrame:
    """The cluster of each stored vector, and how close it is."""
    return centroids.cluster_vectors(_table(spark, source_dir, "embeddings"))


def scan_secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where each document holds passwords, keys and other random strings."""
    return secrets.secrets_report(_table(spark, source_dir, "documents"))
