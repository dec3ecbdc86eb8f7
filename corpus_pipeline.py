"""From raw documents to token files for training.

Each stage takes what its predecessor kept, stored as Parquet and read again.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.curriculum import training_stream
from strata.llm.decontaminate import without_benchmark
from strata.llm.jaccard_join import near_duplicate_groups
from strata.llm.language_id import in_known_language, train
from strata.llm.shared import SharedTables, with_row_id
from strata.llm.token_files import token_round_trip


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts without letters and those that fit no language of the labelled documents."""
    return in_known_language(docs, train(docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of each group of near duplicates, keep the document with the smallest doc_id; a null one comes last."""
    rows = with_row_id(docs)
    groups = near_duplicate_groups(rows.select(F.col("row_id").alias("doc_id"), "row.text")).select(F.col("doc_id").alias("row_id"), "component_id")
    doc_id = F.col("row.doc_id")
    first = F.min(F.struct(doc_id.isNull(), doc_id, "row_id"))
    kept = rows.select("row_id", F.struct("row.doc_id").alias("row")).join(groups, "row_id").groupBy("component_id").agg(first.alias("first"))
    return rows.join(kept.select("first.row_id"), "row_id", "left_semi").select("row.*")


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of the benchmark."""
    return without_benchmark(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def order_for_training(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents so that sources reach their target weights."""
    return training_stream(docs)


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token files in the order of training, which stored documents have in their files."""
    # The numbers in file names have five digits, or more beyond 100,000 files.
    stored = ("length(_metadata.file_name)", "_metadata.file_name", "_metadata.row_index")
    try:
        docs.selectExpr(*stored)
    except AnalysisException:
        stored = ("doc_id",)
    return token_round_trip(docs, order=stored)


STAGES = [
    ("language identification", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mixing", order_for_training),
    ("token files", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``; returns the summary of the token files."""
    tables = SharedTables(spark)
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for turn, (_, stage) in enumerate(STAGES):
        docs = tables.keep(f"stage-{turn}", stage(spark, docs, sf_dir))
        if turn:
            tables.drop(f"stage-{turn - 1}")
    return docs
