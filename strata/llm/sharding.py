"""Stable assignment of documents to shards by jump consistent hashing."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.running import with_running_total


def jump_hash(keys: np.ndarray, shards: int) -> np.ndarray:
    """The shard, from 0, of each 64-bit key.

    A key jumps through growing shard counts at random steps that depend only
    on the key, and stays where it was before the first jump beyond the last
    shard. One more shard therefore takes its share of keys and moves no other.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    state = keys.astype(np.uint64)
    at, ahead = np.zeros(len(state), np.int64), np.zeros(len(state), np.int64)
    moving = np.arange(len(state))
    while len(moving):
        at[moving] = ahead[moving]
        state[moving] = state[moving] * np.uint64(2862933555777941757) + np.uint64(1)
        share = (1 << 31) / ((state[moving] >> np.uint64(33)).astype(np.float64) + 1)
        ahead[moving] = ((at[moving] + 1) * share).astype(np.int64)
        moving = moving[ahead[moving] < shards]
    return at


def shard_of(key: Column, shards: int) -> Column:
    """The shard of a 64-bit integer key; hash other keys with xxhash64 first. A null key counts as 0."""

    @F.pandas_udf("int")
    def jump(keys: pd.Series) -> pd.Series:
        return pd.Series(jump_hash(keys.to_numpy(np.int64), shards))

    return jump(F.coalesce(key.cast("long"), F.lit(0)))


def shard_documents(docs: DataFrame, shards: int = 24) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text) with its shard and its slot there.

    Columns: doc_id, size (UTF-8 bytes of the text plus 8 for its id),
    text_crc32 (0 for a null text), law ("key": only doc_id and the number of
    shards decide), shard, slot (0, 1, ... within the shard) and grown_shard
    (the shard if there were one more). Documents with equal texts are sharded
    on their own. Only ids are shuffled; other columns are ignored.
    """
    text = F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))
    placed = docs.select(
        F.col("doc_id").cast("long"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        shard_of(F.col("doc_id"), shards).alias("shard"),
        shard_of(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )
    slots = with_running_total(placed, "shard", "doc_id", F.lit(1), "slot")
    return slots.select("doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")


def write_shards(docs: DataFrame, path: str, shards: int, files_per_shard: int = 1) -> None:
    """Write ``docs`` as Parquet below ``path``, in one folder shard=N for each shard."""
    sharded = docs.withColumn("shard", shard_of(F.col("doc_id"), shards))
    spread = F.pmod(F.xxhash64("doc_id"), F.lit(files_per_shard))
    sharded.repartition(shards * files_per_shard, "shard", spread).write.partitionBy("shard").parquet(path)
