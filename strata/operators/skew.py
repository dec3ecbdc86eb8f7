"""Joins of tables in which a few keys hold a large share of all rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Tasks that the rows of one hot key are dealt over.
SPREAD = 64
#: A key is hot if it has at least this share of all rows, so there are at most as many hot keys as its inverse.
HOT_SHARE = 1 / 1000
#: Keys that the sketch counts at a time. Its error is a few rows in this many, far below ``HOT_SHARE``.
TRACKED_KEYS = 100_000


def hot_keys(df: DataFrame, key: str) -> Column:
    """The keys with at least ``HOT_SHARE`` of all rows, as an array that Spark computes in one pass when it is needed.

    A sketch of bounded size counts the frequent keys. An error in its counts
    costs balance only, never rows.
    """
    rows = df.where(F.col(key).isNotNull())
    counted = rows.agg(F.expr(f"approx_top_k(`{key}`, {int(1 / HOT_SHARE)}, {TRACKED_KEYS})").alias("top"), F.count(F.lit(1)).alias("rows"))
    hot = F.filter("top", lambda x: x["count"] >= F.greatest(F.col("rows") * HOT_SHARE, F.lit(SPREAD)))
    return counted.select(F.transform(hot, lambda x: x["item"])).scalar()


def left_join_spread(left: DataFrame, right: DataFrame, left_key: str, right_key: str, hot: Column, by: Sequence[str]) -> DataFrame:
    """Left join on one key, with the left rows of ``hot`` keys dealt over ``SPREAD`` groups.

    The right rows of a hot key are repeated for each group, so the result is
    that of a plain left join. Columns ``by`` deal the left rows; rows that are
    equal in them stay together. Left rows with a null key match nothing and
    are dealt as well.
    """
    is_hot = lambda key: F.coalesce(F.array_contains(hot, key), F.lit(False))
    group = F.pmod(F.xxhash64(*by), F.lit(SPREAD)).cast("int")
    left = left.withColumn("_group", F.when(F.col(left_key).isNull() | is_hot(F.col(left_key)), group).otherwise(0))
    groups = F.when(is_hot(F.col(right_key)), F.sequence(F.lit(0), F.lit(SPREAD - 1))).otherwise(F.array(F.lit(0)))
    right = right.select("*", F.explode(groups).alias("_right_group"))
    return left.join(right, (left[left_key] == right[right_key]) & (left["_group"] == right["_right_group"]), "left").drop("_group", "_right_group")
