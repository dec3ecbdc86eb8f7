"""Running totals within groups of any size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows of a group that one task orders.
PART_ROWS = 10_000


def with_running_total(rows: DataFrame, group: str, key: str, value: Column, name: str, ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows that come earlier in the same group.

    The order within a group is by a hash of the column ``key``, and so the same
    on every run; ``ties`` are the columns that order rows of equal keys. Groups are split by that hash into parts of bounded
    size; the parts' sums are added up first, and then each part's rows, so
    that one hot group spreads over many tasks. A null group is a group.
    """
    parts = rows.count() // PART_ROWS + 1
    order = F.xxhash64(F.lit("order"), key)
    rows = rows.withColumn("_value", value).withColumn("_part", F.pmod(order, F.lit(parts)))
    sums = rows.groupBy(F.col(group).alias("_group"), F.col("_part").alias("_of")).agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy("_group").orderBy("_of").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("_group", "_of", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_before"))
    own = Window.partitionBy(group, "_part").orderBy(order, key, *ties).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("_own", F.coalesce(F.sum("_value").over(own), F.lit(0)))
    rows = rows.join(sums, F.col(group).eqNullSafe(F.col("_group")) & (F.col("_part") == F.col("_of")))
    return rows.withColumn(name, F.col("_before") + F.col("_own")).drop("_value", "_part", "_group", "_of", "_before", "_own")
