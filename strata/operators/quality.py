"""Generic data-quality operators: repeated keys, value profiles, orphans, NOT IN."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.text import key_norm


def duplicate_keys(df: DataFrame, keys: Sequence[str], include_null: bool = False, count_col: str = "row_count") -> DataFrame:
    """Key values held by more than one row, with their row counts.

    NULL forms one group. With ``include_null`` the NULL group is reported
    whatever its size. Aggregation is partial per input partition first, so a
    hot key costs one row per partition in the shuffle.
    """
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
    cond = F.col(count_col) > 1
    if include_null:
        any_null = None
        for k in keys:
            any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
        cond = cond | any_null
    return counted.where(cond)


def value_counts(df: DataFrame, columns: Sequence[str], column_label: str = "code_column", value_label: str = "code", count_col: str = "row_count") -> DataFrame:
    """Distinct values of several columns in one scan, with row counts.

    Columns are unpivoted to (column name, value) pairs and counted; NULL is a
    value of its own.
    """
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(column_label), F.col(c).cast("string").alias(value_label)) for c in columns
    ])).alias("_p")).select("_p.*")
    return pairs.groupBy(column_label, value_label).agg(F.count(F.lit(1)).alias(count_col))


def find_orphans(child: DataFrame, parent: DataFrame, child_key: str, parent_key: str, normalise: bool = True) -> DataFrame:
    """Child rows whose key matches no parent row; a NULL child key is reported."""
    if normalise:
        cond = key_norm(child[child_key]) == key_norm(parent[parent_key])
    else:
        cond = child[child_key] == parent[parent_key]
    return child.join(parent.select(parent_key), cond, "left_anti")


def keys_not_in(df: DataFrame, key: str | Column, other: DataFrame, other_key: str, null_aware: bool = True) -> DataFrame:
    """Rows of ``df`` whose key is NOT IN ``other``'s keys, compared normalised.

    With ``null_aware`` the SQL rules of NOT IN apply: one NULL key in
    ``other`` empties the result, and a NULL key of ``df`` is reported only
    when ``other`` is empty. The key set is joined (not broadcast); only two
    counts of ``other`` are evaluated as scalar subqueries.
    """
    k = F.col(key) if isinstance(key, str) else key
    probe = df.withColumn("_nin_key", key_norm(k))
    keys = other.select(key_norm(F.col(other_key)).alias("_nin_other"))
    anti = probe.join(keys, probe["_nin_key"] == keys["_nin_other"], "left_anti")
    if not null_aware:
        return anti.where(F.col("_nin_key").isNotNull()).drop("_nin_key")
    other_rows = other.select(F.count(F.lit(1))).scalar()
    other_nulls = other.select(F.count_if(F.col(other_key).isNull())).scalar()
    keep = (other_nulls == 0) & (F.col("_nin_key").isNotNull() | (other_rows == 0))
    return anti.where(keep).drop("_nin_key")


def exact_duplicate_counts(df: DataFrame) -> DataFrame:
    """One row: total rows and distinct full rows (NULLs equal, text exact).

    One grouping over all columns gives both: copies collapse map-side before
    the shuffle, so a row repeated a billion times costs one row per partition.
    """
    copies = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    return copies.agg(
        F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("total_rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
    )


def sort_report(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Ascending sort, NULLs first, binary string order."""
    return df.orderBy(*[F.col(c).asc_nulls_first() for c in cols])
