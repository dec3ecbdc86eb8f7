"""Versioned-history operators: newest row per key, validity ranges, current rows.

Windows partition by the business key, so each shuffles once on that key.
Keys hold a handful of versions, so no window partition grows with the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def asc(c: str | Column) -> Column:
    return (F.col(c) if isinstance(c, str) else c).asc_nulls_first()


def latest_per_key(df: DataFrame, keys: Sequence[str], newest: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Keeps the whole newest row per key.

    Rows are ordered by ``newest`` descending with NULLs losing, then by
    ``tiebreak`` ascending with NULLs first. The ``row_number() == 1`` shape
    lets Spark apply a per-partition group limit before the shuffle, so at
    most one row per key and input partition is exchanged.
    """
    order = [F.col(newest).desc_nulls_last(), *[asc(c) for c in tiebreak]]
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def close_validity_ranges(df: DataFrame, keys: Sequence[str], start: str, end: str, tiebreak: Sequence[str] = ()) -> DataFrame:
    """Rebuilds ``end`` as the next version's ``start`` minus one day.

    The last version of each key gets NULL (open-ended); the source end date
    is discarded. Equal starts give an end before the start.
    """
    w = Window.partitionBy(*keys).orderBy(asc(start), *[asc(c) for c in tiebreak])
    return df.withColumn(end, F.date_sub(F.lead(F.col(start)).over(w), 1))


def current_versions(df: DataFrame, end: str) -> DataFrame:
    """Keeps open-ended (current) versions."""
    return df.where(F.col(end).isNull())
