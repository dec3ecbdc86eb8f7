"""Gapless surrogate keys without a global window."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Ids that differ only in their lowest bits are numbered together.
_ID_BITS = 16


def id_range(c: str) -> Column:
    """The range of 65536 ids that an integer id lies in; ranges sort as their ids do."""
    return F.shiftright(c, _ID_BITS)


def _as_sort(c: str | Column) -> Column:
    return F.col(c).asc_nulls_first() if isinstance(c, str) else c


def assign_surrogate_keys(df: DataFrame, order: Sequence[str], name: str, groups: Sequence[Column] | None = None,
                          partitions: int | None = None) -> DataFrame:
    """Adds ``name`` = 1..N in ``order`` over the whole DataFrame, without gaps.

    A global ``row_number()`` runs in one task. Instead the rows are numbered
    within ``groups``, and each group adds the row count of all groups before
    it; only the table of groups is summed in one task. Groups are values that
    never decrease along ``order``, such as a range of ids or a text's first
    characters; by default, they are the values of the first column. Choose
    them so that a group fits one task and groups are far fewer than rows.

    All remaining columns complete the order, so the keys depend on nothing
    but the rows: both uses of ``df`` agree, also when a lost executor's tasks
    run again, and nothing has to be stored. ``partitions`` sets the number of
    partitions in which groups are numbered, else the session's setting holds.
    """
    groups = list(groups or [F.col(order[0])])
    ids = [f"_sk_group{k}" for k in range(len(groups))]
    rows = df.withColumns(dict(zip(ids, groups, strict=True)))
    if partitions:
        rows = rows.repartition(partitions, *ids)
    complete = [_as_sort(c) for c in (*order, *[c for c in df.columns if c not in order])]
    position = F.row_number().over(Window.partitionBy(*ids).orderBy(*complete))
    earlier = Window.orderBy(*[_as_sort(c) for c in ids]).rowsBetween(Window.unboundedPreceding, -1)
    offsets = rows.groupBy(*ids).count().select(
        *[F.col(c).alias(f"{c}_counted") for c in ids], F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_sk_offset"))
    same_group = reduce(Column.__and__, [F.col(c).eqNullSafe(F.col(f"{c}_counted")) for c in ids])
    numbered = rows.withColumn("_sk_position", position).join(offsets, same_group)
    return numbered.select(*df.columns, (F.col("_sk_offset") + F.col("_sk_position")).cast("long").alias(name))


# Keys that differ only in their lowest bits are shifted by one row of the table of shifts.
_SHIFT_BITS = 10


def key_shifts(before: DataFrame, after: DataFrame, owner: str, name: str) -> DataFrame:
    """By how much the keys ``name`` of ``before`` have moved in ``after``, as rows (block, runs).

    New owners move the keys of all later ones, but keep their order. So a run
    of neighbouring keys moves by the same number, and there are about as many
    runs as new owners. ``runs`` holds (start, shift) for each run in a block
    of keys; blocks whose keys all stay are left out. Owners with another
    number of keys than before are left out, too: their rows must be keyed anew.
    """
    first = lambda rows, at, n: rows.groupBy(owner).agg(F.min(name).alias(at), F.count(F.lit(1)).alias(n))
    kept = first(before, "start", "n").join(first(after, "new_start", "new_n"), owner).where("n = new_n")
    block = lambda key: F.shiftright(key, _SHIFT_BITS)
    blocks = F.explode(F.sequence(block("start"), block(F.col("start") + F.col("n") - 1))).alias("block")
    moved = kept.select("start", (F.col("new_start") - F.col("start")).alias("shift"), blocks)
    moved = moved.withColumn("start", F.greatest("start", F.shiftleft("block", _SHIFT_BITS)))
    along = Window.partitionBy("block").orderBy("start")
    runs = moved.withColumn("earlier", F.lag("shift").over(along)).where("earlier IS NULL OR earlier <> shift")
    blocks = runs.groupBy("block").agg(F.array_sort(F.collect_set(F.struct("start", "shift"))).alias("runs"))
    return blocks.where(F.exists("runs", lambda run: run["shift"] != 0))


def shift_keys(rows: DataFrame, name: str, shifts: DataFrame) -> DataFrame:
    """``rows`` with each key ``name`` moved as ``shifts`` tells. NULL keys stay."""
    moving = rows.withColumn("_block", F.shiftright(name, _SHIFT_BITS)).join(shifts.withColumnRenamed("block", "_block"), "_block", "left")
    own = F.aggregate("runs", F.lit(0).cast("long"), lambda shift, run: F.when(run["start"] <= F.col(name), run["shift"]).otherwise(shift))
    return moving.withColumn(name, F.col(name) + F.coalesce(own, F.lit(0))).select(*rows.columns)
