"""Mix sources to target weights that change over the course of training."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.llm.running import with_running_total
from strata.llm.shared import SharedTables, with_row_id

#: Sources in code point order weigh 1, 2, 3, 1, 2, 3, ...
WEIGHTS = 3

#: Points (time from 0 to 1, weight at that time) with straight lines between them.
Schedule = Callable[[Column], list[tuple[float, Column]]]


def drifting(weight: Column) -> list[tuple[float, Column]]:
    """Every source starts with weight 2 and changes steadily; the mean over training is ``weight``."""
    return [(0.0, F.lit(2.0)), (1.0, 2.0 * (weight - 1))]


def source_targets(sizes: DataFrame, most_repeats: int = 3) -> DataFrame:
    """Rows (source, source_size, weight, target) that share the sum of all sizes among the sources.

    A target is proportional to the source's weight, but at most
    ``most_repeats`` times its size; the others share what is left by weight.
    Ordered by the weight at which they reach that limit, the sources that stop
    there come first. This table has a row for each source.
    """
    by_name, whole = Window.orderBy(F.col("source").asc_nulls_last()), Window.partitionBy()
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    sources = sources.withColumn("weight", ((F.row_number().over(by_name) - 1) % WEIGHTS + 1).cast("double"))
    sources = sources.withColumn("limit", (most_repeats * F.col("source_size")).cast("double"))
    earlier = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))
    weights = F.sum("weight").over(whole) - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))
    sources = sources.withColumn("level", (F.sum("source_size").over(whole) - full) / weights)
    stops = F.col("limit") <= F.col("level") * F.col("weight")
    level = F.max(F.when(~stops, F.col("level"))).over(whole)
    return sources.select(
        "source", "source_size", "weight", F.when(stops, F.col("limit")).otherwise(level * F.col("weight")).alias("target")
    )


def time_of_share(share: Column, points: list[tuple[float, Column]]) -> Column:
    """When a source has had this share, from 0 to 1, of the words that it gets over all of training.

    The integral of a straight line is a parabola; the share is looked up in
    the stretch of the schedule that reaches it, and the parabola solved there.
    """
    stretches, total = [], F.lit(0.0)
    for (begin, first), (end, last) in zip(points, points[1:], strict=False):
        stretches.append((begin, end - begin, first, last, total))
        total = total + (first + last) * (end - begin) / 2
    found = F.lit(points[0][0])
    for begin, length, first, last, before in stretches:
        rest = F.greatest(share * total - before, F.lit(0.0))
        root = first + F.sqrt(F.greatest(first * first + 2 * (last - first) / length * rest, F.lit(0.0)))
        found = F.when(share * total >= before, begin + F.when(root > 0, F.least(2 * rest / root, F.lit(length))).otherwise(0.0)).otherwise(found)
    return found


def training_positions(docs: DataFrame, most_repeats: int = 3, schedule: Schedule = drifting) -> DataFrame:
    """One row per document of ``docs`` (doc_id, text, source): how much of it the mix takes, and when.

    A document's size is its number of words between white space; a null text
    has none. A source's documents follow each other in a fixed random order,
    again and again until its target is reached; the last one is cut there.
    Columns: doc_id, size, source_size, target (of its source), taken (words,
    with repeats) and positions (times from 0 to 1 at which it is read, one for
    each repeat; empty if it is not taken). A null source is a source. Rows are
    range-sorted by their first position.
    """
    mix = _positions(docs, (), most_repeats, schedule)
    return mix.orderBy(F.get("positions", F.lit(0)).asc_nulls_last(), "doc_id")


def _positions(docs: DataFrame, ties: tuple[str, ...], most_repeats: int, schedule: Schedule) -> DataFrame:
    """The mix in any order, with the columns ``ties`` that tell rows of equal doc_id apart."""
    tables = SharedTables(docs.sparkSession)
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")
    sizes = tables.keep("sizes", docs.select(F.col("doc_id").cast("long"), *ties, F.col("source").cast("string"), size.alias("size")))
    targets = source_targets(sizes, most_repeats).withColumnRenamed("source", "of")
    rows = with_running_total(sizes, "source", "doc_id", F.col("size"), "begin", ties)
    rows = rows.join(targets, F.col("source").eqNullSafe(F.col("of")))
    budget = F.round("target").cast("long")
    begins = F.array(*(F.col("begin") + k * F.col("source_size") for k in range(most_repeats)))
    begins = F.filter(begins, lambda b: (b < budget) & (F.col("size") > 0))
    taken = F.aggregate(begins, F.lit(0).cast("long"), lambda total, b: total + F.least(F.col("size"), budget - b))
    points = schedule(F.col("weight"))
    return rows.select(
        "doc_id", *ties, "size", "source_size", "target", taken.alias("taken"),
        F.transform(begins, lambda b: time_of_share(b / F.col("target"), points)).alias("positions"),
    )


def training_stream(docs: DataFrame, most_repeats: int = 3, schedule: Schedule = drifting) -> DataFrame:
    """The rows of ``docs`` in the order of training, repeated as often as the mix reads them.

    Texts stay whole: the document at which a source's words run out is kept if
    half of its last reading fits. Rows may have a null doc_id or share one.
    """
    rows = with_row_id(docs)
    known = F.coalesce(F.col("row.doc_id").cast("long"), "row_id")
    mix = _positions(rows.select(known.alias("doc_id"), "row.text", "row.source", "row_id"), ("row_id",), most_repeats, schedule)
    last = F.col("taken") - (F.size("positions") - 1) * F.col("size")
    kept = F.when(2 * last >= F.col("size"), F.size("positions")).otherwise(F.size("positions") - 1)
    mix = mix.select("doc_id", "row_id", F.explode(F.slice("positions", 1, F.greatest(kept, F.lit(0)))).alias("position"))
    return rows.join(mix, "row_id").orderBy("position", "doc_id", "row_id").select("row.*")
