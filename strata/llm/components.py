"""Connected components of an undirected graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.shared import SharedTables


def connected_components(links: DataFrame, tables: SharedTables) -> DataFrame:
    """Rows (node, component) for every node that ``links`` (a, b) names.

    The component is the smallest node that can be reached. Each round hangs
    the larger neighbours of a node on its smallest neighbour, and then the
    smaller ones, so that every component shrinks to a star within a number of
    rounds that grows with the logarithm of its size. Minima are aggregated
    before the shuffle, and every round is a written table.
    """
    edges = tables.keep(
        "links-0", links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    )
    before, turn = None, 0
    while (now := _content(edges)) != before:
        before, turn = now, turn + 1
        edges = tables.keep(f"links-{turn}", _hang_smaller(_hang_larger(edges)))
        tables.drop(f"links-{turn - 1}")
    roots = edges.select("b").distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots.select("b", "b"))


def _content(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.select("a", "b").union(edges.select("b", "a"))
    least = both.groupBy("a").agg(F.min("b").alias("low"))
    return both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()


def _hang_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("low"))
    moved = edges.join(least, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(least).distinct()
