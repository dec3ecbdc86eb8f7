"""Joins with hot keys."""

from statistics import median

import pytest
from pyspark.sql import functions as F

from strata.operators import skew
from strata.plans import gold, jobs
from tests.conftest import data_dir


@pytest.fixture
def plain_shuffles(spark):
    """No adaptive execution and no broadcasts, as the planner would do with large tables."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name, value in before.items():
        spark.conf.set(name, value)


def test_hot_keys_are_dealt_over_tasks(spark, plain_shuffles):
    # A third of the rows have one key, a tenth have none, and key 5 has two rows on the right.
    key = F.when(F.col("id") % 3 == 0, 7).when(F.col("id") % 10 == 1, None).otherwise(F.col("id") % 5000)
    left = spark.range(60000).select("id", key.cast("int").alias("k"))
    right = spark.range(4000).select(F.col("id").cast("int").alias("r"), F.col("id").alias("v")).union(spark.createDataFrame([(5, -1), (None, -2)], "r int, v long"))
    hot = skew.hot_keys(left, "k")
    assert left.select(hot).first()[0] == [7]
    spread = skew.left_join_spread(left, right, "k", "r", hot, ["id"])
    plain = left.join(right, left["k"] == right["r"], "left")
    assert spread.columns == plain.columns
    assert spread.exceptAll(plain).isEmpty() and plain.exceptAll(spread).isEmpty()

    def largest(joined):
        sizes = [r["count"] for r in joined.groupBy(F.spark_partition_id()).count().collect()]
        return max(sizes) / median(sizes)

    assert largest(spread) < 1.5 < 3 < largest(plain)


def test_no_hot_keys_in_small_or_empty_tables(spark):
    for rows in ([], [(None,)], [(1,), (1,), (2,)]):
        assert not spark.createDataFrame(rows, "k int").select("k", skew.hot_keys(spark.createDataFrame(rows, "k int"), "k").alias("hot")).where(F.size("hot") > 0).count()


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_stored_fact_equals_the_plain_join(spark, tmp_path, tables):
    source = data_dir(tables)
    jobs.build_gold(spark, source, root=str(tmp_path / "wh"))
    stored = jobs.warehouse_for(spark, source, str(tmp_path / "wh")).table("gold", "fact_sales")
    plain = gold.fact_sales(spark, source)
    assert stored.exceptAll(plain).isEmpty() and plain.exceptAll(stored).isEmpty()
