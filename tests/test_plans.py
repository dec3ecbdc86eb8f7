"""Physical plans: no Python in the hot path, pushdown, and the expected shuffles."""

import pytest
from pyspark.sql import DataFrameWriter

from strata.plans import analysis, gold, jobs, reports
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", [
     gold.flat_sales_report,
    reports.customer_sales_summary, reports.fact_sales_as_of_version,
])
def test_no_python_in_plans(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "Python" not in plan and "ArrowEval" not in plan


def test_building_a_keyed_dimension_stores_nothing(spark):
    df = gold.dim_products(spark, data_dir("sf0.001"))
    assert all(f.startswith("file:") and "/sf0.001/" in f for f in df.inputFiles())


def test_rows_are_numbered_within_groups(spark):
    plan = _plan(gold.dim_customers(spark, data_dir("sf0.001")))
    # Only the table of groups passes through a single partition.
    assert plan.count("Exchange SinglePartition") == 1


@pytest.mark.parametrize("query", [
    reports.product_line_revenue,
])
def test_lines_are_joined_to_dimensions_without_sorting_them(spark, query):
    assert _plan(query(spark, data_dir("sf0.001"))).count("ShuffledHashJoin") >= 2


@pytest.mark.parametrize("query", [
    reports.product_line_revenue,
    reports.approx_revenue_quantiles_by_category,
    reports.revenue_by_month_category,
    reports.revenue_rollup_category,
    analysis.revenue_by_customer_segment,
    reports.revenue_by_country_year,
    analysis.revenue_bridge,
])
def test_customer_tables_are_not_held_whole_by_each_task(spark, query):
    plan = _plan(query(spark, data_dir("sf0.001")))
    assert "SortMergeJoin [_cust_key" in plan and "BroadcastHashJoin [_cust_key" not in plan


def test_baskets_do_not_copy_lines(spark):
    assert "Expand" not in _plan(reports.order_basket_stats(spark, data_dir("sf0.001")))


def test_bronze_rows_are_not_sorted_by_partition(spark, tmp_path, monkeypatch):
    monkeypatch.delattr(DataFrameWriter, "partitionBy")
    loaded = jobs.load_bronze(spark, data_dir("sf0.001"), root=str(tmp_path / "wh"))
    assert loaded.where("rows_read = rows_written + rows_rejected").count() == 6


def test_distinct_lines_are_grouped_after_they_meet(spark):
    plan = _plan(reports.distinct_sales_lines(spark, data_dir("sf0.001")))
    assert "HashAggregate" not in plan.split("Exchange", 1)[1]


def test_lines_meet_in_their_order_once(spark):
    plan = _plan(analysis.products_bought_together(spark, data_dir("sf0.001")))
    assert "Join [order#" not in plan and "hashpartitioning(order#" in plan
