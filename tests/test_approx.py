"""Sketch-based queries against exact brute-force answers on the same tables."""

import math

import pytest
from pyspark.sql import functions as F

from strata.plans import gold, profiles, reports
from tests.conftest import data_dir


def _within(approx, exact):
    if exact < 100:
        return approx == exact
    return abs(approx - exact) <= 0.05 * exact


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_column_cardinality(spark, scale):
    source = data_dir(scale)
    got = {(r.table_name, r.column_name): r.approx_distinct for r in profiles.approx_column_cardinality(spark, source).collect()}
    exact = {(r.table_name, r.column_name): r.distinct_values for r in profiles.column_profile(spark, source).collect()}
    assert got.keys() == exact.keys()
    for key, approx in got.items():
        assert _within(approx, exact[key]), (key, approx, exact[key])


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_rank_error(spark, scale):
    source = data_dir(scale)
    got = {r.product_category: r for r in reports.approx_revenue_quantiles_by_category(spark, source).collect()}
    rows = gold.gold_tables(spark, source).report_rows.where(F.col("sales_amount").isNotNull())
    values = {}
    for r in rows.select("product_category", "sales_amount").collect():
        values.setdefault(r.product_category, []).append(r.sales_amount)
    assert got.keys() == values.keys()
    for cat, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[cat].lines == n
        for p, q in ((0.5, got[cat].p50), (0.9, got[cat].p90)):
            target = math.ceil(p * n)
            assert q in vals
            lo = vals.index(q) + 1
            hi = n - vals[::-1].index(q)
            # Some rank of the returned value lies within 1 % of the lines from the target.
            assert lo - 0.01 * n <= target <= hi + 0.01 * n, (cat, p, q, lo, hi, target)
