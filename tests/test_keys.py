"""Gapless surrogate keys equal a global row_number, without a single-task window."""

import random

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from strata.operators.keys import assign_surrogate_keys


def _check(spark, rows, partitions):
    df = spark.createDataFrame(rows, "a long, b string").repartition(partitions)
    keyed = assign_surrogate_keys(df, ["a", "b"], "k", partitions=partitions)
    got = sorted((r.k, r.a, r.b) for r in keyed.collect())
    assert [k for k, _, _ in got] == list(range(1, len(rows) + 1))
    order = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1] is not None, r[1] or ""))
    assert [(a, b) for _, a, b in got] == [tuple(r) for r in order]


def test_keys_follow_the_sort_order_with_nulls_first(spark):
    rows = [(3, "x"), (None, "y"), (1, None), (1, "b"), (2, "a"), (1, "a")]
    _check(spark, rows, 3)


def test_equal_rows_get_distinct_keys(spark):
    rows = [(7, "same")] * 50 + [(1, "first"), (9, "last")]
    _check(spark, rows, 4)


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.one_of(st.none(), st.integers(-5, 5)), st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))), max_size=40),
       st.integers(1, 6))
def test_keys_equal_a_global_row_number(spark, rows, partitions):
    _check(spark, rows, partitions)


def test_matches_window_row_number_on_larger_input(spark):
    rnd = random.Random(7)
    rows = [(rnd.randint(0, 500), rnd.choice("abcdef")) for _ in range(3000)]
    df = spark.createDataFrame(rows, "a long, b string")
    keyed = assign_surrogate_keys(df, ["a", "b"], "k", partitions=8)
    ref = df.withColumn("k", F.row_number().over(Window.orderBy(F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first())))
    mine = {(r.a, r.b, r.k) for r in keyed.collect()}
    want = {(r.a, r.b, r.k) for r in ref.collect()}
    # Equal (a, b) tuples may swap keys among themselves; compare key ranges per tuple.
    def spans(s):
        out = {}
        for a, b, k in s:
            lo, hi = out.get((a, b), (k, k))
            out[(a, b)] = (min(lo, k), max(hi, k))
        return out
    assert spans(mine) == spans(want)
