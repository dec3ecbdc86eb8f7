"""Cleansing rules on small rows built here, edge cases included."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.plans.analysis import product_pairs
from strata.plans.profiles import profile_columns
from strata.functions import amounts, dates, text
from strata.operators import history, quality

# (amount, quantity, price) -> (repaired amount, derived price)
AMOUNT_CASES = [
    ((20, 2, 10), (20, 10)),
    ((None, 2, 10), (20, 10)),
    ((-20, 2, 10), (20, 10)),
    ((25, 2, 10), (20, 10)),
    ((20, 2, -10), (20, 10)),
    ((30, 2, -10), (20, 15)),
    ((25, 2, None), (25, 12)),
    ((-25, 2, None), (None, -12)),
    ((20, 2, 0), (0, 10)),
    ((20, 0, None), (20, None)),
    ((20, None, 10), (20, 10)),
    ((None, 2, -10), (20, None)),
]


def test_amount_and_price_are_repaired_from_the_raw_values(spark):
    rows = [(a, q, p) for (a, q, p), _ in AMOUNT_CASES]
    df = spark.createDataFrame(rows, "s int, q int, p int")
    out = df.select(
        amounts.repaired_amount("s", "q", "p").alias("s2"),
        amounts.derived_price("s", "q", "p").alias("p2"),
    ).collect()
    assert [(r.s2, r.p2) for r in out] == [want for _, want in AMOUNT_CASES]


@pytest.mark.parametrize("value,expected", [
    (20240229, dt.date(2024, 2, 29)),
    (0, None),
    (4321, None),
    (20600101, dt.date(2060, 1, 1)),
    (20230231, None),
    (-2020101, None),
    (None, None),
])
def test_integer_dates(spark, value, expected):
    df = spark.createDataFrame([(value,)], "d int")
    assert df.select(dates.parse_int_date("d")).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("NASNAS1", "NAS1"),
    ("nasCU1", "CU1"),
    (" NASCU1", " NASCU1"),
    (None, None),
])
def test_prefix_removed_once_without_trimming(spark, value, expected):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(text.strip_prefix("c", "NAS")).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    (" female\r", "Female"),
    ("M \r", "Male"),
    ("\xa0 F", "n/a"),
    ("F\t", "n/a"),
    ("MALE\r\n", "Male"),
    ("", "n/a"),
    (None, "n/a"),
])
def test_erp_gender(spark, value, expected):
    df = spark.createDataFrame([(value,)], "g string")
    assert df.select(text.normalize_erp_gender("g")).first()[0] == expected


@pytest.mark.parametrize("value,expected", [
    ("DE\r", "Germany"),
    ("usa ", "United States"),
    (" DE", "DE"),
    ("\xa0 ", "n/a"),
    (None, "n/a"),
    ("France\r", "France\r"),
    ("\r", "\r"),
    (" Canada ", "Canada"),
])
def test_country(spark, value, expected):
    df = spark.createDataFrame([(value,)], "c string")
    assert df.select(text.normalize_country("c")).first()[0] == expected


def test_codes_decode_after_trim_and_upper(spark):
    df = spark.createDataFrame([(" r ",), ("x",), (None,), ("t",)], "c string")
    got = [r[0] for r in df.select(text.decode_code("c", text.PRODUCT_LINE_CODES)).collect()]
    assert got == ["Road", "n/a", "n/a", "Touring"]


def test_trim_removes_only_spaces(spark):
    df = spark.createDataFrame([("  a\t ",), (None,)], "c string")
    assert [r[0] for r in df.select(text.trim_spaces("c")).collect()] == ["a\t", None]


def test_validity_ranges_end_the_day_before_the_next_start(spark):
    rows = [("AA-01-X", dt.date(2023, 1, 1), 1), ("AA-01-X", dt.date(2024, 3, 1), 2), ("BB-01-X", dt.date(2023, 1, 1), 3)]
    df = spark.createDataFrame(rows, "prd_key string, prd_start_dt date, prd_id long").withColumn("prd_end_dt", F.lit(None).cast("date"))
    out = {(r.prd_key, r.prd_id): r.prd_end_dt for r in history.close_validity_ranges(df, ["prd_key"], "prd_start_dt", "prd_end_dt", ["prd_id"]).collect()}
    assert out == {("AA-01-X", 1): dt.date(2024, 2, 29), ("AA-01-X", 2): None, ("BB-01-X", 3): None}


def test_gender_prefers_crm_then_erp(spark):
    df = spark.createDataFrame([("Male", "Female"), ("n/a", "Female"), ("n/a", None)], "a string, b string")
    assert [r[0] for r in df.select(text.prefer_source("a", "b")).collect()] == ["Male", "Female", "n/a"]


@pytest.mark.parametrize("right,expected", [
    (["a"], {"b"}),
    (["a", None], set()),
    ([], {"a", "b", None}),
])
def test_not_in_follows_sql_null_rules(spark, right, expected):
    left = spark.createDataFrame([("a",), ("b",), (None,)], "k string")
    other = spark.createDataFrame([(v,) for v in right], "cst_key string")
    got = {r.k for r in quality.keys_not_in(left, "k", other, "cst_key").collect()}
    assert got == expected


def test_orphans_include_null_keys(spark):
    child = spark.createDataFrame([("CA_TN",), ("zz_zz",), (None,), ("ca_tn ",)], "cat_id string")
    parent = spark.createDataFrame([("CA_TN",)], "id string")
    got = [r.cat_id for r in quality.find_orphans(child, parent, "cat_id", "id").collect()]
    assert sorted(got, key=lambda v: (v is not None, v or "")) == [None, "zz_zz"]


def test_profile_lists_the_columns_of_an_empty_table(spark):
    rows = profile_columns(spark.createDataFrame([], "a string, b int"), "t").orderBy("column_name").collect()
    assert [tuple(r) for r in rows] == [("t", "a", 0, 0, 0, 0, None, None), ("t", "b", 0, 0, None, 0, None, None)]


def test_product_pairs_count_each_order_once(spark):
    lines = [("o1", "a"), ("o1", "A "), ("o1", "b"), ("o2", "a"), ("o2", "b"), ("o3", "c"), ("o3", None), (None, "a"), ("o4", "a")]
    rows = product_pairs(spark.createDataFrame(lines, "sls_ord_num string, sls_prd_key string")).collect()
    assert [tuple(r) for r in rows] == [("A", "B", 2, 3, 2, 2 * 4 / 6)]
