"""Facts stored by month: what a refresh writes, and that it equals a full rebuild."""

import datetime as dt

import pytest

from strata.operators import keys
from strata.plans.jobs import StoredSilver

# Made up for the test.
CUSTOMERS = "cst_id long, cst_key string, cst_firstname string, cst_lastname string, cst_material_status string, cst_gndr string, cst_create_date date"
PRODUCTS = "prd_id long, cat_id string, prd_key string, prd_nm string, prd_cost int, prd_line string, prd_start_dt date, prd_end_dt date"
SALES = "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int"


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def _silver(spark, customers, sales, products=("P1", "P2"), repeated=()):
    people = [(c, f"K{c}", "a", "b", "n/a", "n/a", None) for c in customers]
    made = [(k, "C", p, p, 1, "n/a", dt.date(2020, 1, 1 + k), None) for k, p in enumerate(products)]
    lines = [(f"SO{k}", p, c, dt.date(2026, m, 1) if m else None, None, None, k, 1, k) for k, (c, p, m) in enumerate(sales)]
    demographics = [(f"K{c}", None, "Male") for c in customers] + [(f"K{c}", None, "Female") for c in repeated]
    return StoredSilver(
        spark.createDataFrame(people, CUSTOMERS), spark.createDataFrame(made, PRODUCTS), spark.createDataFrame(lines, SALES),
        spark.createDataFrame(demographics, "cid string, bdate date, gen string"), spark.createDataFrame([], "cid string, cntry string"),
        spark.createDataFrame([], "id string, cat string, subcat string, maintenance string"))


@pytest.mark.parametrize("seed", range(2))
def test_shifted_keys_equal_new_ones(spark, seed):
    draw = f"xxhash64(id, {seed})"
    owners = spark.range(0, 6000).selectExpr("id AS owner", f"explode(sequence(1, 1 + pmod({draw}, 3))) AS copy", f"pmod({draw}, 7) AS kind")
    keyed = lambda rows: keys.assign_surrogate_keys(rows.select("owner", "copy"), ("owner", "copy"), "key", [keys.id_range("owner")])
    before, after = keyed(owners.where("kind <> 1")), keyed(owners.where(f"kind <> {2 * seed + 3} OR owner > 3000"))
    shifts = keys.key_shifts(before, after, "owner", "key")
    both = keys.shift_keys(before, "key", shifts).withColumnRenamed("key", "shifted").join(after, ["owner", "copy"])
    assert both.count() > 10_000 // 2 and both.where("shifted <> key").isEmpty()
