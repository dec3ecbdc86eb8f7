"""The star schema as named views over the stored silver tables.

The views read ``silver.*`` by name, so a new silver load shows in them at
once. Their surrogate keys are numbered as those of the stored dimensions
(see ``assign_surrogate_keys``).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import DIM_CUSTOMER_ORDER, DIM_PRODUCT_ORDER
from strata.plans.jobs import load_silver_into
from strata.plans.silver import DEFAULT_AS_OF, SilverTables
from strata.sources.raw import SourceTables
from strata.sources.schemas import SOURCE_TABLES
from strata.sources.warehouse import Warehouse, default_root

VIEWS = "gold_views"

CUSTOMER_ROWS = """
SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name, c.cst_lastname AS last_name,
       l.cntry AS country, c.cst_material_status AS marital_status,
       coalesce(nullif(c.cst_gndr, 'n/a'), d.gen, 'n/a') AS gender, d.bdate AS birthdate, c.cst_create_date AS create_date
FROM silver.crm_cust_info c
LEFT JOIN silver.erp_cust_az12 d ON upper(rtrim(d.cid)) = upper(rtrim(c.cst_key))
LEFT JOIN silver.erp_loc_a101 l ON upper(rtrim(l.cid)) = upper(rtrim(c.cst_key))"""

PRODUCT_ROWS = """
SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name, p.cat_id AS product_category_id,
       c.cat AS product_category, c.subcat AS product_subcategory, c.maintenance, p.prd_cost AS cost,
       p.prd_line AS product_line, p.prd_start_dt AS product_start_date, CAST(NULL AS DATE) AS product_end_date
FROM silver.crm_prd_info p
LEFT JOIN silver.erp_cat_g1v2 c ON upper(rtrim(c.id)) = upper(rtrim(p.cat_id))
WHERE p.prd_end_dt IS NULL"""

FACT_ROWS = f"""
SELECT s.sls_ord_num AS sales_order_number, p.product_key, c.customers_key, s.sls_order_dt AS order_date,
       s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_tue_date, s.sls_sales AS sales_amount,
       s.sls_quantity AS quantity, s.sls_price AS price
FROM silver.crm_sales_details s
LEFT JOIN {VIEWS}.dim_products p ON upper(rtrim(p.product_key)) = upper(rtrim(s.sls_prd_key))
LEFT JOIN {VIEWS}.dim_customers c ON c.customer_id = s.sls_cust_id"""


def _numbered(spark: SparkSession, rows: str, key: str, order: tuple[str, ...], group: str) -> str:
    """``rows`` with ``key`` = 1..N in ``order``, numbered within groups that never decrease along it."""
    columns = spark.sql(rows).columns
    complete = ", ".join([*order, *[c for c in columns if c not in order]])
    return f"""
WITH grouped AS (SELECT *, {group} AS key_group FROM ({rows})),
counted AS (SELECT key_group AS counted_group, count(*) AS n FROM grouped GROUP BY key_group),
offsets AS (
  SELECT counted_group, coalesce(sum(n) OVER (ORDER BY counted_group ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS earlier
  FROM counted)
SELECT earlier + row_number() OVER (PARTITION BY key_group ORDER BY {complete}) AS {key}, {', '.join(columns)}
FROM grouped JOIN offsets ON key_group <=> counted_group"""


def create_gold_views(spark: SparkSession) -> list[str]:
    """Creates or replaces the views over the registered silver tables; returns their names."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {VIEWS}")
    statements = {
        "dim_customers": lambda: _numbered(spark, CUSTOMER_ROWS, "customers_key", DIM_CUSTOMER_ORDER, "shiftright(customer_id, 16)"),
        "dim_products": lambda: _numbered(spark, PRODUCT_ROWS, "product_row_key", DIM_PRODUCT_ORDER,
                                          "struct(product_start_date, substring(product_key, 1, 2))"),
        "fact_sales": lambda: FACT_ROWS,
    }
    for name, statement in statements.items():
        spark.sql(f"CREATE OR REPLACE VIEW {VIEWS}.{name} AS {statement()}")
    return list(statements)


def publish_gold_views(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Publishes the star schema as views in the database ``gold_views``.

    They show the silver tables that the loads and merges of the same warehouse
    store, as they are when queried. Silver is loaded first if there is none.
    Returns each view's columns and row count, read through the view.
    """
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    if any(wh.current_location("silver", t) is None for t in SOURCE_TABLES):
        load_silver_into(wh, SilverTables(SourceTables(spark, source_dir), as_of), as_of)
    else:
        wh.recover()
    counts = []
    for name in create_gold_views(spark):
        view = spark.table(f"{VIEWS}.{name}")
        counts.append(view.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), F.lit(",".join(view.columns)).alias("column_names"), "row_count"))
    return reduce(DataFrame.unionByName, counts)

