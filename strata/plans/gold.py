"""Gold layer: customer and product dimensions, the sales fact and the flat report.

Dimensions get gapless surrogate keys (see ``assign_surrogate_keys``). The
fact joins every silver sales line to the dimensions with left joins on the
source keys and reads the surrogate key from the dimension, so dimension and
fact built from one snapshot always agree.

Sales lines are hash-joined: a task holds its part of a dimension and reads
the lines as a stream, so its memory does not grow with the lines. Lines of hot
customers are dealt over several tasks; for monthly facts, adaptive execution
splits skewed partitions.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.text import key_norm, prefer_source
from strata.operators import history, keys, skew
from strata.plans.silver import DEFAULT_AS_OF, SILVER_CTES, SilverTables, silver_tables

DIM_CUSTOMER_ORDER = ("customer_id", "country", "gender", "birthdate")
DIM_PRODUCT_ORDER = ("product_start_date", "product_key", "product_id", "product_subcategory")

FACT_COLUMNS = (
    "sales_order_number", "product_key", "customers_key", "order_date", "shipping_date",
    "due_tue_date", "sales_amount", "quantity", "price",
)
REPORT_CUSTOMER_COLUMNS = ("customer_id", "country", "gender", "marital_status", "birthdate")
REPORT_PRODUCT_COLUMNS = ("product_name", "product_category", "product_subcategory", "product_line", "cost")


def join_customer_sources(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Silver customers left-joined to ERP demographics and locations on the customer key.

    Keys compare upper-cased with trailing spaces ignored. Every match gives a
    row (ERP repeats fan out); no match leaves NULLs. The ERP tables have a row
    for most customers, so they are never broadcast, however well their files
    are compressed: each task would hold them whole.
    """
    demo = demographics.select(key_norm("cid").alias("_demo_key"), "bdate", "gen").hint("merge")
    loc = locations.select(key_norm("cid").alias("_loc_key"), "cntry").hint("merge")
    base = customers.withColumn("_cust_key", key_norm("cst_key"))
    return (
        base.join(demo, base["_cust_key"] == demo["_demo_key"], "left")
        .join(loc, base["_cust_key"] == loc["_loc_key"], "left")
        .drop("_cust_key", "_demo_key", "_loc_key")
    )


def customer_dimension_rows(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """The customer dimension's rows before keying."""
    return join_customer_sources(customers, demographics, locations).select(
        F.col("cst_id").alias("customer_id"),
        F.col("cst_key").alias("customer_number"),
        F.col("cst_firstname").alias("first_name"),
        F.col("cst_lastname").alias("last_name"),
        F.col("cntry").alias("country"),
        F.col("cst_material_status").alias("marital_status"),
        prefer_source("cst_gndr", "gen").alias("gender"),
        F.col("bdate").alias("birthdate"),
        F.col("cst_create_date").alias("create_date"),
    )


def build_dim_customers(customers: DataFrame, demographics: DataFrame, locations: DataFrame) -> DataFrame:
    """Customer dimension with ERP birth date, gender and country, keyed 1..N."""
    rows = customer_dimension_rows(customers, demographics, locations)
    keyed = keys.assign_surrogate_keys(rows, DIM_CUSTOMER_ORDER, "customers_key", [keys.id_range("customer_id")])
    return keyed.select("customers_key", *rows.columns)


def current_products_with_categories(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Current product versions left-joined to the category lookup (each match a row)."""
    current = history.current_versions(products, "prd_end_dt")
    cats = categories.select(key_norm("id").alias("_cat_key"), "cat", "subcat", "maintenance")
    return current.join(cats, key_norm(current["cat_id"]) == cats["_cat_key"], "left").drop("_cat_key")


def product_dimension_rows(products: DataFrame, categories: DataFrame) -> DataFrame:
    """The product dimension's rows before keying."""
    return current_products_with_categories(products, categories).select(
        F.col("prd_id").alias("product_id"),
        F.col("prd_key").alias("product_key"),
        F.col("prd_nm").alias("product_name"),
        F.col("cat_id").alias("product_category_id"),
        F.col("cat").alias("product_category"),
        F.col("subcat").alias("product_subcategory"),
        F.col("maintenance"),
        F.col("prd_cost").alias("cost"),
        F.col("prd_line").alias("product_line"),
        F.col("prd_start_dt").alias("product_start_date"),
        F.lit(None).cast(T.DateType()).alias("product_end_date"),
    )


def build_dim_products(products: DataFrame, categories: DataFrame) -> DataFrame:
    """Product dimension: current versions with category attributes, keyed 1..N."""
    rows = product_dimension_rows(products, categories)
    keyed = keys.assign_surrogate_keys(rows, DIM_PRODUCT_ORDER, "product_row_key", [F.col("product_start_date"), F.substring("product_key", 1, 2)])
    return keyed.select("product_row_key", *rows.columns)


def join_sales_to_dimensions(sales: DataFrame, dim_products: DataFrame, dim_customers: DataFrame, keep: tuple[str, ...] = (),
                             spread: bool = False) -> DataFrame:
    """Each sales line with its matching product and customer dimension rows.

    Left joins on the product code (normalised) and the customer id; every
    match gives a row and unmatched lines keep NULL dimension columns. The
    result carries the fact columns plus the dimension attributes of the flat
    report, so fact and report come from one join. Dimensions without a
    surrogate key give rows with a NULL ``customers_key``, for reports that
    need only the attributes. With ``spread``, lines of hot customers are dealt
    over many tasks, which takes one more pass over the customer ids.
    """
    prod = dim_products.select(
        F.col("product_key").alias("_dim_product_key"),
        key_norm("product_key").alias("_prd_join"),
        *REPORT_PRODUCT_COLUMNS,
    ).hint("shuffle_hash")
    surrogate = [F.col("customers_key")] if "customers_key" in dim_customers.columns else [F.lit(None).cast("long").alias("customers_key")]
    cust = dim_customers.select(
        F.col("customer_id").alias("_cust_join"),
        *surrogate,
        *REPORT_CUSTOMER_COLUMNS,
    ).hint("shuffle_hash")
    lines = sales.withColumn("_sls_prd_join", key_norm("sls_prd_key"))
    joined = lines.join(prod, lines["_sls_prd_join"] == prod["_prd_join"], "left")
    if spread:
        joined = skew.left_join_spread(joined, cust, "sls_cust_id", "_cust_join", skew.hot_keys(sales, "sls_cust_id"), ["sls_ord_num", "sls_prd_key"])
    else:
        joined = joined.join(cust, joined["sls_cust_id"] == cust["_cust_join"], "left")
    return joined.select(
        *keep,
        F.col("sls_ord_num").alias("sales_order_number"),
        F.col("_dim_product_key").alias("product_key"),
        "customers_key",
        F.col("sls_order_dt").alias("order_date"),
        F.col("sls_ship_dt").alias("shipping_date"),
        F.col("sls_due_dt").alias("due_tue_date"),
        F.col("sls_sales").alias("sales_amount"),
        F.col("sls_quantity").alias("quantity"),
        F.col("sls_price").alias("price"),
        *REPORT_CUSTOMER_COLUMNS,
        *REPORT_PRODUCT_COLUMNS,
    )


class GoldTables:
    """Star schema over one silver snapshot, built lazily."""

    def __init__(self, silver: SilverTables):
        self.silver = silver

    @cached_property
    def dim_customers(self) -> DataFrame:
        s = self.silver
        return build_dim_customers(s.customers, s.demographics, s.locations)

    @cached_property
    def dim_products(self) -> DataFrame:
        return build_dim_products(self.silver.products, self.silver.categories)

    @cached_property
    def sales_with_dimensions(self) -> DataFrame:
        return join_sales_to_dimensions(self.silver.sales, self.product_rows, self.dim_customers, spread=True)

    @cached_property
    def customer_rows(self) -> DataFrame:
        s = self.silver
        return customer_dimension_rows(s.customers, s.demographics, s.locations)

    @cached_property
    def product_rows(self) -> DataFrame:
        return product_dimension_rows(self.silver.products, self.silver.categories)

    @cached_property
    def report_rows(self) -> DataFrame:
        """Flat report rows without surrogate keys: same rows, no keying needed."""
        return join_sales_to_dimensions(self.silver.sales, self.product_rows, self.customer_rows, spread=True).drop("customers_key")

    @cached_property
    def fact_sales(self) -> DataFrame:
        return self.sales_with_dimensions.select(*FACT_COLUMNS)

    @cached_property
    def flat_sales_report(self) -> DataFrame:
        return self.sales_with_dimensions


def gold_tables(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> GoldTables:
    return GoldTables(silver_tables(spark, source_dir, as_of))


def dim_customers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer dimension with gapless surrogate keys."""
    return gold_tables(spark, source_dir, as_of).dim_customers


def dim_products(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Product dimension of current versions with gapless surrogate keys."""
    return gold_tables(spark, source_dir, as_of).dim_products


def fact_sales(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales fact with product code and customer key read from the dimensions."""
    return gold_tables(spark, source_dir, as_of).fact_sales


def flat_sales_report(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each fact row with the attributes of the customer and product rows it came from."""
    return gold_tables(spark, source_dir, as_of).flat_sales_report


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect), composed from the silver definitions.

def _norm_sql(c: str) -> str:
    return f"upper(rtrim({c}, ' '))"


DIM_CUSTOMERS_CTE = f"""
customer_rows AS (
  SELECT c.cst_id AS customer_id, c.cst_key AS customer_number, c.cst_firstname AS first_name,
         c.cst_lastname AS last_name, l.cntry AS country, c.cst_material_status AS marital_status,
         CASE WHEN c.cst_gndr IS NOT NULL AND c.cst_gndr <> 'n/a' THEN c.cst_gndr ELSE coalesce(d.gen, 'n/a') END AS gender,
         d.bdate AS birthdate, c.cst_create_date AS create_date
  FROM silver_customers c
  LEFT JOIN silver_demographics d ON {_norm_sql('c.cst_key')} = {_norm_sql('d.cid')}
  LEFT JOIN silver_locations l ON {_norm_sql('c.cst_key')} = {_norm_sql('l.cid')}),
dim_customers AS (
  SELECT CAST(row_number() OVER (ORDER BY customer_id ASC NULLS FIRST, country ASC NULLS FIRST,
                                 gender ASC NULLS FIRST, birthdate ASC NULLS FIRST) AS BIGINT) AS customers_key, *
  FROM customer_rows)"""

DIM_PRODUCTS_CTE = f"""
product_rows AS (
  SELECT p.prd_id AS product_id, p.prd_key AS product_key, p.prd_nm AS product_name, p.cat_id AS product_category_id,
         c.cat AS product_category, c.subcat AS product_subcategory, c.maintenance, p.prd_cost AS cost,
         p.prd_line AS product_line, p.prd_start_dt AS product_start_date, CAST(NULL AS DATE) AS product_end_date
  FROM silver_products p
  LEFT JOIN silver_categories c ON {_norm_sql('p.cat_id')} = {_norm_sql('c.id')}
  WHERE p.prd_end_dt IS NULL),
dim_products AS (
  SELECT CAST(row_number() OVER (ORDER BY product_start_date ASC NULLS FIRST, product_key ASC NULLS FIRST,
                                 product_id ASC NULLS FIRST, product_subcategory ASC NULLS FIRST) AS BIGINT) AS product_row_key, *
  FROM product_rows)"""

FLAT_SALES_REPORT_CTE = f"""
flat_sales_report AS (
  SELECT s.sls_ord_num AS sales_order_number, p.product_key, c.customers_key,
         s.sls_order_dt AS order_date, s.sls_ship_dt AS shipping_date, s.sls_due_dt AS due_tue_date,
         s.sls_sales AS sales_amount, s.sls_quantity AS quantity, s.sls_price AS price,
         c.customer_id, c.country, c.gender, c.marital_status, c.birthdate,
         p.product_name, p.product_category, p.product_subcategory, p.product_line, p.cost
  FROM silver_sales s
  LEFT JOIN dim_products p ON {_norm_sql('s.sls_prd_key')} = {_norm_sql('p.product_key')}
  LEFT JOIN dim_customers c ON s.sls_cust_id = c.customer_id),
fact_sales AS (
  SELECT sales_order_number, product_key, customers_key, order_date, shipping_date, due_tue_date,
         sales_amount, quantity, price
  FROM flat_sales_report)"""

GOLD_CTES = ",\n".join([SILVER_CTES, DIM_CUSTOMERS_CTE, DIM_PRODUCTS_CTE, FLAT_SALES_REPORT_CTE])

DIM_CUSTOMERS_SQL = f"WITH {GOLD_CTES} SELECT * FROM dim_customers"
DIM_PRODUCTS_SQL = f"WITH {SILVER_CTES},\n{DIM_PRODUCTS_CTE} SELECT * FROM dim_products"
FACT_SALES_SQL = f"WITH {GOLD_CTES} SELECT * FROM fact_sales"
FLAT_SALES_REPORT_SQL = f"WITH {GOLD_CTES} SELECT * FROM flat_sales_report"
