"""Reports over the cleaned sales and the star schema.

Reports group with partial (map-side) aggregation, so a hot customer or
product costs one row per input partition in the shuffle. Distinct counts
first group by (key, distinct value), which spreads a hot key over many
partitions. Windows without a partition key only ever run over tables bounded
by the calendar (months, delay days) or by a top-k limit, never over lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions import dates
from strata.functions.text import key_norm
from strata.plans.gold import GOLD_CTES, GoldTables
from strata.plans.silver import DEFAULT_AS_OF, SILVER_CTES, silver_tables
from strata.sources.raw import SourceTables

# Age bands of the age report: (label, lowest age included), ascending.
AGE_BANDS = (("under_25", None), ("25_34", 25), ("35_44", 35), ("45_54", 45), ("55_64", 55), ("65_plus", 65))
CONCENTRATION_TOP_K = (1, 10, 100)
QUANTILE_ACCURACY = 10000
SKETCH_LG_K = 14


def _gold(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> GoldTables:
    return GoldTables(silver_tables(spark, source_dir, as_of))


def _sum_long(c) -> F.Column:
    return F.sum(c).cast("long")


# --- star-schema reports ------------------------------------------------------------

def monthly_category_revenue(rows: DataFrame) -> DataFrame:
    """Monthly lines, quantity and revenue per product category of flat report rows."""
    return rows.groupBy(dates.month_start("order_date").alias("order_month"), "product_category").agg(
        F.count(F.lit(1)).alias("lines"), _sum_long("quantity").alias("quantity"), _sum_long("sales_amount").alias("revenue"))


def revenue_by_month_category(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly lines, quantity and revenue per product category."""
    return monthly_category_revenue(_gold(spark, source_dir, as_of).report_rows)


def revenue_rollup_category(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue by subcategory with category subtotals and a grand total."""
    rows = _gold(spark, source_dir, as_of).report_rows
    rolled = rows.rollup("product_category", "product_subcategory").agg(
        F.count(F.lit(1)).alias("lines"), _sum_long("sales_amount").alias("revenue"), F.grouping_id().alias("_gid"))
    level = F.when(F.col("_gid") == 0, "subcategory").when(F.col("_gid") == 1, "category").otherwise("total")
    return rolled.select(level.alias("grouping_level"), "product_category", "product_subcategory", "lines", "revenue")


def revenue_by_country_year(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Yearly revenue, buying customers and orders per customer country."""
    rows = _gold(spark, source_dir, as_of).report_rows
    return rows.groupBy("country", F.year("order_date").alias("order_year")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("sales_order_number").alias("orders"),
        _sum_long("sales_amount").alias("revenue"),
    )


def age_in_years(birthdate: str, as_of: str) -> F.Column:
    """Whole years completed between ``birthdate`` and the ``as_of`` date."""
    ref = dates.as_date(as_of)
    b = F.col(birthdate)
    before_birthday = (F.month(b) > F.month(ref)) | ((F.month(b) == F.month(ref)) & (F.dayofmonth(b) > F.dayofmonth(ref)))
    return F.year(ref) - F.year(b) - F.when(before_birthday, 1).otherwise(0)


def age_band(age: F.Column) -> F.Column:
    band = F.when(age.isNull(), F.lit("unknown"))
    for label, low in reversed(AGE_BANDS):
        band = band.when(age >= low, F.lit(label)) if low is not None else band.otherwise(F.lit(label))
    return band


def customer_age_band_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, lines and buyers by customer age band at the run date."""
    rows = _gold(spark, source_dir, as_of).report_rows
    banded = rows.withColumn("age_band", age_band(age_in_years("birthdate", as_of)))
    return banded.groupBy("age_band").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("lines"), _sum_long("sales_amount").alias("revenue"))


def product_line_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines, quantity, revenue and mean unit price per product line and year."""
    rows = _gold(spark, source_dir, as_of).report_rows
    return rows.groupBy("product_line", F.year("order_date").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"), _sum_long("quantity").alias("quantity"),
        _sum_long("sales_amount").alias("revenue"), F.avg("price").alias("avg_price"))


def approx_revenue_quantiles_by_category(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate median and 90th percentile of line amounts per category.

    A mergeable quantile sketch per group; rank error at most lines / 10000.
    """
    rows = _gold(spark, source_dir, as_of).report_rows.where(F.col("sales_amount").isNotNull())
    q = F.percentile_approx("sales_amount", [0.5, 0.9], QUANTILE_ACCURACY)
    return rows.groupBy("product_category").agg(F.count(F.lit(1)).alias("lines"), q.alias("_q")).select(
        "product_category", "lines", F.col("_q")[0].cast("int").alias("p50"), F.col("_q")[1].cast("int").alias("p90"))


def customer_demographic_mix(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer counts by gender, marital status and country in the customer dimension."""
    rows = _gold(spark, source_dir, as_of).customer_rows
    return rows.groupBy("gender", "marital_status", "country").agg(
        F.countDistinct("customer_id").alias("customers"), F.count(F.lit(1)).alias("dimension_rows"))


# --- customer reports over silver -----------------------------------------------------

def customer_identity_crosswalk(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per CRM customer: matching ERP demographic and location rows, and a status.

    ERP rows are counted per normalised key before the join, so repeats never fan out.
    """
    s = silver_tables(spark, source_dir, as_of)
    demo = s.demographics.groupBy(key_norm("cid").alias("_k")).agg(F.count(F.lit(1)).alias("demographics_rows"))
    loc = s.locations.groupBy(key_norm("cid").alias("_k")).agg(F.count(F.lit(1)).alias("location_rows"))
    base = s.customers.select("cst_id", "cst_key", key_norm("cst_key").alias("_k"))
    joined = base.join(demo, "_k", "left").join(loc, "_k", "left")
    d = F.coalesce(F.col("demographics_rows"), F.lit(0))
    lo = F.coalesce(F.col("location_rows"), F.lit(0))
    status = F.when((d == 0) | (lo == 0), "missing").when((d == 1) & (lo == 1), "complete").otherwise("ambiguous")
    return joined.select("cst_id", "cst_key", d.alias("demographics_rows"), lo.alias("location_rows"), status.alias("status"))


def customer_sales_summary(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per customer id: orders, lines, quantity, revenue, first and last order dates."""
    sales = silver_tables(spark, source_dir, as_of).sales.where(F.col("sls_cust_id").isNotNull())
    return sales.groupBy("sls_cust_id").agg(
        F.countDistinct("sls_ord_num").alias("orders"), F.count(F.lit(1)).alias("lines"),
        _sum_long("sls_quantity").alias("quantity"), _sum_long("sls_sales").alias("revenue"),
        F.min("sls_order_dt").alias("first_order_date"), F.max("sls_order_dt").alias("last_order_date"))


def top_products_by_revenue(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, top: int = 10) -> DataFrame:
    """The products with the highest revenue over all cleaned lines (case and trailing spaces merged)."""
    sales = silver_tables(spark, source_dir, as_of).sales.where(F.col("sls_prd_key").isNotNull())
    per_key = sales.groupBy(key_norm("sls_prd_key").alias("product_key")).agg(
        F.coalesce(_sum_long("sls_sales"), F.lit(0)).alias("revenue"), F.count(F.lit(1)).alias("lines"))
    order = [F.col("revenue").desc(), F.col("product_key").asc()]
    best = per_key.orderBy(*order).limit(top)
    return best.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank_no"), "product_key", "revenue", "lines")


def top_customers_per_country(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF, top: int = 3) -> DataFrame:
    """The highest-revenue customers of each country.

    A customer's country is the smallest matching location value (else 'n/a').
    The per-country ranking keeps ``row_number() <= top``, which Spark limits
    per partition before the shuffle on country.
    """
    s = silver_tables(spark, source_dir, as_of)
    countries = s.locations.groupBy(key_norm("cid").alias("_k")).agg(F.min("cntry").alias("_cntry"))
    customers = s.customers.select("cst_id", key_norm("cst_key").alias("_k")).join(countries, "_k", "left").select(
        "cst_id", F.coalesce(F.col("_cntry"), F.lit("n/a")).alias("country"))
    revenue = s.sales.groupBy(F.col("sls_cust_id").alias("cst_id")).agg(
        F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("long").alias("revenue"))
    per_customer = revenue.join(customers, "cst_id")
    w = Window.partitionBy("country").orderBy(F.col("revenue").desc(), F.col("cst_id").asc())
    ranked = per_customer.withColumn("rank_no", F.row_number().over(w).cast("int")).where(F.col("rank_no") <= top)
    return ranked.select("country", "rank_no", "cst_id", "revenue")


def customer_concentration(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of lines and revenue from the top 1, 10 and 100 customers by line count."""
    sales = silver_tables(spark, source_dir, as_of).sales.where(F.col("sls_cust_id").isNotNull())
    per_customer = sales.groupBy("sls_cust_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("long").alias("revenue"))
    order = [F.col("lines").desc(), F.col("sls_cust_id").asc()]
    top = per_customer.orderBy(*order).limit(max(CONCENTRATION_TOP_K))
    ranked = top.withColumn("_rank", F.row_number().over(Window.orderBy(*order)))
    totals = per_customer.select(F.struct(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue"), F.count(F.lit(1)).alias("customers"))).scalar()
    total_lines, total_revenue, customers = totals["lines"], totals["revenue"], totals["customers"]
    ks = F.array(*[F.lit(k) for k in CONCENTRATION_TOP_K])
    per_k = ranked.select(F.explode(ks).alias("top_k"), "_rank", "lines", "revenue").where(F.col("_rank") <= F.col("top_k"))
    agg = per_k.groupBy("top_k").agg(_sum_long("lines").alias("lines"), _sum_long("revenue").alias("revenue"))
    return agg.select(
        F.col("top_k").cast("int").alias("top_k"),
        F.least(F.col("top_k").cast("long"), customers).alias("customers"),
        "lines",
        "revenue",
        F.when(total_lines != 0, F.col("lines") / total_lines).alias("lines_share"),
        F.when(total_revenue != 0, F.col("revenue") / total_revenue).alias("revenue_share"),
    )


# --- order and time reports over silver sales ----------------------------------------

def _dated_sales(spark: SparkSession, source_dir: str, as_of: str) -> DataFrame:
    return silver_tables(spark, source_dir, as_of).sales.where(F.col("sls_order_dt").isNotNull())


def order_basket_stats(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per order: lines, distinct products, quantity, value, order date and customers."""
    # An order has few lines, so sets count them in one pass; distinct counts would copy each line for each of them.
    sales = silver_tables(spark, source_dir, as_of).sales.repartition("sls_ord_num")
    distinct = lambda c: F.size(F.collect_set(c)).cast("long")
    return sales.groupBy("sls_ord_num").agg(
        F.count(F.lit(1)).alias("lines"), distinct(key_norm("sls_prd_key")).alias("products"),
        _sum_long("sls_quantity").alias("quantity"), _sum_long("sls_sales").alias("order_value"),
        F.min("sls_order_dt").alias("order_date"), distinct("sls_cust_id").alias("customers"))


def monthly_active_customers(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per month: distinct buying customers, orders, lines and revenue."""
    sales = _dated_sales(spark, source_dir, as_of)
    return sales.groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.countDistinct("sls_cust_id").alias("active_customers"), F.countDistinct("sls_ord_num").alias("orders"),
        F.count(F.lit(1)).alias("lines"), _sum_long("sls_sales").alias("revenue"))


def approx_distinct_customers_by_month(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Approximate distinct buying customers per month from mergeable HLL sketches.

    The sketch keeps exact coupons while small, so counts under a few hundred
    are exact; larger ones have about 1 % standard error (lg_k = 14).
    """
    sales = _dated_sales(spark, source_dir, as_of)
    return sales.groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("sls_cust_id", SKETCH_LG_K)).alias("approx_customers"),
        F.count(F.lit(1)).alias("lines"))


def _first_orders(spark: SparkSession, source_dir: str, as_of: str) -> DataFrame:
    sales = _dated_sales(spark, source_dir, as_of).where(F.col("sls_cust_id").isNotNull())
    return sales.groupBy("sls_cust_id").agg(
        F.min("sls_order_dt").alias("first_order"), F.countDistinct("sls_ord_num").alias("orders"))


def new_customers_by_month(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers placing their first order in each month."""
    first = _dated_sales(spark, source_dir, as_of).where(F.col("sls_cust_id").isNotNull()).groupBy("sls_cust_id").agg(
        F.min("sls_order_dt").alias("first_order"))
    return first.groupBy(dates.month_start("first_order").alias("first_month")).agg(F.count(F.lit(1)).alias("new_customers"))


def repeat_purchase_rate(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Share of customers, by year of first order, with two or more distinct orders."""
    first = _first_orders(spark, source_dir, as_of)
    return first.groupBy(F.year("first_order").alias("first_year")).agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("orders") >= 2).alias("repeat_customers"),
    ).withColumn("repeat_rate", F.col("repeat_customers") / F.col("customers"))


def _month_index(c: str) -> F.Column:
    return F.year(c) * 12 + F.month(c)


def cohort_retention(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customers of each first-order month still buying n months later.

    Active (customer, month) pairs are distinct first; each customer then has
    at most one row per calendar month, so the window per customer is bounded.
    """
    sales = _dated_sales(spark, source_dir, as_of).where(F.col("sls_cust_id").isNotNull())
    active = sales.select("sls_cust_id", dates.month_start("sls_order_dt").alias("month")).distinct()
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id")))
    since = (_month_index("month") - _month_index("cohort_month")).cast("int")
    counts = with_cohort.groupBy("cohort_month", since.alias("months_since")).agg(F.count(F.lit(1)).alias("active_customers"))
    # Every customer is active in its cohort month, so the size is the count at 0;
    # the window runs over (cohort, month) pairs, a table bounded by the calendar.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return counts.select(
        "cohort_month", "months_since", "active_customers", size.alias("cohort_size"),
        (F.col("active_customers") / size).alias("retention"))


def revenue_running_total(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Monthly revenue, running total and change from the previous calendar month.

    The window runs over one row per month, a table bounded by the calendar.
    """
    sales = _dated_sales(spark, source_dir, as_of)
    monthly = sales.groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.sum(F.coalesce(F.col("sls_sales"), F.lit(0))).cast("long").alias("revenue"))
    w = Window.orderBy("order_month")
    prev_month = F.lag("order_month").over(w)
    prev_revenue = F.when(prev_month == F.add_months("order_month", -1), F.lag("revenue").over(w))
    out = monthly.select(
        "order_month", "revenue",
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast("long").alias("running_revenue"),
        prev_revenue.alias("prev_month_revenue"))
    return out.withColumn("revenue_change", F.col("revenue") - F.col("prev_month_revenue"))


def order_fulfilment_times(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per order month: shipping delay statistics and the share shipped after the due date."""
    sales = silver_tables(spark, source_dir, as_of).sales.where(
        F.col("sls_order_dt").isNotNull() & F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull())
    days = F.datediff("sls_ship_dt", "sls_order_dt")
    return sales.groupBy(dates.month_start("sls_order_dt").alias("order_month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.avg(days).alias("avg_days_to_ship"),
        F.max(days).cast("int").alias("max_days_to_ship"),
        F.count_if(days < 0).alias("negative_ship_lines"),
        F.avg(F.when(F.col("sls_ship_dt") > F.col("sls_due_dt"), 1.0).otherwise(0.0)).alias("late_share"))


def late_shipments(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales lines shipped after their due date, with the delay in days."""
    sales = silver_tables(spark, source_dir, as_of).sales
    late = sales.where(F.col("sls_ship_dt").isNotNull() & F.col("sls_due_dt").isNotNull() & (F.col("sls_ship_dt") > F.col("sls_due_dt")))
    return late.select("sls_ord_num", "sls_prd_key", "sls_cust_id", "sls_ship_dt", "sls_due_dt",
                       F.datediff("sls_ship_dt", "sls_due_dt").cast("int").alias("days_late"))


# --- product history ------------------------------------------------------------------

def product_cost_history(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Each product version with the previous version's cost, the change and its position.

    Histories are keyed by the full raw product key; validity ranges, the
    previous cost and the version number share one window, hence one shuffle.
    """
    raw = SourceTables(spark, source_dir).products.withColumn("prd_cost", F.coalesce(F.col("prd_cost"), F.lit(0)))
    w = Window.partitionBy("prd_key").orderBy(F.col("prd_start_dt").asc_nulls_first(), F.col("prd_id").asc_nulls_first())
    return raw.select(
        "prd_id",
        F.substring("prd_key", 7, 2**31 - 1).alias("prd_key"),
        F.translate(F.substring("prd_key", 1, 5), "-", "_").alias("cat_id"),
        "prd_start_dt",
        F.date_sub(F.lead("prd_start_dt").over(w), 1).alias("prd_end_dt"),
        "prd_cost",
        F.lag("prd_cost").over(w).alias("prev_cost"),
        (F.col("prd_cost") - F.lag("prd_cost").over(w)).alias("cost_change"),
        F.row_number().over(w).cast("int").alias("version_no"),
    )


def category_product_coverage(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Per category id: current products in the catalogue and whether the lookup knows it."""
    s = silver_tables(spark, source_dir, as_of)
    current = s.products.where(F.col("prd_end_dt").isNull() & F.col("cat_id").isNotNull())
    products = current.groupBy(key_norm("cat_id").alias("category_id")).agg(F.countDistinct("prd_key").alias("current_products"))
    lookup = s.sources.categories.where(F.col("id").isNotNull()).groupBy(key_norm("id").alias("category_id")).agg(
        F.count(F.lit(1)).alias("lookup_rows"))
    both = products.join(lookup, "category_id", "full_outer")
    rows = F.coalesce(F.col("lookup_rows"), F.lit(0))
    return both.select("category_id", F.coalesce(F.col("current_products"), F.lit(0)).alias("current_products"),
                       (rows > 0).alias("in_lookup"), rows.alias("lookup_rows"))


def join_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Silver sales lines with the id, category and cost of the product version valid on the order date.

    An equi-join on the normalised product key with the validity range as a
    join condition: a key has a handful of versions, so the range test never
    multiplies lines beyond that before filtering.
    """
    versions = products.select(key_norm("prd_key").alias("_vk"), "prd_id", "cat_id", "prd_cost",
                                 F.col("prd_start_dt").alias("_from"), F.col("prd_end_dt").alias("_to"))
    lines = sales.withColumn("_lk", key_norm("sls_prd_key"))
    cond = (
        (lines["_lk"] == versions["_vk"])
        & (versions["_from"] <= lines["sls_order_dt"])
        & (versions["_to"].isNull() | (lines["sls_order_dt"] <= versions["_to"]))
    )
    return lines.join(versions, cond, "left").drop("_lk", "_vk", "_from", "_to")


def fact_sales_as_of_version(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Sales lines joined to the product version valid on the order date."""
    s = silver_tables(spark, source_dir, as_of)
    return join_product_versions(s.sales, s.products).select(
        "sls_ord_num", "sls_prd_key", F.col("sls_order_dt").alias("order_date"), F.col("sls_sales").alias("sales_amount"),
        "prd_id", "cat_id", "prd_cost")


# --- raw-line reports -----------------------------------------------------------------

def distinct_sales_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw sales lines with exact copies collapsed and counted.

    Few lines have copies, so they are grouped only where their copies meet.
    Tasks that read the files would hold and spill nearly all of their lines.
    """
    raw = SourceTables(spark, source_dir).sales
    return raw.repartition(*raw.columns).groupBy(*raw.columns).agg(F.count(F.lit(1)).alias("copies"))


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect).

_DATED = "silver_sales WHERE sls_order_dt IS NOT NULL"
_MONTH = "CAST(date_trunc('month', {c}) AS DATE)"

REVENUE_BY_MONTH_CATEGORY_SQL = f"""
WITH {GOLD_CTES}
SELECT {_MONTH.format(c='order_date')} AS order_month, product_category, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM flat_sales_report GROUP BY 1, 2"""

REVENUE_ROLLUP_CATEGORY_SQL = f"""
WITH {GOLD_CTES}
SELECT CASE grouping(product_category, product_subcategory) WHEN 0 THEN 'subcategory' WHEN 1 THEN 'category' ELSE 'total' END AS grouping_level,
       product_category, product_subcategory, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM flat_sales_report GROUP BY ROLLUP (product_category, product_subcategory)"""

REVENUE_BY_COUNTRY_YEAR_SQL = f"""
WITH {GOLD_CTES}
SELECT country, CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT customer_id) AS customers,
       count(DISTINCT sales_order_number) AS orders, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM flat_sales_report GROUP BY 1, 2"""

CUSTOMER_AGE_BAND_REVENUE_SQL = f"""
WITH {GOLD_CTES},
aged AS (
  SELECT *, CASE WHEN birthdate IS NULL THEN NULL
                 ELSE 2026 - year(birthdate) - CASE WHEN month(birthdate) > 7 OR (month(birthdate) = 7 AND day(birthdate) > 1) THEN 1 ELSE 0 END END AS age
  FROM flat_sales_report)
SELECT CASE WHEN age IS NULL THEN 'unknown' WHEN age >= 65 THEN '65_plus' WHEN age >= 55 THEN '55_64'
            WHEN age >= 45 THEN '45_54' WHEN age >= 35 THEN '35_44' WHEN age >= 25 THEN '25_34' ELSE 'under_25' END AS age_band,
       count(DISTINCT customer_id) AS customers, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM aged GROUP BY 1"""

PRODUCT_LINE_REVENUE_SQL = f"""
WITH {GOLD_CTES}
SELECT product_line, CAST(year(order_date) AS INTEGER) AS order_year, count(*) AS lines,
       CAST(sum(quantity) AS BIGINT) AS quantity, CAST(sum(sales_amount) AS BIGINT) AS revenue,
       avg(price) AS avg_price
FROM flat_sales_report GROUP BY 1, 2"""

CUSTOMER_DEMOGRAPHIC_MIX_SQL = f"""
WITH {GOLD_CTES}
SELECT gender, marital_status, country, count(DISTINCT customer_id) AS customers, count(*) AS dimension_rows
FROM dim_customers GROUP BY 1, 2, 3"""

CUSTOMER_IDENTITY_CROSSWALK_SQL = f"""
WITH {SILVER_CTES},
counted AS (
  SELECT c.cst_id, c.cst_key,
         (SELECT count(*) FROM silver_demographics d WHERE upper(rtrim(d.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS demographics_rows,
         (SELECT count(*) FROM silver_locations l WHERE upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))) AS location_rows
  FROM silver_customers c)
SELECT cst_id, cst_key, demographics_rows, location_rows,
       CASE WHEN demographics_rows = 0 OR location_rows = 0 THEN 'missing'
            WHEN demographics_rows = 1 AND location_rows = 1 THEN 'complete' ELSE 'ambiguous' END AS status
FROM counted"""

CUSTOMER_SALES_SUMMARY_SQL = f"""
WITH {SILVER_CTES}
SELECT sls_cust_id, count(DISTINCT sls_ord_num) AS orders, count(*) AS lines,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS revenue,
       min(sls_order_dt) AS first_order_date, max(sls_order_dt) AS last_order_date
FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY sls_cust_id"""

TOP_PRODUCTS_BY_REVENUE_SQL = f"""
WITH {SILVER_CTES},
per_key AS (
  SELECT upper(rtrim(sls_prd_key, ' ')) AS product_key, CAST(coalesce(sum(sls_sales), 0) AS BIGINT) AS revenue, count(*) AS lines
  FROM silver_sales WHERE sls_prd_key IS NOT NULL GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY revenue DESC, product_key ASC) AS INTEGER) AS rank_no, product_key, revenue, lines
FROM per_key ORDER BY revenue DESC, product_key ASC LIMIT 10"""

TOP_CUSTOMERS_PER_COUNTRY_SQL = f"""
WITH {SILVER_CTES},
country AS (
  SELECT c.cst_id, coalesce(min(l.cntry), 'n/a') AS country
  FROM silver_customers c LEFT JOIN silver_locations l ON upper(rtrim(l.cid, ' ')) = upper(rtrim(c.cst_key, ' '))
  GROUP BY c.cst_id),
revenue AS (
  SELECT sls_cust_id AS cst_id, CAST(sum(coalesce(sls_sales, 0)) AS BIGINT) AS revenue FROM silver_sales GROUP BY 1),
ranked AS (
  SELECT k.country, CAST(row_number() OVER (PARTITION BY k.country ORDER BY r.revenue DESC, r.cst_id ASC) AS INTEGER) AS rank_no,
         r.cst_id, r.revenue
  FROM revenue r JOIN country k ON r.cst_id = k.cst_id)
SELECT * FROM ranked WHERE rank_no <= 3"""

CUSTOMER_CONCENTRATION_SQL = f"""
WITH {SILVER_CTES},
per_customer AS (
  SELECT sls_cust_id, count(*) AS lines, CAST(sum(coalesce(sls_sales, 0)) AS BIGINT) AS revenue
  FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY 1),
ranked AS (SELECT *, row_number() OVER (ORDER BY lines DESC, sls_cust_id ASC) AS rk FROM per_customer),
totals AS (SELECT sum(lines) AS tl, sum(revenue) AS tr, count(*) AS n FROM per_customer),
ks AS (SELECT * FROM (VALUES (1), (10), (100)) t(top_k))
SELECT CAST(k.top_k AS INTEGER) AS top_k, CAST(least(k.top_k, t.n) AS BIGINT) AS customers,
       CAST(sum(r.lines) AS BIGINT) AS lines, CAST(sum(r.revenue) AS BIGINT) AS revenue,
       CASE WHEN t.tl <> 0 THEN sum(r.lines) / t.tl END AS lines_share,
       CASE WHEN t.tr <> 0 THEN sum(r.revenue) / t.tr END AS revenue_share
FROM ks k JOIN ranked r ON r.rk <= k.top_k, totals t
GROUP BY k.top_k, t.n, t.tl, t.tr"""

ORDER_BASKET_STATS_SQL = f"""
WITH {SILVER_CTES}
SELECT sls_ord_num, count(*) AS lines, count(DISTINCT upper(rtrim(sls_prd_key, ' '))) AS products,
       CAST(sum(sls_quantity) AS BIGINT) AS quantity, CAST(sum(sls_sales) AS BIGINT) AS order_value,
       min(sls_order_dt) AS order_date, count(DISTINCT sls_cust_id) AS customers
FROM silver_sales GROUP BY sls_ord_num"""

MONTHLY_ACTIVE_CUSTOMERS_SQL = f"""
WITH {SILVER_CTES}
SELECT {_MONTH.format(c='sls_order_dt')} AS order_month, count(DISTINCT sls_cust_id) AS active_customers,
       count(DISTINCT sls_ord_num) AS orders, count(*) AS lines, CAST(sum(sls_sales) AS BIGINT) AS revenue
FROM {_DATED} GROUP BY 1"""

NEW_CUSTOMERS_BY_MONTH_SQL = f"""
WITH {SILVER_CTES},
firsts AS (SELECT sls_cust_id, min(sls_order_dt) AS first_order FROM {_DATED} AND sls_cust_id IS NOT NULL GROUP BY 1)
SELECT {_MONTH.format(c='first_order')} AS first_month, count(*) AS new_customers FROM firsts GROUP BY 1"""

REPEAT_PURCHASE_RATE_SQL = f"""
WITH {SILVER_CTES},
firsts AS (
  SELECT sls_cust_id, min(sls_order_dt) AS first_order, count(DISTINCT sls_ord_num) AS orders
  FROM {_DATED} AND sls_cust_id IS NOT NULL GROUP BY 1)
SELECT CAST(year(first_order) AS INTEGER) AS first_year, count(*) AS customers,
       count(*) FILTER (WHERE orders >= 2) AS repeat_customers,
       count(*) FILTER (WHERE orders >= 2) / count(*) AS repeat_rate
FROM firsts GROUP BY 1"""

COHORT_RETENTION_SQL = f"""
WITH {SILVER_CTES},
active AS (SELECT DISTINCT sls_cust_id, {_MONTH.format(c='sls_order_dt')} AS month FROM {_DATED} AND sls_cust_id IS NOT NULL),
cohorts AS (SELECT sls_cust_id, min(month) AS cohort_month FROM active GROUP BY 1),
counted AS (
  SELECT c.cohort_month,
         CAST((year(a.month) * 12 + month(a.month)) - (year(c.cohort_month) * 12 + month(c.cohort_month)) AS INTEGER) AS months_since,
         count(*) AS active_customers
  FROM active a JOIN cohorts c USING (sls_cust_id) GROUP BY 1, 2),
sizes AS (SELECT cohort_month, count(*) AS cohort_size FROM cohorts GROUP BY 1)
SELECT k.cohort_month, k.months_since, k.active_customers, s.cohort_size, k.active_customers / s.cohort_size AS retention
FROM counted k JOIN sizes s USING (cohort_month)"""

REVENUE_RUNNING_TOTAL_SQL = f"""
WITH {SILVER_CTES},
monthly AS (SELECT {_MONTH.format(c='sls_order_dt')} AS order_month, CAST(sum(coalesce(sls_sales, 0)) AS BIGINT) AS revenue
            FROM {_DATED} GROUP BY 1)
SELECT m.order_month, m.revenue,
       CAST(sum(m.revenue) OVER (ORDER BY m.order_month ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS running_revenue,
       p.revenue AS prev_month_revenue, m.revenue - p.revenue AS revenue_change
FROM monthly m LEFT JOIN monthly p ON p.order_month = CAST(m.order_month - INTERVAL 1 MONTH AS DATE)"""

ORDER_FULFILMENT_TIMES_SQL = f"""
WITH {SILVER_CTES}
SELECT {_MONTH.format(c='sls_order_dt')} AS order_month, count(*) AS lines,
       avg(sls_ship_dt - sls_order_dt) AS avg_days_to_ship,
       CAST(max(sls_ship_dt - sls_order_dt) AS INTEGER) AS max_days_to_ship,
       count(*) FILTER (WHERE sls_ship_dt < sls_order_dt) AS negative_ship_lines,
       avg(CASE WHEN sls_ship_dt > sls_due_dt THEN 1.0 ELSE 0.0 END) AS late_share
FROM silver_sales
WHERE sls_order_dt IS NOT NULL AND sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL GROUP BY 1"""

LATE_SHIPMENTS_SQL = f"""
WITH {SILVER_CTES}
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_ship_dt, sls_due_dt, CAST(sls_ship_dt - sls_due_dt AS INTEGER) AS days_late
FROM silver_sales WHERE sls_ship_dt IS NOT NULL AND sls_due_dt IS NOT NULL AND sls_ship_dt > sls_due_dt"""

PRODUCT_COST_HISTORY_SQL = """
SELECT prd_id, substr(prd_key, 7) AS prd_key, replace(substr(prd_key, 1, 5), '-', '_') AS cat_id, prd_start_dt,
       CAST(lead(prd_start_dt) OVER w - 1 AS DATE) AS prd_end_dt, coalesce(prd_cost, 0) AS prd_cost,
       lag(coalesce(prd_cost, 0)) OVER w AS prev_cost,
       coalesce(prd_cost, 0) - lag(coalesce(prd_cost, 0)) OVER w AS cost_change,
       CAST(row_number() OVER w AS INTEGER) AS version_no
FROM crm_prd_info
WINDOW w AS (PARTITION BY prd_key ORDER BY prd_start_dt ASC NULLS FIRST, prd_id ASC NULLS FIRST)"""

CATEGORY_PRODUCT_COVERAGE_SQL = f"""
WITH {SILVER_CTES},
ids AS (
  SELECT upper(rtrim(cat_id, ' ')) AS category_id FROM silver_products WHERE prd_end_dt IS NULL AND cat_id IS NOT NULL
  UNION
  SELECT upper(rtrim(id, ' ')) FROM erp_cat_g1v2 WHERE id IS NOT NULL)
SELECT i.category_id,
       (SELECT count(DISTINCT prd_key) FROM silver_products p
         WHERE p.prd_end_dt IS NULL AND upper(rtrim(p.cat_id, ' ')) = i.category_id) AS current_products,
       (SELECT count(*) FROM erp_cat_g1v2 c WHERE upper(rtrim(c.id, ' ')) = i.category_id) > 0 AS in_lookup,
       (SELECT count(*) FROM erp_cat_g1v2 c WHERE upper(rtrim(c.id, ' ')) = i.category_id) AS lookup_rows
FROM ids i"""

FACT_SALES_AS_OF_VERSION_SQL = f"""
WITH {SILVER_CTES}
SELECT s.sls_ord_num, s.sls_prd_key, s.sls_order_dt AS order_date, s.sls_sales AS sales_amount, p.prd_id, p.cat_id, p.prd_cost
FROM silver_sales s
LEFT JOIN silver_products p
  ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
 AND p.prd_start_dt <= s.sls_order_dt AND (p.prd_end_dt IS NULL OR s.sls_order_dt <= p.prd_end_dt)"""

DISTINCT_SALES_LINES_SQL = """
SELECT sls_ord_num, sls_prd_key, sls_cust_id, sls_order_dt, sls_ship_dt, sls_due_dt, sls_sales, sls_quantity, sls_price,
       count(*) AS copies
FROM crm_sales_details GROUP BY ALL"""
