"""Analyses over sales: margins, baskets, customer segments and where revenue changes.

Sales lines join only tables with a row per product, customer or version, and
groups are aggregated partially before each shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.text import key_norm
from strata.plans.gold import GOLD_CTES, GoldTables
from strata.plans.reports import join_product_versions
from strata.plans.silver import DEFAULT_AS_OF, SILVER_CTES, clean_sales, silver_tables
from strata.sources.raw import SourceTables


def gross_margin_by_category(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Revenue, cost and margin per category and order year, at the cost valid on the order date.

    Lines without an amount, a quantity or a known cost count as lines only.
    """
    s = silver_tables(spark, source_dir, as_of)
    lines = join_product_versions(s.sales, s.products)
    costed = F.col("sls_sales").isNotNull() & F.col("sls_quantity").isNotNull() & F.col("prd_cost").isNotNull()
    sums = lines.groupBy("cat_id", F.year("sls_order_dt").alias("order_year")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(costed).alias("costed_lines"),
        F.sum(F.when(costed, F.col("sls_sales").cast("long"))).alias("revenue"),
        F.sum(F.when(costed, F.col("sls_quantity").cast("long") * F.col("prd_cost"))).alias("cost"),
    )
    margin = F.col("revenue") - F.col("cost")
    return sums.select("*", margin.alias("margin"), F.when(F.col("revenue") != 0, margin / F.col("revenue")).alias("margin_share"))


def product_pairs(sales: DataFrame) -> DataFrame:
    """Pairs of different products in the same orders, with their lift over chance.

    Each order holds a product once, so a pair of products costs one row per
    order before it is counted. Lines are sent to their order once; orders,
    products and pairs are all counted from there.
    """
    lines = sales.where(F.col("sls_ord_num").isNotNull() & F.col("sls_prd_key").isNotNull()).select(
        F.col("sls_ord_num").alias("order"), key_norm("sls_prd_key").alias("product"))
    baskets = lines.repartition("order").groupBy("order").agg(F.array_sort(F.collect_set("product")).alias("products"))
    # Counting by the products keeps them in the plan, so that all three counts share one shuffle.
    orders = baskets.agg(F.count_if(F.size("products") > 0)).scalar()
    placed = baskets.select("products", F.posexplode("products").alias("place", "product_a"))
    pairs = placed.select("product_a", F.explode(F.slice("products", F.col("place") + 2, F.size("products"))).alias("product_b"))
    together = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    holding = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("orders"))
    for side in ("a", "b"):
        together = together.join(holding.select(F.col("product").alias(f"product_{side}"), F.col("orders").alias(f"orders_{side}")), f"product_{side}")
    lift = F.col("orders_together").cast("double") * orders / (F.col("orders_a") * F.col("orders_b"))
    return together.select("product_a", "product_b", "orders_together", "orders_a", "orders_b", lift.alias("lift"))


def products_bought_together(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which products are bought in the same order, and how much more often than chance."""
    return product_pairs(SourceTables(spark, source_dir).sales)


def revenue_by_customer_segment(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Yearly revenue, orders and buyers by marital status and gender."""
    rows = GoldTables(silver_tables(spark, source_dir, as_of)).report_rows
    return rows.groupBy("marital_status", "gender", F.year("order_date").alias("order_year")).agg(
        F.countDistinct("customer_id").alias("customers"),
        F.countDistinct("sales_order_number").alias("orders"),
        F.count(F.lit(1)).alias("lines"),
        F.sum("sales_amount").cast("long").alias("revenue"),
    )


def order_backlog(sales: DataFrame) -> DataFrame:
    """Lines and value that wait for shipment at the end of each day, from the first order to the last shipment.

    A line changes the totals on three days at most: when it is ordered, when
    it becomes overdue and when it is shipped. So lines are reduced to one row
    of changes a day, and only these are added up along the calendar.
    """
    shipped = sales.where("sls_order_dt <= sls_ship_dt").withColumn("amount", F.coalesce(F.col("sls_sales").cast("long"), F.lit(0)))
    late_from = F.greatest("sls_order_dt", F.date_add("sls_due_dt", 1))
    late = F.when(F.col("sls_due_dt").isNotNull() & (late_from < F.col("sls_ship_dt")), 1).otherwise(0)

    def change(day: F.Column, *totals) -> F.Column:
        names = ("ordered_lines", "shipped_lines", "open_lines", "open_amount", "overdue_lines")
        return F.struct(day.alias("day"), *[(x if isinstance(x, F.Column) else F.lit(x)).cast("long").alias(n) for n, x in zip(names, totals, strict=True)])

    changes = shipped.select(F.inline(F.array(
        change(F.col("sls_order_dt"), 1, 0, 1, F.col("amount"), 0), change(F.col("sls_ship_dt"), 0, 1, -1, -F.col("amount"), -late),
        change(F.when(late == 1, late_from).otherwise(F.col("sls_order_dt")), 0, 0, 0, 0, late))))
    daily = changes.groupBy("day").agg(*[F.sum(c).alias(c) for c in changes.columns[1:]])
    calendar = daily.agg(F.min("day").alias("first"), F.max("day").alias("last")).where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    upto = Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    on_day = [F.coalesce(c, F.lit(0)).alias(c) for c in ("ordered_lines", "shipped_lines")]
    at_end = [F.coalesce(F.sum(c).over(upto), F.lit(0)).alias(c) for c in ("open_lines", "open_amount", "overdue_lines")]
    return calendar.join(daily, "day", "left").select("day", *on_day, *at_end)


def daily_order_backlog(spark: SparkSession, source_dir: str) -> DataFrame:
    """How many order lines wait for shipment at the end of each day, and their value, to plan staff and spot trouble."""
    return order_backlog(silver_tables(spark, source_dir).sales)


def revenue_bridge(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Lines and revenue from the raw extract to the sales fact, with what each step adds.

    Lines join the number of dimension rows that they match instead of the
    rows themselves, so one pass gives all steps.
    """
    gold = GoldTables(silver_tables(spark, source_dir, as_of))
    raw = SourceTables(spark, source_dir).sales.withColumn("given", F.col("sls_sales"))
    products = gold.product_rows.groupBy(key_norm("product_key").alias("product")).agg(F.count(F.lit(1)).alias("products"))
    customers = gold.customer_rows.groupBy(F.col("customer_id").alias("sls_cust_id")).agg(F.count(F.lit(1)).alias("customers"))
    lines = clean_sales(raw, None, keep=("given",)).withColumn("product", key_norm("sls_prd_key"))
    lines = lines.join(products, "product", "left").join(customers, "sls_cust_id", "left").select(
        "given",
        F.coalesce("given", F.lit(0)).cast("long").alias("raw"),
        F.coalesce("sls_sales", F.lit(0)).cast("long").alias("repaired"),
        F.coalesce("products", F.lit(1)).alias("p"),
        F.coalesce("customers", F.lit(1)).alias("c"),
    )
    given, raw_amount, repaired, p, c = (F.col(x) for x in ("given", "raw", "repaired", "p", "c"))
    one, repair = F.lit(1), repaired - raw_amount
    # Step: (lines that one line counts as, amount that it adds).
    steps = {
        "raw": (one, raw_amount),
        "missing": (given.isNull().cast("int"), F.when(given.isNull(), repair)),
        "not_positive": ((given <= 0).cast("int"), F.when(given <= 0, repair)),
        "inconsistent": (((given > 0) & (repair != 0)).cast("int"), F.when(given > 0, repair)),
        "silver": (one, repaired),
        "product_fanout": (p - 1, repaired * (p - 1)),
        "customer_fanout": (p * (c - 1), repaired * p * (c - 1)),
        "gold": (p * c, repaired * p * c),
    }
    total = lambda x: F.coalesce(F.sum(x), F.lit(0)).cast("long")
    sums = lines.agg(*[
        F.struct(F.lit(step).alias("step"), total(n).alias("lines"), total(amount).alias("amount")).alias(step)
        for step, (n, amount) in steps.items()
    ])
    return sums.select(F.inline(F.array(*steps)))


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect).

GROSS_MARGIN_BY_CATEGORY_SQL = f"""
WITH {SILVER_CTES},
matched AS (
  SELECT p.cat_id, CAST(year(s.sls_order_dt) AS INTEGER) AS order_year, s.sls_sales AS amount,
         CAST(s.sls_quantity AS BIGINT) * p.prd_cost AS cost
  FROM silver_sales s
  LEFT JOIN silver_products p
    ON upper(rtrim(s.sls_prd_key, ' ')) = upper(rtrim(p.prd_key, ' '))
   AND s.sls_order_dt >= p.prd_start_dt AND s.sls_order_dt <= coalesce(p.prd_end_dt, DATE '9999-12-31')),
summed AS (
  SELECT cat_id, order_year, count(*) AS lines, count(amount + cost) AS costed_lines,
         CAST(sum(amount) FILTER (WHERE cost IS NOT NULL) AS BIGINT) AS revenue,
         CAST(sum(cost) FILTER (WHERE amount IS NOT NULL) AS BIGINT) AS cost
  FROM matched GROUP BY 1, 2)
SELECT *, revenue - cost AS margin, (revenue - cost) / nullif(revenue, 0) AS margin_share FROM summed"""

PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT sls_ord_num AS o, upper(rtrim(sls_prd_key, ' ')) AS p
  FROM crm_sales_details WHERE sls_ord_num IS NOT NULL AND sls_prd_key IS NOT NULL),
pairs AS (
  SELECT a.p AS product_a, b.p AS product_b, count(*) AS orders_together,
         (SELECT count(*) FROM baskets x WHERE x.p = a.p) AS orders_a,
         (SELECT count(*) FROM baskets x WHERE x.p = b.p) AS orders_b
  FROM baskets a JOIN baskets b ON a.o = b.o AND a.p < b.p GROUP BY a.p, b.p)
SELECT *, orders_together * (SELECT count(DISTINCT o) FROM baskets) / (orders_a * orders_b) AS lift FROM pairs"""

REVENUE_BY_CUSTOMER_SEGMENT_SQL = f"""
WITH {GOLD_CTES}
SELECT marital_status, gender, CAST(year(order_date) AS INTEGER) AS order_year, count(DISTINCT customer_id) AS customers,
       count(DISTINCT sales_order_number) AS orders, count(*) AS lines, CAST(sum(sales_amount) AS BIGINT) AS revenue
FROM flat_sales_report GROUP BY 1, 2, 3"""

REVENUE_BRIDGE_SQL = f"""
WITH {GOLD_CTES},
computed AS (
  SELECT *, CAST(sls_quantity AS BIGINT) * abs(CAST(sls_price AS BIGINT)) AS product_of_both FROM crm_sales_details),
l AS (
  SELECT sls_sales AS given,
         coalesce(if(sls_sales > 0 AND coalesce(sls_sales = product_of_both, true), sls_sales, product_of_both), 0) AS repaired,
         greatest(1, (SELECT count(*) FROM dim_products d WHERE upper(rtrim(d.product_key, ' ')) = upper(rtrim(sls_prd_key, ' ')))) AS p,
         greatest(1, (SELECT count(*) FROM dim_customers d WHERE d.customer_id = sls_cust_id)) AS c
  FROM computed),
steps AS (
  SELECT 'raw' AS step, count(*) AS n, sum(sls_sales) AS amount FROM crm_sales_details
  UNION ALL SELECT 'silver', count(*), sum(sls_sales) FROM silver_sales
  UNION ALL SELECT 'gold', count(*), sum(sales_amount) FROM fact_sales
  UNION ALL SELECT 'missing', count(*), sum(repaired) FROM l WHERE given IS NULL
  UNION ALL SELECT 'not_positive', count(*), sum(repaired - given) FROM l WHERE given <= 0
  UNION ALL SELECT 'inconsistent', count(*), sum(repaired - given) FROM l WHERE given > 0 AND repaired <> given
  UNION ALL SELECT 'product_fanout', sum(p - 1), sum(repaired * (p - 1)) FROM l
  UNION ALL SELECT 'customer_fanout', sum(p * (c - 1)), sum(repaired * p * (c - 1)) FROM l)
SELECT step, CAST(coalesce(n, 0) AS BIGINT) AS lines, CAST(coalesce(amount, 0) AS BIGINT) AS amount FROM steps"""

DAILY_ORDER_BACKLOG_SQL = f"""
WITH {SILVER_CTES},
lines AS (SELECT * FROM silver_sales WHERE sls_ship_dt >= sls_order_dt),
days AS (SELECT CAST(unnest(generate_series(min(sls_order_dt), max(sls_ship_dt), INTERVAL 1 DAY)) AS DATE) AS day FROM lines)
SELECT day, count(*) FILTER (WHERE sls_order_dt = day) AS ordered_lines, count(*) FILTER (WHERE sls_ship_dt = day) AS shipped_lines,
       count(*) FILTER (WHERE sls_ship_dt > day) AS open_lines, CAST(coalesce(sum(sls_sales) FILTER (WHERE sls_ship_dt > day), 0) AS BIGINT) AS open_amount,
       count(*) FILTER (WHERE sls_ship_dt > day AND sls_due_dt < day) AS overdue_lines
FROM days LEFT JOIN lines ON day BETWEEN sls_order_dt AND sls_ship_dt GROUP BY day"""
