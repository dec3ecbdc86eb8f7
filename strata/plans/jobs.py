"""Warehouse jobs: bronze, silver and gold loads, the full refresh and recovery.

Each job writes every table of its layer to fresh version directories and
publishes the layer with one load-log append (see ``Warehouse``). A failure
logs the error, leaves the previous tables current and re-raises. The full
refresh resumes an unfinished run: layers already published by that run are
skipped, so a stopped run restarted gives the same tables as one clean run.

The job functions return their load-log rows, read back from the stored log.
"""

from __future__ import annotations

import time
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.checks import quality_suite, scorecard
from strata.plans.gold import FACT_COLUMNS, build_dim_customers, build_dim_products, join_sales_to_dimensions
from strata.plans.silver import DEFAULT_AS_OF, SilverTables
from strata.sources.lease import Lease
from strata.sources.raw import SourceTables
from strata.sources.schemas import SOURCE_SCHEMAS, SOURCE_TABLES, text_widths
from strata.sources.warehouse import LAYERS, LogEntry, Warehouse, default_root

FULL_REFRESH = "warehouse_full_refresh"
GOLD_TABLES = ("dim_customers", "dim_products", "fact_sales")
# Gold tables that the full refresh derives from the star schema and the silver tables.
REPORT_TABLES = ("flat_sales_report", "revenue_by_month_category", "scd2_dim_customers", "fact_sales_scd2", "scd2_dim_products")


def warehouse_for(spark: SparkSession, source_dir: str, root: str | None = None, run_id: str | None = None) -> Warehouse:
    wh = Warehouse(spark, root or default_root(spark, source_dir))
    if run_id:
        wh.run_id = run_id
    return wh


def over_width(schema) -> F.Column:
    """True when any text value is longer than its column's declared width."""
    cond = F.lit(False)
    for c, w in text_widths(schema).items():
        cond = cond | F.coalesce(F.length(F.col(c)) > w, F.lit(False))
    return cond


def _fail(wh: Warehouse, layer: str, table: str, start: float, err: Exception, as_of: str) -> None:
    wh.append_log([LogEntry(layer, table, None, None, "failed", round(time.perf_counter() - start, 3), error=f"{type(err).__name__}: {err}")], as_of)


def _finish(wh: Warehouse, job: str, start: float, as_of: str) -> None:
    """Marks a run complete, so a later full refresh does not resume it."""
    wh.append_log([LogEntry("run", job, None, None, "done", round(time.perf_counter() - start, 3))], as_of)


# --- bronze -----------------------------------------------------------------------

def load_bronze_into(wh: Warehouse, sources: SourceTables, as_of: str = DEFAULT_AS_OF) -> list[LogEntry]:
    """Loads the six raw extracts unchanged into bronze; over-width rows go to a reject table.

    Rows that fit their widths and those that don't are written one after the
    other. One job for both would have to sort all rows by where they go. Rows
    read = rows written + rows rejected, both counted from the written files.
    """
    wh.create_layers()
    entries: list[LogEntry] = []
    rejects: list[LogEntry] = []
    for table in SOURCE_TABLES:
        start = time.perf_counter()
        try:
            schema = SOURCE_SCHEMAS[table]
            path = wh.location("bronze", table)
            rows, too_wide = sources.table(table), over_width(schema)
            written_path, rejected_path = f"{path}/over_width=false", f"{path}/over_width=true"
            rows.where(~too_wide).write.mode("overwrite").parquet(written_path)
            rows.where(too_wide).write.mode("overwrite").parquet(rejected_path)
            written, rejected = (wh.spark.read.schema(schema).parquet(part).count() for part in (written_path, rejected_path))
        except Exception as err:
            _fail(wh, "bronze", table, start, err, as_of)
            raise
        seconds = round(time.perf_counter() - start, 3)
        entries.append(LogEntry("bronze", table, written_path, written, "ok", seconds, rows_read=written + rejected, rows_rejected=rejected))
        rejects.append(LogEntry("quarantine", f"{table}_over_width", rejected_path, rejected, "ok", 0.0))
    wh.publish(entries + rejects, as_of)
    return entries


def _layer_rows(wh: Warehouse, layer: str, columns: list[str]) -> DataFrame:
    return wh.run_entries(wh.run_id).where(F.col("layer") == layer).select(*columns)


def load_bronze(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loads the raw extracts into typed bronze tables; returns rows read, rejected and written per table."""
    wh = warehouse_for(spark, source_dir, root)
    start = time.perf_counter()
    load_bronze_into(wh, SourceTables(spark, source_dir), as_of)
    _finish(wh, "load_bronze", start, as_of)
    return _layer_rows(wh, "bronze", ["table_name", "rows_read", "rows_rejected", "rows_written", "status"])


# --- silver -----------------------------------------------------------------------

def load_silver_into(wh: Warehouse, silver: SilverTables, as_of: str = DEFAULT_AS_OF) -> list[LogEntry]:
    """Writes the six silver tables, named after their sources, and publishes them together."""
    wh.create_layers()
    entries: list[LogEntry] = []
    for table in SOURCE_TABLES:
        start = time.perf_counter()
        try:
            entries.append(wh.write_timed(silver.table(table), "silver", table))
        except Exception as err:
            _fail(wh, "silver", table, start, err, as_of)
            raise
    wh.publish(entries, as_of)
    return entries


def load_silver(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Builds and stores the six silver tables; returns rows written per table."""
    wh = warehouse_for(spark, source_dir, root)
    start = time.perf_counter()
    load_silver_into(wh, SilverTables(SourceTables(spark, source_dir), as_of), as_of)
    _finish(wh, "load_silver", start, as_of)
    return _layer_rows(wh, "silver", ["table_name", "rows_written", "status"])


# --- gold ---------------------------------------------------------------------------

@dataclass
class StoredSilver:
    """Silver tables as stored by a load, with the attribute names the gold builders use."""

    customers: DataFrame
    products: DataFrame
    sales: DataFrame
    demographics: DataFrame
    locations: DataFrame
    categories: DataFrame

    @classmethod
    def read(cls, wh: Warehouse) -> "StoredSilver":
        return cls(*[wh.table("silver", name) for name in SOURCE_TABLES])


def build_gold_into(wh: Warehouse, silver, as_of: str = DEFAULT_AS_OF) -> list[LogEntry]:
    """Materialises the dimensions, then the fact from the stored dimensions.

    Reading the keys back from the written dimensions guarantees that the
    fact's surrogate keys are the stored ones.
    """
    wh.create_layers()
    entries: list[LogEntry] = []
    table = "dim_customers"
    start = time.perf_counter()
    try:
        entries.append(wh.write_timed(build_dim_customers(silver.customers, silver.demographics, silver.locations), "gold", table))
        table = "dim_products"
        entries.append(wh.write_timed(build_dim_products(silver.products, silver.categories), "gold", table))
        table = "fact_sales"
        dim_customers = wh.spark.read.parquet(entries[0].location)
        dim_products = wh.spark.read.parquet(entries[1].location)
        fact = join_sales_to_dimensions(silver.sales, dim_products, dim_customers, spread=True).select(*FACT_COLUMNS)
        entries.append(wh.write_timed(fact, "gold", table))
    except Exception as err:
        _fail(wh, "gold", table, start, err, as_of)
        raise
    wh.publish(entries, as_of)
    return entries


def build_gold(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Materialises the star schema from one silver snapshot; returns rows written per table."""
    wh = warehouse_for(spark, source_dir, root)
    start = time.perf_counter()
    build_gold_into(wh, SilverTables(SourceTables(spark, source_dir), as_of), as_of)
    _finish(wh, "build_gold", start, as_of)
    return _layer_rows(wh, "gold", ["table_name", "rows_written"])


# --- full refresh and recovery ----------------------------------------------------------

def write_customer_versions(wh: Warehouse, customers: DataFrame, sales: DataFrame) -> list[LogEntry]:
    """Writes the type 2 customer dimension, and the sales fact keyed from what was written."""
    from strata.plans.scd import customer_dimension_versions, join_customer_versions

    versions = wh.write_timed(customer_dimension_versions(customers), "gold", "scd2_dim_customers")
    fact = join_customer_versions(sales, wh.spark.read.parquet(versions.location))
    return [versions, wh.write_timed(fact, "gold", "fact_sales_scd2")]


def fact_sales_scd2(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Stores sales with the customer version valid on the order date, and that dimension; returns the fact."""
    wh = warehouse_for(spark, source_dir, root)
    start = time.perf_counter()
    sources = SourceTables(spark, source_dir)
    try:
        entries = write_customer_versions(wh, sources.customers, SilverTables(sources, as_of).sales)
    except Exception as err:
        _fail(wh, "gold", "fact_sales_scd2", start, err, as_of)
        raise
    wh.publish(entries, as_of)
    _finish(wh, "fact_sales_scd2", start, as_of)
    return spark.read.parquet(entries[-1].location)


def build_reports_into(wh: Warehouse, silver, sources: SourceTables, as_of: str = DEFAULT_AS_OF) -> list[LogEntry]:
    """Stores the reporting tables: flat sales report, monthly category revenue and
    the type 2 dimensions.

    The flat report joins silver sales to the stored dimensions, so its keys
    are those of the stored fact; the monthly aggregate is computed from the
    stored report.
    """
    from strata.plans.reports import monthly_category_revenue
    from strata.plans.scd import product_dimension_versions

    entries: list[LogEntry] = []
    start = time.perf_counter()
    table = "flat_sales_report"
    try:
        dims = {t: wh.table("gold", t) for t in ("dim_customers", "dim_products")}
        entries.append(wh.write_timed(join_sales_to_dimensions(silver.sales, dims["dim_products"], dims["dim_customers"], spread=True), "gold", table))
        table = "revenue_by_month_category"
        report = wh.spark.read.parquet(entries[0].location)
        entries.append(wh.write_timed(monthly_category_revenue(report), "gold", table))
        table = "scd2_dim_customers"
        entries += write_customer_versions(wh, sources.customers, silver.sales)
        table = "scd2_dim_products"
        entries.append(wh.write_timed(product_dimension_versions(silver.products), "gold", table))
    except Exception as err:
        _fail(wh, "gold", table, start, err, as_of)
        raise
    wh.publish(entries, as_of)
    return entries


def store_scorecard(wh: Warehouse, source_dir: str, as_of: str) -> LogEntry:
    """Checks the extracts and the stored tables and stores the scorecard, stamped with the run's as_of."""
    card = scorecard(quality_suite(wh.spark, source_dir, as_of, StoredSilver.read(wh), wh.table("gold", "fact_sales"))).withColumn("as_of", F.lit(as_of).cast("timestamp_ntz"))
    entry = wh.write_timed(card, "audit", "dq_scorecard")
    wh.publish([entry], as_of)
    return entry


def run_full_refresh(wh: Warehouse, source_dir: str, as_of: str = DEFAULT_AS_OF) -> Warehouse:
    """Bronze, silver, gold, the reporting tables and the quality checks in order,
    resuming an unfinished run.

    One refresh of a warehouse works at a time. Another waits for it, so a run
    that is resumed here has stopped.
    """
    with Lease(wh.spark, f"{wh.root}/_leases/{FULL_REFRESH}") as wh.lease:
        _refresh_layers(wh, source_dir, as_of)
    wh.lease = None
    return wh


def _refresh_layers(wh: Warehouse, source_dir: str, as_of: str) -> None:
    spark = wh.spark
    unfinished = wh.unfinished_refresh(FULL_REFRESH, source_dir, as_of)
    done = set()
    if unfinished:
        wh.run_id = unfinished
    else:
        wh.append_log([LogEntry("run", FULL_REFRESH, source_dir, None, "started", 0.0)], as_of)
    if unfinished:
        published = wh.run_entries(wh.run_id).where(F.col("status") == "ok").select("layer", "table_name").collect()
        done = {"reports" if r["table_name"] in REPORT_TABLES else r["layer"] for r in published}
    start = time.perf_counter()
    wh.create_layers()
    sources = SourceTables(spark, source_dir)
    if "bronze" not in done:
        load_bronze_into(wh, sources, as_of)
    if "silver" not in done:
        load_silver_into(wh, SilverTables(sources, as_of), as_of)
    if "gold" not in done:
        build_gold_into(wh, StoredSilver.read(wh), as_of)
    if "reports" not in done:
        build_reports_into(wh, StoredSilver.read(wh), sources, as_of)
    if "audit" not in done:
        store_scorecard(wh, source_dir, as_of)
    _finish(wh, FULL_REFRESH, start, as_of)


def warehouse_full_refresh(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Runs the whole warehouse load; returns the run's load log, one row per written table."""
    wh = run_full_refresh(warehouse_for(spark, source_dir, root), source_dir, as_of)
    log = wh.run_entries(wh.run_id).where(F.col("layer").isin(*LAYERS) & ~F.col("table_name").isin(*REPORT_TABLES) & (F.col("status") == "ok"))
    return log.select("layer", "table_name", "rows_written", "status")


def recover_failed_load(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Restores every table to its last good version and resumes an unfinished run.

    Returns the tables' state afterwards: layer, table, version location, rows
    and the run that wrote it.
    """
    wh = warehouse_for(spark, source_dir, root)
    nothing_loaded = wh.recover().isEmpty()
    if nothing_loaded or wh.unfinished_refresh(FULL_REFRESH, source_dir, as_of):
        run_full_refresh(wh, source_dir, as_of)
    return wh.current().where(F.col("layer").isin(*LAYERS)).select("layer", "table_name", "location", "rows_written", "run_id")


# --- delivered files -----------------------------------------------------------------

class RejectShareExceeded(RuntimeError):
    """More delivered lines failed parsing than the caller allows."""


def load_deliveries_into(wh: Warehouse, lines: DataFrame, max_reject_share: float | None = None,
                         as_of: str = DEFAULT_AS_OF) -> list[LogEntry]:
    """Parses delivered lines into typed bronze tables and quarantines the rejects.

    The quarantine is always stored, so rejected lines can be repaired. When
    rejects exceed ``max_reject_share`` of the content lines (neither header
    nor blank), the typed tables are not published and the load raises; the
    previous typed tables stay current.
    """
    from strata.sources import landing

    wh.create_layers()
    start = time.perf_counter()
    try:
        rejected = wh.write_timed(landing.rejects(lines), "quarantine", "landing_rejects")
        wh.publish([rejected], as_of)
        typed = [
            wh.write_timed(landing.sales_rows(lines), "bronze", "landing_sales"),
            wh.write_timed(landing.customer_rows(lines), "bronze", "landing_customers"),
        ]
    except Exception as err:
        _fail(wh, "bronze", "landing", start, err, as_of)
        raise
    content = rejected.rows_written + sum(e.rows_written for e in typed)
    share = rejected.rows_written / content if content else 0.0
    if max_reject_share is not None and share > max_reject_share:
        err = RejectShareExceeded(f"{rejected.rows_written} of {content} delivered lines rejected ({share:.2%}), above {max_reject_share:.2%}")
        _fail(wh, "bronze", "landing", start, err, as_of)
        raise err
    wh.publish(typed, as_of)
    return [rejected, *typed]


def load_deliveries(spark: SparkSession, source_dir: str, root: str | None = None,
                    max_reject_share: float | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loads delivered CSV lines into typed tables and the quarantine; returns the load log."""
    from strata.sources.raw import read_landing

    wh = warehouse_for(spark, source_dir, root)
    start = time.perf_counter()
    load_deliveries_into(wh, read_landing(spark, source_dir), max_reject_share, as_of)
    _finish(wh, "load_deliveries", start, as_of)
    return wh.run_entries(wh.run_id).where(F.col("layer") != "run").select("layer", "table_name", "rows_written", "status")


def upsert_customer_changes(spark: SparkSession, source_dir: str, root: str | None = None, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Merges every valid delivered customer change into the stored silver customers.

    The stored state starts from the base extract; each id ends with its
    newest version (changed ids updated, new ids inserted). Applying the same
    deliveries again gives the same table.
    """
    from strata.sources.raw import read_landing
    from strata.streaming.customers import CustomerMerge
    from strata.streaming.sales import QUARANTINE_SCHEMA, ensure_table

    merge = CustomerMerge(warehouse_for(spark, source_dir, root), as_of, name="upsert_customer_changes")
    customers = SourceTables(spark, source_dir).customers
    merge.initialise(customers)
    ensure_table(spark, merge.quarantine, QUARANTINE_SCHEMA)
    merge.merge_batch(read_landing(spark, source_dir), int(time.time() * 1000))
    return merge.store(customers)


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) for the jobs' returned load logs.

def _over_width_sql(table: str) -> str:
    conds = [f"coalesce(length({c}) > {w}, false)" for c, w in text_widths(SOURCE_SCHEMAS[table]).items()]
    return " OR ".join(conds)


LOAD_BRONZE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, count(*) AS rows_read, count(*) FILTER (WHERE {_over_width_sql(t)}) AS rows_rejected, "
    f"count(*) FILTER (WHERE NOT ({_over_width_sql(t)})) AS rows_written, 'ok' AS status FROM {t}"
    for t in SOURCE_TABLES
)


def _silver_counts_sql(with_status: bool) -> str:
    from strata.plans.silver import SILVER_CTES

    status = ", 'ok' AS status" if with_status else ""
    names = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
             "erp_cust_az12": "erp_cust_az12", "erp_loc_a101": "erp_loc_a101", "erp_cat_g1v2": "silver_categories"}
    body = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows_written{status} FROM {v}" for t, v in names.items())
    return f"WITH {SILVER_CTES}\n{body}"


LOAD_SILVER_SQL = _silver_counts_sql(True)


def _gold_counts_sql() -> str:
    from strata.plans.gold import GOLD_CTES

    body = "\nUNION ALL\n".join(f"SELECT '{t}' AS table_name, count(*) AS rows_written FROM {t}" for t in GOLD_TABLES)
    return f"WITH {GOLD_CTES}\n{body}"


BUILD_GOLD_SQL = _gold_counts_sql()


def _full_refresh_sql() -> str:
    from strata.plans.gold import GOLD_CTES

    bronze = "\nUNION ALL\n".join(
        f"SELECT 'bronze' AS layer, '{t}' AS table_name, count(*) FILTER (WHERE NOT ({_over_width_sql(t)})) AS rows_written, 'ok' AS status FROM {t}"
        for t in SOURCE_TABLES)
    names = {"crm_cust_info": "silver_customers", "crm_prd_info": "silver_products", "crm_sales_details": "silver_sales",
             "erp_cust_az12": "erp_cust_az12", "erp_loc_a101": "erp_loc_a101", "erp_cat_g1v2": "silver_categories"}
    silver = "\nUNION ALL\n".join(f"SELECT 'silver', '{t}', count(*), 'ok' FROM {v}" for t, v in names.items())
    gold = "\nUNION ALL\n".join(f"SELECT 'gold', '{t}', count(*), 'ok' FROM {t}" for t in GOLD_TABLES)
    return f"WITH {GOLD_CTES}\n{bronze}\nUNION ALL\n{silver}\nUNION ALL\n{gold}"


WAREHOUSE_FULL_REFRESH_SQL = _full_refresh_sql()


def _deliveries_sql() -> str:
    from strata.plans.deliveries import LANDING_PARSED_CTE

    return f"""
WITH {LANDING_PARSED_CTE},
counted AS (
  SELECT count(*) FILTER (WHERE NOT is_header AND NOT is_blank AND NOT is_valid) AS rejected,
         count(*) FILTER (WHERE source = 'sales_details' AND NOT is_header AND NOT is_blank AND is_valid) AS sales,
         count(*) FILTER (WHERE source = 'cust_info' AND NOT is_header AND NOT is_blank AND is_valid) AS customers
  FROM landing_checked)
SELECT 'quarantine' AS layer, 'landing_rejects' AS table_name, rejected AS rows_written, 'ok' AS status FROM counted
UNION ALL SELECT 'bronze', 'landing_sales', sales, 'ok' FROM counted
UNION ALL SELECT 'bronze', 'landing_customers', customers, 'ok' FROM counted"""


LOAD_DELIVERIES_SQL = _deliveries_sql()


def _upsert_sql() -> str:
    from strata.plans.deliveries import UPSERT_CUSTOMER_CHANGES_SQL

    return UPSERT_CUSTOMER_CHANGES_SQL


UPSERT_CUSTOMER_CHANGES_SQL = _upsert_sql()


def _fact_sales_scd2_sql() -> str:
    from strata.plans.scd import SCD2_DIM_CUSTOMERS_SQL
    from strata.plans.silver import SILVER_SALES_CTE

    return f"""
WITH {SILVER_SALES_CTE}, versions AS ({SCD2_DIM_CUSTOMERS_SQL})
SELECT sls_ord_num AS sales_order_number, sls_prd_key AS product_key, sls_cust_id AS customer_id, sls_order_dt AS order_date,
       sls_sales AS sales_amount, sls_quantity AS quantity, sls_price AS price,
       customer_version_key, cst_material_status AS marital_status, cst_gndr AS gender
FROM silver_sales LEFT JOIN versions
  ON cst_id = sls_cust_id AND sls_order_dt BETWEEN valid_from AND coalesce(valid_to, DATE '9999-12-31')"""


FACT_SALES_SCD2_SQL = _fact_sales_scd2_sql()
