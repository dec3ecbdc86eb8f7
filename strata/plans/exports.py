"""Files for tools outside the warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.operators.changes import added
from strata.plans.deliveries import sales_increment
from strata.plans.monthly import LINE_COLUMNS, MonthlyTable, month_fingerprints, month_of
from strata.plans.silver import silver_tables
from strata.sources.warehouse import Warehouse, default_root

# Spaces count, line breaks can be part of a text, and an empty text is written as "" but NULL as nothing.
CSV = {"header": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "multiLine": "true", "escape": '"'}

# Spark's reader takes both for NULL unless it gives quoted nothing another value; no text has this one.
_EMPTY = "\x00"


def sales_files(wh: Warehouse) -> MonthlyTable:
    """The exported sales: CSV files with headers, in a folder for each order month."""
    return MonthlyTable(wh, "export", "sales", "sls_order_dt", "csv", CSV)


def export_months(wh: Warehouse, sales: DataFrame, now: DataFrame | None = None) -> None:
    """Brings the files up to date with ``sales``; files of months that have not changed stay as they are.

    ``now`` has the months' fingerprints, if they are known.
    """
    files, lines = sales_files(wh), sales.select(*LINE_COLUMNS)
    now = month_fingerprints(lines) if now is None else now
    months = files.changed(now)
    if months != []:
        changed = lines if months is None else lines.where(month_of("sls_order_dt").isin(months))
        wh.publish(files.write(changed, now, months))


def exported(wh: Warehouse, schema: T.StructType) -> DataFrame:
    """What the current files hold."""
    folders = [r.folder for r in sales_files(wh).months().select("folder").collect()]
    rows = wh.spark.read.options(**CSV, emptyValue=_EMPTY).schema(T.StructType([schema[c] for c in LINE_COLUMNS])).csv(folders)
    return rows.withColumns({c: F.when(F.col(c) != _EMPTY, F.col(c)).when(F.col(c) == _EMPTY, "") for c, kind in rows.dtypes if kind == "string"})


def export_sales_by_month(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Exports cleaned sales as monthly CSV files, then adds all delivered lines to their months.

    Returns one row per order month: its rows in the extract and now, its
    revenue now, and whether deliveries touched it. The load log lists the
    current files' folders, so a month that is being written is never read.
    """
    base = root or f"{default_root(spark, source_dir)}/export_sales_by_month"
    extracted, delivered = silver_tables(spark, source_dir).sales, sales_increment(spark, source_dir)
    known = month_fingerprints(extracted)
    if sales_files(Warehouse(spark, base, register_tables=False)).months() is None:
        export_months(Warehouse(spark, base, register_tables=False), extracted, known)
    wh = Warehouse(spark, base, register_tables=False)
    lines = extracted.select(*LINE_COLUMNS).unionByName(delivered.select(*LINE_COLUMNS))
    export_months(wh, lines, added(known, month_fingerprints(delivered)))
    month = F.trunc("sls_order_dt", "month").alias("order_month")
    now = exported(wh, extracted.schema).groupBy(month).agg(F.count(F.lit(1)).alias("total_rows"), F.sum("sls_sales").alias("sales_amount"))
    new = delivered.groupBy(month.alias("month")).agg(F.count(F.lit(1)).alias("added"))
    added_rows = F.coalesce("added", F.lit(0))
    return now.join(new, F.col("order_month").eqNullSafe(F.col("month")), "left").select(
        "order_month", (F.col("total_rows") - added_rows).alias("extract_rows"), "total_rows", "sales_amount", (added_rows > 0).alias("rewritten"))
