"""Loads of the six source extracts from CSV files.

A file ``<table>.csv``, or a folder of that name, holds one row per line:
fields in table order between commas, with no quoting. Lines end at LF, with
an optional CR before it. Empty lines and lines that repeat the column names
are skipped. Lines that do not parse are stored with the reason.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.plans.jobs import RejectShareExceeded, _fail, _finish, _layer_rows, warehouse_for
from strata.plans.silver import DEFAULT_AS_OF
from strata.sources import landing
from strata.sources.schemas import SOURCE_SCHEMAS, text_widths
from strata.sources.warehouse import LogEntry

_KINDS = {T.StringType(): "text", T.IntegerType(): "int", T.LongType(): "long", T.DateType(): "date"}


def parse_extract(lines: DataFrame, schema: T.StructType) -> DataFrame:
    """Typed columns of each ``line``, and the ``reason`` if it does not parse."""
    widths = text_widths(schema)
    fields = tuple(landing.Field(f.name, _KINDS[f.dataType], widths.get(f.name)) for f in schema.fields)
    split = landing.split_lines(lines).where((F.col("_text") != "") & (F.lower("_text") != ",".join(schema.names).lower()))
    return split.select("line", landing.reason_expr(fields, quotes=True).alias("reason"), *landing.typed_columns(fields))


def load_csv_extracts(spark: SparkSession, csv_dir: str, root: str | None = None, max_reject_share: float | None = None,
                      as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Loads the extracts' CSV files into typed bronze tables and a reject table for each.

    All tables become current together. If a table cannot be read, or more
    than ``max_reject_share`` of its lines are rejected, the load raises and
    the previous tables stay. Returns rows read, rejected and written per table.
    """
    wh = warehouse_for(spark, csv_dir, root)
    wh.create_layers()
    begin = time.perf_counter()
    entries, rejects = [], []
    for table, schema in SOURCE_SCHEMAS.items():
        start = time.perf_counter()
        try:
            lines = spark.read.option("lineSep", "\n").text(f"{csv_dir.rstrip('/')}/{table}.csv").withColumnRenamed("value", "line")
            parsed = parse_extract(lines, schema)
            rejected = wh.write_timed(landing.keep_where(parsed, F.col("reason").isNotNull(), ["line", "reason"]), "quarantine", f"{table}_csv")
            path, written = wh.write(landing.keep_where(parsed, F.col("reason").isNull(), schema.names), "bronze", table)
            read = written + rejected.rows_written
            if max_reject_share is not None and rejected.rows_written > max_reject_share * read:
                raise RejectShareExceeded(f"{rejected.rows_written} of {read} lines of {table} rejected, above {max_reject_share:.2%}")
        except Exception as err:
            _fail(wh, "bronze", table, start, err, as_of)
            raise
        seconds = round(time.perf_counter() - start, 3)
        entries.append(LogEntry("bronze", table, path, written, "ok", seconds, rows_read=read, rows_rejected=rejected.rows_written))
        rejects.append(rejected)
    wh.publish(entries + rejects, as_of)
    _finish(wh, "load_csv_extracts", begin, as_of)
    return _layer_rows(wh, "bronze", ["table_name", "rows_read", "rows_rejected", "rows_written", "status"])
