"""Column profiles of the raw tables: exact and sketch-based.

``column_profile`` is exact: every row is unpivoted to (column, value) pairs
and grouped, so repeated values collapse map-side before the shuffle.
``approx_column_cardinality`` is the cheap per-load variant: one pass per
table with one mergeable HLL sketch per column and no shuffle of values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.raw import SourceTables
from strata.sources.schemas import SOURCE_TABLES

SKETCH_LG_K = 14


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def profile_columns(df: DataFrame, table_name: str) -> DataFrame:
    """Nulls, blanks, exact distinct values and text lengths of every column of ``df``."""
    text_cols = {f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"), F.lit(c in text_cols).alias("is_text"))
        for c in df.columns
    ])
    per_value = (
        df.select(F.explode(pairs).alias("_p")).select("_p.*")
        .groupBy("column_name", "value", "is_text").agg(F.count(F.lit(1)).alias("_n"))
    )
    is_text = F.col("is_text")
    value = F.col("value")
    text_len = F.when(is_text, F.length(value))
    per_col = per_value.groupBy("column_name", "is_text").agg(
        F.sum("_n").cast("long").alias("total_rows"),
        F.coalesce(F.sum(F.when(value.isNull(), F.col("_n"))), F.lit(0)).cast("long").alias("nulls"),
        F.coalesce(F.sum(F.when(value.isNotNull() & (F.trim(value) == ""), F.col("_n"))), F.lit(0)).cast("long").alias("_blanks"),
        F.count(value).alias("distinct_values"),
        F.min(text_len).cast("int").alias("min_length"),
        F.max(text_len).cast("int").alias("max_length"),
    )
    # Columns of a table without rows appear too.
    columns = df.sparkSession.createDataFrame([(c, c in text_cols) for c in df.columns], "column_name string, is_text boolean")
    count = lambda c: F.coalesce(F.col(c), F.lit(0)).alias(c)
    return columns.join(per_col.drop("is_text"), "column_name", "left").select(
        F.lit(table_name).alias("table_name"), "column_name", count("total_rows"), count("nulls"),
        F.when(is_text, count("_blanks")).alias("blanks"), count("distinct_values"), "min_length", "max_length",
    )


def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile of every column of the six raw tables."""
    src = SourceTables(spark, source_dir)
    return _union([profile_columns(src.table(t), t) for t in SOURCE_TABLES])


def _sketchable(df: DataFrame, name: str) -> F.Column:
    """A value the HLL sketch accepts, injective on the column's values.

    Text gets a one-character prefix because the sketch ignores empty strings;
    dates become day numbers.
    """
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.StringType):
        return F.concat(F.lit("#"), c)
    if isinstance(dtype, T.DateType):
        return F.unix_date(c)
    if isinstance(dtype, (T.IntegerType, T.LongType)):
        return c
    return F.concat(F.lit("#"), c.cast("string"))


def approx_cardinality(df: DataFrame, table_name: str, lg_k: int = SKETCH_LG_K) -> DataFrame:
    """Approximate distinct non-NULL values of every column, one pass over ``df``."""
    sketches = df.agg(*[
        F.hll_sketch_estimate(F.hll_sketch_agg(_sketchable(df, c), lg_k)).alias(c) for c in df.columns
    ])
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("approx_distinct")) for c in df.columns])
    return sketches.select(F.explode(pairs).alias("_p")).select(F.lit(table_name).alias("table_name"), "_p.*")


def approx_column_cardinality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate distinct-value counts per column of the raw tables."""
    src = SourceTables(spark, source_dir)
    return _union([approx_cardinality(src.table(t), t) for t in SOURCE_TABLES])


# ---------------------------------------------------------------------------
# The same results stated in plain SQL (DuckDB dialect) for the exact profile.

def _profile_sql(table: str, schema: T.StructType) -> str:
    parts = []
    for f in schema.fields:
        c = f.name
        if isinstance(f.dataType, T.StringType):
            blanks = f"count(*) FILTER (WHERE {c} IS NOT NULL AND trim({c}, ' ') = '')"
            lengths = f"CAST(min(length({c})) AS INTEGER) AS min_length, CAST(max(length({c})) AS INTEGER) AS max_length"
        else:
            blanks = "CAST(NULL AS BIGINT)"
            lengths = "CAST(NULL AS INTEGER) AS min_length, CAST(NULL AS INTEGER) AS max_length"
        parts.append(
            f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) AS total_rows, "
            f"count(*) - count({c}) AS nulls, {blanks} AS blanks, count(DISTINCT {c}) AS distinct_values, {lengths} FROM {table}"
        )
    return "\nUNION ALL\n".join(parts)


def _column_profile_sql() -> str:
    from strata.sources.schemas import SOURCE_SCHEMAS

    body = "\nUNION ALL\n".join(_profile_sql(t, SOURCE_SCHEMAS[t]) for t in SOURCE_TABLES)
    return f"SELECT table_name, column_name, total_rows, nulls, blanks, distinct_values, min_length, max_length FROM (\n{body}\n) p"


COLUMN_PROFILE_SQL = _column_profile_sql()
