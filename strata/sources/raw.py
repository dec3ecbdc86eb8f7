"""Readers for the raw extracts.

A source directory holds one Parquet dataset per raw table
(``<dir>/<table>.parquet``). Reads always use the fixed schemas so that
column pruning and filter pushdown reach the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.sources.schemas import LANDING_CSV_LINES, SOURCE_SCHEMAS


def table_path(source_dir: str, table: str) -> str:
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def read_source(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """One raw extract, read with its fixed schema."""
    schema = SOURCE_SCHEMAS[table]
    return spark.read.schema(schema).parquet(table_path(source_dir, table))


def read_landing(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw lines of the delivered CSV files."""
    return spark.read.schema(LANDING_CSV_LINES).parquet(table_path(source_dir, "landing_csv_lines"))


class SourceTables:
    """The six raw extracts of one source directory, read lazily."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir

    def table(self, name: str) -> DataFrame:
        return read_source(self.spark, self.source_dir, name)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("crm_cust_info")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("crm_prd_info")

    @cached_property
    def sales(self) -> DataFrame:
        return self.table("crm_sales_details")

    @cached_property
    def demographics(self) -> DataFrame:
        return self.table("erp_cust_az12")

    @cached_property
    def locations(self) -> DataFrame:
        return self.table("erp_loc_a101")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("erp_cat_g1v2")

    @cached_property
    def landing(self) -> DataFrame:
        return read_landing(self.spark, self.source_dir)
