"""Fixed schemas of the six raw extracts and of the landing lines.

Every column is nullable and nothing is ever inferred: a source that drifts
from these schemas fails at read time instead of silently changing types.
Text columns carry their declared warehouse width (in characters) as field
metadata under ``"width"``; bronze loads quarantine values wider than that.
"""

from __future__ import annotations

from pyspark.sql import types as T

WIDTH_KEY = "width"


def _text(name: str, width: int) -> T.StructField:
    return T.StructField(name, T.StringType(), True, {WIDTH_KEY: width})


def _field(name: str, dtype: T.DataType) -> T.StructField:
    return T.StructField(name, dtype, True)


# Declared text widths: order number and product key of a sales line 25,
# gender and country codes 20, every other text column 50.
CRM_CUST_INFO = T.StructType([
    _field("cst_id", T.LongType()),
    _text("cst_key", 50),
    _text("cst_firstname", 50),
    _text("cst_lastname", 50),
    _text("cst_material_status", 50),
    _text("cst_gndr", 50),
    _field("cst_create_date", T.DateType()),
])

CRM_PRD_INFO = T.StructType([
    _field("prd_id", T.LongType()),
    _text("prd_key", 50),
    _text("prd_nm", 50),
    _field("prd_cost", T.IntegerType()),
    _text("prd_line", 50),
    _field("prd_start_dt", T.DateType()),
    _field("prd_end_dt", T.DateType()),
])

CRM_SALES_DETAILS = T.StructType([
    _text("sls_ord_num", 25),
    _text("sls_prd_key", 25),
    _field("sls_cust_id", T.LongType()),
    _field("sls_order_dt", T.IntegerType()),
    _field("sls_ship_dt", T.IntegerType()),
    _field("sls_due_dt", T.IntegerType()),
    _field("sls_sales", T.IntegerType()),
    _field("sls_quantity", T.IntegerType()),
    _field("sls_price", T.IntegerType()),
])

ERP_CUST_AZ12 = T.StructType([
    _text("cid", 50),
    _field("bdate", T.DateType()),
    _text("gen", 20),
])

ERP_LOC_A101 = T.StructType([
    _text("cid", 50),
    _text("cntry", 20),
])

ERP_CAT_G1V2 = T.StructType([
    _text("id", 50),
    _text("cat", 50),
    _text("subcat", 50),
    _text("maintenance", 50),
])

LANDING_CSV_LINES = T.StructType([
    _field("file_name", T.StringType()),
    _field("line_no", T.LongType()),
    _field("line", T.StringType()),
    _field("arrived_at", T.TimestampNTZType()),
])

# The six raw extracts in load order.
SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "crm_cust_info": CRM_CUST_INFO,
    "crm_prd_info": CRM_PRD_INFO,
    "crm_sales_details": CRM_SALES_DETAILS,
    "erp_cust_az12": ERP_CUST_AZ12,
    "erp_loc_a101": ERP_LOC_A101,
    "erp_cat_g1v2": ERP_CAT_G1V2,
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)


def text_widths(schema: T.StructType) -> dict[str, int]:
    """Declared width of every text column of ``schema``."""
    return {f.name: f.metadata[WIDTH_KEY] for f in schema.fields if WIDTH_KEY in f.metadata}
