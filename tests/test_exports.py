"""Monthly CSV files: what they hold, and which of them a new delivery rewrites."""

import datetime as dt
from strata.plans import exports
from strata.sources.warehouse import Warehouse


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_texts_come_back_as_they_were(spark, tmp_path):
    # Made up for the test: spaces, quotes, separators, line breaks, empty and missing texts.
    texts = [" a ", "", None, 'say "x", y', "two\nlines", "\\", "\t", '""', "é,"]
    day = dt.date(2026, 1, 2)
    lines = spark.createDataFrame([(x, y, None, day, None, day, 1, None, 2) for x in texts for y in texts[:3]],
                                  "sls_ord_num string, sls_prd_key string, sls_cust_id long, sls_order_dt date, sls_ship_dt date, sls_due_dt date, sls_sales int, sls_quantity int, sls_price int")
    wh = Warehouse(spark, str(tmp_path / "wh"), register_tables=False)
    exports.export_months(wh, lines)
    assert _rows(exports.exported(wh, lines.schema)) == _rows(lines)
