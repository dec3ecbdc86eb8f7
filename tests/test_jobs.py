"""Warehouse jobs: reloads, failures, stopped runs and recovery."""

import os

import pytest
from pyspark.sql import functions as F

from strata.plans import extracts, gold, jobs, views
from strata.sources.raw import SourceTables
from strata.sources.warehouse import LogEntry, Warehouse
from tests.conftest import data_dir


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_reloading_silver_reproduces_identical_tables(spark, tmp_path):
    source = data_dir("sf0.001")
    root = str(tmp_path / "wh")
    jobs.load_silver(spark, source, root=root)
    first = Warehouse(spark, root).table("silver", "crm_cust_info")
    snapshot = _rows(first)
    jobs.load_silver(spark, source, root=root)
    assert _rows(Warehouse(spark, root).table("silver", "crm_cust_info")) == snapshot


class FailingSources(SourceTables):
    """Raw tables whose sales extract cannot be read."""

    def table(self, name):
        if name == "crm_sales_details":
            raise OSError("sales extract unreadable")
        return super().table(name)


def test_failed_load_keeps_the_previous_tables(spark, tmp_path):
    source = data_dir("sf0.001")
    root = str(tmp_path / "wh")
    jobs.load_bronze(spark, source, root=root)
    before = Warehouse(spark, root).current().select("layer", "table_name", "location").collect()
    wh = Warehouse(spark, root)
    with pytest.raises(OSError):
        jobs.load_bronze_into(wh, FailingSources(spark, source))
    after = Warehouse(spark, root).current().select("layer", "table_name", "location").collect()
    assert sorted(before) == sorted(after)
    failed = wh.log().where(F.col("status") == "failed").collect()
    assert [(r.layer, r.table_name) for r in failed] == [("bronze", "crm_sales_details")]
    assert "unreadable" in failed[0].error


def test_bronze_quarantines_over_width_rows(spark, tmp_path):
    source = data_dir("odd")
    out = {r.table_name: r for r in jobs.load_bronze(spark, source, root=str(tmp_path / "wh")).collect()}
    assert all(r.rows_read == r.rows_written + r.rows_rejected for r in out.values())
    raw = SourceTables(spark, source)
    for name, r in out.items():
        assert r.rows_read == raw.table(name).count()


def test_delivery_load_fails_above_the_reject_share_and_keeps_the_quarantine(spark, tmp_path):
    source = data_dir("odd")
    root = str(tmp_path / "wh")
    with pytest.raises(jobs.RejectShareExceeded):
        jobs.load_deliveries(spark, source, root=root, max_reject_share=0.0)
    wh = Warehouse(spark, root)
    assert wh.current_location("bronze", "landing_sales") is None
    assert wh.table("quarantine", "landing_rejects").count() > 0
    log = {r.table_name: r.rows_written for r in jobs.load_deliveries(spark, source, root=root, max_reject_share=0.5).collect()}
    assert set(log) == {"landing_rejects", "landing_sales", "landing_customers"}


def test_simultaneous_publishes_keep_every_entry(spark, tmp_path):
    from concurrent.futures import ThreadPoolExecutor

    def publish(k):
        Warehouse(spark, str(tmp_path), register_tables=False).publish([LogEntry("stream", f"t{k}", "x", 1, "ok", 0.0)])

    with ThreadPoolExecutor(4) as pool:
        list(pool.map(publish, range(12)))
    assert Warehouse(spark, str(tmp_path)).log().count() == 12


def test_refresh_does_not_adopt_another_job(spark, tmp_path):
    source = data_dir("sf0.001")
    root = str(tmp_path / "wh")
    other = Warehouse(spark, root)
    jobs.load_bronze_into(other, SourceTables(spark, source))
    log = jobs.warehouse_full_refresh(spark, source, root=root)
    assert log.count() == 15
    assert Warehouse(spark, root).run_entries(other.run_id).where("layer != 'bronze'").where("status = 'ok' AND layer IN ('silver', 'gold')").count() == 0


def test_upsert_stores_silver_customers_and_reads_a_changed_extract(spark, tmp_path):
    root, source = str(tmp_path / "wh"), data_dir("sf0.001")
    before = jobs.upsert_customer_changes(spark, source, root=root).count()
    changed = tmp_path / "changed"
    customers = spark.read.parquet(f"{source}/crm_cust_info.parquet")
    new = customers.limit(1).selectExpr("CAST(99999999 AS BIGINT) AS cst_id", *customers.columns[1:])
    customers.unionByName(new).write.parquet(str(changed / "crm_cust_info.parquet"))
    spark.read.parquet(f"{source}/landing_csv_lines.parquet").write.parquet(str(changed / "landing_csv_lines.parquet"))
    after = jobs.upsert_customer_changes(spark, str(changed), root=root)
    assert after.count() == before + 1 == Warehouse(spark, root).table("silver", "crm_cust_info").count()


def test_gold_views_follow_silver(spark, tmp_path):
    source, root = data_dir("odd"), str(tmp_path / "wh")
    published = {r.view_name: r for r in views.publish_gold_views(spark, source, root=root).collect()}
    for name in jobs.GOLD_TABLES:
        want = getattr(gold, name)(spark, source)
        assert published[name].column_names == ",".join(want.columns)
        assert _rows(spark.table(f"gold_views.{name}")) == _rows(want)
    # Another silver load shows in the views without publishing them again.
    jobs.load_silver(spark, data_dir("sf0.001"), root=root)
    assert _rows(spark.table("gold_views.fact_sales")) == _rows(gold.fact_sales(spark, data_dir("sf0.001")))


def test_csv_extracts_load_valid_lines_and_keep_the_others(spark, tmp_path):
    files = {
        "crm_cust_info": 'cst_id,cst_key,cst_firstname,cst_lastname,cst_material_status,cst_gndr,cst_create_date\n1,a, "x",,M,F,2020-02-29\r\n\n2,a,b,c,M,F,2021-02-29\n',
        "crm_prd_info": "1,k,n,-5,M,2020-01-01,\n1,k,n,5000000000,M,2020-01-01,\n",
        "crm_sales_details": "o,p,1,20200101,0,0,1,1,1\no,p,1\n",
        "erp_cust_az12": "CID,BDATE,GEN\n",
        "erp_loc_a101": f"x,{'y' * 20}\nx,{'y' * 21}\n \n",
        "erp_cat_g1v2": "a,b,c,d",
    }
    for table, content in files.items():
        (tmp_path / f"{table}.csv").write_bytes(content.encode())
    root = str(tmp_path / "wh")
    got = [tuple(r)[1:4] for r in extracts.load_csv_extracts(spark, str(tmp_path), root=root).orderBy("table_name").collect()]
    assert got == [(2, 1, 1), (2, 1, 1), (2, 1, 1), (1, 0, 1), (0, 0, 0), (3, 2, 1)]
    wh = Warehouse(spark, root)
    assert [tuple(r)[:4] for r in wh.table("bronze", "crm_cust_info").collect()] == [(1, "a", ' "x"', None)]
    assert {r.line for r in wh.table("quarantine", "erp_loc_a101_csv").collect()} == {f"x,{'y' * 21}", " "}
    with pytest.raises(jobs.RejectShareExceeded):
        extracts.load_csv_extracts(spark, str(tmp_path), root=root, max_reject_share=0.1)
    assert wh.table("bronze", "crm_cust_info").count() == 1


def test_tables_and_views_by_name_show_the_newest_rows(spark, tmp_path):
    # All jobs use their default folders.
    source, staged = data_dir("odd"), tmp_path / "source"
    staged.mkdir()
    for name in os.listdir(source):
        if name.startswith(("erp_", "crm_", "landing_")) and name != "crm_cust_info.parquet":
            os.symlink(f"{source}/{name}", staged / name)
    customers = spark.read.parquet(f"{source}/crm_cust_info.parquet")
    customers.where("cst_id % 2 = 0").write.parquet(str(staged / "crm_cust_info.parquet"))

    def shown() -> tuple[int, int]:
        return spark.table("silver.crm_cust_info").count(), spark.table("gold_views.dim_customers").select("customer_id").distinct().count()

    views.publish_gold_views(spark, str(staged))
    first = shown()
    customers.where("cst_id % 2 = 1").write.mode("append").parquet(str(staged / "crm_cust_info.parquet"))
    jobs.load_silver(spark, str(staged))
    loaded = shown()
    assert first[0] == first[1] < loaded[0] == loaded[1]
    merged = jobs.upsert_customer_changes(spark, str(staged)).count()
    assert merged > loaded[0] and shown() == (merged, merged)
    views.publish_gold_views(spark, str(staged))
    assert shown() == (merged, merged)
