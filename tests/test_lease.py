"""Leases of jobs, and the load log as it grows."""

import threading
import time

import pytest

from strata.plans import jobs
from strata.sources import warehouse
from strata.sources.lease import Lease, LeaseLost
from strata.sources.warehouse import LogEntry, Warehouse
from tests.conftest import data_dir


def test_one_holder_at_a_time(spark, tmp_path):
    working, most = [], []

    def work():
        with Lease(spark, str(tmp_path / "lease"), seconds=12) as lease:
            working.append(1)
            most.append(len(working))
            time.sleep(0.5)
            lease.require()
            working.pop()

    runs = [threading.Thread(target=work) for _ in range(3)]
    for run in runs:
        run.start()
    for run in runs:
        run.join()
    assert most == [1, 1, 1]


def test_lease_is_renewed_while_its_holder_works(spark, tmp_path):
    with Lease(spark, str(tmp_path / "lease"), seconds=3) as lease:
        time.sleep(4)
        lease.require()
        assert not Lease(spark, str(tmp_path / "lease"), seconds=3)._claim()


def test_expired_lease_passes_on(spark, tmp_path):
    stopped = Lease(spark, str(tmp_path / "lease"), seconds=3)
    assert stopped._claim()
    # Its holder stops here: nothing renews the lease.
    with Lease(spark, str(tmp_path / "lease"), seconds=3) as lease:
        lease.require()
        with pytest.raises(LeaseLost):
            stopped.require()


def test_two_refreshes_at_once_leave_whole_tables(spark, tmp_path):
    source, root = data_dir("sf0.001"), str(tmp_path / "wh")
    logs = []
    runs = [threading.Thread(target=lambda: logs.append(jobs.warehouse_full_refresh(spark, source, root=root).collect())) for _ in range(2)]
    for run in runs:
        run.start()
    for run in runs:
        run.join()
    assert len(logs) == 2 and sorted(logs[0]) == sorted(logs[1]) and len(logs[0]) == 15
    wh = Warehouse(spark, root)
    done = wh.log().where("layer = 'run' AND status = 'done'").select("run_id").collect()
    assert len({r.run_id for r in done}) == 2
    for r in wh.current().where("layer IN ('bronze', 'silver', 'gold')").collect():
        assert spark.read.parquet(r.location).count() == r.rows_written


def test_long_load_logs_are_read_from_few_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "UNFOLDED_ENTRIES", 4)
    wh = Warehouse(spark, str(tmp_path / "wh"), register_tables=False)
    for k in range(23):
        wh.publish([LogEntry("silver", f"t{k % 3}", f"version {k}", k, "ok", 0.0)])
        assert wh.log().count() == k + 1
        assert len(wh.log().inputFiles()) <= 6
    assert {r.table_name: r.location for r in wh.current().collect()} == {"t1": "version 22", "t0": "version 21", "t2": "version 20"}


def test_entries_that_a_fold_left_out_are_read(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(warehouse, "UNFOLDED_ENTRIES", 100)
    wh = Warehouse(spark, str(tmp_path / "wh"), register_tables=False)
    for k in range(4):
        wh.publish([LogEntry("silver", f"t{k}", "here", k, "ok", 0.0)])
    _, entries = wh._log_parts()
    # Two runs fold at the same time, and each has seen other entries.
    wh._fold_log(None, entries[:2])
    wh._fold_log(None, entries[1:3])
    assert sorted(r.table_name for r in wh.log().collect()) == ["t0", "t1", "t2", "t3"]
