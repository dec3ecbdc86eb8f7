"""Warehouse storage: layer namespaces, versioned tables and the load log.

Every write goes to a new directory (``<root>/<layer>/<table>/run=<run_id>``);
a table is repointed only after all tables of its layer were written, by one
append to the load log. Readers and recovery take the location of each
table's latest successful log entry, so a failed or stopped load never
exposes a partial table and the previous version stays in place.

The load log is a folder of small Parquet tables: each publish writes one of
its own with that layer's entries, so it is committed whole or not at all, and
jobs that publish at the same time do not touch each other's files. Every so
often a publish also folds the entries so far into one table, so that readers
open a few files however long the log is. Old table versions are kept;
retention is left to the operator.

A table can also be stored by month (see ``strata.plans.monthly``). Its
location then names one folder a line, and versions share the folders of
months that did not change.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.sources.lease import Lease

LAYERS = ("bronze", "silver", "gold")
# Version of the folder layout under a default root; a new layout starts afresh
# instead of resuming tables or stream state written by an older one.
LAYOUT_VERSION = "v3"
# Readers of the load log open at most about this many files besides the folded entries.
UNFOLDED_ENTRIES = 20

LOAD_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("location", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("seconds", T.DoubleType()),
    T.StructField("error", T.StringType()),
    T.StructField("as_of", T.TimestampNTZType()),
    T.StructField("logged_at", T.TimestampNTZType()),
])
# Folded entries know the folder that they were written to.
FOLDED_LOG_SCHEMA = T.StructType([*LOAD_LOG_SCHEMA, T.StructField("entry", T.StringType())])


def default_root(spark: SparkSession, source_dir: str | None = None) -> str:
    """A warehouse root under the session's warehouse directory.

    With a ``source_dir`` the root is specific to that source, so warehouses
    built from different inputs never mix.
    """
    base = f"{spark.conf.get('spark.sql.warehouse.dir').rstrip('/')}/strata-{LAYOUT_VERSION}"
    if source_dir is None:
        return base
    tag = hashlib.sha1(source_dir.rstrip("/").encode()).hexdigest()[:12]
    return f"{base}/{tag}"


def path_exists(spark: SparkSession, path: str) -> bool:
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).exists(where)


def folders_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the folders directly in ``path``; none if there is no such folder."""
    if not path_exists(spark, path):
        return []
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    found = where.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).listStatus(where)
    return [f.getPath().getName() for f in found if f.isDirectory()]


def stored(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The Parquet files anywhere below ``path``; no rows if there is no such folder. Other errors are raised."""
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def stream_checkpoint_root(spark: SparkSession, root: str) -> str:
    """Base folder of streaming checkpoints: the session's setting, else beside the tables."""
    configured = spark.conf.get("spark.sql.streaming.checkpointLocation", None)
    return configured.rstrip("/") if configured else f"{root}/_checkpoints"


@dataclass
class LogEntry:
    layer: str
    table_name: str
    location: str | None
    rows_written: int | None
    status: str
    seconds: float
    rows_read: int | None = None
    rows_rejected: int | None = None
    error: str | None = None


@dataclass
class Warehouse:
    """A warehouse rooted at one folder shared by the cluster."""

    spark: SparkSession
    root: str
    run_id: str = field(default_factory=lambda: dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8])
    register_tables: bool = True
    lease: Lease | None = None

    @property
    def log_path(self) -> str:
        return f"{self.root}/_load_log"

    @property
    def folded_log_path(self) -> str:
        return f"{self.root}/_load_log_folded"

    def location(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}/run={self.run_id}"

    # -- namespaces ------------------------------------------------------------

    def create_layers(self) -> None:
        """Creates the bronze, silver and gold namespaces if absent."""
        for layer in LAYERS:
            self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")

    # -- writing -----------------------------------------------------------------

    def write(self, df: DataFrame, layer: str, table: str, schema: T.StructType | None = None) -> tuple[str, int]:
        """Writes ``df`` to a fresh version directory; returns (location, rows).

        Columns are written by name in ``schema`` order when given. The row
        count comes from the written files' metadata, not from a second pass.
        """
        path = self.location(layer, table)
        out = df.select(*schema.names) if schema is not None else df
        out.write.mode("overwrite").parquet(path)
        rows = self.spark.read.parquet(path).count()
        return path, rows

    def write_timed(self, df: DataFrame, layer: str, table: str, **extra) -> LogEntry:
        start = time.perf_counter()
        path, rows = self.write(df, layer, table)
        return LogEntry(layer, table, path, rows, "ok", round(time.perf_counter() - start, 3), **extra)

    # -- the load log -----------------------------------------------------------

    def append_log(self, entries: Iterable[LogEntry], as_of: str | None = None) -> None:
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        as_of_ts = dt.datetime.fromisoformat(as_of) if as_of else None
        rows = [
            (self.run_id, e.layer, e.table_name, e.location, e.rows_read, e.rows_rejected, e.rows_written,
             e.status, e.seconds, e.error, as_of_ts, now)
            for e in entries
        ]
        if rows:
            self.spark.createDataFrame(rows, LOAD_LOG_SCHEMA).coalesce(1).write.parquet(f"{self.log_path}/{uuid.uuid4().hex}")
            folded, recent = self._log_parts()
            if len(recent) > UNFOLDED_ENTRIES:
                self._fold_log(folded, recent)

    def _log_parts(self) -> tuple[DataFrame | None, list[str]]:
        """The folded entries, if any, and the folders of those that are not among them."""
        entries = set(folders_in(self.spark, self.log_path))
        complete = [f for f in folders_in(self.spark, self.folded_log_path) if path_exists(self.spark, f"{self.folded_log_path}/{f}/_SUCCESS")]
        if not complete:
            return None, sorted(entries)
        folded = self.spark.read.schema(FOLDED_LOG_SCHEMA).parquet(f"{self.folded_log_path}/{max(complete)}")
        return folded, sorted(entries - {r["entry"] for r in folded.select("entry").distinct().collect()})

    def _recent_log(self, recent: list[str]) -> DataFrame:
        return self.spark.read.schema(LOAD_LOG_SCHEMA).parquet(*[f"{self.log_path}/{entry}" for entry in recent])

    def _fold_log(self, folded: DataFrame | None, recent: list[str]) -> None:
        """Writes all entries so far as one table, named by how many folders it replaces.

        An entry counts as folded only if its rows are in that table. So one
        that is still being written, or that another fold left out, is read
        from its own folder.
        """
        rows = self._recent_log(recent).withColumn("entry", F.element_at(F.split(F.col("_metadata.file_path"), "/"), -2))
        rows = rows if folded is None else folded.unionByName(rows)
        total = len(folders_in(self.spark, self.log_path))
        rows.coalesce(1).write.parquet(f"{self.folded_log_path}/{total:012d}-{uuid.uuid4().hex}")

    def publish(self, entries: list[LogEntry], as_of: str | None = None) -> None:
        """Makes a layer's freshly written tables current, all together; a run that lost its lease may not."""
        if self.lease:
            self.lease.require()
        self.append_log(entries, as_of)
        if self.register_tables:
            for e in entries:
                if e.status == "ok" and e.location and e.layer in LAYERS and "\n" not in e.location:
                    self._register(e.layer, e.table_name, e.location)

    def _register(self, layer: str, table: str, location: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{self.root}/{layer}'")
        name = f"{layer}.{table}"
        if self.spark.catalog.tableExists(name) and self.spark.table(name).columns != self.spark.read.parquet(location).columns:
            self.spark.sql(f"DROP TABLE IF EXISTS {name}")
        # Repointing an existing table is one step, so readers always find it.
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{location}'")
        self.spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
        self.spark.catalog.refreshTable(name)

    def log(self) -> DataFrame:
        folded, recent = self._log_parts()
        if folded is None and not recent:
            return self.spark.createDataFrame([], LOAD_LOG_SCHEMA)
        parts = ([folded.drop("entry")] if folded is not None else []) + ([self._recent_log(recent)] if recent else [])
        return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])

    def current(self) -> DataFrame:
        """The latest successful entry per (layer, table): the tables' good state."""
        ok = self.log().where(F.col("status") == "ok")
        w = Window.partitionBy("layer", "table_name").orderBy(F.col("logged_at").desc(), F.col("run_id").desc())
        return ok.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")

    def current_location(self, layer: str, table: str) -> str | None:
        row = self.current().where((F.col("layer") == layer) & (F.col("table_name") == table)).select("location").first()
        return row[0] if row else None

    def table(self, layer: str, table: str) -> DataFrame:
        """The current version of a stored table."""
        location = self.current_location(layer, table)
        if location is None:
            raise LookupError(f"{layer}.{table} has never been loaded into {self.root}")
        return self.spark.read.parquet(*location.split("\n"))

    def recover(self) -> DataFrame:
        """Re-registers every table at its last good version; returns that state.

        Partial directories of failed or stopped loads have no successful log
        entry, so they are never picked up.
        """
        state = self.current()
        if self.register_tables:
            for r in state.select("layer", "table_name", "location").collect():
                if r["layer"] in LAYERS and "\n" not in r["location"]:
                    self._register(r["layer"], r["table_name"], r["location"])
        return state

    def run_entries(self, run_id: str) -> DataFrame:
        return self.log().where(F.col("run_id") == run_id)

    def unfinished_refresh(self, job: str, source_dir: str, as_of: str) -> str | None:
        """The latest run of ``job`` over the same source and time that was started but not completed."""
        runs = self.log().where((F.col("layer") == "run") & (F.col("table_name") == job))
        started = runs.where((F.col("status") == "started") & (F.col("location") == source_dir) & (F.col("as_of") == F.lit(as_of).cast("timestamp_ntz")))
        row = started.join(runs.where(F.col("status") == "done"), "run_id", "left_anti").orderBy(F.col("logged_at").desc()).first()
        return row["run_id"] if row else None
