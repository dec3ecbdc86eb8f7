"""Intermediate tables in the folder that all executors share.

Multi-step operators write what they need more than once as Parquet below
``spark.checkpoint.dir``. A lost executor then costs only its running tasks,
and no step is computed twice.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Longest list of a table's files that is broadcast: some 200 MB of paths.
MOST_FILES = 1_000_000


def shared_folder(spark: SparkSession) -> str:
    """The session's ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder. A cluster without one
    is an error: its executors share no other folder.
    """
    context = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    if not folder:
        if not context.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        context.setCheckpointDir("file://" + tempfile.mkdtemp(prefix="strata-"))
        folder = context.getCheckpointDir()
    return folder.rstrip("/")


class SharedTables:
    """Tables of one run, each in a folder of its own.

    ``drop`` deletes a table once later steps no longer read it. Tables that a
    returned DataFrame reads stay, as checkpoints do.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.folder = f"{shared_folder(spark)}/tables-{uuid.uuid4().hex}"

    def keep(self, name: str, rows: DataFrame) -> DataFrame:
        rows.write.parquet(f"{self.folder}/{name}")
        return self.read(name, rows)

    def read(self, name: str, like: DataFrame) -> DataFrame:
        return self.spark.read.schema(like.schema).parquet(f"{self.folder}/{name}")

    def drop(self, *names: str) -> None:
        jvm = self.spark._jvm
        for name in names:
            path = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/{name}")
            path.getFileSystem(self.spark._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def with_row_id(docs: DataFrame) -> DataFrame:
    """Rows (row_id, row): a number that each row has alone, and has again whenever it is read, and the row as a struct.

    A stored row is known by its file and its place there. Other rows are
    stored first. The struct keeps the columns of ``docs`` apart from those
    that later steps add, whatever their names.
    """
    whole = F.struct("*").alias("row")
    try:
        rows = docs.select(whole, F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("index"))
    except AnalysisException:
        return SharedTables(docs.sparkSession).keep("rows", docs.select(F.monotonically_increasing_id().alias("row_id"), whole))
    files = rows.select("file").distinct().withColumn("number", F.row_number().over(Window.orderBy("file")).cast("long"))
    # Without the hint, Spark can't know that the list is short, and would shuffle all rows by file.
    files = F.broadcast(files) if len(docs.inputFiles()) <= MOST_FILES else files
    return rows.join(files, "file").select(F.shiftleft("number", 40).bitwiseOR(F.col("index")).alias("row_id"), "row")
