"""Where jobs keep intermediate and output tables.

Every job writes below a folder the caller names, or below the cluster's shared
checkpoint folder (``spark.checkpoint.dir``) when it is given none. Tables are
versioned: a write lands in a fresh version folder and becomes visible only when a
commit record is appended, so readers never see a half-written table, a failed run
leaves the previous complete version in place, and no version is ever deleted.
"""

from __future__ import annotations

import gc
import hashlib
import time
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.session import ship_package

# Size of a row group, and of a partition, of tables for repeated passes.
PASS_BYTES = 4 * 1024 * 1024


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder of the session; fails when none is configured."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach"
        )
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    ship_package(spark)
    return root.rstrip("/")


def job_root(spark: SparkSession, job: str, data_dir: str) -> str:
    """A stable folder for a job's outputs over one input folder."""
    digest = hashlib.sha1(data_dir.encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/shelfrank/{job}/{digest}"


def input_identity(spark: SparkSession, paths: list[str]) -> str:
    """A mark of the present contents of tables that changes when one of them is replaced or grows.

    It rests on each path's size, number of files and time of change, so no data is read.
    """
    marks = []
    for path in paths:
        location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        content = fs.getContentSummary(location)
        marks.append(f"{path} {content.getLength()} {content.getFileCount()} {fs.getFileStatus(location).getModificationTime()}")
    return hashlib.sha256("\n".join(marks).encode()).hexdigest()


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed because nothing was written there yet, not for another reason."""
    return error.getCondition() == "PATH_NOT_FOUND"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:10]


def fresh_dir(spark: SparkSession, job: str) -> str:
    """A new, unused folder below the checkpoint root, for one run of a job."""
    return f"{checkpoint_root(spark)}/shelfrank/scratch/{job}/{new_run_id()}"


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` computed once, for several readers.

    Unlike a checkpoint, which keeps whole rows as they lie in memory, the file is compressed
    by column, and readers fetch only the columns that they use.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stored_for_passes(df: DataFrame, job: str) -> DataFrame:
    """``df`` stored for work that passes over it again and again, such as growing trees.

    A pass takes as long as its busiest core. Row groups and the partitions read from them are
    small, so every core gets about the same share, without a shuffle of the whole table.
    """
    path = fresh_dir(df.sparkSession, job)
    df.write.option("parquet.block.size", PASS_BYTES).parquet(path)
    # Settings of a session of its own, so that other reads keep theirs.
    reader = df.sparkSession.newSession()
    reader.conf.set("spark.sql.files.maxPartitionBytes", PASS_BYTES)
    return reader.read.schema(df.schema).parquet(path)


@contextmanager
def passing_dir(spark: SparkSession, job: str) -> Iterator[str]:
    """A new folder below the checkpoint root for tables that only the ``with`` block reads; it goes with the block."""
    path = fresh_dir(spark, job)
    try:
        yield path
    finally:
        location = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        location.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(location, True)


def free_shuffle_files(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It does so only after the driver's JVM has collected what refers to them, which a large
    heap may put off until the job is over.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


class VersionedTables:
    """A folder of named Parquet tables, each replaced atomically by a new version.

    ``stage`` writes a version without publishing it; ``commit`` publishes a set of
    staged versions together by appending one commit record per table. ``read``
    returns the latest committed version.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commits_path(self) -> str:
        return f"{self.root}/_commits"

    def stage(self, name: str, df: DataFrame, run_id: str, partition_by: list[str] | None = None) -> str:
        path = f"{self.root}/{name}/v={run_id}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(path)
        return path

    def commit(self, names: list[str], run_id: str) -> None:
        rows = [(n, run_id, time.time()) for n in names]
        (
            self.spark.createDataFrame(rows, "table string, run_id string, committed_at double")
            .coalesce(1)
            .write.mode("append")
            .json(self._commits_path())
        )

    def write(self, name: str, df: DataFrame, partition_by: list[str] | None = None) -> str:
        run_id = new_run_id()
        self.stage(name, df, run_id, partition_by)
        self.commit([name], run_id)
        return run_id

    def current_version(self, name: str) -> str | None:
        try:
            commits = self.spark.read.schema(
                "table string, run_id string, committed_at double"
            ).json(self._commits_path())
        except AnalysisException as error:
            if is_missing_path(error):
                return None
            raise
        row = (
            commits.where(F.col("table") == name)
            .orderBy(F.col("committed_at").desc(), F.col("run_id").desc())
            .limit(1)
            .collect()
        )
        return row[0]["run_id"] if row else None

    def stage_source(self, identity: str, run_id: str) -> str:
        """Note which data a model comes from; publish it with the model. Returns the table's name."""
        self.stage("trained_on", self.spark.createDataFrame([(identity,)], "identity string"), run_id)
        return "trained_on"

    def comes_from(self, identity: str) -> bool:
        """Whether the published model was trained on this data."""
        return self.current_version("trained_on") is not None and self.read("trained_on").first()[0] == identity

    def read(self, name: str) -> DataFrame:
        version = self.current_version(name)
        if version is None:
            raise FileNotFoundError(f"table {name!r} has no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{name}/v={version}")