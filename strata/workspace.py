"""Where a job keeps the tables, checkpoints and landing folders it writes.

Every job run gets its own folder under the cluster's shared checkpoint
directory (``spark.checkpoint.dir``), so that executors on any host see the
same files and a lost executor's work can be recomputed from written tables
instead of a long lineage.  When the session names no checkpoint directory,
one is set under the warehouse directory, unless a cluster has that on a local disk.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder that holds every job's working files."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        warehouse = spark.conf.get("spark.sql.warehouse.dir")
        path = sc._jvm.org.apache.hadoop.fs.Path(warehouse)
        if not sc.master.startswith("local") and path.getFileSystem(sc._jsc.hadoopConfiguration()).getScheme() == "file":
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        sc.setCheckpointDir(warehouse.rstrip("/") + "/_checkpoints")
        root = sc.getCheckpointDir()
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; nothing else writes there."""
    return f"{shared_root(spark)}/strata/{job}-{uuid.uuid4().hex[:12]}"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, on whatever file system it names."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(jpath)


def committed_batches(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers of the completely written folders ``<prefix><number>`` under ``root``, in order."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    return sorted(int(st.getPath().getName().split("=", 1)[1]) for st in fs.listStatus(path)
                  if st.getPath().getName().startswith(prefix)
                  and fs.exists(jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")))


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Let Spark delete the shuffle files of each query run within as soon as that query ends."""
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting, "false")
    if before == "true":
        yield
        return
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


class Lakehouse:
    """A folder of Parquet tables, addressed by name (``bronze/x``, ``gold/y``).

    ``save`` writes a table and returns it read back from storage, which cuts
    the lineage: later steps and retries start from the written files, and the
    shuffles behind it are deleted.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._written: set[str] = set()

    @classmethod
    def create(cls, spark: SparkSession, job: str) -> "Lakehouse":
        return cls(spark, new_run_dir(spark, job))

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str, mode: str = "overwrite",
             partition_by: list[str] | None = None) -> DataFrame:
        writer = df.write.mode(mode)
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        existed = mode == "append" and self.exists(name)
        with shuffles_removed(self.spark):
            writer.parquet(self.path(name))
        if not existed:
            self._written.add(name)
        return self.load(name)

    def drop(self, name: str) -> None:
        """Delete a table that this object wrote itself; any other is refused."""
        if name not in self._written:
            raise ValueError(f"{name} was not written here and is not deleted")
        jpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self.path(name))
        jpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
        self._written.remove(name)

    def load(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.path(name))

    def exists(self, name: str) -> bool:
        return path_exists(self.spark, self.path(name))
