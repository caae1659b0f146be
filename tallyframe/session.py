"""Session construction and the shared work folder that jobs write into."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

#: Settings every job relies on: UTC timestamps and adaptive query execution
#: (runtime coalescing of shuffle partitions and splitting of skewed join partitions).
BASE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(app: str = "tallyframe", master: str | None = None,
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs expect."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    conf = dict(BASE_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs and checkpoints.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  Only a local
    session without that setting gets a private temporary folder of its own; a
    cluster session without it is a configuration error, because executors could
    not see a machine-local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="tallyframe-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


@contextmanager
def _shuffles_freed(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark deletes a query's shuffle files once the query is done.  Otherwise they fill
    the executors' disks until the driver happens to collect garbage."""
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, None)
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def durable(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame that reads it back.

    The lineage is cut, so a lost executor recomputes from the written files, not from the
    raw inputs.  The rows are persisted while the checkpoint is written, so they are
    computed once rather than once for the count and again for the write.
    """
    work_root(df.sparkSession)
    kept = df.persist(StorageLevel.MEMORY_AND_DISK)
    out = kept.checkpoint(eager=True)
    kept.unpersist()
    return out


def stored(df: DataFrame) -> DataFrame:
    """Like :func:`durable`, for large tables: a Parquet table takes a fraction of the disk of a
    checkpoint's plain rows, and nothing is persisted.  Rows come back in no certain partitions."""
    spark = df.sparkSession
    path = fresh_dir(spark, "stored")
    with _shuffles_freed(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, not yet existing folder under the work root for one run of a job."""
    return f"{work_root(spark)}/tallyframe/{name}/{uuid.uuid4().hex}"


def exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))


def matching(spark: SparkSession, pattern: str) -> list[str]:
    """Paths that match a pattern with wildcards, on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(pattern)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return [str(st.getPath().toString()) for st in fs.globStatus(hpath) or []]


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries of a folder on the file system Spark writes to."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(st.getPath().getName() for st in fs.listStatus(hpath))


__all__ = ["build_session", "durable", "stored", "work_root", "fresh_dir", "exists", "list_names", "matching"]
