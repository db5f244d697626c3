"""Where jobs keep their state: the shared folder the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set on the session or its context."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for their state"
        )
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point ``DataFrame.checkpoint`` at the shared folder if the context has none yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(f"{shared_root(spark)}/rdd-checkpoints")


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder under the shared root for one run's outputs."""
    return f"{shared_root(spark)}/tillroll/{label}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its (Hadoop-compatible) file system."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def file_state(spark: SparkSession, path: str) -> tuple:
    """Name, size and time of every file at ``path``: differs once anything there has changed."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return tuple((f.getPath().toString(), f.getLen(), f.getModificationTime()) for f in fs.listStatus(p))


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Inside, the session's setting ``name`` is ``value``."""
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def open_files(spark: SparkSession, most: int) -> AbstractContextManager[None]:
    """Inside, a task that writes a partitioned table keeps up to ``most`` partitions' files open.

    Otherwise it has one open file and first sorts all its rows by partition, on disk if they are many.
    """
    return setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(most))
