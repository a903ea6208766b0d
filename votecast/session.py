"""Session-level helpers: reading a folder of tables and locating shared working storage."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from votecast.schemas import TABLE_SCHEMAS


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<tables_dir>/<name>.parquet``.

    Known tables are read with their declared column order so that later code never depends on
    how a file happened to be written.
    """
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster that setting must point at storage every executor can reach (HDFS, S3, ...).
    Only a local-mode session without the setting gets a fresh folder of its own, so that
    single-machine runs and tests work without configuration.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at shared storage reachable by all executors"
        )
    local = tempfile.mkdtemp(prefix="votecast-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique path under the shared checkpoint folder for job outputs."""
    base = checkpoint_dir(spark).rstrip("/")
    return f"{base}/votecast-{name}-{uuid.uuid4().hex[:12]}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists, asked through Hadoop's FileSystem so any scheme works."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def files_key(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at ``path``, which change when its data does."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    found = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(target) or []
    listed = [s for f in found for s in (f.getPath().getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).listStatus(f.getPath()))]
    return repr(sorted((s.getPath().getName(), s.getLen(), s.getModificationTime()) for s in listed))


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so plain Python file functions can use the path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def write_stored(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Write ``df`` to the shared working folder and read it back, which cuts its lineage; also its path."""
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), path


def remove_stored(spark: SparkSession, path: str) -> None:
    """Remove a folder that ``write_stored`` made in this run, once nothing reads it any more."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(target, True)
