"""Utilities for the cluster's shared file system, including scratch directories and atomic writes."""

from __future__ import annotations

import posixpath
import tempfile
from collections.abc import Callable, Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from py4j.java_gateway import JavaClass, JavaObject
from pyspark.sql import DataFrame, SparkSession

from triptych.session import is_local

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)
# Directories that this run created and is allowed to delete.
_replaceable: set[str] = set()


def _get_hadoop_class(spark: SparkSession, name: str) -> JavaClass:
    return getattr(spark._jvm, f"org.apache.hadoop.fs.{name}")


def _resolve_path(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = _get_hadoop_class(spark, "Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _resolve_path(spark, path)
    return file_system.exists(hadoop_path)


def create_directory(spark: SparkSession, path: str) -> None:
    """Create a directory and its parents if they do not exist."""
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)


def list_paths(spark: SparkSession, pattern: str) -> list[str]:
    """List the full paths that match a glob pattern."""
    file_system, hadoop_path = _resolve_path(spark, pattern)
    statuses = file_system.globStatus(hadoop_path)
    if not statuses:
        return []
    # A long-running stream creates thousands of directories, and one Py4J call per path would take seconds.
    paths = spark._jvm.scala.Predef.genericWrapArray(
        _get_hadoop_class(spark, "FileUtil").stat2Paths(statuses)
    )
    return paths.mkString("\0").split("\0")


def list_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """List the names in ``folder`` that match a glob pattern, or return an empty list if it does not exist."""
    return [
        posixpath.basename(path) for path in list_paths(spark, f"{folder}/{pattern}")
    ]


def get_file_size(spark: SparkSession, path: str) -> int | None:
    """Return the file size in bytes, or None for a directory."""
    file_system, hadoop_path = _resolve_path(spark, path)
    status = file_system.getFileStatus(hadoop_path)
    return status.getLen() if status.isFile() else None


def read_small_file(spark: SparkSession, path: str) -> bytes:
    """Read an entire file into driver memory. Callers should check `get_file_size` first."""
    file_system, hadoop_path = _resolve_path(spark, path)
    with closing(file_system.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def require_absent(spark: SparkSession, *paths: str) -> None:
    """Raise `FileExistsError` if any of the paths already exists, so that a job can fail fast."""
    for path in paths:
        if exists(spark, path):
            raise FileExistsError(f"refusing to overwrite {path}")


def claim_table_root(spark: SparkSession, root: str, job: str) -> None:
    """Register ``job`` as the only job that ingests the feed into the tables under ``root``, and reject any other.

    Each job assigns its own batch ids, so a second job's batches would be skipped as already committed.
    """
    if other_jobs := set(list_names(spark, f"{root}/fed_by", "*")) - {job}:
        raise ValueError(f"{root} is already fed by {other_jobs.pop()}")
    create_directory(spark, f"{root}/fed_by/{job}")


def write_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Call ``write`` on a hidden staging directory next to ``path``, then rename that directory to ``path``.

    The output is either complete or absent, so a restarted job can treat an existing path as finished
    work. Readers ignore staging directories left by failed attempts.
    """
    require_absent(spark, path)
    parent, name = posixpath.split(path.rstrip("/"))
    staging_path = posixpath.join(parent, f".{name}.{uuid4().hex}")
    write(staging_path)
    require_absent(spark, path)
    file_system, target_path = _resolve_path(spark, path)
    if not file_system.rename(_resolve_path(spark, staging_path)[1], target_path):
        raise OSError(f"could not rename {staging_path} to {path}")


def write_replaceable_atomically(
    spark: SparkSession, path: str, write: Callable[[str], None]
) -> None:
    """Atomically write a library-managed directory that this run may `discard` once it is superseded."""
    write_atomically(spark, path, write)
    _replaceable.add(path)


def discard(spark: SparkSession, path: str) -> bool:
    """Delete a directory and return True only if this run wrote it or its parent via `write_replaceable_atomically`."""
    if path not in _replaceable and posixpath.dirname(path) not in _replaceable:
        return False
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.delete(hadoop_path, True)
    _replaceable.discard(path)
    return True


def save_table(rows: DataFrame, path: str) -> DataFrame:
    """Atomically write ``rows`` as a Parquet table and return a DataFrame that reads it."""
    write_atomically(rows.sparkSession, path, rows.write.parquet)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _get_shared_root(spark: SparkSession) -> str:
    spark_context = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or spark_context.getCheckpointDir()
    if root:
        return root
    if not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    return _get_local_root()


@cache
def _get_local_root() -> str:
    """Return a temporary directory to use as the shared root in local mode, without modifying the session."""
    return tempfile.mkdtemp(prefix="triptych-")


def create_scratch_dir(spark: SparkSession) -> str:
    """Create a directory under ``spark.checkpoint.dir`` that is deleted when its `scratch_scope` or the app exits."""
    parent = _scope_folder.get() or _get_shared_root(spark).rstrip("/")
    path = f"{parent}/triptych-{uuid4().hex}"
    file_system, hadoop_path = _resolve_path(spark, path)
    file_system.mkdirs(hadoop_path)
    if _scope_folder.get() is None:
        file_system.deleteOnExit(hadoop_path)
    return path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Create a scratch directory for the block and delete it on exit, so long-running streams do not leak files."""
    scope_dir = create_scratch_dir(spark)
    token = _scope_folder.set(scope_dir)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        file_system, hadoop_path = _resolve_path(spark, scope_dir)
        file_system.delete(hadoop_path, True)
        file_system.cancelDeleteOnExit(hadoop_path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch Parquet table and return a DataFrame that reads it.

    Unlike a cache, the table survives executor loss and does not need to be unpersisted. It also
    truncates the lineage and gives the planner accurate size statistics.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_dir(spark)}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block. Lineage is preserved, so lost partitions are recomputed."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame. ``limit(0)`` lets the optimizer prune the joins and unions that use it."""
    return spark.createDataFrame([], schema).limit(0)
