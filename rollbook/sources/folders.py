"""Cluster file system helpers and scratch space for intermediate results."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from urllib.parse import quote
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

_temporary_folder: ContextVar[str | None] = ContextVar("temporary_folder", default=None)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return "".join(f"\\{char}" if char in "\\*?[]{}" else char for char in path)


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the sorted paths under `folder` that match a glob pattern."""
    fs, glob = _resolve_hadoop_path(
        spark.sparkContext, f"{escape_glob(folder)}/{pattern}"
    )
    return sorted(status.getPath().toString() for status in fs.globStatus(glob) or ())


def is_file(spark: SparkSession, location: str) -> bool:
    fs, path = _resolve_hadoop_path(spark.sparkContext, location)
    return fs.isFile(path)


def resolve_existing_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, raising FileNotFoundError if it does not exist."""
    fs, path = _resolve_hadoop_path(spark.sparkContext, location)
    if not fs.exists(path):
        raise FileNotFoundError(f"{location} does not exist")
    return fs.makeQualified(path).toString()


def to_arrow_uri(path: str) -> str:
    """Convert a qualified path to the URI Arrow expects: percent-encoded, with `s3:` for `s3a:`."""
    return re.sub("^s3a:", "s3:", quote(path, safe="/:@"))


def make_folder(spark: SparkSession, folder: str) -> str:
    """Create a folder if it does not exist and return its fully qualified path."""
    fs, path = _resolve_hadoop_path(spark.sparkContext, folder)
    fs.mkdirs(path)
    return fs.makeQualified(path).toString()


@contextmanager
def staging_folder(spark: SparkSession, prefix: str) -> Iterator[str]:
    """Yield a unique staging path that is deleted on success and kept for recovery on failure."""
    folder = f"{prefix}{uuid4().hex}"
    yield folder
    _remove_scratch_folder(spark, folder)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique path in shared scratch space, which is deleted when the application exits."""
    parent = _temporary_folder.get() or _scratch_root(
        spark.sparkContext, _get_checkpoint_dir(spark)
    )
    return f"{parent}/{label}-{uuid4().hex}"


@contextmanager
def temporary_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch folders that this thread creates within the block once it succeeds."""
    with staging_folder(spark, scratch_folder(spark, "temporary")) as folder:
        token = _temporary_folder.set(folder)
        try:
            yield
        finally:
            _temporary_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Write `rows` to shared scratch space as Parquet and read them back.

    The result survives executor loss, truncates lineage in iterative jobs and has a known size.
    """
    return _materialize(rows, scratch_folder(rows.sparkSession, "rows"))


class IterationCheckpointer:
    """Checkpoints the state of an iterative job, keeping only the latest iteration on disk."""

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder: str | None = None

    def store(self, step: Callable[..., DataFrame], *args: object) -> DataFrame:
        """Checkpoint a step's result, then delete its scratch data and the previous checkpoint."""
        previous_folder, self._folder = self._folder, scratch_folder(
            self._spark, "pass"
        )
        with temporary_scratch(self._spark):
            checkpointed = _materialize(step(*args), self._folder)
        if previous_folder:
            _remove_scratch_folder(self._spark, previous_folder)
        return checkpointed


def _materialize(rows: DataFrame, folder: str) -> DataFrame:
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(folder))


def _remove_scratch_folder(spark: SparkSession, folder: str) -> None:
    """Delete a folder recursively. Only use on random paths generated by this module in this run."""
    fs, path = _resolve_hadoop_path(spark.sparkContext, folder)
    fs.delete(path, True)


def _get_checkpoint_dir(spark: SparkSession) -> str:
    context = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="rollbook-"))
    return context.getCheckpointDir()


@cache
def _scratch_root(context: SparkContext, shared_folder: str) -> str:
    fs, root = _resolve_hadoop_path(context, f"{shared_folder}/rollbook-{uuid4().hex}")
    fs.mkdirs(root)
    fs.deleteOnExit(root)
    return fs.makeQualified(root).toString()


def _resolve_hadoop_path(context: SparkContext, location: str):
    """Return the Hadoop FileSystem and Path for a location."""
    path = context._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(context._jsc.hadoopConfiguration()), path
