"""Intermediate tables stored in the cluster's shared checkpoint directory so that they survive executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from helpsift.errors import InputError
from helpsift.sources.files import ManagedFolder, join_path

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_lock = threading.Lock()
_folders: dict[tuple[str, str], ManagedFolder] = {}
_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may do without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise InputError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="helpsift-"))
        return sc.getCheckpointDir()
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in this application's scratch directory."""
    return join_path(
        _get_or_create_scratch_folder(spark), f"{name}-{uuid.uuid4().hex[:12]}"
    )


def materialize(
    df: DataFrame, name: str = "table", rows_per_file: int = 0
) -> DataFrame:
    """Write a DataFrame to scratch storage and read it back, so that it is computed only once.

    This truncates the lineage like ``checkpoint()``. The Parquet copy also provides size statistics
    for join planning and allows column pruning downstream. ``rows_per_file`` caps the rows in each
    file so that a single task's output can be read in parallel.
    """
    return _write_and_reload(df, new_scratch_path(df.sparkSession, name), rows_per_file)


@contextmanager
def temporary_table(df: DataFrame, name: str = "table") -> Iterator[DataFrame]:
    """Yield a stored copy of the DataFrame, like ``materialize``, and delete it on exit."""
    with temporary_folder(df.sparkSession, name) as folder:
        yield _write_and_reload(df, join_path(folder, "rows"))


@contextmanager
def temporary_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Yield a new scratch directory and delete it on exit."""
    folder = ManagedFolder(spark, _get_or_create_scratch_folder(spark), name)
    try:
        yield folder.path
    finally:
        folder.remove()


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, delete all scratch tables this thread created in the block. Intended for a single micro-batch."""
    folder = ManagedFolder(spark, _get_or_create_scratch_folder(spark), "scope")
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def release_scratch(spark: SparkSession) -> None:
    """Delete this application's scratch directories before shutdown. DataFrames backed by them become unusable."""
    with _lock:
        for key in [
            key for key in _folders if key[0] == spark.sparkContext.applicationId
        ]:
            _folders.pop(key).remove()


def _get_or_create_scratch_folder(spark: SparkSession) -> str:
    if scope_dir := _scope.get():
        return scope_dir
    with _lock:
        checkpoint_dir = get_checkpoint_dir(spark)
        key = (spark.sparkContext.applicationId, checkpoint_dir)
        if key not in _folders:
            _folders[key] = ManagedFolder(spark, checkpoint_dir, "helpsift")
            _folders[key].remove_at_exit()
        return _folders[key].path


def _write_and_reload(df: DataFrame, path: str, rows_per_file: int = 0) -> DataFrame:
    df.write.option("maxRecordsPerFile", rows_per_file).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
