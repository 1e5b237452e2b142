"""Scratch storage in the cluster's shared checkpoint directory."""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from threading import Lock
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from stowkeep.session import is_local
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import read_tables

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Scratch directories, keyed by (application ID, checkpoint directory).
_application_folders: dict[tuple[str, str], str] = {}
_lock = Lock()
_temporary_folder: ContextVar[str | None] = ContextVar(
    "short_lived_folder", default=None
)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path accessible to all executors, kept until application exit by default."""
    return f"{_temporary_folder.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(df: DataFrame, compression: str = "snappy") -> DataFrame:
    """Write a DataFrame to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    size statistics. Dictionary encoding is disabled because it could make a table of any size
    look small enough to broadcast.
    """
    path = new_scratch_path(df.sparkSession, "step")
    df.write.option("parquet.enable.dictionary", False).parquet(
        path, compression=compression
    )
    return read_tables(df.sparkSession, [path], df.schema)


@contextmanager
def short_lived_scratch(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch data on exit, so long-running streams don't accumulate it."""
    temp_dir = filesystem.TemporaryFolder(
        spark, _get_application_folder(spark), "batch"
    )
    token = _temporary_folder.set(temp_dir.path)
    try:
        yield
    finally:
        _temporary_folder.reset(token)
        temp_dir.remove()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local sessions fall back to the temp directory."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if is_local(spark):
        return tempfile.gettempdir()
    raise RuntimeError(f"set {CHECKPOINT_SETTING} to a folder that all executors share")


def _get_application_folder(spark: SparkSession) -> str:
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = spark.sparkContext.applicationId, checkpoint_dir
    with _lock:
        if cache_key not in _application_folders:
            temp_dir = filesystem.TemporaryFolder(spark, checkpoint_dir, "stowkeep")
            temp_dir.remove_at_exit()
            _application_folders[cache_key] = temp_dir.path
        return _application_folders[cache_key]
