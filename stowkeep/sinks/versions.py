"""Versioned outputs that reruns supersede without deleting data.

Each run writes to a new numbered directory under its output path and commits it with a
completion marker. The latest complete version is the current output. As a result, a run's files
are published atomically, a failed run has no effect, and a mistyped output path can't destroy
data. Each output supports only one writer at a time.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from stowkeep.sinks import filesystem
from stowkeep.sinks.files import read_tables, write_table
from stowkeep.sinks.scratch import new_scratch_path

COMPLETE_MARKER = "_COMPLETE"
BATCH = "batch"
_VERSION_NAME = re.compile(r"v(\d{9})-[0-9a-f]{8}")

logger = logging.getLogger(__name__)


def resolve_output_root(spark: SparkSession, output: str | None) -> str:
    """Return the output directory, or a scratch path for callers that only need the DataFrame."""
    return output.rstrip("/") if output else new_scratch_path(spark, "output")


@contextmanager
def new_version(
    spark: SparkSession, output: str | None, number: int | None = None
) -> Iterator[str]:
    """Yield a new version directory and commit it if the block exits without an error."""
    root = resolve_output_root(spark, output)
    if number is None:
        number = max((n for n, _ in list_all_versions(spark, root)), default=0) + 1
    version_dir = f"{root}/v{number:09d}-{uuid4().hex[:8]}"
    yield version_dir
    filesystem.touch(spark, f"{version_dir}/{COMPLETE_MARKER}")
    logger.info("wrote %s", version_dir)


def publish_table(rows: DataFrame, output: str | None, name: str) -> DataFrame:
    """Write a single Parquet table as a new version and return that table."""
    with new_version(rows.sparkSession, output) as version_dir:
        return write_table(rows, f"{version_dir}/{name}")


def append_batch(rows: DataFrame, output: str, batch_no: int) -> None:
    """Write a micro-batch as version `batch_no`, so that replays are idempotent."""
    with new_version(rows.sparkSession, output, batch_no) as version_dir:
        rows.write.parquet(f"{version_dir}/{BATCH}")


def read_batches(
    spark: SparkSession, output: str, schema: StructType | str
) -> DataFrame:
    """Read all micro-batches written by `append_batch`."""
    batch_paths = [f"{path}/{BATCH}" for path in list_complete_versions(spark, output)]
    return read_tables(spark, batch_paths, schema)


def list_complete_versions(spark: SparkSession, output: str) -> Iterator[str]:
    """Yield complete version directories, newest first, deduplicated by version number."""
    seen = set()
    for number, version_dir in reversed(list_all_versions(spark, output)):
        if number not in seen and filesystem.exists(
            spark, f"{version_dir}/{COMPLETE_MARKER}"
        ):
            seen.add(number)
            yield version_dir


def get_current_version(spark: SparkSession, output: str) -> str:
    """Return the directory of the latest complete version."""
    for version_dir in list_complete_versions(spark, output):
        return version_dir
    raise FileNotFoundError(f"no complete run under {output}")


def list_all_versions(spark: SparkSession, output: str) -> list[tuple[int, str]]:
    """Return (number, directory) for every version, including incomplete ones, oldest first."""
    root = output.rstrip("/")
    matches = map(_VERSION_NAME.fullmatch, filesystem.list_child_names(spark, root))
    return [(int(match[1]), f"{root}/{match[0]}") for match in matches if match]
