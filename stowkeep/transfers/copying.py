"""Executes a copy plan and records every attempt in a journal.

Plans refer to files as `gs://bucket/name`. `store` is the prefix that replaces `gs://` when they
are opened: the same scheme, another scheme, or a shared directory with one subdirectory per bucket.
For any other layout, pass a function that maps a column of paths to their storage URLs.
"""

import base64
import hashlib
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from functools import partial
from itertools import batched
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, count, isnull, lit, substr, when
from pyspark.sql.pandas.types import from_arrow_schema

from stowkeep.copylog.lines import ERROR, OK, is_ok
from stowkeep.functions.paths import SCHEME, is_storage_path
from stowkeep.operators.joins import join_dimension
from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.plans.copies import COPY_KEY
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import read_tables
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.probes import with_file_stats
from stowkeep.sources.storage import Storage
from stowkeep.workers import Rows, for_each_partition, register_pickle_by_value

register_pickle_by_value(__name__)

Store = str | Callable[[Column | str], Column]

# Columns required in a copy plan. The source size and modification time are nullable.
PLANNED_COPY_COLUMNS = ["log_name", *COPY_KEY, "size_bytes", "updated_at"]

# An interruption loses at most this many journal entries per task; those copies are then retried.
COPIES_PER_JOURNAL_FILE = 500
# Most files are small, so copy time is dominated by storage latency.
_MAX_CONCURRENT_COPIES = 4
_BLOCK_BYTES = 8 * 2**20

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_ATTEMPT_SCHEMA = pa.schema(
    [
        ("log_name", pa.string()),
        ("source", pa.string()),
        ("destination", pa.string()),
        ("started_at", _TIMESTAMP_TYPE),
        ("ended_at", _TIMESTAMP_TYPE),
        ("md5", pa.string()),
        ("upload_id", pa.string()),
        ("source_size", pa.int64()),
        ("bytes_transferred", pa.int64()),
        ("result", pa.string()),
        ("description", pa.string()),
        ("source_updated_at", _TIMESTAMP_TYPE),
    ]
)


def resolve_store_url(path: Column | str, store: Store) -> Column:
    """Resolve a `gs://` path to its URL in `store`. Return null for any other string."""
    if callable(store):
        return when(is_storage_path(path), store(path))
    prefix = store if store.endswith("/") else f"{store}/"
    url = concat(lit(prefix), substr(path, lit(len(SCHEME) + 1)))
    return when(is_storage_path(path), url)


def read_journal(spark: SparkSession, journal: str) -> DataFrame:
    """Read all recorded copy attempts, including their copy log columns."""
    journal_dirs = [journal] if filesystem.exists(spark, journal) else []
    return read_tables(spark, journal_dirs, from_arrow_schema(_ATTEMPT_SCHEMA))


def get_verified_copies(attempts_df: DataFrame, store: Store) -> DataFrame:
    """Return successful attempts whose destination file still exists with the logged size."""
    stats_df = with_file_stats(
        attempts_df.where(is_ok()), resolve_store_url("destination", store)
    )
    return materialize(stats_df.where(col("found_bytes") == col("source_size")))


def get_pending_copies(plan_df: DataFrame, verified_df: DataFrame) -> DataFrame:
    """Return planned copies with no verified copy matching the source size and modification time."""
    completed_df = verified_df.select(*COPY_KEY, "source_size", "source_updated_at")
    join_conditions = [plan_df[key] == completed_df[key] for key in COPY_KEY] + [
        isnull(plan_col) | (col(plan_col) == col(log_col))
        for plan_col, log_col in (
            ("size_bytes", "source_size"),
            ("updated_at", "source_updated_at"),
        )
    ]
    return plan_df.join(completed_df, join_conditions, "left_anti")


def copy_files(
    plan_df: DataFrame, store: Store, journal: str, replace: bool = False
) -> DataFrame:
    """Execute the pending copies of a materialized plan and return the full journal.

    A copy fails if it shares its destination with another copy, or if a different file already
    exists there and `replace` is false. Failures are journaled and don't stop other copies. Copies
    are idempotent, so executor loss and restarts only cost time. A copy whose destination has gone
    missing or changed size since it was journaled becomes pending again.
    """
    spark = plan_df.sparkSession
    conflicts_df = plan_df.groupBy("destination").agg(
        (count("*") > 1).alias("is_contested")
    )
    pending_df = plan_df.select(*PLANNED_COPY_COLUMNS)
    if filesystem.exists(spark, journal):
        pending_df = get_pending_copies(
            pending_df, get_verified_copies(read_journal(spark, journal), store)
        )
    pending_df = join_dimension(
        pending_df,
        conflicts_df.where("is_contested"),
        "destination",
        "left",
        spread=COPY_KEY,
    )
    rejection_reason = (
        when(
            ~is_storage_path("source") | ~is_storage_path("destination"),
            "not a storage path",
        )
        .when(
            col("source") == col("destination"),
            "source and destination are the same file",
        )
        .when(col("is_contested"), "several sources have this destination")
    )
    urls = {
        "from_url": resolve_store_url("source", store),
        "to_url": resolve_store_url("destination", store),
    }
    copy_fn = partial(
        _copy_partition,
        journal=filesystem.qualify_path(spark, journal),
        replace=replace,
    )
    for_each_partition(
        repartition_across_cores(pending_df, *COPY_KEY).withColumns(
            urls | {"refusal": rejection_reason}
        ),
        copy_fn,
    )
    return read_journal(spark, journal)


def _copy_partition(copies: Rows, journal: str, replace: bool) -> None:
    storage = Storage()
    with ThreadPoolExecutor(_MAX_CONCURRENT_COPIES) as pool:
        for batch in batched(copies, COPIES_PER_JOURNAL_FILE):
            attempts = list(pool.map(partial(_attempt_copy, storage, replace), batch))
            with storage.create(f"{journal}/{uuid4().hex}.parquet") as file:
                pq.write_table(pa.Table.from_pylist(attempts, _ATTEMPT_SCHEMA), file)


def _attempt_copy(storage: Storage, replace: bool, copy: dict) -> dict:
    attempt = {
        "log_name": copy["log_name"],
        "source": copy["source"],
        "destination": copy["destination"],
        "started_at": datetime.now(UTC),
        "source_size": copy["size_bytes"],
        "bytes_transferred": 0,
        "source_updated_at": copy["updated_at"],
    }
    try:
        n_bytes, md5 = _copy(storage, replace, copy)
        attempt |= {
            "result": OK,
            "md5": md5,
            "source_size": n_bytes,
            "bytes_transferred": n_bytes,
        }
    except OSError as error:
        attempt |= {"result": ERROR, "description": str(error)}
    return attempt | {"ended_at": datetime.now(UTC)}


def _copy(storage: Storage, replace: bool, copy: dict) -> tuple[int, str]:
    """Copy one file, or verify an existing copy, and return its size and checksum."""
    if copy["refusal"]:
        raise OSError(copy["refusal"])
    with storage.open(copy["from_url"]) as source:
        if replace or storage.size(copy["to_url"]) is None:
            with storage.create(copy["to_url"]) as target:
                return _stream_with_checksum(source, copy["size_bytes"], target)
        size_and_checksum = _stream_with_checksum(source, copy["size_bytes"])
    with storage.open(copy["to_url"]) as existing_file:
        if _stream_with_checksum(existing_file) != size_and_checksum:
            raise FileExistsError("a different file lies at the destination")
    return size_and_checksum


def _stream_with_checksum(
    file: pa.NativeFile,
    expected_size: int | None = None,
    target: pa.NativeFile | None = None,
) -> tuple[int, str]:
    """Return a file's size and base64-encoded MD5, streaming its bytes to `target` if given."""
    digest = hashlib.md5(usedforsecurity=False)
    n_bytes = 0
    while block := file.read(_BLOCK_BYTES):
        digest.update(block)
        n_bytes += len(block)
        if target is not None:
            target.write(block)
    if expected_size not in (None, n_bytes):
        raise OSError("the source has changed since it was listed")
    return n_bytes, base64.b64encode(digest.digest()).decode()
