"""Streaming jobs over a data directory whose tables receive new Parquet files.

Each job stores its checkpoint and tables under `output`. It processes all available data, at most
`files_per_batch` files per micro-batch, and returns the stored result. Rerunning with the same
output resumes from the checkpoint. With `poll_seconds`, the job runs continuously instead.
Duplicate log rows are counted once, and late rows are never dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowkeep.cleanup.rules import CleanupRules
from stowkeep.copylog.lines import compute_log_totals
from stowkeep.fleet.usage import with_location
from stowkeep.model.paths import referenced_paths
from stowkeep.sinks.versions import append_batch, resolve_output_root, read_batches
from stowkeep.sources.schemas import WORKSPACE_KEY
from stowkeep.sources.tables import Tables
from stowkeep.streaming import copies, usage
from stowkeep.streaming.listing import ChunkAnnotator
from stowkeep.streaming.runner import upsert_stream, run


def stream_copy_progress(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each copy log's totals as new lines arrive."""
    totals = compute_log_totals(
        Tables(spark, data_dir).stream("copy_log", files_per_batch)
    )
    updates = totals.drop("gib_attempted", "gib_transferred")
    return upsert_stream(
        updates, resolve_output_root(spark, output), ["log_name"], poll_seconds
    )


def stream_removal_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Queue each source for deletion exactly once, as soon as a successful copy is logged.

    Each batch appends one version, containing only the new paths, to `<output>/queue`.
    """
    root = resolve_output_root(spark, output)
    paths = copies.newly_copied_sources(
        Tables(spark, data_dir).stream("copy_log", files_per_batch)
    )
    writer = paths.writeStream.outputMode("update").foreachBatch(
        lambda new_paths, batch_id: append_batch(new_paths, f"{root}/queue", batch_id)
    )
    run(spark, writer, root, poll_seconds)
    return read_batches(spark, f"{root}/queue", paths.schema)


def stream_copy_throughput(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Track copy volume and errors per destination bucket in hourly windows."""
    windows = copies.hourly_throughput(
        Tables(spark, data_dir).stream("copy_log", files_per_batch)
    )
    key = ["destination_bucket", "window_start"]
    return upsert_stream(windows, resolve_output_root(spark, output), key, poll_seconds)


def stream_copy_runs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    gap_minutes: int = 30,
) -> DataFrame:
    """Sessionize streaming copy logs to show stalls and restarts.

    The stored state depends on `gap_minutes`, so it must not change for a given output.
    """
    copy_log = Tables(spark, data_dir).stream("copy_log", files_per_batch)
    updates = copies.aggregate_activity_slots(copy_log, gap_minutes)
    key = ["log_name", "slot"]
    slots = upsert_stream(
        updates, resolve_output_root(spark, output), key, poll_seconds
    )
    return copies.sessionize_slots(slots, gap_minutes)


def stream_open_failures(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Maintain a table of files whose copy has failed and not yet succeeded."""
    states = copies.failure_states(
        Tables(spark, data_dir).stream("copy_log", files_per_batch)
    )
    root = resolve_output_root(spark, output)
    key = ["log_name", "source"]
    failures = upsert_stream(
        states, root, key, poll_seconds, delete_where=col("succeeded")
    )
    return failures.drop("succeeded")


def stream_fleet_usage(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
) -> DataFrame:
    """Update each workspace's last known size and monthly cost as polls arrive."""
    tables = Tables(spark, data_dir)
    workspace_locations = with_location(tables.workspaces, tables.bucket_location)
    return upsert_stream(
        usage.last_known_usage(tables.stream("bucket_usage", files_per_batch)),
        resolve_output_root(spark, output),
        WORKSPACE_KEY,
        poll_seconds,
        finish=lambda batch_df: usage.with_cost(batch_df, workspace_locations),
    )


def stream_cleanup_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    files_per_batch: int | None = None,
    poll_seconds: int | None = None,
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Annotate a bucket listing in micro-batches and maintain running counts per workspace.

    Uses a snapshot of the data models and submissions taken when the job starts.
    """
    tables = Tables(spark, data_dir)
    root = resolve_output_root(spark, output)
    references = referenced_paths(tables.workspaces, tables.entities)
    rules = CleanupRules(keep, submissions_only)
    annotator = ChunkAnnotator(
        root, tables.workspaces, references, tables.submissions, rules
    )
    objects = tables.stream("bucket_objects", files_per_batch).select(
        "bucket", "path", "size_bytes"
    )
    run(spark, objects.writeStream.foreachBatch(annotator), root, poll_seconds)
    return annotator.counts.read().drop("last_chunk")
