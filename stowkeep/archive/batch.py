"""Archive the buckets in an agenda: list and copy their files, then report removable sources."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, substring_index

from stowkeep.functions.paths import copy_log_name, storage_path
from stowkeep.operators.joins import join_dimension
from stowkeep.plans.agenda import (
    BUCKET_PAIR_KEY,
    cleaned,
    is_incomplete,
    entry_output_paths,
)
from stowkeep.plans.copies import plan_nested_copies
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.folders import list_files
from stowkeep.transfers.copying import (
    copy_files,
    resolve_store_url,
    get_verified_copies,
    get_pending_copies,
)
from stowkeep.transfers.records import to_log_lines, write_records


@dataclass(frozen=True)
class BatchResult:
    """All copy attempts so far, and the `path` and `url` of each source that is safe to remove."""

    attempts: DataFrame
    removable: DataFrame


def archive(
    agenda: DataFrame,
    store: str,
    journal: str,
    replace: bool = False,
    inventory: DataFrame | None = None,
) -> BatchResult:
    """Copy each bucket into a destination folder named after it.

    The copy log and removal list are written to both source and destination. A rerun with the same
    `journal` only attempts failed, changed or new files. A source is removable if the journal shows
    its listed version was copied to all its destinations and files of that size still exist there.
    Nothing is deleted here. Buckets are listed on each run unless `inventory` is provided.
    """
    entries = materialize(
        cleaned(agenda)
        .distinct()
        .withColumn("log_name", copy_log_name(*BUCKET_PAIR_KEY))
    )
    _validate_entries(entries)
    pairs = entries.select(*BUCKET_PAIR_KEY).distinct()
    listing = _list_sources(entries, store) if inventory is None else inventory
    record_paths = entries.select(
        explode(array(*entry_output_paths().values())).alias("path")
    )
    files = join_dimension(listing, record_paths, "path", "left_anti", spread="path")
    plan = materialize(plan_nested_copies(pairs, files, "updated_at"))
    attempts = copy_files(plan, store, journal, replace)

    verified_copies = get_verified_copies(attempts, store)
    pending_sources = get_pending_copies(plan, verified_copies).select("source")
    verified_sources = verified_copies.select("log_name", "source").distinct()
    fully_copied = materialize(
        verified_sources.join(pending_sources, "source", "left_anti")
    )
    log_lines = _with_record_urls(to_log_lines(attempts), "log", entries, store)
    removal_lines = _with_record_urls(
        fully_copied.withColumn("line", col("source")), "list", entries, store
    )
    write_records(
        log_lines.unionByName(removal_lines.distinct(), allowMissingColumns=True)
    )

    removable = fully_copied.join(plan, "source", "left_semi").select(
        col("source").alias("path")
    )
    return BatchResult(
        attempts,
        removable.distinct().withColumn("url", resolve_store_url("path", store)),
    )


def _validate_entries(entries: DataFrame) -> None:
    """Require complete entries whose source is a whole bucket that is not also a destination."""
    target_bucket = substring_index("destination_bucket", "/", 1).alias("source_bucket")
    conflicting = entries.join(
        entries.select(target_bucket).distinct(), "source_bucket", "left_semi"
    )
    malformed = entries.where(
        is_incomplete() | col("source_bucket").rlike(r"/|\A\.+\z")
    )
    if entry := malformed.unionByName(conflicting).first():
        raise ValueError(
            f"can't archive {entry.source_bucket!r} to {entry.destination_bucket!r}"
        )


def _list_sources(entries: DataFrame, store: str) -> DataFrame:
    roots = entries.select(
        resolve_store_url(storage_path("source_bucket"), store).alias("root")
    )
    return (
        list_files(roots)
        .withColumn("bucket", substring_index("root", "/", -1))
        .withColumn("path", storage_path("bucket", "relative_path"))
    )


def _with_record_urls(
    lines: DataFrame, record_type: str, entries: DataFrame, store: str
) -> DataFrame:
    """Join each line to the source and destination `url` of its `log` or `list` file."""
    output_paths = entry_output_paths()
    url_columns = (
        resolve_store_url(output_paths[f"{record_type}_at_{side}"], store)
        for side in ("source", "destination")
    )
    record_urls = entries.select(
        "log_name", explode(array(*url_columns)).alias("url")
    ).distinct()
    return join_dimension(lines, record_urls, "log_name", spread="source").drop(
        "log_name"
    )
