"""Planning jobs that run against a data directory.

Jobs read the buckets to move from an explicit bucket pair (with or without `gs://`), from a
headerless tab-separated `agenda_file`, or by default from the `agenda` table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowkeep.functions.paths import SCHEME
from stowkeep.plans import copies, downloads, restores
from stowkeep.plans.agenda import (
    ENTRY_COLUMNS,
    bucket_pairs,
    validate_entries,
    build_agenda_for_tag,
)
from stowkeep.session import side_by_side
from stowkeep.sinks.files import cluster_by_range, write_delimited, write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import get_current_version, new_version, publish_table
from stowkeep.sources.requests import resolve_agenda, resolve_manifest
from stowkeep.sources.tables import Tables, parse_workspace


def archive_agenda(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    tag: str = "archive",
    destination: str = "vault-main",
) -> DataFrame:
    """Build the agenda of buckets to archive from the accessible workspaces with a given tag.

    Writes the headerless, tab-separated `agenda`.
    """
    agenda = build_agenda_for_tag(Tables(spark, data_dir).workspaces, tag, destination)
    with new_version(spark, output) as version_dir:
        write_delimited(agenda, f"{version_dir}/agenda", header=False)
    return agenda


def agenda_validate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
) -> DataFrame:
    """Check a hand-edited agenda for entries that would fail or be unsafe in a bulk move.

    Writes valid entries to a new `agenda`, and invalid entries with their status to `quarantine`.
    """
    tables = Tables(spark, data_dir)
    validated = materialize(
        validate_entries(resolve_agenda(tables, agenda_file), tables.workspaces)
    )
    is_valid = col("status") == "ok"
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(write_table, validated.where(~is_valid), f"{version_dir}/quarantine")
        write_delimited(
            validated.where(is_valid).select(*ENTRY_COLUMNS),
            f"{version_dir}/agenda",
            header=False,
        )
    return validated


def plan_copy_nested(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
    source: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Plan the copy of each bucket into a folder named after it at the destination.

    Writes the table `plan`.
    """
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file, source, destination))
    return publish_table(
        copies.plan_nested_copies(pairs, tables.bucket_objects), output, "plan"
    )


def plan_copy_mirror(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
    source: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Plan the copy of each bucket's contents directly into the destination.

    Writes the table `plan`.
    """
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file, source, destination))
    return publish_table(
        copies.plan_mirror_copies(pairs, tables.bucket_objects), output, "plan"
    )


def copy_resume_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
) -> DataFrame:
    """Resume interrupted or partially failed moves: plan the nested copies not logged as successful.

    Writes the table `plan`.
    """
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file))
    plan = copies.plan_nested_copies(pairs, tables.bucket_objects)
    remaining = copies.remaining_copies(plan, tables.copy_log)
    return publish_table(remaining, output, "plan").drop("log_name")


def mirror_collisions(
    spark: SparkSession, data_dir: str, *, agenda_file: str | None = None
) -> DataFrame:
    """Find the files that mirrored copies would overwrite, before anything is copied."""
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file))
    return copies.find_overwritten_paths(pairs, tables.bucket_objects)


def plan_restore_bucket(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
    workspace_bucket: str | None = None,
    archive: str | None = None,
) -> DataFrame:
    """Plan the restore of archived buckets from their folders in the archive.

    Writes the table `plan`.
    """
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file, workspace_bucket, archive))
    listing = tables.bucket_objects
    if archive:
        listing = listing.where(
            col("bucket") == archive.replace(SCHEME, "").partition("/")[0]
        )
    return publish_table(restores.plan_bucket_restores(pairs, listing), output, "plan")


def plan_restore_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    logs: Sequence[str] = (),
    ok_only: bool = False,
) -> DataFrame:
    """Reverse copy logs: plan the copy of each logged destination back to its source.

    Writes the table `plan`, and the lines without a destination to `quarantine`.
    """
    copy_log = Tables(spark, data_dir).logs(logs)
    plan = restores.plan_file_restores(copy_log)
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(
            write_table,
            restores.find_unrestorable_lines(copy_log),
            f"{version_dir}/quarantine",
        )
        return write_table(
            plan.where("was_ok") if ok_only else plan, f"{version_dir}/plan"
        )


def download_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    manifest_file: str | None = None,
    workspace: str | None = None,
    entity_type: str | None = None,
    column: str | None = None,
    batches: int = 10,
) -> DataFrame:
    """Plan the download of the files in the requested data-model columns, in batches.

    Writes `downloads`, clustered so that `download_list_of` reads only the requested list, and
    `rejected` with the reason for each rejected request.
    """
    tables = Tables(spark, data_dir, [workspace] if workspace else ())
    manifest = resolve_manifest(tables, manifest_file, workspace, entity_type, column)
    planned, rejected = downloads.plan_downloads(
        manifest, tables.entity_exports, batches
    )
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(write_table, rejected, f"{version_dir}/rejected")
        return write_table(
            cluster_by_range(planned, *downloads.REQUEST_KEY, "row_no"),
            f"{version_dir}/downloads",
        )


def download_list_of(
    spark: SparkSession,
    planned: str,
    *,
    workspace: str,
    entity_type: str,
    column: str,
    batch: int,
) -> DataFrame:
    """Read the paths for one request and batch from the output of `download_batches`."""
    df = spark.read.parquet(f"{get_current_version(spark, planned)}/downloads")
    filter_values = *parse_workspace(workspace), entity_type, column, batch
    for name, value in zip([*downloads.REQUEST_KEY, "batch_no"], filter_values):
        df = df.where(col(name) == value)
    return df.orderBy("row_no").select("path")


def download_name_collisions(
    spark: SparkSession, data_dir: str, *, manifest_file: str | None = None
) -> DataFrame:
    """Find files that would overwrite each other when a column is downloaded into one folder."""
    tables = Tables(spark, data_dir)
    manifest = resolve_manifest(tables, manifest_file)
    planned, _ = downloads.plan_downloads(manifest, tables.entity_exports, batches=1)
    return downloads.find_name_collisions(planned)
