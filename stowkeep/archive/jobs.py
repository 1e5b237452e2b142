"""Archiving jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_size, coalesce, col, lit

from stowkeep.archive import audit, batch, candidates
from stowkeep.cost.holdings import (
    assess_pricing_eligibility,
    filter_priceable,
    with_file_counts,
)
from stowkeep.functions.paths import SCHEME
from stowkeep.sinks.files import write_path_list
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import new_version, resolve_output_root, publish_table
from stowkeep.sources.requests import resolve_agenda
from stowkeep.sources.schemas import WORKSPACE_KEY
from stowkeep.sources.tables import Tables
from stowkeep.sources.text_files import read_agenda


def archive_candidates(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: str = "2025-01-01",
    idle_days: int = 180,
    horizon_days: int = 360,
) -> DataFrame:
    """Rank idle workspaces by the estimated savings from archiving them for `horizon_days`."""
    tables = Tables(spark, data_dir)
    idle_workspaces = candidates.find_idle_workspaces(
        tables.workspaces, tables.bucket_objects, tables.submissions, as_of, idle_days
    )
    idle_workspaces = materialize(idle_workspaces)
    priceable = filter_priceable(
        assess_pricing_eligibility(
            idle_workspaces, tables.bucket_location, tables.bucket_usage
        )
    )
    holdings = with_file_counts(priceable, tables.bucket_objects)
    return candidates.rank_by_saving(idle_workspaces, holdings, horizon_days)


def archive_buckets(
    spark: SparkSession,
    agenda_file: str,
    *,
    output: str,
    store: str = SCHEME,
    replace: bool = False,
    data_dir: str | None = None,
) -> DataFrame:
    """Copy the buckets in an agenda and write record files to both source and destination.

    All attempts are logged in `<output>/journal` and returned, so a rerun with the same output
    resumes the previous run. Sources that are safe to delete are written to the `paths` list in
    `<output>/removable`, for removal with the storage provider's own tool. If `data_dir` is set,
    the file listing comes from its inventory, which avoids listing very large buckets.
    """
    agenda = read_agenda(spark, agenda_file)
    inventory = Tables(spark, data_dir).bucket_objects if data_dir else None
    result = batch.archive(agenda, store, f"{output}/journal", replace, inventory)
    with new_version(spark, f"{output}/removable") as version_dir:
        write_path_list(
            result.removable.select(col("url").alias("path")), f"{version_dir}/paths"
        )
    return result.attempts.drop("source_updated_at")


def archive_batch_reconcile(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
) -> DataFrame:
    """Audit a bulk archive: what was copied, what remains, and whether the record files exist.

    Writes the `audit` table.
    """
    tables = Tables(spark, data_dir)
    agenda = resolve_agenda(tables, agenda_file)
    reconciliation = audit.reconcile_archives(
        agenda, tables.copy_log, tables.bucket_objects
    )
    return publish_table(reconciliation, output, "audit")


def archive_mark_workspaces(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    agenda_file: str | None = None,
) -> DataFrame:
    """Tag fully copied workspaces as archived and record their archive destination and date.

    The table is stored in `<output>/workspaces`; missing workspaces are inserted first.
    """
    tables = Tables(spark, data_dir)
    target_table = audit.get_workspaces_table(
        spark, f"{resolve_output_root(spark, output)}/workspaces"
    )
    source_workspaces = tables.workspaces.to(target_table.schema)
    if target_table.exists():
        target_table.merge(
            source_workspaces.join(target_table.read(), WORKSPACE_KEY, "left_anti")
        )
    else:
        target_table.replace(source_workspaces)
    moves = audit.get_completed_moves(
        resolve_agenda(tables, agenda_file), tables.copy_log
    )
    n_tags = coalesce(array_size("tags"), lit(0)).alias("n_tags")
    return audit.mark_archived(target_table, moves).select(
        *WORKSPACE_KEY, "archived_to", "archived_on", "tag_added", n_tags
    )
