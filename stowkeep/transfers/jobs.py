"""File transfer jobs. The `run_` jobs execute the reviewed output of a planning job.

Every copy attempt is recorded in `<output>/journal`, so a rerun with the same output executes only
the copies that haven't succeeded yet. The `run_` jobs return the attempts and write them as CSV copy
logs to `<output>/logs`. Copies that share a destination are rejected. Sources are never deleted.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, lit

from stowkeep.functions.paths import SCHEME
from stowkeep.plans.downloads import plan_download_copies, plan_downloads
from stowkeep.plans.restores import plan_restore_copies
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import get_current_version, new_version
from stowkeep.sources.requests import resolve_agenda, resolve_manifest
from stowkeep.sources.tables import Tables
from stowkeep.transfers.copying import copy_files
from stowkeep.transfers.fetching import fetch_files
from stowkeep.transfers.moves import move_and_relink
from stowkeep.transfers.records import to_log_lines, write_records


def run_copy_plan(
    spark: SparkSession,
    plan_dir: str,
    *,
    output: str,
    store: str = SCHEME,
    replace: bool = False,
) -> DataFrame:
    """Execute the copies in a nested, mirror, resume or restore plan."""
    plan_df = spark.read.parquet(f"{get_current_version(spark, plan_dir)}/plan")
    if "restore_from" in plan_df.columns:
        plan_df = materialize(plan_restore_copies(plan_df))
    return _execute_plan(plan_df, store, output, replace)


def run_downloads(
    spark: SparkSession,
    plan_dir: str,
    *,
    target: str,
    output: str,
    store: str = SCHEME,
    replace: bool = False,
) -> DataFrame:
    """Fetch planned downloads into `<target>/<namespace>/<name>/<entity type>/<column>/`.

    `target` is a bucket or a prefix within a bucket.
    """
    downloads_df = spark.read.parquet(
        f"{get_current_version(spark, plan_dir)}/downloads"
    )
    return _execute_plan(
        materialize(plan_download_copies(downloads_df, target)), store, output, replace
    )


def download_execute(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    manifest_file: str | None = None,
    workspace: str | None = None,
    entity_type: str | None = None,
    column: str | None = None,
) -> DataFrame:
    """Export the files referenced by the requested data model columns from the contents table.

    Writes `files/<namespace>/<name>/<entity type>/<column>/`, the `rejected` requests, and the
    returned `report`, which gives the reason for each skipped file.
    """
    tables = Tables(spark, data_dir, [workspace] if workspace else ())
    manifest_df = resolve_manifest(
        tables, manifest_file, workspace, entity_type, column
    )
    downloads_df, rejected_df = plan_downloads(
        manifest_df, tables.entity_exports, batches=1
    )
    with new_version(spark, output) as version_dir:
        write_table(rejected_df, f"{version_dir}/rejected")
        report_df = fetch_files(
            downloads_df,
            tables.object_contents,
            filesystem.qualify_path(spark, version_dir),
        )
        return write_table(report_df, f"{version_dir}/report")


def move_buckets(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str,
    agenda_file: str | None = None,
    store: str = SCHEME,
) -> DataFrame:
    """Mirror the buckets in an agenda and update the data models without breaking valid links.

    A file is skipped if its destination already exists in the inventory or is shared with another
    copy. Writes to `<output>/moved`: `logs`, the updated `entities.parquet` and `workspaces.parquet`,
    the returned `report`, and the `removal_list` to apply once the updated tables are in use.
    """
    tables = Tables(spark, data_dir)
    agenda_df = resolve_agenda(tables, agenda_file)
    return move_and_relink(tables, agenda_df, tables.bucket_objects, store, output)


def _execute_plan(
    plan_df: DataFrame, store: str, output: str, replace: bool
) -> DataFrame:
    spark = plan_df.sparkSession
    copies_df = plan_df.withColumn("updated_at", lit(None).cast("timestamp"))
    attempts_df = copy_files(copies_df, store, f"{output}/journal", replace)
    with new_version(spark, f"{output}/logs") as version_dir:
        log_url = concat(
            lit(f"{filesystem.qualify_path(spark, version_dir)}/"), "log_name"
        )
        write_records(to_log_lines(attempts_df).withColumn("url", log_url))
    return attempts_df.drop("source_updated_at")
