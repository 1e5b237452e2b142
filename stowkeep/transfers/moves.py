"""Migrates files between buckets without overwriting files or breaking data model links."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, isnotnull, lit, zeroifnull

from stowkeep.model.paths import MODEL_CELL_KEY, path_occurrences
from stowkeep.model.rewrite import moving_pairs, write_rewritten
from stowkeep.operators.joins import join_large, look_up
from stowkeep.plans.agenda import BUCKET_PAIR_KEY, bucket_pairs
from stowkeep.plans.copies import plan_mirror_copies
from stowkeep.session import side_by_side
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import write_path_list, write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import new_version
from stowkeep.sources.tables import Tables
from stowkeep.transfers.copying import (
    Store,
    copy_files,
    get_verified_copies,
    get_pending_copies,
)
from stowkeep.transfers.records import to_log_lines, write_records


def move_and_relink(
    tables: Tables,
    agenda_df: DataFrame,
    inventory_df: DataFrame,
    store: Store,
    output: str,
) -> DataFrame:
    """Mirror the listed files in the source buckets and point the data models at the copies.

    Returns `(source, moved, final_path, n_links_updated)` for each file. The updated tables and
    the list of sources to remove are published together, and only after the copies are verified.
    """
    is_whole_bucket = ~col("source_bucket").contains("/")
    pairs_df = (
        moving_pairs(bucket_pairs(agenda_df))
        .where(is_whole_bucket)
        .select(BUCKET_PAIR_KEY)
    )
    plan_df = materialize(plan_mirror_copies(pairs_df, inventory_df, "updated_at"))
    conflict_free_df = materialize(
        _exclude_destination_conflicts(plan_df, inventory_df)
    )
    attempts_df = copy_files(conflict_free_df, store, f"{output}/journal")
    pending_df = get_pending_copies(
        conflict_free_df, get_verified_copies(attempts_df, store)
    ).select("source")
    moved_df = conflict_free_df.join(pending_df, "source", "left_anti").select(
        "source", "destination"
    )
    moved_df = materialize(moved_df.toDF("old_path", "new_path"))

    references_df = path_occurrences(tables.workspaces, tables.entities)
    references_df = materialize(references_df.withColumnRenamed("path", "old_path"))
    updates_df = materialize(
        join_large(references_df, moved_df, "old_path", spread=MODEL_CELL_KEY)
    )
    report_df = (
        plan_df.select(col("source").alias("old_path"))
        .join(moved_df, "old_path", "left")
        .join(updates_df.groupBy("old_path").count(), "old_path", "left")
        .select(
            col("old_path").alias("source"),
            isnotnull("new_path").alias("moved"),
            coalesce("new_path", "old_path").alias("final_path"),
            zeroifnull("count").alias("n_links_updated"),
        )
    )
    spark = tables.spark
    removable_df = moved_df.withColumnRenamed("old_path", "path")
    with new_version(spark, f"{output}/moved") as version_dir, side_by_side(
        spark
    ) as submit:
        log_url = concat(
            lit(f"{filesystem.qualify_path(spark, version_dir)}/logs/"), "log_name"
        )
        submit(write_records, to_log_lines(attempts_df).withColumn("url", log_url))
        submit(write_path_list, removable_df, f"{version_dir}/removal_list")
        submit(
            write_rewritten, tables.entities, tables.workspaces, updates_df, version_dir
        )
        return write_table(report_df, f"{version_dir}/report")


def _exclude_destination_conflicts(
    plan_df: DataFrame, inventory_df: DataFrame
) -> DataFrame:
    """Drop copies whose destination is already in the inventory or is shared with another copy."""
    duplicates_df = (
        plan_df.groupBy("destination").count().where(col("count") > 1).drop("count")
    )
    conflicts_df = duplicates_df.union(inventory_df.select("path"))
    return look_up(plan_df, conflicts_df, "destination", "left_anti", spread="source")
