"""Audit bulk moves against their copy logs and the inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    lit,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from stowkeep.copylog.lines import deduplicate_lines, is_ok
from stowkeep.fleet.tags import has_tag
from stowkeep.functions.paths import (
    COPY_LOG_SUFFIX,
    REMOVAL_LIST_SUFFIX,
    copy_log_name,
    storage_path,
)
from stowkeep.functions.times import utc_date
from stowkeep.inventory.objects import deduplicate_objects
from stowkeep.operators.joins import join_large, bloom_prefilter
from stowkeep.plans.agenda import (
    ENTRY_COLUMNS,
    BUCKET_PAIR_KEY,
    bucket_pairs,
    cleaned,
    entry_output_paths,
)
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sources.schemas import SCHEMAS, WORKSPACE_KEY

ARCHIVED_TAG = "archived"


def reconcile_archives(
    agenda: DataFrame, copy_log: DataFrame, listing: DataFrame
) -> DataFrame:
    """Report copy counts, remaining source objects and record file presence per agenda entry."""
    moves = cleaned(agenda).dropna(subset=BUCKET_PAIR_KEY).distinct()
    entries = moves.withColumn("log_name", copy_log_name(*BUCKET_PAIR_KEY))
    attempt_counts = (
        deduplicate_lines(copy_log, "result")
        .groupBy("log_name")
        .agg(count("*").alias("n_attempted"), count_if(is_ok()).alias("n_ok"))
    )
    source_buckets = moves.select(col("source_bucket").alias("bucket"))
    remaining = deduplicate_objects(
        bloom_prefilter(listing, source_buckets, "bucket")
    ).toDF("source", "source_bucket")
    remaining_counts = remaining.groupBy("source_bucket").agg(
        count("*").alias("n_left")
    )
    copied = copy_log.where(is_ok()).select("log_name", "source").distinct()
    not_removed_counts = (
        join_large(copied, remaining, "source", spread="log_name")
        .groupBy("log_name", "source_bucket")
        .agg(count("*").alias("n_not_removed"))
    )
    return (
        _with_record_flags(entries, listing)
        .join(attempt_counts, "log_name", "left")
        .join(not_removed_counts, ["log_name", "source_bucket"], "left")
        .join(remaining_counts, "source_bucket", "left")
        .fillna(0)
        .withColumn("n_not_copied", col("n_left") - col("n_not_removed"))
        .select(
            *ENTRY_COLUMNS,
            *attempt_counts.columns,
            "n_not_removed",
            "n_not_copied",
            *entry_output_paths()
        )
    )


def get_completed_moves(agenda: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Return the buckets with a move in which every logged source was copied successfully.

    `archived_to` is the lexicographically smallest completed destination, and `archived_on` is the
    UTC date on which its log ended.
    """
    complete_logs = (
        copy_log.groupBy("log_name", "source")
        .agg(bool_or(is_ok()).alias("copied"), F.max("ended_at").alias("ended_at"))
        .groupBy("log_name")
        .agg(bool_and("copied").alias("complete"), F.max("ended_at").alias("ended_at"))
        .where("complete")
        .withColumn("archived_on", utc_date("ended_at"))
    )
    move = struct(
        storage_path("destination_bucket").alias("archived_to"), "archived_on"
    )
    return (
        bucket_pairs(agenda)
        .withColumn("log_name", copy_log_name(*BUCKET_PAIR_KEY))
        .join(complete_logs, "log_name")
        .groupBy(col("source_bucket").alias("bucket"))
        .agg(F.min(move).alias("move"))
        .select("bucket", "move.*")
    )


def get_workspaces_table(spark: SparkSession, root: str) -> StoredTable:
    """Return the workspaces table with `archived_to` and `archived_on` added to its schema."""
    archive_fields = [
        StructField("archived_to", StringType()),
        StructField("archived_on", DateType()),
    ]
    return StoredTable(
        spark,
        root,
        StructType([*SCHEMAS["workspaces"], *archive_fields]),
        WORKSPACE_KEY,
    )


def mark_archived(workspaces: StoredTable, moves: DataFrame) -> DataFrame:
    """Record the completed moves, tag their workspaces, and return the table with `tag_added`."""
    updated_tags = array_append(coalesce("tags", array()), ARCHIVED_TAG)
    updates = materialize(
        workspaces.read()
        .drop("archived_to", "archived_on")
        .join(moves, "bucket")
        .withColumn("tag_added", ~has_tag(ARCHIVED_TAG))
        .withColumn("tags", when(col("tag_added"), updated_tags).otherwise(col("tags")))
    )
    workspaces.merge(updates)
    tag_flags = updates.select(*WORKSPACE_KEY, "tag_added")
    return (
        workspaces.read()
        .join(tag_flags, WORKSPACE_KEY, "left")
        .fillna({"tag_added": False})
    )


def _with_record_flags(entries: DataFrame, listing: DataFrame) -> DataFrame:
    path = col("path")
    record_files = listing.where(
        path.endswith(COPY_LOG_SUFFIX) | path.endswith(REMOVAL_LIST_SUFFIX)
    )
    existing_paths = record_files.select("path", lit(True).alias("present")).distinct()
    output_paths = entry_output_paths()
    return (
        entries.withColumns(output_paths)
        .unpivot(entries.columns, list(output_paths), "place", "path")
        .join(existing_paths, "path", "left")
        .groupBy(*entries.columns)
        .agg(
            *(
                (count_if(col("present") & (col("place") == name)) > 0).alias(name)
                for name in output_paths
            )
        )
    )
