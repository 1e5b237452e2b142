"""Restore plans that reverse a nested copy or the copies recorded in a copy log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, length, lit, struct, substr

from stowkeep.copylog.lines import deduplicate_lines, is_ok
from stowkeep.functions.paths import RESTORED_LOG_SUFFIX, restore_log_name, storage_path
from stowkeep.operators.prefixes import join_on_folder_prefix
from stowkeep.plans.agenda import BUCKET_PAIR_KEY
from stowkeep.sources.schemas import LOG_LINE_KEY


def plan_bucket_restores(
    pairs: DataFrame, listing: DataFrame, *extra_cols: str
) -> DataFrame:
    """Plan restores from `gs://D/S/p` to `gs://S/p`, excluding the `gs://D/S/` folder marker.

    `extra_cols` names additional listing columns to keep.
    """
    bucket_cols = ["workspace_bucket", "archive_root"]
    folders = (
        pairs.select(*BUCKET_PAIR_KEY)
        .toDF(*bucket_cols)
        .withColumn("folder", storage_path("archive_root", "workspace_bucket", lit("")))
    )
    relative_path = substr("path", length("folder") + 1)
    return (
        join_on_folder_prefix(
            listing.select("bucket", "path", "size_bytes", *extra_cols), folders
        )
        .where(col("path") != col("folder"))
        .distinct()
        .select(
            *bucket_cols,
            col("path").alias("source"),
            storage_path("workspace_bucket", relative_path).alias("destination"),
            "size_bytes",
            restore_log_name(*bucket_cols).alias("log_name"),
            *extra_cols,
        )
    )


def plan_file_restores(copy_log: DataFrame) -> DataFrame:
    """Swap source and destination for each distinct log line that has a destination."""
    complete_lines = copy_log.where(col("destination").isNotNull())
    return deduplicate_lines(complete_lines, "source", "destination", "result").select(
        *LOG_LINE_KEY,
        col("destination").alias("restore_from"),
        col("source").alias("restore_to"),
        is_ok().alias("was_ok"),
    )


def plan_restore_copies(restores: DataFrame) -> DataFrame:
    """Convert the output of `plan_file_restores` to a copy plan with one copy per file to restore.

    If a file has multiple log lines, use the last successful one, or the last if none succeeded.
    """
    preferred_line = F.max(struct("was_ok", *LOG_LINE_KEY, "restore_from"))
    return (
        restores.groupBy(col("restore_to").alias("destination"))
        .agg(preferred_line.alias("line"))
        .select(
            concat("line.log_name", lit(RESTORED_LOG_SUFFIX)).alias("log_name"),
            col("line.restore_from").alias("source"),
            "destination",
            lit(None).cast("bigint").alias("size_bytes"),
        )
    )


def find_unrestorable_lines(copy_log: DataFrame) -> DataFrame:
    """Return the distinct log lines that were truncated before the destination field."""
    return copy_log.where(col("destination").isNull()).distinct()
