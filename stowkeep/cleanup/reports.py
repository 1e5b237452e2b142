"""Reports on flagged objects: matches per rule and estimated cleanup savings.

Objects are aggregated by bucket before joining to their owners, which keeps the join small.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, xxhash64

from stowkeep.cleanup.rules import FLAGS, NOMINATED, OBJECT_KEY
from stowkeep.fleet.usage import monthly_cost
from stowkeep.functions.measures import object_totals, percent, total
from stowkeep.functions.paths import file_type
from stowkeep.inventory.objects import aggregate_per_workspace, join_owner_workspace
from stowkeep.operators.ordering import top_k_per_group, with_rank
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY


def count_flags(flagged: DataFrame, *group_keys: str) -> DataFrame:
    """Count listing rows per group, both in total (`n_files`) and for each flag."""
    return flagged.groupBy(*group_keys).agg(
        total("n_listed").alias("n_files"),
        *(total("n_listed", col(flag)).alias(flag) for flag in FLAGS),
    )


def summarize_flags(flagged: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return one row per workspace and flag, with counts and the percentage of files flagged."""
    n_files = col("n_files")
    n_true = col("n_true")
    return (
        count_flags(flagged, "bucket")
        .join(workspaces, "bucket")
        .unpivot([*WORKSPACE_KEY, "n_files"], list(FLAGS), "flag", "n_true")
        .select(
            *WORKSPACE_KEY,
            "flag",
            n_files,
            n_true,
            (n_files - n_true).alias("n_false"),
            percent(n_true, n_files).alias("percent_true"),
        )
    )


def estimate_savings(flagged: DataFrame, workspace_locations: DataFrame) -> DataFrame:
    """Rank workspaces by monthly savings. `workspace_locations` must include `location_type`."""
    savings = aggregate_per_workspace(
        flagged, workspace_locations, *_cleanup_aggregates()
    ).select(
        *WORKSPACE_KEY,
        "total_bytes",
        "n_nominated",
        "nominated_bytes",
        monthly_cost("nominated_bytes").alias("monthly_saving"),
    )
    return with_rank(savings, "saving_rank", "monthly_saving")


def summarize_by_file_type(flagged: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Aggregate total and nominated object counts and bytes by namespace and file type."""
    totals = flagged.groupBy("bucket", file_type("path").alias("file_type")).agg(
        *_cleanup_aggregates()
    )
    sums = [F.sum(measure).alias(measure) for measure in totals.columns[2:]]
    return (
        join_owner_workspace(totals, workspaces, spread="file_type")
        .groupBy("namespace", "file_type")
        .agg(*sums, count_if(col("n_nominated") > 0).alias("n_workspaces"))
    )


def sample_for_review(
    flagged: DataFrame, workspaces: DataFrame, sample_size: int, seed: int
) -> DataFrame:
    """Uniformly sample each workspace's nominated objects by taking the smallest path hashes."""
    nominated = materialize(
        flagged.where(NOMINATED).select("bucket", "path", "size_bytes")
    )
    path_hash = xxhash64(lit(seed), "path")
    sampled = top_k_per_group(
        nominated, "draw", sample_size, group=["bucket"], order=[path_hash, "path"]
    )
    counts = aggregate_per_workspace(
        nominated, workspaces, count("*").alias("n_nominated")
    )
    return sampled.join(counts, "bucket").select(
        *OBJECT_KEY, "size_bytes", "n_nominated"
    )


def _cleanup_aggregates() -> list[Column]:
    return [
        *object_totals(),
        count_if(NOMINATED).alias("n_nominated"),
        total("size_bytes", col(NOMINATED)).alias("nominated_bytes"),
    ]
