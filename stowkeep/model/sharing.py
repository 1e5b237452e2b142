"""Find workspaces that reference files in each other's buckets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if

from stowkeep.functions.measures import total
from stowkeep.functions.paths import bucket_of
from stowkeep.inventory.objects import build_size_lookup
from stowkeep.operators.graphs import connected_components
from stowkeep.operators.joins import join_dimension, join_large, look_up
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY

OWNER = ["owner_namespace", "owner_name"]


def with_path_owner(
    path_refs: DataFrame, workspaces: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each path's `bucket` and the `OWNER` columns identifying the workspace that owns it."""
    owners = workspaces.select("bucket", *WORKSPACE_KEY).toDF("bucket", *OWNER)
    with_bucket = path_refs.withColumn("bucket", bucket_of("path"))
    return join_dimension(with_bucket, owners, "bucket", how, spread=path_refs.columns)


def is_own_bucket() -> Column:
    """Check whether the referencing workspace is the path's `OWNER`."""
    return (col("namespace") == col("owner_namespace")) & (
        col("name") == col("owner_name")
    )


def dependencies(
    path_refs: DataFrame, workspaces: DataFrame, listing: DataFrame
) -> DataFrame:
    """Aggregate cross-workspace file references by referencing workspace and bucket owner."""
    with_owner = with_path_owner(
        path_refs.select(*WORKSPACE_KEY, "path").distinct(), workspaces
    )
    cross_workspace_refs = materialize(with_owner.where(~is_own_bucket()))
    return (
        look_up(
            cross_workspace_refs,
            build_size_lookup(listing),
            "path",
            spread=WORKSPACE_KEY,
        )
        .groupBy(*WORKSPACE_KEY, *OWNER)
        .agg(
            count("*").alias("n_paths"),
            count_if(col("is_stored").isNull()).alias("n_missing"),
            total("size_bytes").alias("total_bytes"),
        )
    )


def move_groups(path_refs: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Group workspaces into connected components based on their file references.

    Each group is labelled with its minimum bucket name.
    """
    buckets = workspaces.select(*WORKSPACE_KEY, col("bucket").alias("node"))
    bucket_refs = path_refs.select(
        *WORKSPACE_KEY, bucket_of("path").alias("target")
    ).distinct()
    targets = workspaces.select(col("bucket").alias("target"))
    matched_refs = join_dimension(
        bucket_refs, targets, "target", "left_semi", spread=WORKSPACE_KEY
    )
    edges = join_dimension(matched_refs, buckets, WORKSPACE_KEY, spread="target")

    members = buckets.join(connected_components(edges), "node", "left").select(
        *WORKSPACE_KEY, coalesce("component", "node").alias("group_bucket")
    )
    group_sizes = members.groupBy("group_bucket").agg(count("*").alias("group_size"))
    return join_large(
        members, group_sizes, "group_bucket", spread=WORKSPACE_KEY
    ).select(*WORKSPACE_KEY, "group_bucket", "group_size")
