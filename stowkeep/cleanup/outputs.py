"""Workflow output reports: storage per submission and orphaned output folders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, startswith

from stowkeep.cleanup.submissions import (
    SUBMISSION_KEY,
    ids_by_bucket,
    with_candidate_ids,
)
from stowkeep.functions.measures import object_totals, total
from stowkeep.functions.paths import path_segment, storage_path
from stowkeep.inventory.objects import deduplicate_objects, join_owner_workspace
from stowkeep.sources.schemas import WORKSPACE_KEY

# Outputs are stored under `gs://bucket/submissions/<submission id>/`; the ID is the fifth segment.
_OUTPUTS_FOLDER = "submissions"
_SUBMISSION_ID_SEGMENT = 5


def compute_output_sizes(
    flagged: DataFrame, workspaces: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return each submission with totals for its workspace's objects whose path contains its ID.

    Objects are pre-aggregated by candidate ID, so even a large submission joins as a single row.
    """
    referenced_bytes = total("size_bytes", col("in_attributes")).alias(
        "referenced_bytes"
    )
    totals = (
        with_candidate_ids(flagged, ids_by_bucket(submissions, workspaces))
        .withColumn("submission_id", explode("candidates"))
        .groupBy(*SUBMISSION_KEY)
        .agg(*object_totals(), referenced_bytes)
    )
    with_owners = join_owner_workspace(totals, workspaces, spread="submission_id").drop(
        "bucket"
    )
    join_keys = ["submission_id", *WORKSPACE_KEY]
    return (
        submissions.select(*join_keys, "status")
        .distinct()
        .join(with_owners, join_keys, "left")
        .fillna(0)
    )


def find_orphan_folders(
    listing: DataFrame, workspaces: DataFrame, submissions: DataFrame
) -> DataFrame:
    """Return folders under `submissions/` that match no submission ID in their workspace."""
    folder_id = path_segment("path", _SUBMISSION_ID_SEGMENT)
    folder_prefix = storage_path("bucket", lit(_OUTPUTS_FOLDER), folder_id, lit(""))
    outputs = listing.where(startswith("path", folder_prefix) & (folder_id != ""))
    folder_totals = (
        deduplicate_objects(outputs, "size_bytes", "updated_at")
        .groupBy("bucket", folder_id.alias("folder_id"))
        .agg(*object_totals(), F.max("updated_at").alias("last_updated_at"))
    )
    known_folders = submissions.select(
        *WORKSPACE_KEY, col("submission_id").alias("folder_id")
    ).distinct()
    return (
        join_owner_workspace(folder_totals, workspaces, spread="folder_id")
        .join(known_folders, known_folders.columns, "left_anti")
        .drop("bucket")
    )
