"""Storage usage profiles: largest objects, duplicate content and object age."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, try_divide, when

from stowkeep.functions.measures import object_totals
from stowkeep.functions.times import DAY, age_micros
from stowkeep.inventory.objects import deduplicate_objects, join_owner_workspace
from stowkeep.operators.multisets import with_membership
from stowkeep.operators.ordering import top_k_per_group
from stowkeep.sources.schemas import WORKSPACE_KEY


def get_largest_objects(
    listing: DataFrame, workspaces: DataFrame, references: DataFrame, k: int
) -> DataFrame:
    """Return each workspace's `k` largest objects, flagging those its own data model references."""
    largest = top_k_per_group(
        listing.where(col("size_bytes").isNotNull()).select(
            "bucket", "path", "size_bytes"
        ),
        "size_rank",
        k,
        group=["bucket"],
        order=[desc("size_bytes"), "path"],
    )
    largest_with_owner = join_owner_workspace(largest, workspaces)
    return with_membership(
        largest_with_owner, "in_attributes", references, [*WORKSPACE_KEY, "path"]
    ).select(*WORKSPACE_KEY, "size_rank", "path", "size_bytes", "in_attributes")


def find_duplicate_content(listing: DataFrame) -> DataFrame:
    """Return one row per (checksum, size) pair shared by multiple non-empty objects.

    Paths and buckets are deduplicated in a single shuffle whose key includes the path or bucket,
    so even the most common content is distributed across all tasks, avoiding skew.
    """
    content_key = ["md5", "size_bytes"]
    candidates = listing.where(col("md5").isNotNull() & (col("size_bytes") > 0))
    return (
        candidates.select(*content_key, "path")
        .unionByName(
            candidates.select(*content_key, "bucket"), allowMissingColumns=True
        )
        .distinct()
        .groupBy(*content_key)
        .agg(
            count("path").alias("n_copies"),
            count("bucket").alias("n_buckets"),
            F.min("path").alias("first_path"),
        )
        .where(col("n_copies") > 1)
        .withColumn("redundant_bytes", (col("n_copies") - 1) * col("size_bytes"))
    )


def compute_age_profile(
    listing: DataFrame, workspaces: DataFrame, as_of: str
) -> DataFrame:
    """Group each workspace's objects into age bands based on storage class minimum durations."""
    age = age_micros("updated_at", as_of)
    age_band = (
        when(age.isNull(), "unknown")
        .when(age < 30 * DAY, "under_30")
        .when(age < 90 * DAY, "30_to_90")
        .when(age < 365 * DAY, "90_to_365")
        .otherwise("from_365")
    )
    bucket_bytes = F.sum("total_bytes").over(Window.partitionBy("bucket"))
    band_totals = (
        deduplicate_objects(listing, "size_bytes", "updated_at")
        .groupBy("bucket", age_band.alias("age_band"))
        .agg(*object_totals())
        .withColumn("byte_share", try_divide("total_bytes", bucket_bytes))
    )
    return band_totals.join(workspaces, "bucket").select(
        *WORKSPACE_KEY, "age_band", "n_objects", "total_bytes", "byte_share"
    )
