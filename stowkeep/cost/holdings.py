"""Inputs to cost estimates (holdings): each workspace's size, file count and location."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, when

from stowkeep.cost.rates import priced_location
from stowkeep.fleet.usage import get_latest_usage
from stowkeep.functions.measures import GIB
from stowkeep.functions.paths import is_log
from stowkeep.inventory.objects import deduplicate_objects, aggregate_per_workspace
from stowkeep.operators.joins import bloom_prefilter
from stowkeep.sources.schemas import WORKSPACE_KEY


def with_home_location(workspaces: DataFrame, locations: DataFrame) -> DataFrame:
    """Add the bucket's `location_type` and its location as `home` (null if it has no rates)."""
    home_locations = locations.select(
        "bucket", "location_type", priced_location("location").alias("home")
    )
    return workspaces.join(home_locations, "bucket", "left")


def assess_pricing_eligibility(
    workspaces: DataFrame, locations: DataFrame, polls: DataFrame
) -> DataFrame:
    """Return every workspace with `usage_gib` and `home`, plus a `reason` if it can't be priced."""
    reason = (
        when(col("polled_at").isNull(), "usage_missing")
        .when(col("storage_bytes").isNull(), "usage_failed")
        .when(col("home").isNull(), "location_unknown")
    )
    return (
        with_home_location(workspaces.select(*WORKSPACE_KEY, "bucket"), locations)
        .join(get_latest_usage(polls), WORKSPACE_KEY, "left")
        .withColumns({"usage_gib": col("storage_bytes") / GIB, "reason": reason})
    )


def filter_priceable(assessed_df: DataFrame) -> DataFrame:
    """Return the holdings: assessed workspaces with a known size and a priced location."""
    return assessed_df.where(col("reason").isNull()).drop("reason")


def filter_unpriceable(assessed_df: DataFrame) -> DataFrame:
    """Return the assessed workspaces that can't be priced, each with its `reason`."""
    return assessed_df.where(col("reason").isNotNull()).select(
        *WORKSPACE_KEY, "bucket", "reason"
    )


def with_file_counts(workspaces: DataFrame, bucket_objects: DataFrame) -> DataFrame:
    """Add `n_files` and `n_files_no_logs`, which are used to compute operation fees."""
    return aggregate_per_workspace(
        deduplicate_objects(bloom_prefilter(bucket_objects, workspaces, "bucket")),
        workspaces,
        count("*").alias("n_files"),
        count_if(~is_log("path")).alias("n_files_no_logs"),
    )
