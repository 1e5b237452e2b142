"""Workspace bucket locations, latest storage usage and monthly storage costs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, max_by, when

from stowkeep.functions.measures import GIB, TIB
from stowkeep.sources.schemas import HTTP_OK, WORKSPACE_KEY

# Dollars per TiB per month, for multi-region buckets and for all other location types.
MULTI_REGION_RATE = 26
REGIONAL_RATE = 20

# Defaults for buckets whose location lookup failed.
MULTI_REGION = "multi-region"
DEFAULT_LOCATION = "US"


def get_latest_usage(polls_df: DataFrame) -> DataFrame:
    """Return each workspace's `storage_bytes` from its latest poll, or null if that poll failed."""
    usage_bytes = when(col("status_code") == HTTP_OK, col("usage_bytes"))
    return polls_df.groupBy(*WORKSPACE_KEY).agg(
        max_by(usage_bytes, "polled_at").alias("storage_bytes"),
        F.max("polled_at").alias("polled_at"),
    )


def is_valid_measurement() -> Column:
    """Check whether a poll succeeded and returned a non-null size."""
    return (col("status_code") == HTTP_OK) & col("usage_bytes").isNotNull()


def with_location(workspaces_df: DataFrame, locations_df: DataFrame) -> DataFrame:
    """Add each bucket's location, or the default if unknown, and a 0/1 lookup success flag."""
    has_location = col("location").isNotNull()
    return workspaces_df.join(locations_df, "bucket", "left").withColumns(
        {
            "location_request_successful": has_location.cast("int"),
            "location_type": when(has_location, col("location_type")).otherwise(
                MULTI_REGION
            ),
            "location": coalesce("location", lit(DEFAULT_LOCATION)),
        }
    )


def monthly_cost(bytes_col: str) -> Column:
    """Compute the monthly storage cost of `bytes_col` at the rate for the row's `location_type`."""
    is_multi_region = col("location_type") == MULTI_REGION
    rate = when(is_multi_region, MULTI_REGION_RATE).otherwise(REGIONAL_RATE)
    return rate * (col(bytes_col) / TIB)


def compute_workspace_costs(
    workspaces_df: DataFrame, locations_df: DataFrame, polls_df: DataFrame
) -> DataFrame:
    """Add location, size and `cost_per_month` to workspaces. Unknown sizes and costs are null."""
    return (
        with_location(workspaces_df, locations_df)
        .join(get_latest_usage(polls_df), WORKSPACE_KEY, "left")
        .withColumns(
            {
                "storage_gib": col("storage_bytes") / GIB,
                "storage_tib": col("storage_bytes") / TIB,
                "cost_per_month": monthly_cost("storage_bytes"),
            }
        )
    )
