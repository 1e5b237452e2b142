"""Track the last known size of each workspace from polls that may arrive out of order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by, when

from stowkeep.fleet.usage import is_valid_measurement, monthly_cost
from stowkeep.sources.schemas import WORKSPACE_KEY


def last_known_usage(polls: DataFrame) -> DataFrame:
    """Return the latest poll and size. Max ignores duplicates, so state is one row per workspace."""
    measured_at = when(is_valid_measurement(), col("polled_at"))
    return polls.groupBy(*WORKSPACE_KEY).agg(
        F.max("polled_at").alias("last_polled_at"),
        max_by("status_code", "polled_at").alias("last_status_code"),
        F.max(measured_at).alias("measured_at"),
        max_by("usage_bytes", measured_at).alias("storage_bytes"),
    )


def with_cost(usage: DataFrame, workspace_locations: DataFrame) -> DataFrame:
    """Add the monthly storage cost, dropping workspaces that no longer exist."""
    return usage.join(workspace_locations, WORKSPACE_KEY).select(
        *usage.columns, monthly_cost("storage_bytes").alias("cost_per_month")
    )
