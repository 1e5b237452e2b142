"""Deduplicate listing rows into objects and join them to their owning workspaces."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from stowkeep.functions.paths import bucket_of
from stowkeep.operators.joins import ColumnNames, join_dimension
from stowkeep.sources.schemas import WORKSPACE_KEY


def deduplicate_objects(listing: DataFrame, *columns: str) -> DataFrame:
    """Return one row per path, with its bucket and the given listing columns.

    Rows with the same path are exact duplicates. Grouping by path alone leaves the result
    partitioned for the join on path that usually follows, so the inventory is shuffled once.
    """
    objects = (
        listing.groupBy("path").agg(
            *(F.max(column).alias(column) for column in columns)
        )
        if columns
        else listing.select("path").distinct()
    )
    return objects.withColumn("bucket", bucket_of("path"))


def build_size_lookup(listing: DataFrame) -> DataFrame:
    """Build a lookup table for `look_up` with `path`, `size_bytes` and an `is_stored` flag."""
    return listing.select("path", "size_bytes", lit(True).alias("is_stored"))


def join_owner_workspace(
    df: DataFrame, workspaces: DataFrame, spread: ColumnNames = ()
) -> DataFrame:
    """Join each row to the workspace that owns its `bucket`, dropping unmatched rows."""
    return join_dimension(
        df, workspaces.select("bucket", *WORKSPACE_KEY), "bucket", spread=spread
    )


def filter_by_buckets(df: DataFrame, buckets: DataFrame) -> DataFrame:
    """Keep the rows whose `bucket` appears in `buckets`."""
    return join_dimension(df, buckets.select("bucket"), "bucket", "left_semi")


def aggregate_per_workspace(
    objects: DataFrame, workspaces: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-bucket object counts and sums to `workspaces`, using 0 for empty buckets.

    The objects are aggregated first, so a large bucket enters the join as a single row.
    """
    totals = objects.groupBy("bucket").agg(*aggregates)
    return workspaces.join(totals, "bucket", "left").fillna(0, totals.columns[1:])
