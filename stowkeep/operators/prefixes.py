"""Prefix joins between paths and their ancestor folders."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, explode

from stowkeep.functions.paths import bucket_of, folder_prefix, slash_count
from stowkeep.operators.joins import join_dimension


def join_on_folder_prefix(df: DataFrame, folders: DataFrame) -> DataFrame:
    """Join each row to every row of `folders` whose `folder` is a prefix of its `path`.

    A folder is a storage path ending in a slash. Prefixes are generated only at depths where the
    bucket has folders and are then equi-joined, so paths are never compared with unrelated folders.
    If `df` has a `bucket` column, it is used to filter out other buckets without parsing paths.
    """
    depths = folders.groupBy(bucket_of("folder").alias("_bucket")).agg(
        collect_set(slash_count("folder")).alias("_depths")
    )
    bucket = col("bucket") if "bucket" in df.columns else bucket_of("path")
    with_bucket = df.withColumn("_bucket", bucket)
    prefixes = (
        join_dimension(with_bucket, depths, "_bucket", spread="path")
        .withColumn("_depth", explode("_depths"))
        .where(col("_depth") <= slash_count("path"))
        .select(*df.columns, folder_prefix("path", "_depth").alias("folder"))
    )
    return join_dimension(prefixes, folders, "folder", spread="path")
