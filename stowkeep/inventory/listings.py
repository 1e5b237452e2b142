"""Read and write bucket listings as headerless text, one path per line.

Writing one file per workspace would produce millions of tiny files and a few huge ones. Instead,
all paths are sorted and split into evenly sized files, keeping each bucket's lines contiguous.
An index maps each workspace to the files that contain its lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from stowkeep.functions.paths import bucket_of, listing_name
from stowkeep.inventory.objects import filter_by_buckets, join_owner_workspace
from stowkeep.operators.ranges import sorted_distinct
from stowkeep.sinks.files import write_path_list, write_table
from stowkeep.sources.schemas import WORKSPACE_KEY
from stowkeep.sources.tables import is_workspace
from stowkeep.sources.text_files import read_path_list


def write_listings(
    listing: DataFrame, workspaces: DataFrame, base_dir: str
) -> DataFrame:
    """Write `listings` and their `index`, and return the lines as read back from the output."""
    paths = filter_by_buckets(listing, workspaces).select("path")
    write_path_list(sorted_distinct(paths, "path"), f"{base_dir}/listings")

    lines = read_listing(listing.sparkSession, f"{base_dir}/listings")
    name_col = listing_name(*WORKSPACE_KEY).alias("listing_name")
    index_entries = lines.groupBy("bucket", "file").agg(count("*").alias("n_paths"))
    write_table(
        join_owner_workspace(index_entries, workspaces, spread="file").select(
            "*", name_col
        ),
        f"{base_dir}/index",
    )
    return join_owner_workspace(lines, workspaces).select(
        *WORKSPACE_KEY, name_col, "path"
    )


def fetch_listing(
    spark: SparkSession, base_dir: str, namespace: str, name: str
) -> DataFrame:
    """Read one workspace's paths from `write_listings` output, using the index to prune files."""
    index_entries = (
        spark.read.parquet(f"{base_dir}/index")
        .where(is_workspace(namespace, name))
        .collect()
    )
    lines = read_listing(
        spark, [f"{base_dir}/listings/{entry.file}" for entry in index_entries]
    )
    return lines.where(
        col("bucket").isin([entry.bucket for entry in index_entries[:1]])
    ).select("path")


def read_listing(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read listing files, returning each line's `path`, `bucket` and source `file` name."""
    return read_path_list(spark, path).select(
        "path",
        bucket_of("path").alias("bucket"),
        col("_metadata.file_name").alias("file"),
    )
