"""Inventory jobs that run against a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from stowkeep.fleet.usage import get_latest_usage
from stowkeep.inventory import estimates, listings, profiles, sizes, upkeep
from stowkeep.inventory.objects import deduplicate_objects
from stowkeep.model.paths import referenced_paths
from stowkeep.operators.ranges import sorted_distinct, look_up_range_partitioned
from stowkeep.sinks.files import write_path_list, write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sinks.versions import (
    get_current_version,
    new_version,
    resolve_output_root,
)
from stowkeep.sources.requests import resolve_path_lists
from stowkeep.sources.tables import Tables, parse_workspace, get_stored_table


def bucket_contents(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workspaces: Sequence[str] = (),
) -> DataFrame:
    """Write each workspace's bucket listing, one path per line, as input for cleanup.

    Writes `listings` and an `index` that `listing_of` uses to look up one workspace's paths.
    Returns the listings as read back from the output.
    """
    tables = Tables(spark, data_dir, workspaces)
    with new_version(spark, output) as version_dir:
        return listings.write_listings(
            tables.bucket_objects, tables.workspaces, version_dir
        )


def listing_of(spark: SparkSession, listed: str, *, workspace: str) -> DataFrame:
    """Fetch the listing of one workspace, written `namespace/name`, from `bucket_contents`."""
    version_dir = get_current_version(spark, listed)
    return listings.fetch_listing(spark, version_dir, *parse_workspace(workspace))


def path_sizes(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    lists: Sequence[str] = (),
    list_file: str | None = None,
    batch_size: int = 1_000,
) -> DataFrame:
    """Compute the size of every file, folder or bucket in the size lists.

    Writes `sizes` as headerless CSV (size, path) in list order, and the returned rows as
    `measured`. Lines are assigned to numbered batches of `batch_size`.
    """
    tables = Tables(spark, data_dir)
    lines = resolve_path_lists(tables, "size", lists, list_file).where(
        col("path").isNotNull()
    )
    batched_lines = materialize(sizes.with_batch_numbers(lines, batch_size))
    sized_paths = sizes.with_path_sizes(batched_lines, tables.bucket_objects)
    columns = ["list_name", "line_no", "path", "batch_no", "n_objects", "size_bytes"]
    with new_version(spark, output) as version_dir:
        sized_paths = write_table(
            sized_paths.select(*columns), f"{version_dir}/measured"
        )
        sizes.write_size_report(sized_paths, f"{version_dir}/sizes")
    return sized_paths


def folder_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recursive file counts and total bytes for every folder in every bucket."""
    objects = deduplicate_objects(Tables(spark, data_dir).bucket_objects, "size_bytes")
    return sizes.compute_folder_totals(objects).where(col("depth") >= 0)


def usage_from_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute each workspace's size from the listing and compare it with the reported size."""
    tables = Tables(spark, data_dir)
    usage = get_latest_usage(tables.bucket_usage)
    return sizes.compare_usage(tables.workspaces, tables.bucket_objects, usage)


def largest_objects(
    spark: SparkSession, data_dir: str, *, count: int = 10
) -> DataFrame:
    """List each workspace's largest files and whether its data model references them."""
    tables = Tables(spark, data_dir)
    references = referenced_paths(tables.workspaces, tables.entities)
    return profiles.get_largest_objects(
        tables.bucket_objects, tables.workspaces, references, count
    )


def duplicate_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate content, such as copies whose source was never removed."""
    return profiles.find_duplicate_content(Tables(spark, data_dir).bucket_objects)


def object_age_profile(
    spark: SparkSession, data_dir: str, *, as_of: str = "2025-01-01"
) -> DataFrame:
    """Break down each workspace's bytes by object age, measured from last update to `as_of`."""
    tables = Tables(spark, data_dir)
    return profiles.compute_age_profile(tables.bucket_objects, tables.workspaces, as_of)


def approx_size_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (10, 50, 90, 99)
) -> DataFrame:
    """Estimate file size quantiles per namespace, since many small files make archiving costly."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_size_quantiles(
        tables.bucket_objects, tables.workspaces, percentiles
    )


def approx_distinct_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct file checksums per namespace and across the fleet."""
    tables = Tables(spark, data_dir)
    return estimates.estimate_distinct_checksums(
        tables.bucket_objects, tables.workspaces
    )


def approx_unreferenced_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find objects that no data model references. May miss some, but has no false positives."""
    tables = Tables(spark, data_dir)
    references = referenced_paths(tables.workspaces, tables.entities)
    return estimates.find_unreferenced_objects(tables.bucket_objects, references)


def approx_common_file_names(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.002
) -> DataFrame:
    """Find the most frequent file names, to spot system files and clutter."""
    return estimates.find_frequent_file_names(
        Tables(spark, data_dir).bucket_objects, min_share
    )


def removal_apply(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    lists: Sequence[str] = (),
    list_file: str | None = None,
) -> DataFrame:
    """Apply the removal lists to the stored inventory and report the removals per bucket.

    The inventory is stored in `<output>/bucket_objects` and seeded from the listing. Requested
    paths not found in it are written to `<output>/unmatched`. No actual files are deleted.
    """
    tables = Tables(spark, data_dir)
    output_root = resolve_output_root(spark, output)
    inventory = _get_or_seed_inventory(tables, output_root)
    paths = (
        resolve_path_lists(tables, "remove", lists, list_file)
        .select("path")
        .dropna()
        .distinct()
    )
    stored_objects = inventory.read().withColumn("is_stored", lit(True))
    removals = materialize(
        look_up_range_partitioned(
            materialize(paths), stored_objects, ["path"], spread="path"
        )
    )
    with new_version(spark, f"{output_root}/unmatched") as version_dir:
        write_path_list(removals.where(isnull("is_stored")), f"{version_dir}/paths")
    return upkeep.apply_removals(inventory, removals.where("is_stored"))


def move_apply_to_inventory(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge logged moves into the stored inventory instead of listing the buckets again.

    The inventory is stored in `<output>/bucket_objects` and seeded from the listing.
    """
    tables = Tables(spark, data_dir)
    inventory = _get_or_seed_inventory(tables, resolve_output_root(spark, output))
    upkeep.apply_moves(inventory, tables.copy_log)
    return inventory.read().drop("bucket")


def _get_or_seed_inventory(tables: Tables, output_root: str) -> StoredTable:
    inventory = get_stored_table(tables.spark, output_root, "bucket_objects")
    if not inventory.exists():
        inventory.seed(sorted_distinct(tables.bucket_objects, "path"))
    return inventory
