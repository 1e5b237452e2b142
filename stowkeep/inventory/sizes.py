"""Compute the sizes of folders, requested paths and workspaces."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    explode,
    lit,
    sequence,
    when,
    zeroifnull,
)

from stowkeep.functions.measures import object_totals, integer_divide, total
from stowkeep.functions.paths import (
    SCHEME,
    bucket_of,
    folder_prefix,
    parent_folder,
    slash_count,
)
from stowkeep.inventory.objects import deduplicate_objects, aggregate_per_workspace
from stowkeep.operators.joins import bloom_prefilter
from stowkeep.operators.ordering import with_running_aggregate
from stowkeep.operators.ranges import KeyRanges, look_up_range_partitioned
from stowkeep.sinks.files import write_delimited
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY

# Number of slashes in `gs://bucket/`.
_ROOT_SLASHES = 3

# Line numbers are unique within a list, so a block never has more lines than this.
_LINES_PER_BLOCK = 100_000


def compute_folder_totals(
    objects: DataFrame, required_folders: DataFrame | None = None
) -> DataFrame:
    """Compute recursive object counts and bytes per folder, with bucket roots at `depth` 0.

    The prefixes `gs:/` and `gs://` cover all objects and have negative depths. Objects are
    pre-aggregated by parent folder, and only those subtotals are rolled up to the ancestors.
    If `required_folders` is given, other folders may be omitted.
    """
    parent_totals = objects.groupBy(parent_folder("path").alias("parent")).agg(
        *object_totals()
    )
    parent_totals = materialize(parent_totals.sortWithinPartitions("parent"), "zstd")
    levels = parent_totals.withColumn(
        "slashes", explode(sequence(lit(1), slash_count("parent")))
    )
    subtotals = levels.withColumn("folder", folder_prefix("parent", "slashes"))
    if required_folders is not None:
        subtotals = bloom_prefilter(subtotals, required_folders, "folder")
    return KeyRanges.of(subtotals, "folder").aggregate(
        subtotals,
        (F.min("slashes") - _ROOT_SLASHES).alias("depth"),
        F.sum("n_objects").alias("n_objects"),
        F.sum("total_bytes").alias("total_bytes"),
    )


def with_path_sizes(lines: DataFrame, listing: DataFrame) -> DataFrame:
    """Add `n_objects` and `size_bytes` to each line, covering objects at or under its `path`."""
    path = col("path")
    folder_path = when(path.endswith("/"), path).otherwise(concat(path, lit("/")))
    if lines.where(folder_path.isin(SCHEME, SCHEME[:-1])).isEmpty():
        listing = bloom_prefilter(
            listing, lines.withColumn("bucket", bucket_of(path)), "bucket"
        )
    size = F.max("size_bytes").alias("size_bytes")
    objects = materialize(
        KeyRanges.of(listing, "path").aggregate(listing, size), "zstd"
    )
    requested_paths = lines.where(path.isNotNull()).withColumn("folder", folder_path)
    folder_totals = materialize(
        compute_folder_totals(objects, requested_paths).drop("depth"), "zstd"
    )

    # A folder marker is already included in the totals for its own path.
    is_file = ~path.endswith("/")
    file_sizes = objects.where(is_file).select(
        folder_path.alias("folder"), zeroifnull("size_bytes").alias("own_bytes")
    )
    size_lookup = folder_totals.unionByName(file_sizes, allowMissingColumns=True)
    own_bytes = when(is_file, col("own_bytes"))
    return look_up_range_partitioned(
        requested_paths, size_lookup, ["folder"], spread=["list_name", "line_no"]
    ).select(
        path,
        *lines.drop("path").columns,
        (zeroifnull("n_objects") + own_bytes.isNotNull().cast("int")).alias(
            "n_objects"
        ),
        (zeroifnull("total_bytes") + zeroifnull(own_bytes)).alias("size_bytes"),
    )


def write_size_report(sized_paths: DataFrame, path: str) -> None:
    """Write path sizes as headerless CSV (size, path), ordered by list name and line number."""
    report = sized_paths.orderBy("list_name", "line_no").select("size_bytes", "path")
    write_delimited(report, path, separator=",", header=False)


def with_batch_numbers(lines: DataFrame, batch_size: int) -> DataFrame:
    """Add a 1-based `batch_no` that splits each list into batches of `batch_size` lines."""
    if batch_size < 1:
        raise ValueError("batch_size must be at least 1")
    numbered_lines = with_running_aggregate(
        lines,
        "position",
        F.sum,
        lit(1),
        group=["list_name"],
        block=integer_divide(col("line_no"), _LINES_PER_BLOCK),
        order=["line_no"],
    )
    batch_no = integer_divide(col("position") - 1, batch_size) + 1
    return numbered_lines.withColumn("batch_no", batch_no.cast("int")).drop("position")


def compare_usage(
    workspaces: DataFrame, listing: DataFrame, usage: DataFrame
) -> DataFrame:
    """Compare each workspace's size in the listing with the `storage_bytes` reported in `usage`."""
    listing_totals = aggregate_per_workspace(
        deduplicate_objects(listing, "size_bytes"),
        workspaces,
        count("*").alias("n_objects"),
        count_if(col("size_bytes").isNull()).alias("n_unsized"),
        total("size_bytes").alias("listed_bytes"),
    )
    return listing_totals.join(usage, WORKSPACE_KEY, "left").select(
        *WORKSPACE_KEY,
        "n_objects",
        "n_unsized",
        "listed_bytes",
        col("storage_bytes").alias("reported_bytes"),
        (col("storage_bytes") - col("listed_bytes")).alias("difference_bytes"),
    )
