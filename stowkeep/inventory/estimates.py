"""Approximate queries over the full inventory, each with a documented error bound."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
    xxhash64,
)

from stowkeep.functions.measures import total
from stowkeep.functions.paths import base_name, bucket_of
from stowkeep.inventory.objects import deduplicate_objects, join_owner_workspace

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 2_000

# 2**14 registers give a HyperLogLog sketch a standard error of 0.8%.
HLL_PRECISION = 14

# A lower threshold would need a larger frequent-items sketch than Spark allows.
MIN_NAME_SHARE = 0.0001


def estimate_size_quantiles(
    listing: DataFrame, workspaces: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate object size quantiles per namespace by merging per-task sketches."""
    sized_objects = deduplicate_objects(
        listing.where(col("size_bytes").isNotNull()), "size_bytes"
    )
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        join_owner_workspace(sized_objects, workspaces)
        .groupBy("namespace")
        .agg(
            count("*").alias("n_objects"),
            percentile_approx("size_bytes", probabilities, QUANTILE_ACCURACY).alias(
                "sizes"
            ),
        )
        .select("*", posexplode("sizes").alias("position", "size_bytes"))
        .withColumn("percentile", lit(list(percentiles))[col("position")])
        .select("namespace", "percentile", "n_objects", "size_bytes")
    )


def estimate_distinct_checksums(listing: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Estimate the number of distinct checksums per namespace and overall.

    The overall estimate unions the per-namespace sketches, so shared content is counted once.
    """
    sketches = (
        join_owner_workspace(listing, workspaces)
        .groupBy("namespace")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg("md5", HLL_PRECISION).alias("sketch"),
        )
    )
    overall = sketches.agg(
        total("n_rows").alias("n_rows"), hll_union_agg("sketch").alias("sketch")
    )
    return (
        sketches.withColumn("level", lit("namespace"))
        .unionByName(overall.withColumn("level", lit("all")), allowMissingColumns=True)
        .select(
            "level",
            "namespace",
            "n_rows",
            hll_sketch_estimate("sketch").alias("n_contents"),
        )
    )


def find_unreferenced_objects(listing: DataFrame, references: DataFrame) -> DataFrame:
    """Find objects that no data model references, using an anti join on 64-bit path hashes.

    Hashing shuffles an eight-byte key per reference and avoids sorting on strings. A collision
    can omit an unreferenced object, but a referenced object is never reported.
    """
    fingerprint = xxhash64("path").alias("fingerprint")
    return (
        listing.groupBy(fingerprint)
        .agg(F.min(struct("path", "size_bytes")).alias("object"))
        .join(references.select(fingerprint).distinct(), "fingerprint", "left_anti")
        .select(
            "object.path", bucket_of("object.path").alias("bucket"), "object.size_bytes"
        )
    )


def find_frequent_file_names(listing: DataFrame, min_share: float) -> DataFrame:
    """Find all base names that occur in at least `min_share` of the listing rows.

    Less frequent names may be included, but none below half of `min_share`. A single pass builds
    a frequent-items sketch per task, so the long tail of rare names is never shuffled. The error
    in each count is less than `min_share / 4` of the total row count.
    """
    if not MIN_NAME_SHARE <= min_share <= 1:
        raise ValueError(f"min_share must lie between {MIN_NAME_SHARE} and 1")
    n_reported = math.ceil(2 / min_share)
    n_tracked = 10 * n_reported
    top_k = call_function(
        "approx_top_k", base_name("path"), lit(n_reported), lit(n_tracked)
    )
    return (
        listing.agg(count("*").alias("n_all"), top_k.alias("top"))
        .select("n_all", inline("top").alias("file_name", "n_rows"))
        .where(col("n_rows") >= 0.75 * min_share * col("n_all"))
        .drop("n_all")
    )
