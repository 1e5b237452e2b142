"""Copy plans that map each object in a source bucket to its destination path."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bool_or, col, count, count_distinct, count_if, lit

from stowkeep.copylog.lines import deduplicate_lines, is_ok
from stowkeep.functions.paths import bucket_of, copy_log_name, object_name, storage_path
from stowkeep.operators.joins import join_dimension, bloom_prefilter
from stowkeep.plans.agenda import BUCKET_PAIR_KEY

COPY_KEY = ["source", "destination"]


def plan_nested_copies(
    pairs: DataFrame, listing: DataFrame, *extra_cols: str
) -> DataFrame:
    """Plan copies from `gs://S/p` to `gs://D/S/p`, keeping `extra_cols` from the listing."""
    destination = storage_path(
        "destination_bucket", "source_bucket", object_name("source")
    )
    return _build_copy_plan(pairs, listing, destination, *extra_cols)


def plan_mirror_copies(
    pairs: DataFrame, listing: DataFrame, *extra_cols: str
) -> DataFrame:
    """Plan copies from `gs://S/p` to `gs://D/p`, keeping `extra_cols` from the listing."""
    return _build_copy_plan(
        pairs,
        listing,
        storage_path("destination_bucket", object_name("source")),
        *extra_cols
    )


def remaining_copies(plan: DataFrame, copy_log: DataFrame) -> DataFrame:
    """Return the planned copies that have no successful log line, with their attempt counts."""
    attempts = (
        deduplicate_lines(copy_log, *COPY_KEY, "result")
        .groupBy(*COPY_KEY)
        .agg(count("*").alias("n_attempts"), count_if(is_ok()).alias("n_ok"))
    )
    plan_with_attempts = plan.join(attempts, COPY_KEY, "left").fillna(
        0, ["n_attempts", "n_ok"]
    )
    return plan_with_attempts.where(col("n_ok") == 0).select(
        *plan.columns, "n_attempts"
    )


def find_overwritten_paths(pairs: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the mirror destination paths that have multiple sources or already exist.

    Incoming and existing files are counted in one aggregation, so a path shared by many
    sources is partially aggregated within each task.
    """
    pairs = pairs.where(col("source_bucket") != col("destination_bucket"))
    incoming = plan_mirror_copies(pairs, listing, "md5").select(
        "destination", "md5", lit(True)
    )
    target_buckets = pairs.select(
        bucket_of(storage_path("destination_bucket")).alias("bucket")
    )
    existing = bloom_prefilter(listing, target_buckets, "bucket").select(
        "path", "md5", lit(False)
    )
    return (
        incoming.union(existing)
        .toDF("destination", "md5", "arrives")
        .groupBy("destination")
        .agg(
            count_if("arrives").alias("n_sources"),
            bool_or(~col("arrives")).alias("already_exists"),
            count_distinct("md5").alias("n_checksums"),
        )
        .where(col("n_sources") + col("already_exists").cast("int") > 1)
    )


def _build_copy_plan(
    pairs: DataFrame, listing: DataFrame, destination: Column, *extra_cols: str
) -> DataFrame:
    """Build a copy plan. Deduplicates after the join to shuffle only objects in the source buckets."""
    sources = listing.withColumnsRenamed({"bucket": "source_bucket", "path": "source"})
    return (
        join_dimension(sources, pairs, "source_bucket", spread="source")
        .select(*BUCKET_PAIR_KEY, "source", "size_bytes", *extra_cols)
        .distinct()
        .withColumns(
            {"destination": destination, "log_name": copy_log_name(*BUCKET_PAIR_KEY)}
        )
        .select(*BUCKET_PAIR_KEY, *COPY_KEY, "size_bytes", "log_name", *extra_cols)
    )
