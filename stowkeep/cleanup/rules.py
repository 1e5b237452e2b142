"""Flag each object with its retention reasons, and nominate objects with none for removal."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from stowkeep.cleanup.submissions import with_submission_flag
from stowkeep.functions.paths import bucket_of, has_file_type, is_log
from stowkeep.operators.multisets import repeat_rows
from stowkeep.operators.ranges import KeyRanges
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY

# Notebooks are always kept.
DEFAULT_KEEP_TYPES = ("ipynb",)

NOMINATED = "nominated_for_removal"
FLAGS = (
    "in_attributes",
    "from_submission",
    "is_log",
    "file_type_in_keep_list",
    NOMINATED,
)
OBJECT_KEY = [*WORKSPACE_KEY, "path"]


@dataclass(frozen=True)
class CleanupRules:
    """`keep` adds file types to retain; `submissions_only` limits cleanup to workflow outputs."""

    keep: Sequence[str] = ()
    submissions_only: bool = False

    def keeps_type(self, path: str) -> Column:
        return has_file_type(path, [*DEFAULT_KEEP_TYPES, *self.keep])


def flag_objects(
    listing: DataFrame,
    in_use_paths: DataFrame,
    rules: CleanupRules,
    submission_ids: DataFrame | None = None,
) -> DataFrame:
    """Return one row per object: `path`, `bucket`, `size_bytes`, `n_listed` and boolean `FLAGS`.

    An object is retained if it is in `in_use_paths`, is a log, or has a file type in the keep list.
    `from_submission` requires a join and is omitted unless `submission_ids` is provided.

    Listing rows and in-use paths are combined in a single aggregation, range-partitioned by path.
    This distributes large buckets across tasks and yields sorted output, which compresses well
    when shuffled or stored.
    """
    if submission_ids is None and rules.submissions_only:
        raise ValueError("cleaning only submission outputs needs the submission ids")
    references = materialize(in_use_paths.select("path"), "zstd").withColumn(
        "in_attributes", lit(True)
    )
    listing_rows = listing.select(
        "bucket", "path", "size_bytes", lit(1).alias("n_listed")
    )
    aggregates = (
        F.max("size_bytes").alias("size_bytes"),
        F.sum("n_listed").alias("n_listed"),
        (count("in_attributes") > 0).alias("in_attributes"),
    )
    if submission_ids is None:
        combined = listing_rows.unionByName(references, allowMissingColumns=True)
        objects = KeyRanges.of(combined, "path").aggregate(combined, *aggregates)
    else:
        objects = with_submission_flag(
            listing_rows, references, submission_ids, *aggregates
        )

    is_unprotected = ~(
        col("in_attributes") | col("is_log") | col("file_type_in_keep_list")
    )
    return (
        objects.where(col("n_listed") > 0)
        .withColumns(
            {
                "bucket": bucket_of("path"),
                "is_log": is_log("path"),
                "file_type_in_keep_list": rules.keeps_type("path"),
            }
        )
        .withColumn(
            NOMINATED,
            (
                is_unprotected & col("from_submission")
                if rules.submissions_only
                else is_unprotected
            ),
        )
    )


def annotated_rows(flagged: DataFrame) -> DataFrame:
    """Expand flagged objects to one row per listing row, with flags cast to 0 or 1.

    Expects materialized input that is already joined to the owning workspaces.
    """
    int_flags = [col(flag).cast("int") for flag in FLAGS]
    return repeat_rows(flagged.select(*OBJECT_KEY, *int_flags, "n_listed"), "n_listed")
