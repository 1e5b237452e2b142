"""Annotate a bucket listing in micro-batches and maintain running counts per workspace."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct
from pyspark.sql.types import StructType

from stowkeep.cleanup.reports import count_flags
from stowkeep.cleanup.rules import (
    FLAGS,
    OBJECT_KEY,
    CleanupRules,
    annotated_rows,
    flag_objects,
)
from stowkeep.cleanup.submissions import ids_by_bucket
from stowkeep.inventory.objects import join_owner_workspace
from stowkeep.model.paths import filter_own_bucket_paths
from stowkeep.operators.joins import bloom_prefilter
from stowkeep.operators.ranges import sorted_distinct
from stowkeep.session import side_by_side
from stowkeep.sinks.scratch import materialize, short_lived_scratch
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sinks.versions import append_batch, read_batches
from stowkeep.sources.schemas import WORKSPACE_KEY

# The total row count, followed by one count per cleanup flag, in flag order.
COUNT_COLUMNS = (
    "n_files",
    "n_in_attributes",
    "n_from_submission",
    "n_logs",
    "n_keep_type",
    "n_nominated",
)


class ChunkAnnotator:
    """An idempotent `foreachBatch` sink that writes `<root>/annotated` and `<root>/counts`.

    Rows are stored by batch ID, and each counts row records the last batch applied to it,
    so a batch replayed after a restart is neither stored nor counted twice.
    """

    def __init__(
        self,
        root: str,
        workspaces: DataFrame,
        references: DataFrame,
        submissions: DataFrame,
        rules: CleanupRules,
    ):
        spark = workspaces.sparkSession
        self._root = root
        self._workspaces = workspaces
        self._rules = rules
        with side_by_side(spark) as submit:
            ids_future = submit(ids_by_bucket, submissions, workspaces)
            in_use = materialize(
                filter_own_bucket_paths(references, workspaces), "zstd"
            )
            self._in_use = materialize(sorted_distinct(in_use, "path"), "zstd")
        self._submission_ids = ids_future.result()
        counts_ddl = ", ".join(
            f"{column} bigint" for column in (*COUNT_COLUMNS, "last_chunk")
        )
        schema = StructType.fromDDL(f"namespace string, name string, {counts_ddl}")
        self.counts = StoredTable(spark, f"{root}/counts", schema, WORKSPACE_KEY)

    def __call__(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        with short_lived_scratch(spark), side_by_side(spark) as submit:
            flagged = materialize(self._flag(batch_df), "zstd")
            submit(
                append_batch,
                annotated_rows(flagged),
                f"{self._root}/annotated",
                batch_id,
            )
            self._add_counts(
                count_flags(flagged, *WORKSPACE_KEY).toDF(
                    *WORKSPACE_KEY, *COUNT_COLUMNS
                ),
                batch_id,
            )

    def _flag(self, batch_df: DataFrame) -> DataFrame:
        """Flag a batch, Bloom-filtering the lookup tables by its buckets to reduce the shuffle.

        Listings arrive sorted, so only the batch's path range is read from the sorted references.
        """
        path_bounds = F.min("path").alias("first"), F.max("path").alias("last")
        buckets = materialize(batch_df.groupBy("bucket").agg(*path_bounds))
        min_path, max_path = buckets.agg(F.min("first"), F.max("last")).first()
        references_in_range = self._in_use.where(
            col("path").between(min_path, max_path)
        )
        in_use, submission_ids, owners = (
            bloom_prefilter(table, buckets, "bucket")
            for table in (references_in_range, self._submission_ids, self._workspaces)
        )
        flagged = flag_objects(batch_df, in_use, self._rules, submission_ids)
        return join_owner_workspace(flagged, owners).drop("bucket", "size_bytes")

    def _add_counts(self, batch_counts: DataFrame, batch_id: int) -> None:
        stored_counts = self.counts.read().select(
            *WORKSPACE_KEY, "last_chunk", struct(*COUNT_COLUMNS).alias("old")
        )
        totals = {
            column: col(column) + coalesce(f"old.{column}", lit(0))
            for column in COUNT_COLUMNS
        }
        self.counts.merge(
            batch_counts.join(stored_counts, WORKSPACE_KEY, "left")
            .where(coalesce("last_chunk", lit(-1)) < batch_id)
            .withColumns({**totals, "last_chunk": lit(batch_id).cast("bigint")})
        )


def read_annotated(spark: SparkSession, root: str) -> DataFrame:
    """Read the annotated rows from all processed batches."""
    columns = [
        *(f"{key} string" for key in OBJECT_KEY),
        *(f"{flag} int" for flag in FLAGS),
    ]
    return read_batches(spark, f"{root}/annotated", ", ".join(columns))
