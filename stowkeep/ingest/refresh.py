"""Incremental table refresh from each workspace's latest valid response, in any load order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct
from pyspark.sql.types import StructType

from stowkeep.operators.joins import join_dimension
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sources.payloads import ParsedResponses
from stowkeep.sources.schemas import WORKSPACE_KEY


def fetch_times(spark: SparkSession, root: str, kind: str) -> StoredTable:
    """Return the table of latest fetch times per workspace for `kind`, even for empty responses."""
    schema = StructType.fromDDL("namespace string, name string, fetched_at timestamp")
    return StoredTable(spark, f"{root}/fetch_times/{kind}", schema, WORKSPACE_KEY)


def merge_responses(
    responses: ParsedResponses,
    target_table: StoredTable,
    fetch_times_table: StoredTable,
) -> None:
    """Upsert responses that aren't older than the stored ones, and delete rows missing from them.

    Fetch times are committed first, so older responses are still skipped after an interrupted
    run, and reloading the same responses completes the merge.
    """
    stored_times_df = fetch_times_table.read().withColumnRenamed(
        "fetched_at", "stored_at"
    )
    is_older = (col("fetched_at") < col("stored_at")).eqNullSafe(True)
    to_refresh_df = materialize(
        responses.newest.join(stored_times_df, WORKSPACE_KEY, "left").where(~is_older)
    )
    fetch_times_table.merge(to_refresh_df)

    to_refresh_df = to_refresh_df.select(
        *WORKSPACE_KEY, col("fetched_at").alias("due_at")
    )
    updates_df = join_dimension(
        responses.rows,
        to_refresh_df,
        WORKSPACE_KEY,
        "left_semi",
        spread=target_table.key,
    )
    existing_df = join_dimension(
        target_table.read(), to_refresh_df, WORKSPACE_KEY, spread=target_table.key
    )
    stale_keys_df = existing_df.where(
        ~col("fetched_at").eqNullSafe(col("due_at"))
    ).select(*target_table.key)
    changes_df = updates_df.unionByName(stale_keys_df, allowMissingColumns=True)
    target_table.merge(
        deduplicate_by_key(changes_df, target_table.key, "fetched_at"),
        delete_where=isnull("fetched_at"),
    )


def deduplicate_by_key(
    df: DataFrame, key_cols: Sequence[str], greatest: str
) -> DataFrame:
    """Keep the row with the highest value in the `greatest` column for each key.

    The remaining columns break ties, so the result is deterministic across reruns.
    """
    max_row = F.max(struct(greatest, struct(*df.columns).alias("row")))["row"]
    return df.groupBy(*key_cols).agg(max_row.alias("row")).select("row.*")
