"""Incrementally update a stored inventory from removal lists and copy logs, without relisting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct

from stowkeep.copylog.lines import is_ok, explode_endpoints
from stowkeep.functions.measures import total
from stowkeep.functions.paths import bucket_of
from stowkeep.operators.ranges import KeyRanges
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sources.schemas import LOG_LINE_KEY


def apply_removals(inventory: StoredTable, removals: DataFrame) -> DataFrame:
    """Delete `removals` from the inventory and compare per-bucket totals before and after."""
    objects_before = inventory.read()
    inventory.merge(removals, delete_where=True)

    def compute_bucket_totals(objects: DataFrame, suffix: str) -> DataFrame:
        return objects.groupBy("bucket").agg(
            count("*").alias(f"n_{suffix}"),
            total("size_bytes").alias(f"bytes_{suffix}"),
        )

    return (
        compute_bucket_totals(objects_before, "before")
        .join(compute_bucket_totals(inventory.read(), "after"), "bucket", "left")
        .fillna(0)
        .select(
            "bucket",
            "n_before",
            (col("n_before") - col("n_after")).alias("n_removed"),
            (col("bytes_before") - col("bytes_after")).alias("bytes_removed"),
            "n_after",
            "bytes_after",
        )
    )


def apply_moves(inventory: StoredTable, copy_log: DataFrame) -> None:
    """Merge each successful copy as a move: delete the source and upsert the destination.

    Applying only the latest event per path is equivalent to replaying all moves in order.
    That event is selected with an aggregate that is unaffected by duplicate log rows.
    """
    moves = copy_log.where(is_ok() & col("destination").isNotNull())
    event = struct("ended_at", *LOG_LINE_KEY, "arrives", "source_size", "md5")
    events = explode_endpoints(moves)
    latest_events = KeyRanges.of(events, "path").aggregate(
        events, F.max(event).alias("last")
    )
    changes = latest_events.select(
        "path",
        bucket_of("path").alias("bucket"),
        col("last.source_size").alias("size_bytes"),
        "last.md5",
        col("last.ended_at").alias("updated_at"),
        "last.arrives",
    )
    inventory.merge(changes, delete_where=~col("arrives"))
