"""Copy log aggregations that return the same rows for batch and streaming input."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    current_timestamp,
    lag,
    struct,
    unix_micros,
    window,
)

from stowkeep.copylog.lines import deduplicate_lines, is_error, is_ok
from stowkeep.functions.measures import total
from stowkeep.functions.paths import bucket_of
from stowkeep.functions.times import MINUTE, slot_number


def newly_copied_sources(copy_log: DataFrame) -> DataFrame:
    """Return each successfully copied source as `path`, only in the first batch that contains it.

    Unlike streaming `dropDuplicates`, an aggregation combines hot keys map-side before the
    shuffle. All rows in a micro-batch share the same timestamp, even when it is replayed.
    """
    return (
        copy_log.where(is_ok())
        .withColumn("batch_time", current_timestamp())
        .groupBy(col("source").alias("path"))
        .agg((F.min("batch_time") == F.max("batch_time")).alias("is_new"))
        .where("is_new")
        .select("path")
    )


def hourly_throughput(copy_log: DataFrame) -> DataFrame:
    """Aggregate lines, successes, errors and bytes by destination bucket and `ended_at` hour."""
    valid_lines = copy_log.withColumn(
        "destination_bucket", bucket_of("destination")
    ).dropna(subset=["destination_bucket", "ended_at"])
    return (
        deduplicate_lines(
            valid_lines, "destination_bucket", "ended_at", "result", "bytes_transferred"
        )
        .groupBy("destination_bucket", window("ended_at", "1 hour"))
        .agg(*_volume_aggregates(), count_if(is_error()).alias("n_errors"))
        .select(
            "destination_bucket",
            col("window.start").alias("window_start"),
            "n_lines",
            "n_ok",
            "n_errors",
            "bytes_transferred",
        )
    )


def aggregate_activity_slots(copy_log: DataFrame, gap_minutes: int) -> DataFrame:
    """Aggregate each log into time slots of `gap_minutes`, too short to contain a session gap.

    A session window would put all of a long log under one key. Slots avoid that skew, and a late
    line updates only one slot.
    """
    timestamped_lines = copy_log.where(col("ended_at").isNotNull())
    return (
        deduplicate_lines(timestamped_lines, "ended_at", "result", "bytes_transferred")
        .groupBy(
            "log_name", slot_number("ended_at", gap_minutes * MINUTE).alias("slot")
        )
        .agg(
            F.min("ended_at").alias("first_ended_at"),
            F.max("ended_at").alias("last_ended_at"),
            *_volume_aggregates(),
        )
    )


def sessionize_slots(slots: DataFrame, gap_minutes: int) -> DataFrame:
    """Merge stored slots into sessions separated by gaps of more than `gap_minutes`.

    The number of slots per log is bounded by its time span, regardless of its line count.
    """
    log_window = Window.partitionBy("log_name").orderBy("slot")
    gap_micros = unix_micros("first_ended_at") - unix_micros(
        lag("last_ended_at").over(log_window)
    )
    return (
        slots.withColumn("starts_run", gap_micros > gap_minutes * MINUTE)
        .withColumn("run_no", count_if("starts_run").over(log_window))
        .groupBy("log_name", "run_no")
        .agg(
            F.min("first_ended_at").alias("first_ended_at"),
            F.max("last_ended_at").alias("last_ended_at"),
            *(
                F.sum(column).alias(column)
                for column in ("n_lines", "n_ok", "bytes_transferred")
            ),
        )
        .drop("run_no")
    )


def failure_states(copy_log: DataFrame) -> DataFrame:
    """Return the latest error and a `succeeded` flag for each log and source with an error.

    Successes are kept in state even before any error, because errors may arrive later. Only
    errors are counted, so only error lines need deduplication.
    """
    detail_columns = ["destination", "source_size", "description"]
    error = struct(col("line_no").alias("last_line_no"), *detail_columns).alias("error")
    errors = deduplicate_lines(
        copy_log.where(is_error()).select("*", error), "source", "error"
    )
    successes = copy_log.where(is_ok()).select("log_name", "source")
    return (
        errors.unionByName(successes, allowMissingColumns=True)
        .groupBy("log_name", "source")
        .agg(
            count("error").alias("n_errors"),
            F.max("error").alias("last"),
            bool_or(col("error").isNull()).alias("succeeded"),
        )
        .where(col("n_errors") > 0)
        .select("log_name", "source", "n_errors", "last.*", "succeeded")
    )


def _volume_aggregates() -> list[Column]:
    return [
        count("*").alias("n_lines"),
        count_if(is_ok()).alias("n_ok"),
        total("bytes_transferred", is_ok()).alias("bytes_transferred"),
    ]
