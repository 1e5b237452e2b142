"""Copy log line transformations and aggregates, shared by batch and streaming jobs."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, count_if, inline, lit, struct

from stowkeep.functions.measures import GIB, total
from stowkeep.operators.multisets import deduplicate_within_batches
from stowkeep.sources.schemas import LOG_LINE_KEY

# The `result` values of successful and failed copies. Only exact matches count.
OK = "OK"
ERROR = "error"


def is_ok() -> Column:
    """Return whether a line succeeded; false for a line truncated before its result."""
    return col("result").eqNullSafe(OK)


def is_error() -> Column:
    """Return whether a line failed. Skipped or truncated lines neither fail nor succeed."""
    return col("result").eqNullSafe(ERROR)


def deduplicate_lines(copy_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate lines, keeping their key and `columns`. Streaming state holds only the keys.

    Spark shuffles every streaming row to the task that holds its key's state. Duplicates are
    dropped locally before that shuffle, so a heavily repeated line doesn't cause skew.
    """
    df = copy_log.select(*LOG_LINE_KEY, *columns)
    if not df.isStreaming:
        return df.distinct()
    return deduplicate_within_batches(df, LOG_LINE_KEY).dropDuplicates(LOG_LINE_KEY)


def explode_endpoints(lines: DataFrame) -> DataFrame:
    """Explode each line into one row per endpoint `path`; `arrives` is true for the destination."""
    source = struct(col("source").alias("path"), lit(False).alias("arrives"))
    destination = struct(col("destination").alias("path"), lit(True).alias("arrives"))
    return lines.select("*", inline(array(source, destination)))


def get_copied_sources(copy_log: DataFrame) -> DataFrame:
    """Return the source of each successful line as `path`. These are the removal candidates."""
    return deduplicate_lines(copy_log.where(is_ok()), "source").withColumnRenamed(
        "source", "path"
    )


def compute_log_totals(copy_log: DataFrame) -> DataFrame:
    """Sum files and bytes attempted and transferred per log. Only successes count as transfers."""
    files_match = col("n_files_attempted") == col("n_files_transferred")
    bytes_match = col("bytes_attempted") == col("bytes_transferred")
    totals = (
        deduplicate_lines(
            copy_log, "result", "source_size", "bytes_transferred", "ended_at"
        )
        .groupBy("log_name")
        .agg(
            count("*").alias("n_files_attempted"),
            count_if(is_ok()).alias("n_files_transferred"),
            total("source_size").alias("bytes_attempted"),
            total("bytes_transferred", is_ok()).alias("bytes_transferred"),
            F.max("ended_at").alias("last_ended_at"),
        )
    )
    return totals.select(
        *totals.drop("last_ended_at").columns,
        (col("bytes_attempted") / GIB).alias("gib_attempted"),
        (col("bytes_transferred") / GIB).alias("gib_transferred"),
        files_match.alias("all_files_succeeded"),
        bytes_match.alias("all_bytes_succeeded"),
        "last_ended_at",
    )
