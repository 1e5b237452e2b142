"""Writes each copy log and removal list as a single file with the name users expect."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.sorted_text import write_single_files
from stowkeep.sources.copy_logs import LOG_HEADER, format_log_record


def to_log_lines(attempts_df: DataFrame) -> DataFrame:
    """Format journal entries for `write_records`. The caller must derive `url` from `log_name`."""
    return attempts_df.select(
        "log_name",
        "source",
        "started_at",
        lit(LOG_HEADER).alias("header"),
        format_log_record().alias("line"),
    )


def write_records(lines: DataFrame) -> None:
    """Write each `line` to the file at its `url`, after the `header` if there is one.

    Lines are ordered by `started_at`. Each URL is written as a single file, regardless of size.
    """
    lines = materialize(lines.select("url", "header", "source", "started_at", "line"))
    headers_df = lines.select("url", col("header").alias("line")).dropna().distinct()
    body_df = lines.drop("header").withColumn("is_below_header", lit(True))
    write_single_files(
        body_df.unionByName(headers_df, allowMissingColumns=True),
        order=["is_below_header", "started_at", "source"],
        line="line",
    )
