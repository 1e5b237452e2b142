"""Read text files with line numbers, splitting large files across tasks."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    left,
    length,
    lit,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    replace,
    row_number,
    substr,
    when,
)

from stowkeep.functions.paths import percent_decode
from stowkeep.operators.joins import join_dimension
from stowkeep.sinks import filesystem
from stowkeep.sources.storage import split_url


def relative_file_path(
    spark: SparkSession, file_url: Column | str, folder: str
) -> Column:
    """Convert a Spark `_metadata.file_path` URL to a path relative to `folder`."""
    _, _, root = split_url(filesystem.qualify_path(spark, folder))
    path = percent_decode(regexp_replace(file_url, r"\A[^/]*(//[^/]*)?", ""))
    return substr(path, lit(len(root.rstrip("/")) + 2))


def read_numbered_lines(
    spark: SparkSession,
    folder: str,
    pattern: str = "*",
    *,
    joined_as: str | None = None
) -> DataFrame:
    """Read a directory recursively, returning each `line` with its file `name` and `line_no`.

    If `joined_as` is set, the files are treated as parts of one logical file with that name.
    A first pass counts the lines per file split. The cumulative counts serve as offsets, so
    each split can be numbered independently.
    """
    raw_df = spark.read.text(
        folder, lineSep="\n", recursiveFileLookup=True, pathGlobFilter=pattern
    )
    lines_df = raw_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("position"),
        col("value").alias("line"),
    )
    name = (
        relative_file_path(spark, "file", folder)
        if joined_as is None
        else lit(joined_as)
    )
    running_total = F.sum("count").over(
        Window.partitionBy("name").orderBy("file", "split")
    )
    offsets_df = (
        lines_df.groupBy("file", "split")
        .count()
        .withColumn("name", name)
        .withColumn("lines_before", running_total - col("count"))
    )
    split_line_no = row_number().over(
        Window.partitionBy("file", "split").orderBy("position")
    )
    return join_dimension(lines_df, offsets_df, ["file", "split"]).select(
        "name", (col("lines_before") + split_line_no).alias("line_no"), "line"
    )


def quote_count(column: str) -> Column:
    """Count the double quotes in a string column."""
    return octet_length(column) - octet_length(replace(column, lit('"'), lit("")))


def strip_carriage_return(line: Column) -> Column:
    """Strip the trailing CR left by a CRLF line ending."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
