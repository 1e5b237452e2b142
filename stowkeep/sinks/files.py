"""Writers for Parquet tables, delimited reports and path lists.

Each output path is a directory of part files written in parallel, and must not already exist.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Use RFC 4180 quoting, preserve whitespace, and write UTC timestamps with microsecond precision.
CSV_DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timeZone": "UTC",
}
TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write a Parquet table and read it back to avoid recomputing it downstream."""
    rows.write.parquet(path)
    return read_tables(rows.sparkSession, [path], rows.schema)


def read_tables(
    spark: SparkSession, paths: list[str], schema: StructType | str
) -> DataFrame:
    """Read zero or more Parquet tables into a single DataFrame."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths)


def cluster_by_range(rows: DataFrame, *columns: str) -> DataFrame:
    """Range-partition and sort rows to enable data skipping on the leading columns.

    Partitioning uses all the given columns, so a skewed key is spread across many tasks.
    """
    return rows.repartitionByRange(*columns).sortWithinPartitions(*columns)


def write_delimited(
    rows: DataFrame, path: str, *, separator: str = "\t", header: bool = True
) -> None:
    """Write TSV or CSV files. Nulls are written as empty fields and empty strings as `""`."""
    writer = rows.write.options(**CSV_DIALECT)
    writer.csv(
        path, sep=separator, header=header, timestampFormat=TIME_FORMAT, lineSep="\n"
    )


def write_path_list(rows: DataFrame, path: str) -> None:
    """Write the `path` column one per line, without header or quoting, as copy tools read it."""
    rows.select("path").write.text(path)
