"""Readers for text files that are edited by hand or passed between jobs.

Each reader accepts a file or a directory of files.
"""

from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_position,
    col,
    explode,
    get,
    lit,
    min_by,
    nullif,
)
from pyspark.sql.types import StructType

from stowkeep.operators.joins import join_dimension
from stowkeep.sinks.files import CSV_DIALECT
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.lines import read_numbered_lines, strip_carriage_return
from stowkeep.sources.records import assemble_records, parse_tsv_record
from stowkeep.sources.schemas import ENTITY_TABLE_KEY, SCHEMAS, WORKSPACE_KEY


@dataclass(frozen=True)
class AttributeTables:
    """A `has_path` flag for each `file`, and the `(namespace, name, path)` references in it."""

    files: DataFrame
    mentions: DataFrame


def read_delimited(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None,
    *,
    separator: str = "\t",
    header: bool = True,
) -> DataFrame:
    """Read delimited text with multiline quoted fields. Columns are strings if `schema` is None."""
    # Spark also reads `""` as null unless `nullValue` is a sentinel that never occurs in the data.
    reader = spark.read.options(**CSV_DIALECT, nullValue=uuid4().hex)
    return reader.csv(path, schema, sep=separator, header=header, multiLine=True)


def read_agenda(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless TSV agenda with source, destination, namespace and name columns."""
    return read_delimited(spark, path, SCHEMAS["agenda"], header=False)


def read_table_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read a TSV manifest, resolving columns by header name. `download_column` is optional."""
    manifest = read_delimited(spark, path, None)
    column = (
        col("download_column") if "download_column" in manifest.columns else lit(None)
    )
    return manifest.select(
        *ENTITY_TABLE_KEY, column.cast("string").alias("download_column")
    )


def read_attribute_tables(spark: SparkSession, path: str) -> AttributeTables:
    """Read TSV files of paths referenced by data models, using each file's own header.

    Only the `path` column is required; `namespace` and `name` are null if a file lacks them.
    """
    records = assemble_records(
        read_numbered_lines(spark, path), "\t"
    ).withColumnRenamed("name", "file")
    header = parse_tsv_record(min_by("record", "line_no")).alias("header")
    headers = materialize(
        records.groupBy("file").agg(F.min("line_no").alias("header_no"), header)
    )

    def get_field(column: str) -> Column:
        index = array_position("header", column).cast("int") - 1
        return nullif(get("cells", index), lit("")).alias(column)

    references = (
        join_dimension(records, headers, "file")
        .where(col("line_no") > col("header_no"))
        .withColumn("cells", explode(array(parse_tsv_record(col("record")))))
        .select("file", *map(get_field, [*WORKSPACE_KEY, "path"]))
    )
    files = headers.select("file", array_contains("header", "path").alias("has_path"))
    return AttributeTables(files, references.dropna(subset="path"))


def read_path_list(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read one path per line, with no header. Commas and quotes are treated as literal text."""
    return spark.read.schema("path string").text(path)


def read_list_lines(
    spark: SparkSession, path: str, joined_as: str | None = None
) -> DataFrame:
    """Read path lists as `(list_name, line_no, path)`: one per file, or one named `joined_as`.

    Blank lines keep their line numbers and have a null path.
    """
    return read_numbered_lines(spark, path, joined_as=joined_as).select(
        col("name").alias("list_name"),
        "line_no",
        nullif(strip_carriage_return(col("line")), lit("")).alias("path"),
    )
