"""Validate requests for data-model tables and extract the tables from their exports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_repeat,
    array_size,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    get,
    isnull,
    lit,
    nullif,
    posexplode,
    transform,
    when,
)

from stowkeep.functions.paths import escaped_name
from stowkeep.operators.multisets import with_membership
from stowkeep.sinks.sorted_text import write_single_files
from stowkeep.sources.exports import explode_export_records
from stowkeep.sources.probes import with_file_stats
from stowkeep.sources.records import parse_tsv_record, format_tsv_record
from stowkeep.sources.schemas import ENTITY_TABLE_KEY, HTTP_OK, WORKSPACE_KEY
from stowkeep.sources.tables import is_workspace


def validate_requests(
    manifest: DataFrame,
    entities: DataFrame,
    exports: DataFrame,
    workspaces: DataFrame | None = None,
) -> DataFrame:
    """Return each distinct requested table with its `status` and its workspace's entity types.

    If `workspaces` is omitted, requests are validated only against the data model and exports.
    """
    entity_types = entities.select(*ENTITY_TABLE_KEY).distinct()
    type_names = array_join(array_sort(collect_list("entity_type")), ",")
    known_types = entity_types.groupBy(*WORKSPACE_KEY).agg(
        type_names.alias("known_types")
    )
    requests = manifest.select(*ENTITY_TABLE_KEY).distinct()
    requests = with_membership(
        requests, "has_type", entity_types, ENTITY_TABLE_KEY
    ).join(exports.select(*ENTITY_TABLE_KEY, "status_code"), ENTITY_TABLE_KEY, "left")
    if workspaces is None:
        requests = requests.withColumn("has_workspace", lit(True))
    else:
        requests = with_membership(requests, "has_workspace", workspaces, WORKSPACE_KEY)
    status = (
        when(~col("has_workspace"), "unknown_workspace")
        .when(~col("has_type"), "unknown_type")
        .when(col("status_code").isNull(), "no_export")
        .when(col("status_code") != HTTP_OK, "export_failed")
        .otherwise("ok")
    )
    return requests.join(known_types, WORKSPACE_KEY, "left").select(
        *ENTITY_TABLE_KEY,
        status.alias("status"),
        coalesce("known_types", lit("")).alias("known_types"),
    )


def rejected_requests(validated_requests: DataFrame, chunks: DataFrame) -> DataFrame:
    """Return requests that produced no table, with the `reason` and the available entity types."""
    errors = chunks.where(col("problem").isNotNull()).select(
        *ENTITY_TABLE_KEY, "problem"
    )
    return (
        validated_requests.join(errors, ENTITY_TABLE_KEY, "left")
        .select(
            *ENTITY_TABLE_KEY,
            coalesce("problem", "status").alias("reason"),
            "known_types",
        )
        .where(col("reason") != "ok")
    )


def table_cells(chunks: DataFrame) -> DataFrame:
    """Unpivot to one row per record and header column, so all tables share one schema."""
    columns = posexplode("header").alias("index", "column_name")
    return (
        explode_export_records(chunks)
        .withColumn("cells", parse_tsv_record(col("record")))
        .select(*ENTITY_TABLE_KEY, "row_no", "cells", columns)
        .select(
            *ENTITY_TABLE_KEY,
            "row_no",
            (col("index") + 1).alias("column_no"),
            "column_name",
            nullif(get("cells", "index"), lit("")).alias("cell"),
        )
    )


def table_headers(chunks: DataFrame) -> DataFrame:
    """Return the `header` and `n_records` of each successfully parsed table."""
    n_records = F.sum(array_size("records")).alias("n_records")
    return (
        chunks.where(isnull("problem"))
        .groupBy(*ENTITY_TABLE_KEY, "header")
        .agg(n_records)
    )


def build_wide_table(
    headers: DataFrame, cells: DataFrame, namespace: str, name: str, entity_type: str
) -> DataFrame:
    """Pivot one extracted table to wide format, with string columns and rows in file order."""
    table_filter = is_workspace(namespace, name) & (col("entity_type") == entity_type)
    if (table := headers.where(table_filter).first()) is None:
        raise ValueError(f"no table {entity_type} of {namespace}/{name} was extracted")
    column_numbers = list(range(1, len(table.header) + 1))
    pivoted = (
        cells.where(table_filter).groupBy("row_no").pivot("column_no", column_numbers)
    )
    return (
        pivoted.agg(F.max("cell")).orderBy("row_no").drop("row_no").toDF(*table.header)
    )


def write_table_files(chunks: DataFrame, output_dir: str) -> DataFrame:
    """Write each table in the materialized chunks to one TSV file and return file metadata.

    Dot-separated file names can collide across tables, so each workspace gets its own directory.
    """

    def pad_or_truncate(record: Column) -> Column:
        n_columns = array_size("header")
        padded = concat(parse_tsv_record(record), array_repeat(lit(""), n_columns))
        return format_tsv_record(F.slice(padded, 1, n_columns))

    file_name = concat_ws(".", *ENTITY_TABLE_KEY, lit("txt"))
    url = concat_ws(
        "/", lit(output_dir), *map(escaped_name, [*WORKSPACE_KEY, file_name])
    )
    header = when(col("rows_before") == 0, format_tsv_record(col("header")))
    write_single_files(
        chunks.where(isnull("problem")).withColumn("url", url),
        order=["rows_before"],
        line=concat_ws("\n", header, transform("records", pad_or_truncate)),
    )
    return with_file_stats(table_headers(chunks), url, checksum=True).select(
        *ENTITY_TABLE_KEY,
        file_name.alias("file_name"),
        array_size("header").alias("n_columns"),
        "n_records",
        col("found_bytes").alias("size_bytes"),
        col("found_md5").alias("md5"),
    )
