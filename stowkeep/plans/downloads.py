"""Batched download plans for the files referenced by a column of a data-model table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_size,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    greatest,
    lit,
    transform,
    when,
)

from stowkeep.functions.measures import integer_divide
from stowkeep.functions.paths import base_name, storage_path, without_scheme
from stowkeep.operators.joins import join_dimension
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.exports import (
    explode_export_records,
    is_set_type,
    read_export_chunks,
)
from stowkeep.sources.records import parse_tsv_record
from stowkeep.sources.schemas import ENTITY_TABLE_KEY, HTTP_OK

REQUEST_KEY = [*ENTITY_TABLE_KEY, "download_column"]
DOWNLOAD_LOG = "downloads.csv"


def plan_downloads(
    manifest: DataFrame, exports: DataFrame, batches: int
) -> tuple[DataFrame, DataFrame]:
    """Return the files to download and the rejected requests with their `reason`.

    Batches are assigned over all records of a table before empty cells are filtered out.
    """
    if batches < 1:
        raise ValueError("batches must be at least 1")
    requests = manifest.select(*REQUEST_KEY).dropna().distinct()
    readable_exports = exports.where(
        (col("status_code") == HTTP_OK) & ~is_set_type("entity_type")
    )
    chunks = read_export_chunks(
        readable_exports.join(requests, ENTITY_TABLE_KEY, "left_semi")
    )
    column_chunks = materialize(_select_requested_columns(chunks, requests))
    validated = materialize(
        _validate_download_requests(requests, exports, column_chunks)
    )

    accepted = validated.where(col("reason").isNull()).select(*REQUEST_KEY, "n_records")
    records = explode_export_records(
        join_dimension(column_chunks, accepted, REQUEST_KEY, spread="rows_before")
    )
    downloads = records.select(
        *REQUEST_KEY,
        "row_no",
        batch_number(col("row_no"), col("n_records"), batches).alias("batch_no"),
        col("record").alias("path"),
    )
    rejected = validated.where(col("reason").isNotNull()).select(*REQUEST_KEY, "reason")
    return downloads.where(col("path") != ""), rejected


def batch_number(row_no: Column, n_rows: Column, batches: int) -> Column:
    """Return the 1-based batch number for near-equal consecutive batches, larger batches first.

    Equivalent to `ntile`, but computed arithmetically to avoid a window over the whole table.
    """
    base_size = integer_divide(n_rows, batches)
    n_large = n_rows % batches
    index = when(
        row_no <= n_large * (base_size + 1), integer_divide(row_no - 1, base_size + 1)
    ).otherwise(integer_divide(row_no - 1 - n_large, greatest(base_size, lit(1))))
    return (index + 1).cast("int")


def find_name_collisions(downloads: DataFrame) -> DataFrame:
    """Return the file names shared by multiple distinct paths within a request."""
    return (
        downloads.groupBy(*REQUEST_KEY, base_name("path").alias("file_name"))
        .agg(count_distinct("path").alias("n_paths"), count("*").alias("n_records"))
        .where(col("n_paths") > 1)
    )


def plan_download_copies(downloads: DataFrame, target: str) -> DataFrame:
    """Convert downloads to a copy plan with one destination folder per request under `target`."""
    root = without_scheme(lit(target.rstrip("/")))
    return downloads.select(
        lit(DOWNLOAD_LOG).alias("log_name"),
        col("path").alias("source"),
        storage_path(root, *REQUEST_KEY, base_name("path")).alias("destination"),
        lit(None).cast("bigint").alias("size_bytes"),
    ).distinct()


def _select_requested_columns(chunks: DataFrame, requests: DataFrame) -> DataFrame:
    """Return each request's export chunks, with records projected to the requested column."""
    column_index = (array_position("header", col("download_column")) - 1).cast("int")
    cells = transform("records", lambda record: get(parse_tsv_record(record), "index"))
    problem = coalesce("problem", when(col("index") < 0, "unknown_column"))
    return (
        join_dimension(chunks, requests, ENTITY_TABLE_KEY, spread="rows_before")
        .withColumn("index", column_index)
        .select(
            *REQUEST_KEY,
            "rows_before",
            problem.alias("problem"),
            cells.alias("records"),
        )
    )


def _validate_download_requests(
    requests: DataFrame, exports: DataFrame, column_chunks: DataFrame
) -> DataFrame:
    n_records = F.sum(array_size("records")).alias("n_records")
    reason = (
        when(is_set_type("entity_type"), "set_type")
        .when(col("status_code").isNull(), "no_export")
        .when(col("status_code") != HTTP_OK, "export_failed")
        .otherwise(col("problem"))
    )
    return (
        requests.join(
            exports.select(*ENTITY_TABLE_KEY, "status_code"), ENTITY_TABLE_KEY, "left"
        )
        .join(
            column_chunks.groupBy(*REQUEST_KEY, "problem").agg(n_records),
            REQUEST_KEY,
            "left",
        )
        .select(*REQUEST_KEY, "n_records", reason.alias("reason"))
    )
