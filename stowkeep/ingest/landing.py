"""Readers that parse a folder of raw files into the input tables.

The landing folder has one entry per table, named after that table:

- `workspaces`, `entities`, `submissions`, `bucket_usage`: JSON responses (see `sources.payloads`)
- `bucket_location`: JSON lines with `bucket`, `location_type` and `location`
- `bucket_objects`: CSV with a header and the fields path, size, checksum and last modified time
- `copy_log`: a folder of CSV copy logs
- `agenda`, `table_manifest`: tab-separated text
- `entity_exports`: files `<namespace>/<name>/<entity type>.tsv` or `.zip`
- `path_lists`: headerless lists `size/<list name>` and `remove/<list name>`
- `fleet_config`: the JSON report settings

Each reader returns its valid rows and its rejected rows, or None if it never rejects input.
"""

from collections.abc import Callable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    size,
    split,
    substring_index,
)

from stowkeep.functions.paths import bucket_of
from stowkeep.ingest.refresh import deduplicate_by_key
from stowkeep.sinks.files import CSV_DIALECT
from stowkeep.sinks.scratch import materialize
from stowkeep.sources import payloads
from stowkeep.sources.copy_logs import read_copy_logs
from stowkeep.sources.lines import relative_file_path
from stowkeep.sources.schemas import (
    HTTP_OK,
    MERGE_KEYS,
    LOG_LINE_KEY,
    REFRESH_SCHEMAS,
    SCHEMAS,
    WORKSPACE_KEY,
)
from stowkeep.sources.settings import FleetSettings
from stowkeep.sources.text_files import (
    read_agenda,
    read_list_lines,
    read_table_manifest,
)

LandingResult = tuple[DataFrame, DataFrame | None]


def land_workspaces(spark: SparkSession, path: str) -> LandingResult:
    """Read workspace records, keeping the most recently modified record for each workspace."""
    records_df = payloads.read_workspace_records(spark, path)
    valid_df, rejected_df = _split_valid_and_rejected(
        records_df, _all_not_null(*WORKSPACE_KEY, "bucket") & isnull("malformed")
    )
    return (
        deduplicate_by_key(valid_df, WORKSPACE_KEY, greatest="last_modified"),
        rejected_df,
    )


def land_copy_log(spark: SparkSession, path: str) -> LandingResult:
    """Read copy logs, rejecting malformed records with their log, line number and raw text."""
    valid_df, rejected_df = _split_valid_and_rejected(
        read_copy_logs(spark, path), ~col("is_broken")
    )
    return valid_df, rejected_df.select(*LOG_LINE_KEY, "record")


def land_answers(table: str, spark: SparkSession, path: str) -> LandingResult:
    """Read the rows of each workspace's latest valid response, along with its `fetched_at`."""
    responses = payloads.read_responses(spark, path, payloads.RESPONSE_SPECS[table])
    deduplicated_df = deduplicate_by_key(
        responses.rows, MERGE_KEYS[table], greatest="fetched_at"
    )
    return deduplicated_df.select(REFRESH_SCHEMAS[table].names), responses.rejected


def land_bucket_usage(spark: SparkSession, path: str) -> LandingResult:
    """Read usage polls, keeping failures because a failed latest poll means the size is unknown."""
    return _split_valid_and_rejected(
        payloads.read_polls(spark, path),
        _all_not_null(*WORKSPACE_KEY, "polled_at", "status_code"),
    )


def land_bucket_location(spark: SparkSession, path: str) -> LandingResult:
    """Read one location per bucket, preferring successful lookups. Failures have only `bucket`."""
    valid_df, rejected_df = _split_valid_and_rejected(
        payloads.read_locations(spark, path), _all_not_null("bucket")
    )
    return deduplicate_by_key(valid_df, ["bucket"], greatest="location"), rejected_df


def land_bucket_objects(spark: SparkSession, path: str) -> LandingResult:
    """Read object listings, rejecting rows whose path does not start with `gs://<bucket>/`."""
    schema = "path string, size_bytes bigint, md5 string, updated_at timestamp"
    objects_df = spark.read.options(**CSV_DIALECT).csv(path, schema, header=True)
    is_object = col("path").rlike(r"\Ags://[^/]+/")
    return _split_valid_and_rejected(
        objects_df.withColumn("bucket", bucket_of("path")), is_object
    )


def land_entity_exports(spark: SparkSession, path: str) -> LandingResult:
    """Read entity exports, rejecting files at an unexpected folder depth.

    Only successful exports produce a file, so every row gets the status `HTTP_OK`.
    """
    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    relative_path = relative_file_path(spark, "_metadata.file_path", path)
    segments = split(regexp_replace(relative_path, r"\.(tsv|zip)\z", ""), "/")
    has_expected_depth = size(segments) == 3
    key_cols = segments[0], segments[1], segments[2]
    exports_df = files_df.where(has_expected_depth).select(
        *key_cols, lit(HTTP_OK), "content"
    )
    return exports_df.toDF(*SCHEMAS["entity_exports"].names), files_df.where(
        ~has_expected_depth
    ).select("path")


def land_path_lists(spark: SparkSession, path: str) -> LandingResult:
    """Read the `size` and `remove` lists. Blank lines keep their line number, with a null path."""
    list_kind = substring_index("list_name", "/", 1)
    lines_df = read_list_lines(spark, path).withColumn("list_kind", list_kind)
    return _split_valid_and_rejected(lines_df, col("list_kind").isin("size", "remove"))


def land_fleet_config(spark: SparkSession, path: str) -> LandingResult:
    """Flatten each list in the settings file into rows with 1-based ordinals."""
    entries = [
        (setting, ordinal, entry)
        for setting, values in vars(FleetSettings.from_json(spark, path)).items()
        for ordinal, entry in enumerate(values, start=1)
    ]
    return spark.createDataFrame(entries, SCHEMAS["fleet_config"]), None


READERS: dict[str, Callable[[SparkSession, str], LandingResult]] = {
    "workspaces": land_workspaces,
    "bucket_location": land_bucket_location,
    "bucket_usage": land_bucket_usage,
    "entities": partial(land_answers, "entities"),
    "submissions": partial(land_answers, "submissions"),
    "bucket_objects": land_bucket_objects,
    "copy_log": land_copy_log,
    "agenda": lambda spark, path: (read_agenda(spark, path), None),
    "table_manifest": lambda spark, path: (read_table_manifest(spark, path), None),
    "entity_exports": land_entity_exports,
    "path_lists": land_path_lists,
    "fleet_config": land_fleet_config,
}


def _split_valid_and_rejected(df: DataFrame, is_valid: Column) -> LandingResult:
    """Materialize `df` to parse it only once, then split on `is_valid`, treating null as false."""
    parsed_df = materialize(df)
    return parsed_df.where(is_valid), parsed_df.where(~is_valid.eqNullSafe(True))


def _all_not_null(*columns: str) -> Column:
    return reduce(and_, map(isnotnull, columns))
