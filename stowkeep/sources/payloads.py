"""Readers for the platform's API responses, landed as JSON Lines files.

The workspace list is landed as is: each line is a record or an array of records. Responses for
a single workspace are wrapped in the envelope
`{"namespace", "name", "fetched_at", "status_code", "body"}`, with the body last. A paginated
response may be landed as multiple lines, one per page, that share the same `fetched_at`.
"""

import json
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    expr,
    from_json,
    isnotnull,
    isnull,
    lit,
    map_filter,
    octet_length,
    posexplode_outer,
    regexp_extract,
    struct,
    to_json,
    try_parse_json,
    try_variant_get,
    when,
)

from stowkeep.functions.json_scan import (
    ALWAYS_PARSED_BYTES,
    as_string,
    scan_list,
    extract_raw_values,
)
from stowkeep.functions.json_values import field
from stowkeep.operators.joins import join_dimension
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import (
    HTTP_SUCCESS_CODES,
    HTTP_OK,
    TAGS_KEY,
    WORKSPACE_KEY,
)
from stowkeep.workers import Rows, map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

WORKSPACE_RECORD_SCHEMA = """
    accessLevel string,
    workspace struct<
        namespace: string, name: string, bucketName: string, lastModified: string,
        createdBy: string, attributes: map<string, variant>
    >"""

FETCH_KEY = [*WORKSPACE_KEY, "fetched_at"]

# Maps output columns to scalar fields of a record's `workspace` struct.
_WORKSPACE_FIELDS = {
    "bucket": "bucketName",
    "namespace": "namespace",
    "name": "name",
    "last_modified": "lastModified",
    "created_by": "createdBy",
}
_ENVELOPE_SCHEMA = (
    "namespace string, name string, fetched_at timestamp, status_code int"
)
_RESPONSE_KEY = [*FETCH_KEY, "status_code"]


@dataclass(frozen=True)
class ResponseSpec:
    """The record schema, column expressions and required columns for a response type.

    The body is an array of records if `is_list` is true, and a single record otherwise.
    """

    record: str
    columns: dict[str, str]
    required: tuple[str, ...] = ()
    is_list: bool = False


RESPONSE_SPECS = {
    "entities": ResponseSpec(
        "struct<entityType: string, name: string, attributes: variant, attributesText: string>",
        {
            "entity_type": "record.entityType",
            "entity": "record.name",
            "attributes": (
                "nullif(coalesce(to_json(record.attributes), record.attributesText), 'null')"
            ),
        },
        required=("entity_type", "entity"),
        is_list=True,
    ),
    "submissions": ResponseSpec(
        """struct<submissionId: string, methodConfigurationName: string, status: string,
                  submissionDate: string>""",
        {
            "submission_id": "nullif(record.submissionId, '')",
            "method_name": "record.methodConfigurationName",
            "status": "record.status",
            "submitted_at": "try_cast(record.submissionDate AS timestamp)",
        },
        required=("submission_id", "status", "submitted_at"),
        is_list=True,
    ),
    "usage": ResponseSpec(
        "struct<usageInBytes: bigint>", {"usage_bytes": "record.usageInBytes"}
    ),
    "location": ResponseSpec(
        "struct<locationType: string, location: string>",
        {"location_type": "record.locationType", "location": "record.location"},
    ),
}


@dataclass(frozen=True)
class ParsedResponses:
    """The result of parsing and validating responses.

    `newest` holds the `FETCH_KEY` of each workspace's latest valid response, `rows` holds the
    records of those responses, and `rejected` holds the responses that failed validation.
    """

    newest: DataFrame
    rows: DataFrame
    rejected: DataFrame


def read_workspace_records(spark: SparkSession, path: str) -> DataFrame:
    """Read records into the `workspaces` table schema, with unparseable text in `malformed`."""
    attributes = col("workspace.attributes")
    records_df = _read_json(spark, path, WORKSPACE_RECORD_SCHEMA).select(
        col("workspace.bucketName").alias("bucket"),
        "workspace.namespace",
        "workspace.name",
        col("accessLevel").alias("access_level"),
        field(attributes[TAGS_KEY], "items", "array<string>").alias("tags"),
        to_json(map_filter(attributes, lambda key, _: key != TAGS_KEY)).alias(
            "attributes"
        ),
        col("workspace.lastModified").alias("last_modified"),
        col("workspace.createdBy").alias("created_by"),
        "malformed",
    )
    unparsed_df = records_df.where(_may_exceed_depth_limit()).dropDuplicates(
        ["malformed"]
    )
    reparsed_df = map_partitions(
        unparsed_df, _reparse_nested_workspaces, records_df.schema.toNullable().toDDL()
    )
    return records_df.where(~_may_exceed_depth_limit()).unionByName(reparsed_df)


def read_responses(
    spark: SparkSession, path: str, spec: ResponseSpec
) -> ParsedResponses:
    """Read responses, rejecting each with a `reason` if any of its pages or records is invalid.

    A response is a full snapshot, so accepting a partial one would make missing rows look deleted.
    """
    pages_df = _read_pages(
        spark, path, f"array<{spec.record}>" if spec.is_list else spec.record
    )
    records = col("body") if spec.is_list else array("body")
    success_codes = HTTP_SUCCESS_CODES if spec.is_list else [HTTP_OK]
    reason = (
        when(_any_null(*_RESPONSE_KEY), "unidentified")
        .when(~col("status_code").isin(*success_codes), "failed")
        .when(isnotnull("malformed"), "cut_off")
        .when(
            col("has_no_body") | isnotnull("nth") & _any_null(*spec.required),
            "misshapen",
        )
    )
    parsed_df = materialize(
        pages_df.withColumn("has_no_body", isnull("body"))
        .select("*", posexplode_outer(records).alias("nth", "record"))
        .withColumns({name: expr(sql_expr) for name, sql_expr in spec.columns.items()})
        .select(
            *_RESPONSE_KEY, "nth", *spec.columns, reason.alias("reason"), "malformed"
        )
    )
    unidentified_text = when(col("reason") == "unidentified", col("malformed")).alias(
        "text"
    )
    by_response = parsed_df.groupBy(*_RESPONSE_KEY, unidentified_text)
    validation_df = materialize(by_response.agg(F.min("reason").alias("reason")))
    valid_by_workspace = validation_df.where(isnull("reason")).groupBy(WORKSPACE_KEY)
    latest_df = valid_by_workspace.agg(
        F.max(struct("fetched_at", "status_code")).alias("last")
    )
    latest_df = latest_df.select(*WORKSPACE_KEY, "last.*")
    rows_df = join_dimension(
        parsed_df.dropna(subset="nth"),
        latest_df,
        _RESPONSE_KEY,
        spread=list(spec.columns),
    )
    return ParsedResponses(
        latest_df.select(FETCH_KEY),
        rows_df.select(*FETCH_KEY, *spec.columns),
        validation_df.dropna(subset="reason"),
    )


def read_polls(spark: SparkSession, path: str) -> DataFrame:
    """Read one row per response, with the `bucket_usage` table columns plus `malformed`."""
    return (
        _read_pages(spark, path, RESPONSE_SPECS["usage"].record)
        .select(
            *_RESPONSE_KEY, "malformed", col("body.usageInBytes").alias("usage_bytes")
        )
        .withColumnRenamed("fetched_at", "polled_at")
    )


def read_locations(spark: SparkSession, path: str) -> DataFrame:
    """Read bucket lookups landed with the `bucket_location` schema, adding `malformed`."""
    return _read_json(
        spark, path, "bucket string, location_type string, location string"
    )


def _read_pages(spark: SparkSession, path: str, body_schema: str) -> DataFrame:
    """Read response pages with `body` cast to `body_schema`, or null if the cast fails.

    The response key is recovered from the envelope if a line is truncated within its body.
    """
    envelope_json = concat(
        regexp_extract("malformed", r'\A(.*?),\s*"body"\s*:', 1), lit("}")
    )
    envelope = from_json(envelope_json, _ENVELOPE_SCHEMA, {"timeZone": "UTC"})
    pages_df = _read_json(spark, path, f"{_ENVELOPE_SCHEMA}, body variant").withColumns(
        {column: coalesce(column, envelope[column]) for column in _RESPONSE_KEY}
    )
    needs_reparse = _may_exceed_depth_limit()
    schema = f"{_ENVELOPE_SCHEMA}, body string, malformed string"
    reparsed_df = map_partitions(
        pages_df.where(needs_reparse).drop("body"), _reparse_nested_pages, schema
    )
    return (
        pages_df.where(~needs_reparse)
        .unionByName(reparsed_df.withColumn("body", try_parse_json("body")))
        .withColumn("body", try_variant_get("body", "$", body_schema))
    )


def _may_exceed_depth_limit() -> Column:
    return (octet_length("malformed") >= ALWAYS_PARSED_BYTES).eqNullSafe(True)


def _reparse_nested_workspaces(lines: Rows) -> Rows:
    """Reparse valid JSON lines that Spark's parser rejected, one record at a time."""

    def parse_workspace(record: str) -> dict:
        fields = extract_raw_values(record)
        workspace = extract_raw_values(fields.get("workspace", ""))
        raw_attributes = workspace.get("attributes", "null")
        if not workspace or not raw_attributes.startswith(("{", "null")):
            return {"malformed": record}
        attributes = extract_raw_values(raw_attributes)
        tags = scan_list(
            extract_raw_values(attributes.pop(TAGS_KEY, "")).get("items", "")
        )
        non_tag_entries = ",".join(
            f"{json.dumps(key)}:{text}" for key, text in attributes.items()
        )
        return {
            **{
                name: as_string(workspace.get(key, "null"))
                for name, key in _WORKSPACE_FIELDS.items()
            },
            "access_level": as_string(fields.get("accessLevel", "null")),
            "tags": tags and list(map(as_string, tags)),
            "attributes": (
                None if raw_attributes == "null" else f"{{{non_tag_entries}}}"
            ),
        }

    for line in lines:
        yield from map(
            parse_workspace, scan_list(line["malformed"]) or [line["malformed"]]
        )


def _reparse_nested_pages(pages: Rows) -> Rows:
    """Reparse valid pages that Spark's parser rejected, keeping attributes as JSON strings."""

    def parse_top_level(record: str) -> dict:
        fields = extract_raw_values(record)
        strings = {
            key: json.loads(text)
            for key, text in fields.items()
            if text.startswith('"')
        }
        return strings | {"attributesText": fields.get("attributes")}

    for page in pages:
        records = scan_list(extract_raw_values(page["malformed"]).get("body", ""))
        if records is not None:
            page |= {
                "body": json.dumps(list(map(parse_top_level, records))),
                "malformed": None,
            }
        yield page


def _any_null(*columns: str) -> Column:
    return array_contains(array(lit(False), *map(isnull, columns)), True)


def _read_json(spark: SparkSession, path: str, schema: str) -> DataFrame:
    reader = spark.read.options(timeZone="UTC", recursiveFileLookup=True)
    return reader.json(
        path, f"{schema}, malformed string", columnNameOfCorruptRecord="malformed"
    )
