"""Schemas and keys of the input tables."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

WORKSPACE_KEY = ["namespace", "name"]
ENTITY_TABLE_KEY = [*WORKSPACE_KEY, "entity_type"]
ENTITY_KEY = [*ENTITY_TABLE_KEY, "entity"]
LOG_LINE_KEY = ["log_name", "line_no"]

# Primary key columns of each table that supports merges.
MERGE_KEYS = {
    "workspaces": WORKSPACE_KEY,
    "bucket_location": ["bucket"],
    "entities": ENTITY_KEY,
    "submissions": ["submission_id"],
    "bucket_objects": ["path"],
    "copy_log": LOG_LINE_KEY,
    "usage": WORKSPACE_KEY,
    "location": WORKSPACE_KEY,
}

# The attribute in which the platform stores a workspace's tags.
TAGS_KEY = "tag:tags"

# Only HTTP_OK responses contain data; any status in HTTP_SUCCESS_CODES needs no retry.
HTTP_OK = 200
HTTP_SUCCESS_CODES = (200, 201, 202, 204)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "workspaces": _build_schema(
        bucket=_TEXT,
        namespace=_TEXT,
        name=_TEXT,
        access_level=_TEXT,
        tags=ArrayType(_TEXT),
        attributes=_TEXT,
        last_modified=_TEXT,
        created_by=_TEXT,
    ),
    "bucket_location": _build_schema(bucket=_TEXT, location_type=_TEXT, location=_TEXT),
    "bucket_usage": _build_schema(
        namespace=_TEXT,
        name=_TEXT,
        polled_at=_TIME,
        status_code=_INT,
        usage_bytes=_LONG,
    ),
    "entities": _build_schema(
        namespace=_TEXT, name=_TEXT, entity_type=_TEXT, entity=_TEXT, attributes=_TEXT
    ),
    "submissions": _build_schema(
        submission_id=_TEXT,
        namespace=_TEXT,
        name=_TEXT,
        method_name=_TEXT,
        status=_TEXT,
        submitted_at=_TIME,
    ),
    "bucket_objects": _build_schema(
        path=_TEXT, bucket=_TEXT, size_bytes=_LONG, md5=_TEXT, updated_at=_TIME
    ),
    "copy_log": _build_schema(
        log_name=_TEXT,
        line_no=_LONG,
        source=_TEXT,
        destination=_TEXT,
        started_at=_TIME,
        ended_at=_TIME,
        md5=_TEXT,
        upload_id=_TEXT,
        source_size=_LONG,
        bytes_transferred=_LONG,
        result=_TEXT,
        description=_TEXT,
    ),
    "agenda": _build_schema(
        source_bucket=_TEXT,
        destination_bucket=_TEXT,
        workspace_namespace=_TEXT,
        workspace_name=_TEXT,
    ),
    "table_manifest": _build_schema(
        namespace=_TEXT, name=_TEXT, entity_type=_TEXT, download_column=_TEXT
    ),
    "entity_exports": _build_schema(
        namespace=_TEXT,
        name=_TEXT,
        entity_type=_TEXT,
        status_code=_INT,
        content=BinaryType(),
    ),
    "path_lists": _build_schema(
        list_name=_TEXT, line_no=_LONG, list_kind=_TEXT, path=_TEXT
    ),
    "fleet_config": _build_schema(setting=_TEXT, ordinal=_INT, entry=_TEXT),
    "object_contents": _build_schema(path=_TEXT, content=BinaryType()),
}

# Tables refreshed from workspace API responses, with each row's fetch timestamp.
REFRESH_SCHEMAS = {
    name: StructType([*columns, StructField("fetched_at", _TIME)])
    for name, columns in {
        "entities": SCHEMAS["entities"],
        "submissions": SCHEMAS["submissions"],
        "usage": _build_schema(namespace=_TEXT, name=_TEXT, usage_bytes=_LONG),
        "location": _build_schema(
            namespace=_TEXT, name=_TEXT, location_type=_TEXT, location=_TEXT
        ),
    }.items()
}
