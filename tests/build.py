"""Builds small input tables for tests and reads back job output."""

import csv
import io
import json
import zipfile
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stowkeep.sinks.versions import get_current_version
from stowkeep.sources.schemas import SCHEMAS
from stowkeep.sources.storage import split_url

GIB = 2**30


def timestamp_at(minutes: float = 0, days: float = 0) -> datetime:
    """Return the timestamp at the given offset from 2024-01-01 UTC."""
    return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(days=days, minutes=minutes)


def workspace(name: str, attributes=None, namespace: str = "lab", **overrides) -> dict:
    """Build a workspace row whose bucket defaults to the workspace name."""
    row = {
        "bucket": name,
        "namespace": namespace,
        "name": name,
        "access_level": "OWNER",
    }
    return row | {"attributes": _json(attributes)} | overrides


def entity(
    name: str, entity_name: str, attributes, entity_type: str = "sample", **overrides
) -> dict:
    key = {
        "namespace": "lab",
        "name": name,
        "entity_type": entity_type,
        "entity": entity_name,
    }
    return key | {"attributes": _json(attributes)} | overrides


def link(entity_name, entity_type="sample") -> dict:
    return {"entityType": entity_type, "entityName": entity_name}


def stored(
    path: str, size: int | None = 1, md5: str | None = None, updated_at=None
) -> dict:
    row = {"path": path, "bucket": path.split("/")[2], "size_bytes": size}
    return row | {"md5": md5, "updated_at": updated_at}


def submission(
    name: str, submission_id: str, status: str = "Done", **overrides
) -> dict:
    row = {
        "submission_id": submission_id,
        "namespace": "lab",
        "name": name,
        "status": status,
    }
    return row | {"submitted_at": timestamp_at()} | overrides


def poll(
    name: str, day: float, size: int | None, status: int = 200, namespace="lab"
) -> dict:
    row = {"namespace": namespace, "name": name, "polled_at": timestamp_at(days=day)}
    return row | {"status_code": status, "usage_bytes": size}


def bucket_location_row(
    bucket: str, location: str | None = "US", location_type: str | None = "multi-region"
) -> dict:
    return {"bucket": bucket, "location_type": location_type, "location": location}


def line(
    log_name: str,
    line_number: int,
    source: str,
    destination,
    result="OK",
    minute=0,
    **overrides,
) -> dict:
    ended_at = None if minute is None else timestamp_at(minute)
    row = {
        "log_name": log_name,
        "line_no": line_number,
        "source": source,
        "destination": destination,
    }
    sizes = {"source_size": 10, "bytes_transferred": 10}
    return row | sizes | {"result": result, "ended_at": ended_at} | overrides


def row(table: str, *values) -> dict:
    """Build a row from values in schema order. Omitted columns are null."""
    return dict(zip(SCHEMAS[table].names, values))


def make_zip(**members: bytes) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, content in members.items():
            archive.writestr(f"{name}.tsv", content)
    return buffer.getvalue()


def make_df(
    spark: SparkSession, rows: Iterable, schema: str = "value string"
) -> DataFrame:
    """Create a DataFrame that has size statistics, like a table read from storage."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, values)) for values in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def write_files(directory: Path, files: dict[str, bytes]) -> None:
    for name, content in files.items():
        Path(directory, name).parent.mkdir(parents=True, exist_ok=True)
        Path(directory, name).write_bytes(content)


def read_files(directory: Path) -> dict[str, bytes]:
    files = filter(Path.is_file, directory.rglob("*"))
    return {str(file.relative_to(directory)): file.read_bytes() for file in files}


def local_path(url: str) -> Path:
    return Path(split_url(url)[2])


def write_tables(directory: Path, **tables: list[dict]) -> str:
    """Create a data directory, or append a file to each given table. Other tables get no rows."""
    for table, schema in SCHEMAS.items():
        table_dir = Path(directory, "data", f"{table}.parquet")
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            arrow_table = pa.Table.from_pylist(
                tables.get(table, []), to_arrow_schema(schema)
            )
            pq.write_table(arrow_table, table_dir / f"{uuid4().hex}.parquet")
    return str(Path(directory, "data"))


def read_table(data_dir: str, table: str) -> list[dict]:
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def written(spark: SparkSession, output: str, name: str) -> str:
    """Return the path of a named output from the latest run."""
    return f"{get_current_version(spark, output)}/{name}"


def read_part_lines(directory: str) -> list[str]:
    """Read the lines of all part files, in file name order."""
    parts = sorted(Path(directory).glob("part-*"))
    return [
        text for part in parts for text in part.read_bytes().decode().split("\n")[:-1]
    ]


def read_part_records(
    directory: str, separator: str = "\t", header: bool = True
) -> list:
    """Read the records of all part files, as dictionaries if `header` is true."""
    reader = csv.DictReader if header else csv.reader
    texts = (
        part.read_bytes().decode() for part in sorted(Path(directory).glob("part-*"))
    )
    return [
        record
        for text in texts
        for record in reader(io.StringIO(text), delimiter=separator)
    ]


def _json(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)
