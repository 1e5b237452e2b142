"""Readers for data-model tables exported as plain or zipped TSV.

Spark has no built-in ZIP support, so Python tasks decode the content. They emit records in
bounded chunks and leave field parsing to Spark.
"""

import io
import lzma
import re
import zipfile
import zlib
from collections import deque
from collections.abc import Iterable, Iterator
from itertools import batched

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, contains, lit, posexplode, when

from stowkeep.sources.records import parse_tsv_record
from stowkeep.sources.schemas import ENTITY_TABLE_KEY
from stowkeep.workers import Rows, map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

RECORDS_PER_CHUNK = 1_000
_CHUNKS_PER_BATCH = 32

_CHUNK_SCHEMA = """
    namespace string, name string, entity_type string, problem string,
    header string, rows_before bigint, records array<string>"""

# Matches zero or more complete fields followed by a field with an unclosed quote.
_UNCLOSED_QUOTE_PATTERN = re.compile(
    r'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^\t]*+\t)*+"(?:[^"]++|"")*+'
)

_ZIP_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    EOFError,
    OSError,
    RuntimeError,
    ValueError,
)


class UnreadableExportError(Exception):
    """Raised when an export contains no readable table. The message is the reason code."""


def is_set_type(entity_type: Column | str) -> Column:
    """Return whether the entity type contains `_set`, which means it is exported as a ZIP."""
    return contains(entity_type, lit("_set"))


def read_export_chunks(exports: DataFrame) -> DataFrame:
    """Read each export into chunks with a parsed `header` and raw `records`.

    `rows_before` is the number of records in preceding chunks, and is 0 for exactly one chunk
    per export. If the export is unreadable, that chunk has a `problem` and no data.
    """
    zip_member = when(
        is_set_type("entity_type"), concat("entity_type", lit("_entity.tsv"))
    )
    content_df = exports.select(
        *ENTITY_TABLE_KEY, zip_member.alias("member"), "content"
    )
    chunks_df = map_partitions(
        content_df, _parse_exports, _CHUNK_SCHEMA, _CHUNKS_PER_BATCH
    )
    return chunks_df.withColumn("header", parse_tsv_record(col("header")))


def explode_export_records(chunks_df: DataFrame) -> DataFrame:
    """Explode `records` into one row per `record`, with a 1-based `row_no`."""
    return (
        chunks_df.select("*", posexplode("records").alias("position", "record"))
        .withColumn("row_no", col("rows_before") + col("position") + 1)
        .drop("records", "rows_before", "position")
    )


def assemble_records(lines: Iterable[str]) -> Iterator[str]:
    """Reassemble multiline quoted fields, strip record terminators and skip empty lines."""
    pending_lines = []
    for line in lines:
        if pending_lines or '"' in line:
            if _UNCLOSED_QUOTE_PATTERN.fullmatch(f'"{line}' if pending_lines else line):
                pending_lines.append(line)
                continue
            line = "".join([*pending_lines, line])
            pending_lines = []
        if record := line.removesuffix("\r\n").removesuffix("\n"):
            yield record
    if pending_lines:
        yield "".join(pending_lines)


def _read_lines(content: bytes | None, zip_member: str | None) -> Iterator[str]:
    """Yield an export's lines, decompressing and decoding them incrementally."""
    if content is None:
        raise UnreadableExportError("no_content")
    try:
        buffer = io.BytesIO(content)
        with (
            zipfile.ZipFile(buffer).open(zip_member) if zip_member else buffer
        ) as stream:
            yield from io.TextIOWrapper(stream, "utf-8", newline="\n")
    except KeyError as error:
        raise UnreadableExportError("missing_member") from error
    except UnicodeDecodeError as error:
        raise UnreadableExportError("invalid_utf8") from error
    except _ZIP_ERRORS as error:
        raise UnreadableExportError("broken_zip") from error


def _parse_export(export: dict) -> Rows:
    """Yield chunks after a full validation pass, since errors may surface only at end of file."""
    base_row = {column: export[column] for column in ENTITY_TABLE_KEY} | {
        "rows_before": 0
    }
    try:
        deque(_read_lines(export["content"], export["member"]), maxlen=0)
    except UnreadableExportError as error:
        yield base_row | {"problem": str(error)}
        return
    records = assemble_records(_read_lines(export["content"], export["member"]))
    if (header := next(records, None)) is None:
        yield base_row | {"problem": "no_header"}
        return
    base_row["header"] = header
    chunks = batched(records, RECORDS_PER_CHUNK)
    yield base_row | {"records": next(chunks, [])}
    for chunk_index, chunk in enumerate(chunks, start=1):
        yield base_row | {
            "rows_before": chunk_index * RECORDS_PER_CHUNK,
            "records": chunk,
        }


def _parse_exports(exports: Rows) -> Rows:
    for export in exports:
        yield from _parse_export(export)
