"""Write web pages to WARC archives and read them back, recovering from corrupt records."""

from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid4, uuid5

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, sha2

from stowkeep.llm.corpus import LAST_RANK, rank, store, utf8_bytes
from stowkeep.llm.warc_format import (
    MAX_RECORD_BYTES,
    CorruptRecordError,
    SalvageReader,
    format_record,
)
from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.sources.storage import Storage
from stowkeep.workers import Rows, map_partitions

ARCHIVE_BYTES = 256 << 20

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%/:?#[]@!$&'()*+,;="


def write_archives(
    pages: DataFrame,
    output_dir: str,
    *,
    min_revisit_bytes: int = 100,
    archive_bytes: int = ARCHIVE_BYTES,
    compress: bool = True,
) -> DataFrame:
    """Write one record per `(page_id, url, html)` row and return `(path, n_records, size)`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the lowest `page_id` is
    written as a response and the rest as revisits of it. Ties for the lowest ID are all
    responses, and null IDs sort last. Null HTML becomes an empty payload, a null URL becomes
    `about:blank`, and other columns are ignored. Empty input produces no files.

    Each task writes uniquely named files of about `archive_bytes`. Use only the returned paths,
    since failed tasks may leave orphaned files behind.
    """
    payloads = pages.select(
        rank("page_id").alias("page"), "url", utf8_bytes("html").alias("payload")
    )
    payloads = payloads.withColumn("digest", sha2("payload", 256))
    duplicate_digests = store(
        payloads.where(octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min("page").alias("original"), F.max("page").alias("last"))
        .where(col("original") < col("last"))
        .drop("last")
    )
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(rows: Rows) -> Rows:
        storage = Storage()
        records = (
            format_record(*_build_page_record(date, **row), compress) for row in rows
        )
        for first_record in records:
            path = f"{output_dir}/{uuid4().hex}.warc{'.gz' if compress else ''}"
            n_records = size = 0
            with storage.create(path) as file:
                for record in chain([first_record], records):
                    n_records, size = n_records + 1, size + file.write(record)
                    if size >= archive_bytes:
                        break
            yield {"path": path, "n_records": n_records, "size": size}

    with_originals = payloads.join(duplicate_digests, "digest", "left")
    return store(
        map_partitions(
            with_originals, write_partition, "path string, n_records long, size long"
        )
    )


def read_archives(
    files: DataFrame, *, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read each file in `path` into `(archive, offset, length, fields, payload, damage)` rows.

    Each record's gzip checksum, version line, required fields, length and block digest are
    validated. After a failure, reading resumes at the next gzip member or version line that
    validates. The skipped bytes are quarantined as one row with the error in `damage`, which is
    null for valid records. Recovery also applies inside an intact multi-record gzip member;
    every row from that member has the member's offset and length.

    Each file is streamed by one task, which holds one record or member in memory at a time.
    Records and members over `max_record_bytes` are also quarantined. Null paths and empty files
    produce no rows.
    """

    def read_partition(rows: Rows) -> Rows:
        storage = Storage()
        for row in rows:
            filesystem, path = storage.resolve(row["path"])
            with filesystem.open_input_file(path) as file:
                for start, end, result in SalvageReader(file, max_record_bytes):
                    location = {
                        "archive": row["path"],
                        "offset": start,
                        "length": end - start,
                    }
                    if isinstance(result, CorruptRecordError):
                        yield location | {"damage": str(result)}
                    else:
                        yield location | {
                            "fields": result.fields,
                            "payload": result.payload,
                        }

    schema = (
        "archive string, offset long, length long, "
        "fields map<string, string>, payload binary, damage string"
    )
    return map_partitions(
        repartition_across_cores(files.select("path").dropna()),
        read_partition,
        schema,
        100,
    )


def extract_pages(records: DataFrame) -> DataFrame:
    """Select responses and revisits from `read_archives` output. Revisits have no payload."""
    fields = col("fields")
    return records.where(fields["warc-type"].isin("response", "revisit")).select(
        fields["page-id"].try_cast("long").alias("page_id"),
        fields["warc-target-uri"].alias("url"),
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("original_id"),
        "payload",
    )


def resolve_revisits(pages: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's `columns` from its response, adding that `page_id` as `refers_to`.

    These are null if the response is missing. Adaptive query execution handles join skew from
    frequently revisited responses.
    """
    is_revisit = col("record_type") == "revisit"
    responses = pages.where(~is_revisit)
    originals = responses.select(
        col("record_id").alias("original_id"),
        col("page_id").alias("refers_to"),
        *columns,
    )
    resolved = (
        pages.where(is_revisit)
        .drop(*columns)
        .join(store(originals.dropDuplicates(["original_id"])), "original_id", "left")
    )
    return responses.unionByName(resolved, allowMissingColumns=True)


def _build_page_record(
    date: str,
    page: int,
    url: str | None,
    payload: bytes,
    digest: str,
    original: int | None,
) -> tuple[dict[str, str], bytes]:
    """Build the header fields and content block of a page's WARC record."""
    is_revisit = original is not None and original < page
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if page != LAST_RANK:
        fields["Page-ID"] = str(page)
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest),
        }
    return fields, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)


def _record_id(page: int, digest: str) -> str:
    """Return a deterministic record ID, so any task can derive the ID of a referenced response."""
    return f"<{uuid5(NAMESPACE_URL, f'{page}/{digest}').urn}>"
