"""Serialization, validation and corruption recovery for WARC records (ISO 28500)."""

import base64
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyarrow import BufferReader, NativeFile

MAX_RECORD_BYTES = 1 << 30

_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 31
_BLANK_LINE = b"\r\n\r\n"
_VERSION_LINE = re.compile(rb"WARC/1\.[01]\r\n")
_RECORD_START = re.compile(_GZIP_MAGIC + b"|" + _VERSION_LINE.pattern)
_MAX_RECORD_START_BYTES = len("WARC/1.1\r\n")
_FIELD = re.compile(r"([\w.-]+):(.*)")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}
_DIGESTS = ("md5", "sha1", "sha256", "sha512")

_READ_BYTES = 1 << 20
_STEP_BYTES = 16 << 10


class CorruptRecordError(Exception):
    """Raised when a record or gzip member fails validation."""


@dataclass(frozen=True)
class Record:
    """A validated WARC record with lowercase header field names."""

    fields: dict[str, str]
    block: bytes

    @property
    def payload(self) -> bytes:
        """The content block without its HTTP header."""
        is_http = self.fields.get("content-type", "").startswith("application/http")
        return self.block.partition(_BLANK_LINE)[2] if is_http else self.block


def format_record(fields: dict[str, str], block: bytes, compress: bool = True) -> bytes:
    """Serialize a record with its length and block digest, as one gzip member if `compress`."""
    integrity_fields = {
        "WARC-Block-Digest": f"sha256:{hashlib.sha256(block).hexdigest()}",
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in (fields | integrity_fields).items()),
    ]
    record = b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])
    return zlib.compress(record, 3, _GZIP_WBITS) if compress else record


class SalvageReader:
    """Reads uncompressed records and gzip members from a file, resuming after corrupt ranges."""

    def __init__(
        self,
        file: NativeFile,
        max_record_bytes: int = MAX_RECORD_BYTES,
        *,
        inflate: bool = True,
    ):
        self._file = file
        self._size = file.size()
        self._max_record_bytes = max_record_bytes
        self._inflates = inflate
        self._buffer = b""
        self._buffer_offset = 0

    def __iter__(self) -> Iterator[tuple[int, int, Record | CorruptRecordError]]:
        """Yield `(start, end, record)` tuples that cover every byte of the file.

        A corrupt range yields its first error in place of a record.
        """
        offset, gap_start, first_error = 0, 0, None
        while offset < self._size:
            try:
                records, end = self._records_at(offset)
            except CorruptRecordError as error:
                if first_error is None:
                    gap_start, first_error = offset, error
                offset = self._next_start(offset + 1)
                continue
            if first_error is not None:
                yield gap_start, offset, first_error
            yield from ((offset, end, record) for record in records)
            offset, first_error = end, None
        if first_error is not None:
            yield gap_start, self._size, first_error

    def _records_at(self, offset: int) -> tuple[list[Record | CorruptRecordError], int]:
        """Parse the record or gzip member at `offset` and return the results and end offset.

        A member may contain a whole archive, so it gets the same recovery as an uncompressed file.
        """
        if not self._inflates or self._read(offset, len(_GZIP_MAGIC)) != _GZIP_MAGIC:
            limit = min(self._size, offset + self._max_record_bytes)
            record, end = _parse_record(self._read, offset, limit)
            return [record], end
        data, end = self._inflate(offset)
        reader = SalvageReader(
            BufferReader(data), self._max_record_bytes, inflate=False
        )
        results = [item for _, _, item in reader] or [
            CorruptRecordError("gzip member is empty")
        ]
        if len(results) == 1 and isinstance(results[0], CorruptRecordError):
            raise results[0]
        return results, end

    def _inflate(self, offset: int) -> tuple[bytes, int]:
        """Decompress a gzip member, verify its checksum, and return its content and end offset."""
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        parts = []
        remaining = self._max_record_bytes + 1
        while not decompressor.eof:
            if not (chunk := self._read(offset, _STEP_BYTES)):
                raise CorruptRecordError("gzip member is cut off")
            try:
                parts.append(decompressor.decompress(chunk, remaining))
            except zlib.error as error:
                raise CorruptRecordError("gzip member is corrupt") from error
            offset = offset + len(chunk)
            remaining = remaining - len(parts[-1])
            if not remaining:
                raise CorruptRecordError("gzip member is too large")
        return b"".join(parts), offset - len(decompressor.unused_data)

    def _next_start(self, offset: int) -> int:
        for start in range(offset, self._size, _STEP_BYTES):
            if match := _RECORD_START.search(
                self._read(start, _STEP_BYTES + _MAX_RECORD_START_BYTES)
            ):
                return start + match.start()
        return self._size

    def _read(self, offset: int, size: int) -> bytes:
        start = offset - self._buffer_offset
        size = min(size, self._size - offset)
        if start < 0 or start + size > len(self._buffer):
            self._buffer = self._file.read_at(max(size, _READ_BYTES), offset)
            self._buffer_offset, start = offset, 0
        return self._buffer[start : start + size]


def _parse_record(
    read: Callable[[int, int], bytes], offset: int, limit: int
) -> tuple[Record, int]:
    """Parse and validate the uncompressed record at `offset`, returning it and its end offset.

    The record must end at or before `limit`.
    """
    read_size = _STEP_BYTES
    if not _VERSION_LINE.match(header := read(offset, read_size)):
        raise CorruptRecordError("no version line")
    while _BLANK_LINE not in header and offset + read_size < limit:
        header = read(offset, read_size := 4 * read_size)
    header = header.partition(_BLANK_LINE)[0]
    fields = _parse_fields(header)
    start = offset + len(header) + len(_BLANK_LINE)
    end = start + int(fields["content-length"])
    if end + len(_BLANK_LINE) > limit or read(end, len(_BLANK_LINE)) != _BLANK_LINE:
        raise CorruptRecordError("block doesn't have the stated length")
    block = read(start, end - start)
    algorithm, _, expected_digest = (
        fields.get("warc-block-digest", "").lower().partition(":")
    )
    if algorithm in _DIGESTS:
        digest = hashlib.new(algorithm, block).digest()
        if expected_digest != digest.hex() and expected_digest.rstrip("=") != _base32(
            digest
        ):
            raise CorruptRecordError("block doesn't have the stated digest")
    return Record(fields, block), end + len(_BLANK_LINE)


def _parse_fields(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    fields = {}
    for line in unfolded.split("\r\n")[1:]:
        if not (match := _FIELD.fullmatch(line)):
            raise CorruptRecordError("header has a malformed line")
        # A truncated header runs into the next record, which shows up as duplicate fields.
        if (name := match[1].lower()) in fields and name in _REQUIRED_FIELDS:
            raise CorruptRecordError("header repeats a field")
        fields[name] = match[2].strip()
    if not _REQUIRED_FIELDS <= fields.keys():
        raise CorruptRecordError("header lacks a required field")
    if not re.fullmatch(r"[0-9]{1,18}", fields["content-length"]):
        raise CorruptRecordError("header has no valid length")
    return fields


def _base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().lower().rstrip("=")
