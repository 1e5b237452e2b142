"""Tests for WARC round trips and corruption recovery. All pages and corruption are synthetic."""

import base64
import gzip
import hashlib
import random
from collections import Counter
from itertools import accumulate

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowkeep.llm import warc
from stowkeep.llm.warc_format import Record, SalvageReader, format_record
from tests.llm.corpora import row_counts, make_df, random_text

PAGES_SCHEMA = "page_id long, url string, html string"
HEADER_FIELDS = {
    "WARC-Type": "resource",
    "WARC-Record-ID": "<urn:x>",
    "WARC-Date": "2024-01-01T00:00:00Z",
}
BLOCKS = [
    b"",
    b"WARC/1.1\r\n\r\n\x1f\x8b\x08",
    random.Random(0).randbytes(40_000),
    b"x" * 99,
    b"z",
]


def read_blocks_and_errors(data: bytes, **options) -> list:
    entries = list(SalvageReader(pa.BufferReader(data), **options))
    byte_ranges = sorted({(start, end) for start, end, _ in entries})
    assert [0, *(end for _, end in byte_ranges)] == [
        *(start for start, _ in byte_ranges),
        len(data),
    ]
    return [
        item.block if isinstance(item, Record) else str(item) for _, _, item in entries
    ]


@settings(deadline=None, max_examples=300)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 400),
    st.integers(0, 300),
    st.binary(),
)
def test_recovers_intact_records_from_corrupt_archive(
    compress, record_index, offset, n_deleted, garbage
):
    records = [format_record(HEADER_FIELDS, block, compress) for block in BLOCKS]
    bounds = [0, *accumulate(map(len, records))]
    data = b"".join(records)
    pos = bounds[record_index] + offset
    recovered = [
        item
        for item in read_blocks_and_errors(
            data[:pos] + garbage + data[pos + n_deleted :]
        )
        if item in BLOCKS
    ]
    for block, start, end in zip(BLOCKS, bounds, bounds[1:]):
        assert block in recovered or start < pos + n_deleted and pos < end
    assert recovered == [block for block in BLOCKS if block in recovered]


@pytest.mark.parametrize(
    ("old", "new", "reason"),
    [
        (b"WARC/1.1", b"WARC/9.9", "no version line"),
        (b"WARC-Date", b"Other", "header lacks a required field"),
        (b"WARC-Date:", b"?", "header has a malformed line"),
        (b"Length: 5", b"Length: -5", "header has no valid length"),
        (b"Length: 5", b"Length: 500000", "block doesn't have the stated length"),
        (b"hello", b"hallo", "block doesn't have the stated digest"),
    ],
)
def test_corrupt_range_reports_failure_reason(old, new, reason):
    valid_record = format_record(HEADER_FIELDS, b"hello", compress=False)
    corrupt_record = valid_record.replace(old, new)
    assert read_blocks_and_errors(corrupt_record * 2 + valid_record) == [
        reason,
        b"hello",
    ]
    assert read_blocks_and_errors(
        gzip.compress(corrupt_record) + gzip.compress(valid_record)
    ) == [reason, b"hello"]


def test_parses_records_from_other_writers():
    digest = base64.b32encode(hashlib.sha1(b"hi").digest())
    record = (
        b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID:\r\n <urn:x>\r\nWARC-Date: 2024\r\n"
        b"WARC-Block-Digest: sha1:%s\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n" % digest
    )
    assert read_blocks_and_errors(gzip.compress(record * 2) + record) == [b"hi"] * 3


def test_corrupt_record_does_not_affect_others_in_same_gzip_member():
    first, second, third = (
        format_record(HEADER_FIELDS, b"%d" % n, compress=False) for n in (1, 2, 3)
    )
    data = gzip.compress(first + second[:-2] + third)
    assert read_blocks_and_errors(data) == [
        b"1",
        "block doesn't have the stated length",
        b"3",
    ]


def test_empty_and_nested_gzip_members_are_quarantined():
    member = format_record(HEADER_FIELDS, b"hello")
    assert read_blocks_and_errors(b"") == []
    assert read_blocks_and_errors(gzip.compress(b"") + member) == [
        "gzip member is empty",
        b"hello",
    ]
    assert read_blocks_and_errors(gzip.compress(member * 9)) == ["no version line"]


def test_gzip_member_exceeding_decompressed_size_limit_is_quarantined():
    data = format_record(HEADER_FIELDS, bytes(10**6)) + format_record(
        HEADER_FIELDS, b"small"
    )
    assert read_blocks_and_errors(data, max_record_bytes=1_000) == [
        "gzip member is too large",
        b"small",
    ]


@pytest.mark.parametrize("compress", [True, False])
def test_pages_round_trip_with_revisits_resolved(spark, at_scale, output, compress):
    small_payloads = ["x" * 99, "x" * 99, None, ""]
    duplicate_html = "é" * 50
    long_html = random_text(random.Random(1), 400_000)
    rows = [
        (5, "http://a/", duplicate_html, "revisit", 2),
        *[(2, "http://b/", duplicate_html, "response", None)] * 2,
        (None, "http://c/", duplicate_html, "revisit", 2),
        (None, "http://d/", long_html, "response", None),
        *(
            (n, "http://e/", html, "response", None)
            for n, html in enumerate(small_payloads)
        ),
    ]
    sanitized_urls = {
        None: "about:blank",
        "http://f/ é\r\nWARC/1.1": "http://f/%20%C3%A9%0D%0AWARC/1.1",
    }
    rows += [(-1, url, "\r\n\r\n", "response", None) for url in sanitized_urls]
    pages_df = make_df(spark, [row[:3] for row in rows], PAGES_SCHEMA)
    archives_df = warc.write_archives(
        pages_df, output, archive_bytes=1_000, compress=compress
    )
    assert archives_df.count() > 3
    resolved_df = warc.resolve_revisits(
        warc.extract_pages(warc.read_archives(archives_df)), "payload"
    )
    assert row_counts(
        resolved_df, "page_id", "url", "payload", "record_type", "refers_to"
    ) == Counter(
        (page_id, sanitized_urls.get(url, url), (html or "").encode(), *rest)
        for page_id, url, html, *rest in rows
    )


def test_empty_input_produces_no_archives_or_records(spark, output):
    assert warc.read_archives(
        warc.write_archives(make_df(spark, [], PAGES_SCHEMA), output)
    ).isEmpty()


def test_quarantined_byte_ranges_are_returned_as_rows(spark, tmp_path):
    member = format_record(HEADER_FIELDS, b"hello")
    (tmp_path / "a.warc.gz").write_bytes(b"junk" + member + member[:-1])
    records_df = warc.read_archives(
        make_df(spark, [(str(tmp_path / "a.warc.gz"),)], "path string")
    )
    assert list(row_counts(records_df, "offset", "length", "payload", "damage")) == [
        (0, 4, None, "no version line"),
        (4, len(member), b"hello", None),
        (4 + len(member), len(member) - 1, None, "gzip member is cut off"),
    ]
