"""Check table extraction and download plans against Python's built-in ZIP and CSV readers."""

import csv
import hashlib
import io
import random
import zipfile
from collections import defaultdict
from itertools import islice
from pathlib import Path

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stowkeep.model.jobs import entity_table_extract, entity_table_files, table_of
from stowkeep.plans.jobs import (
    download_batches,
    download_list_of,
    download_name_collisions,
)
from stowkeep.sources.exports import assemble_records
from stowkeep.sources.records import parse_tsv_record, format_tsv_record
from stowkeep.sources.schemas import ENTITY_TABLE_KEY
from tests.build import (
    entity,
    read_files,
    make_df,
    read_part_lines,
    read_table,
    read_part_records,
    row,
    write_tables,
    written,
)
from tests.compare import in_order, normalize_rows


def as_line(record: list[str]) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="\t").writerow(record)
    return buffer.getvalue().removesuffix("\r\n")


def table_key(row: dict) -> tuple:
    return tuple(row[column] for column in ENTITY_TABLE_KEY)


def parse_nonempty_exports(data_dir: str) -> dict[tuple, list[list[str]]]:
    """Return the records of each readable, non-empty export by table key, header first."""
    tables = {}
    for export in read_table(data_dir, "entity_exports"):
        content = export["content"]
        entity_type = export["entity_type"]
        if export["status_code"] != 200 or content is None:
            continue
        try:
            if "_set" in entity_type:
                content = zipfile.ZipFile(io.BytesIO(content)).read(
                    f"{entity_type}_entity.tsv"
                )
            buffer = io.StringIO(content.decode(), newline="")
        except (zipfile.BadZipFile, KeyError, UnicodeDecodeError):
            continue
        if records := [
            record for record in csv.reader(buffer, delimiter="\t") if record
        ]:
            tables[table_key(export)] = records
    return tables


def expected_downloads(data_dir: str) -> list[tuple]:
    manifest = read_table(data_dir, "table_manifest")
    requests = {
        (table_key(request), request["download_column"]) for request in manifest
    }
    tables = parse_nonempty_exports(data_dir)
    downloads = []
    for key, column in requests:
        header, *records = tables.get(key, [[]])
        if column in header and "_set" not in key[2]:
            cells = [dict(zip(header, record)).get(column) for record in records]
            for batch_no, batch in enumerate(
                np.array_split(np.arange(len(cells)), 10), start=1
            ):
                downloads += [
                    (*key, column, n + 1, batch_no, cells[n]) for n in batch if cells[n]
                ]
    return downloads


@given(
    st.lists(st.lists(st.text('ab"\t\n\r  '), min_size=1), max_size=6),
    st.sampled_from(["\n", "\r\n"]),
)
def test_assemble_records_recovers_record_boundaries(records, line_end):
    lines = [as_line(record) for record in records]
    buffer = io.StringIO("".join(line + line_end for line in lines), newline="\n")
    assert list(assemble_records(buffer)) == lines


def test_tsv_parsing_and_formatting_match_python_csv(spark):
    rng = random.Random(1)
    cells = (
        "".join(rng.choices('ab"\t\n\r ', k=rng.randrange(4))) for _ in range(9_000)
    )
    records = [list(islice(cells, rng.randint(1, 4))) for _ in range(2_000)]
    df = make_df(
        spark, zip(map(as_line, records), records), "line string, cells array<string>"
    )
    converted_df = df.select(format_tsv_record(df.cells), parse_tsv_record(df.line))
    assert list(map(tuple, converted_df.collect())) == list(map(tuple, df.collect()))


def test_writes_one_file_per_requested_table(spark, any_dir, output):
    requested_keys, existing_keys = (
        set(map(table_key, read_table(any_dir, table)))
        for table in ("table_manifest", "entities")
    )
    expected, expected_contents = [], []
    for key, table in parse_nonempty_exports(any_dir).items():
        if key in requested_keys & existing_keys:
            n_columns = len(table[0])
            padded_records = (
                [*record, *[""] * n_columns][:n_columns] for record in table
            )
            data = "".join(as_line(record) + "\n" for record in padded_records).encode()
            sizes = n_columns, len(table) - 1, len(data)
            expected.append(
                (*key, ".".join(key) + ".txt", *sizes, hashlib.md5(data).hexdigest())
            )
            expected_contents.append(data)
    assert normalize_rows(
        entity_table_files(spark, any_dir, output=output)
    ) == in_order(expected)
    assert sorted(
        read_files(Path(written(spark, output, "tables"))).values()
    ) == sorted(expected_contents)


def test_header_only_table_preserves_columns(spark, tmp_path, output):
    exports = [row("entity_exports", "lab", "a", "sample", 200, b"id\tfile\r\n")]
    data_dir = write_tables(
        tmp_path, entities=[entity("a", "s1", {})], entity_exports=exports
    )
    request = {"workspace": "lab/a", "entity_type": "sample"}
    assert entity_table_extract(spark, data_dir, output=output, **request).isEmpty()
    assert table_of(spark, output, **request).columns == ["id", "file"]
    assert read_part_lines(written(spark, output, "table")) == ["id\tfile"]


def test_extracted_cells_match_reference(spark, any_dir):
    requested_keys, existing_keys = (
        set(map(table_key, read_table(any_dir, table)))
        for table in ("table_manifest", "entities")
    )
    expected = [
        (*key, row_no, column_no, column, dict(zip(header, record)).get(column) or None)
        for key, (header, *records) in parse_nonempty_exports(any_dir).items()
        if key in requested_keys & existing_keys
        for row_no, record in enumerate(records, start=1)
        for column_no, column in enumerate(header, start=1)
    ]
    assert normalize_rows(entity_table_extract(spark, any_dir)) == in_order(expected)


def test_download_batches_match_reference(spark, any_dir):
    assert normalize_rows(download_batches(spark, any_dir)) == in_order(
        expected_downloads(any_dir)
    )


def test_download_name_collisions_match_reference(spark, any_dir):
    paths_by_name = defaultdict(list)
    for *request, _, _, path in expected_downloads(any_dir):
        paths_by_name[*request, path.rpartition("/")[2]].append(path)
    path_counts = [
        (*key, len(set(paths)), len(paths)) for key, paths in paths_by_name.items()
    ]
    expected = in_order(record for record in path_counts if record[-2] > 1)
    assert normalize_rows(download_name_collisions(spark, any_dir)) == expected


def test_requested_table_is_readable_or_rejected_with_reason(
    spark, awkward_dir, output
):
    entity_table_extract(spark, awkward_dir, output=output)
    table_df = table_of(spark, output, workspace="lab/a", entity_type="sample_set")
    assert table_df.first().asDict() == {"id": 'x\n\n"y"', "a\tb": " 1"}
    rejected_df = spark.read.parquet(written(spark, output, "rejected")).where(
        "namespace = 'lab'"
    )
    assert set(normalize_rows(rejected_df.select("name", "entity_type", "reason"))) >= {
        ("a", "Sample", "unknown_type"),
        ("a", "run_settings", "broken_zip"),
        ("a", "sample_set_set", "missing_member"),
        ("b", "sample", "invalid_utf8"),
        ("b", "sample_set", "broken_zip"),
    }


def test_download_list_is_readable_or_rejected_with_reason(spark, awkward_dir, output):
    download_batches(spark, awkward_dir, output=output)
    request = {"workspace": "lab/a", "entity_type": "sample", "column": "file"}
    first_batch_df = download_list_of(spark, output, **request, batch=1)
    assert normalize_rows(first_batch_df) == [("gs://a/1/f1",), ("gs://a/2/f0",)]
    rejected_df = spark.read.parquet(written(spark, output, "rejected"))
    assert set(normalize_rows(rejected_df.drop("namespace"))) >= {
        ("a", "sample", "file ", "unknown_column"),
        ("a", "sample_set", "file", "set_type"),
        ("a", "pair", "file", "no_export"),
        ("c", "failed", "file", "export_failed"),
        ("c", "sample", "file", "no_content"),
    }


def test_single_table_is_also_written_in_wide_format(spark, awkward_dir, output):
    entity_table_extract(
        spark, awkward_dir, output=output, workspace="lab/a", entity_type="sample"
    )
    header, *records = parse_nonempty_exports(awkward_dir)["lab", "a", "sample"]
    expected = [dict(zip(header, [*record, ""])) for record in records]
    assert read_part_records(written(spark, output, "table")) == expected


def test_manifest_columns_are_resolved_by_header_name(spark, awkward_dir, tmp_path):
    manifest = tmp_path / "manifest.tsv"
    manifest.write_text("entity_type\tname\tnamespace\nsample\tdeleted\tlab\n")
    cells_df = entity_table_extract(spark, awkward_dir, manifest_file=str(manifest))
    assert normalize_rows(cells_df.select("name").distinct()) == [("deleted",)]
    with pytest.raises(ValueError, match="entity type"):
        entity_table_extract(spark, awkward_dir, workspace="lab/a")
