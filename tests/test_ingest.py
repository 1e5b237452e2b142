"""Tests for raw file ingestion. All input files, including malformed ones, are synthetic."""

import csv
import io
import json
import random

import pytest

from stowkeep.cleanup.jobs import cleanup_annotate
from stowkeep.copylog.jobs import copy_log_summary
from stowkeep.ingest import jobs
from stowkeep.session import overriding
from stowkeep.sinks.versions import get_current_version
from stowkeep.sources.copy_logs import LOG_HEADER
from stowkeep.sources.folders import MAX_FOLDERS_PER_WALK
from stowkeep.sources.tables import Tables
from tests.build import (
    timestamp_at,
    bucket_location_row,
    poll,
    read_table,
    workspace,
    write_files,
    write_tables,
    written,
)
from tests.compare import in_order, normalize_rows


def json_lines(*values) -> bytes:
    return "".join(f"{json.dumps(value)}\n" for value in values).encode()


def workspace_record(name: str, last_modified: str = "2024-01-01", **overrides) -> dict:
    fields = {
        "namespace": "lab",
        "name": name,
        "bucketName": name,
        "lastModified": last_modified,
    }
    return {"accessLevel": "OWNER", "workspace": fields | overrides}


def make_response(body, day: int = 1, status_code: int = 200) -> dict:
    envelope = {
        "namespace": "lab",
        "name": "a",
        "fetched_at": f"2024-01-0{day}T00:00:00Z",
    }
    return envelope | {"status_code": status_code, "body": body}


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_records_are_reassembled_across_splits(spark, tmp_path, line_end):
    rng = random.Random(8)
    tokens = ["x", ",", '"', "\n", "\r\n", " ", "é", "\\"]
    descriptions = [
        "".join(rng.choices(tokens, k=rng.randrange(9))) for _ in range(300)
    ]
    buffer = io.StringIO()
    writer = csv.writer(buffer, lineterminator=line_end)
    writer.writerow(LOG_HEADER.split(","))
    for n, description in enumerate(descriptions):
        writer.writerow(
            ["s", "d", "2024-01-01T00:00:30Z", "", "", "", n, "", "OK", description]
        )
    write_files(tmp_path, {"sub dir/a%41+.csv": buffer.getvalue().encode()})

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "700"}):
        loaded_df = jobs.load_copy_logs(spark, str(tmp_path))
    assert normalize_rows(
        loaded_df.select("source_size", "description", "log_name", "started_at")
    ) == [
        (n, description or None, "sub dir/a%41+.csv", timestamp_at(0.5))
        for n, description in enumerate(descriptions)
    ]


def test_unterminated_quote_rejects_only_the_truncated_line(spark, tmp_path, output):
    lines = [
        LOG_HEADER,
        'a,b,,,,,1,1,error,"cut, o',
        "c,d,,,,,1,1,OK,",
        'e,f,,,,,1,1,error,"x, y"',
    ]
    write_files(tmp_path / "logs", {"log.csv": "\n".join(lines).encode()})
    loaded_df = jobs.load_copy_logs(spark, str(tmp_path / "logs"), output=output)
    assert normalize_rows(loaded_df.select("source", "description")) == [
        ("c", None),
        ("e", "x, y"),
    ]
    rejected_df = spark.read.parquet(
        written(spark, f"{output}/quarantine/copy_log", "rejected")
    )
    assert normalize_rows(rejected_df) == [("log.csv", 2, lines[1])]


@pytest.mark.parametrize(
    "header", [[LOG_HEADER], []], ids=["with header", "without header"]
)
def test_multiline_records_after_truncated_lines_are_preserved(
    spark, tmp_path, output, header
):
    embedded_record = "gs://a/needed,gs://v/x,,,,,1,1,OK,"
    truncated_line = 'cut,d,,,,,1,1,error,"it bro'
    descriptions = [
        "first",
        f"see:\n{embedded_record}\nend",
        "\nboth ends\n",
        f"x\n{embedded_record}",
        '"\n"',
    ]
    descriptions = [*descriptions * 10, "\n" * 100_001]
    lines = list(header)
    for n, description in enumerate(descriptions):
        escaped = description.replace('"', '""')
        lines.append(f's,d,,,,,{n},0,error,"{escaped}"')
        lines += [truncated_line] * (n % 3) + ["s,d,,,,,,,skip,"] * (n % 2)
    write_files(tmp_path / "logs", {"log.csv": "\n".join(lines).encode()})
    with overriding(spark, {"spark.sql.files.maxPartitionBytes": "2000"}):
        loaded_df = jobs.load_copy_logs(spark, str(tmp_path / "logs"), output=output)
    assert normalize_rows(loaded_df.groupBy("result").count()) == [
        ("error", 51),
        ("skip", 25),
    ]
    errors_df = loaded_df.where("result = 'error'").select("source_size", "description")
    assert normalize_rows(errors_df) == list(enumerate(descriptions))
    rejected_df = spark.read.parquet(
        written(spark, f"{output}/quarantine/copy_log", "rejected")
    )
    assert normalize_rows(rejected_df.select("record")) == [
        (truncated_line,)
    ] * lines.count(truncated_line)


@pytest.mark.parametrize("order", ["1231", "321"])
def test_latest_valid_response_is_stored_regardless_of_load_order(
    spark, tmp_path, output, order
):
    def make_samples(**paths: str) -> list:
        return [
            {"entityType": "sample", "name": name, "attributes": {"file": path}}
            for name, path in paths.items()
        ]

    truncated_response = json_lines(
        make_response(make_samples(s1="x"), 4), make_response(make_samples(s3="x"), 4)
    )[:-9]
    daily_files = {
        "1/a": json_lines(make_response(make_samples(s1="old", gone="old"))),
        "2/a": json_lines(
            make_response(make_samples(s1="new"), 2),
            make_response(make_samples(s3="new"), 2),
        ),
        "3/a": json_lines(make_response([], 3, 500)) + truncated_response,
    }
    write_files(tmp_path, daily_files)
    for day in order:
        jobs.load_entities(spark, str(tmp_path / day), output=output)
        if day == "3":
            quarantine_dir = f"{output}/quarantine/entities"
            rejected_df = spark.read.parquet(written(spark, quarantine_dir, "rejected"))
            assert normalize_rows(rejected_df.select("name", "reason")) == [
                ("a", "cut_off"),
                ("a", "failed"),
            ]
    entities_df = Tables(spark, output).entities.select("entity", "attributes")
    assert normalize_rows(entities_df) == [
        ("s1", '{"file":"new"}'),
        ("s3", '{"file":"new"}'),
    ]


def test_loads_response_with_deeply_nested_attributes(spark, tmp_path):
    nested_json = '{"file": ' + "[" * 5_000 + '"gs://a/x"' + "]" * 5_000 + "}"
    records = [{"entityType": "sample", "name": "s1", "attributes": "?"}]
    page = json_lines(make_response([*records, {"entityType": "sample", "name": "s2"}]))
    write_files(tmp_path, {"a": page.replace(b'"?"', nested_json.encode())})
    loaded_df = jobs.load_answers(spark, str(tmp_path), kind="entities")
    assert normalize_rows(loaded_df.select("entity", "attributes")) == [
        ("s1", nested_json),
        ("s2", None),
    ]


def test_empty_response_clears_workspace_despite_stale_reload(spark, tmp_path, output):
    submission = {
        "submissionId": "run1",
        "status": "Done",
        "submissionDate": "2024-01-01T00:00:00Z",
    }
    write_files(
        tmp_path,
        {
            "1/a": json_lines(make_response([submission])),
            "2/a": json_lines(make_response([], 2)),
        },
    )
    loaded_dfs = (
        jobs.load_answers(spark, str(tmp_path / day), kind="submissions", output=output)
        for day in "121"
    )
    assert [df.count() for df in loaded_dfs] == [1, 0, 0]


def test_refreshed_usage_and_locations_are_visible_downstream(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        workspaces=[workspace("a")],
        bucket_usage=[poll("a", 0, 1)],
        bucket_location=[bucket_location_row("a"), bucket_location_row("vault")],
    )
    for kind, body in {
        "usage": {"usageInBytes": 2},
        "location": {"location": "EU"},
    }.items():
        write_files(tmp_path, {f"{kind}/a": json_lines(make_response(body, 2))})
        jobs.load_answers(spark, str(tmp_path / kind), kind=kind, output=data_dir)
    tables = Tables(spark, data_dir)
    assert normalize_rows(tables.bucket_usage.select("usage_bytes", "status_code")) == [
        (1, 200),
        (2, 200),
    ]
    assert normalize_rows(tables.bucket_location.drop("location_type")) == [
        ("a", "EU"),
        ("vault", "US"),
    ]


def test_reloading_appended_log_creates_no_duplicates(spark, tmp_path, output):
    log_path = tmp_path / "logs" / "log.csv"
    write_files(
        log_path.parent,
        {log_path.name: f"{LOG_HEADER}\na,b,,,,,1,1,OK,\nc,d,,,,,2".encode()},
    )
    assert jobs.load_copy_logs(spark, str(log_path.parent), output=output).count() == 1
    rejected_df = spark.read.parquet(
        written(spark, f"{output}/quarantine/copy_log", "rejected")
    )
    assert normalize_rows(rejected_df) == [("log.csv", 3, "c,d,,,,,2")]

    log_path.write_text(log_path.read_text() + ",2,OK,\ne,f,,,,,many,3,OK,\n")
    loaded_df = jobs.load_copy_logs(spark, str(log_path.parent), output=output)
    assert normalize_rows(loaded_df.select("line_no", "source")) == [(2, "a"), (3, "c")]
    assert copy_log_summary(spark, output).first().bytes_transferred == 3


def test_workspaces_are_upserted_by_key(spark, tmp_path, output):
    attributes = {
        "tag:tags": {"itemsType": "AttributeValue", "items": ["x", "x"]},
        "note": None,
    }
    first_batch = [
        workspace_record("a"),
        workspace_record("b"),
        workspace_record("c", bucketName=None),
    ]
    second_batch = [
        workspace_record("a", "2024-03-01", attributes=attributes),
        workspace_record("a"),
    ]
    write_files(
        tmp_path,
        {
            "1/list.json": json_lines(first_batch) + b'{"cut',
            "2/x": json_lines(*second_batch),
        },
    )

    jobs.load_workspaces(spark, str(tmp_path / "1"), output=output)
    rejected_df = spark.read.parquet(
        written(spark, f"{output}/quarantine/workspaces", "rejected")
    )
    assert normalize_rows(rejected_df.select("name", "malformed")) == [
        (None, '{"cut'),
        ("c", None),
    ]
    for folder in "21":
        loaded_df = jobs.load_workspaces(spark, str(tmp_path / folder), output=output)
        counts_df = loaded_df.select("name", "n_tags", "n_attributes")
        assert normalize_rows(counts_df) == [("a", 2, 1), ("b", None, 0)]


def test_deeply_nested_workspace_loads_from_array_and_protects_referenced_files(
    spark, tmp_path
):
    tags = {"itemsType": "AttributeValue", "items": ["é"]}
    nested_record = workspace_record(
        "a", attributes={"tag:tags": tags, "deep": "?", "file": "gs://a/used"}
    )
    line = json_lines(
        [nested_record, workspace_record("b"), workspace_record("c", attributes=7)]
    )
    line = line.replace(b'"?"', b"[" * 5_000 + b"]" * 5_000)
    write_files(tmp_path, {"landed/list.json": line + line[:-9]})
    objects = [{"bucket": "a", "path": f"gs://a/{name}"} for name in ("used", "dead")]
    data_dir = write_tables(tmp_path, bucket_objects=objects)

    loaded_df = jobs.load_workspaces(spark, str(tmp_path / "landed"), output=data_dir)
    counts_df = loaded_df.select("name", "access_level", "n_tags", "n_attributes")
    assert normalize_rows(counts_df) == [("a", "OWNER", 1, 2), ("b", "OWNER", None, 0)]
    rejected_df = spark.read.parquet(
        written(spark, f"{data_dir}/quarantine/workspaces", "rejected")
    )
    assert rejected_df.count() == 2
    nominated_df = cleanup_annotate(spark, data_dir).where("nominated_for_removal = 1")
    assert normalize_rows(nominated_df.select("path")) == [("gs://a/dead",)]


def test_lists_folder_tree_recursively(spark, tmp_path, output):
    files = {f"{n}/sub/file": b"x" * n for n in range(MAX_FOLDERS_PER_WALK + 5)}
    files |= {".hidden": b"", "_under/a b%20+é:*": b"abc", "d/" * 70 + "deep": b"1"}
    write_files(tmp_path / "tree", files | {"_SUCCESS": b"", "1/.file.crc": b""})
    jobs.list_folder_tree(spark, str(tmp_path / "tree"), output=output)
    inventory_df = spark.read.parquet(written(spark, output, "inventory"))
    assert normalize_rows(
        inventory_df.select("relative_path", "size_bytes")
    ) == in_order((name, len(content)) for name, content in files.items())
    with pytest.raises(FileNotFoundError):
        jobs.list_folder_tree(spark, str(tmp_path / "absent"))


def test_ingests_landing_folder_into_tables(spark, tmp_path, output):
    def make_sample(path: str) -> dict:
        return {"entityType": "sample", "name": "s1", "attributes": {"file": path}}

    def make_submission(status: str) -> dict:
        return {
            "submissionId": "run1",
            "status": status,
            "submissionDate": "2024-01-01T00:00:00Z",
        }

    landing_files = {
        "workspaces/list.json": json_lines([workspace_record("a")]),
        "bucket_location/all.json": json_lines(
            {"bucket": "a", "location": "US"}, {"bucket": "a"}
        ),
        "bucket_usage/a.json": json_lines(
            make_response({"usageInBytes": 9}), make_response("busy", 2, 503)
        ),
        "entities/a.json": json_lines(
            make_response([make_sample("gs://a/run1/old")]),
            make_response([make_sample("gs://a/used")], 2),
            make_response([], 3) | {"name": "without entities"},
            make_response({"message": "no"}, 4, 403),
        ),
        "submissions/a.json": json_lines(
            make_response([make_submission("Done")], 2),
            make_response([make_submission("Running")]),
        ),
        "bucket_objects/a.csv": b"path,size,md5,time\ngs://a/used,1,,\ngs://a/run1/old,2,,\nx,,,",
        "copy_log/log.csv": f"{LOG_HEADER}\na,b,,,,,1,1,OK,\n".encode(),
        "agenda": b"a\tv\tlab\ta\n",
        "table_manifest": b"namespace\tname\tentity_type\nlab\ta\tsample\n",
        "entity_exports/lab/a/sample.tsv": b"id\ns1\n",
        "entity_exports/stray.tsv": b"id\n",
        "path_lists/size/big": b"gs://a\r\n\r\ngs://a/used\r\n",
        "fleet_config": b'{"namespaces": ["lab"], "tags": ["x", "y"]}',
    }
    write_files(tmp_path / "landing", landing_files)
    counts_df = jobs.land_tables(spark, str(tmp_path / "landing"), output=output)
    assert {name: tuple(counts) for name, *counts in normalize_rows(counts_df)} == {
        **dict.fromkeys(
            ["workspaces", "bucket_location", "submissions", "copy_log"], (1, 0)
        ),
        **dict.fromkeys(["agenda", "table_manifest"], (1, 0)),
        **dict.fromkeys(["entities", "entity_exports"], (1, 1)),
        **dict.fromkeys(["path_lists", "fleet_config"], (3, 0)),
        "bucket_usage": (2, 0),
        "bucket_objects": (2, 1),
    }

    data_dir = get_current_version(spark, output)
    assert [record["status"] for record in read_table(data_dir, "submissions")] == [
        "Done"
    ]
    assert [
        record["location"] for record in read_table(data_dir, "bucket_location")
    ] == ["US"]
    annotated_df = cleanup_annotate(spark, data_dir, submissions_only=True)
    assert normalize_rows(annotated_df.select("path", "nominated_for_removal")) == [
        ("gs://a/run1/old", 1),
        ("gs://a/used", 0),
    ]
