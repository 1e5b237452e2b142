"""Transfer tests that copy real files, using a local directory to simulate each bucket."""

import base64
import hashlib
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds

from stowkeep.archive.jobs import archive_buckets
from stowkeep.ingest.jobs import load_copy_logs
from stowkeep.plans import jobs as plans
from stowkeep.sources.copy_logs import LOG_HEADER
from stowkeep.sources.storage import Storage
from stowkeep.transfers.jobs import (
    download_execute,
    move_buckets,
    run_downloads,
    run_copy_plan,
)
from stowkeep.transfers.records import write_records
from tests.build import (
    entity,
    read_files,
    line,
    read_part_lines,
    read_table,
    row,
    stored,
    write_files,
    write_tables,
    written,
)
from tests.compare import in_order, normalize_rows

FILES = {
    "x.gz": b"not really packed",
    "deep/er/_y": b"",
    'a,"b" é%41': b"\x00\xff" * 999,
}
LOG = "a-to-vault.cold.gsutil_copy_log.csv"
LIST = "lab.study.files_to_remove.txt"


@pytest.fixture
def store(tmp_path):
    write_files(tmp_path / "store" / "a", FILES)
    return tmp_path / "store"


@pytest.fixture
def archive(spark, tmp_path, store, output):
    def run_archive(agenda: str = "gs://a\tvault/cold\tlab\tstudy\n", **options):
        agenda_path = tmp_path / "agenda.tsv"
        agenda_path.write_text(agenda)
        return archive_buckets(
            spark, str(agenda_path), output=output, store=str(store), **options
        )

    return run_archive


def removable(spark, output: str, store: Path) -> set[str]:
    paths = read_part_lines(written(spark, f"{output}/removable", "paths"))
    return {str(Path(path).relative_to(store / "a")) for path in paths}


def test_archive_copies_files_and_writes_records_to_both_buckets(
    spark, archive, store, output
):
    archive()
    assert read_files(store / "vault/cold/a") == FILES
    assert removable(spark, output, store) == set(FILES)
    records = {name: (store / "vault/cold" / name).read_bytes() for name in (LOG, LIST)}
    assert read_files(store / "a") == FILES | records
    assert records[LIST].decode().splitlines() == sorted(
        f"gs://a/{name}" for name in FILES
    )

    log_df = load_copy_logs(spark, str(store / "vault/cold"))
    assert normalize_rows(
        log_df.select("source", "md5", "bytes_transferred", "result")
    ) == in_order(
        (
            f"gs://a/{name}",
            base64.b64encode(hashlib.md5(data).digest()).decode(),
            len(data),
            "OK",
        )
        for name, data in FILES.items()
    )


def test_restart_copies_only_failed_or_changed_files(spark, archive, store, output):
    # Create a file where a directory is needed to force one copy to fail.
    write_files(store, {"vault/cold/a/deep": b""})
    first_run_df = archive()
    assert normalize_rows(first_run_df.where("result = 'error'").select("source")) == [
        ("gs://a/deep/er/_y",)
    ]
    assert removable(spark, output, store) == set(FILES) - {"deep/er/_y"}

    (store / "vault/cold/a/deep").unlink()
    (store / "a/x.gz").write_bytes(b"rewritten")
    new_attempts_df = (
        archive(replace=True).exceptAll(first_run_df).select("source", "result")
    )
    assert normalize_rows(new_attempts_df) == [
        ("gs://a/deep/er/_y", "OK"),
        ("gs://a/x.gz", "OK"),
    ]
    assert read_files(store / "vault/cold/a") == FILES | {"x.gz": b"rewritten"}
    assert removable(spark, output, store) == set(FILES)


def test_existing_destination_is_kept_and_counts_as_copied_only_if_equal(
    spark, archive, store, output
):
    existing_files = {"deep/er/_y": b"", "x.gz": b"someone else's data"}
    write_files(store / "vault/cold/a", existing_files)
    archive()
    assert read_files(store / "vault/cold/a") == FILES | existing_files
    assert removable(spark, output, store) == set(FILES) - {"x.gz"}


def test_interrupted_archive_publishes_no_removal_list_and_resumes_without_recopying(
    spark, archive, store, output, monkeypatch
):
    def interrupt(_):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr("stowkeep.archive.batch.write_records", interrupt)
        archive()
    with pytest.raises(FileNotFoundError):
        removable(spark, output, store)
    assert archive().count() == len(FILES)
    assert removable(spark, output, store) == set(FILES)


@pytest.mark.parametrize(
    "agenda",
    [
        "a\ta/in\tlab\ta\n",
        "a\tb\tlab\ta\nb\tc\tlab\tb\n",
        "gs://\tb\tlab\ta\n",
        "..\tb\tlab\ta\n",
    ],
)
def test_unsafe_agenda_is_rejected_before_copying(archive, store, agenda):
    original_files = read_files(store)
    with pytest.raises(ValueError, match="can't archive"):
        archive(agenda)
    assert read_files(store) == original_files


def test_mirror_plan_execution_is_idempotent(spark, store, tmp_path, output):
    listing = [
        stored(f"gs://a/{name}", len(data) or None) for name, data in FILES.items()
    ]
    data_dir = write_tables(tmp_path, bucket_objects=listing)
    plan_dir = str(tmp_path / "planned")
    plans.plan_copy_mirror(
        spark, data_dir, output=plan_dir, source="a", destination="b"
    )
    for _ in range(2):
        assert run_copy_plan(
            spark, plan_dir, output=output, store=str(store)
        ).count() == len(FILES)
    assert read_files(store / "b") == FILES
    log_path = Path(written(spark, f"{output}/logs", "a-to-b.gsutil_copy_log.csv"))
    assert log_path.read_text().splitlines()[0] == LOG_HEADER


def test_restore_recovers_files_and_fails_only_invalid_entries(
    spark, store, tmp_path, output
):
    copy_log = [
        line("log", 1, "gs://home/x", "gs://a/x.gz"),
        line("log", 2, "gs://home/x", "gs://a/never-arrived", "error"),
        line("log", 3, "gs://a/x.gz", "gs://a/x.gz"),
        line("log", 4, "gs://home/../../outside", "gs://a/x.gz"),
        line("log", 5, str(tmp_path / "outside"), "gs://a/x.gz"),
        line("log", 6, "gs://home/lost", "gs://a/lost"),
    ]
    plan_dir = str(tmp_path / "planned")
    plans.plan_restore_files(
        spark, write_tables(tmp_path, copy_log=copy_log), output=plan_dir
    )
    attempts_df = run_copy_plan(spark, plan_dir, output=output, store=str(store))
    assert normalize_rows(attempts_df.groupBy("result").count()) == [
        ("OK", 1),
        ("error", 4),
    ]
    assert read_files(store / "home") == {"x": FILES["x.gz"]}
    assert read_files(store / "a") == FILES and not (tmp_path / "outside").exists()


def test_downloads_skip_files_with_colliding_destinations(
    spark, store, tmp_path, output
):
    content = b"id\tfile\n1\tgs://a/x.gz\n2\tgs://a/x.gz\n3\tgs://a/1/same\n4\tgs://a/2/same\n"
    exports = [row("entity_exports", "lab", "a", "sample", 200, content)]
    data_dir = write_tables(tmp_path, entity_exports=exports)
    plan_dir = str(tmp_path / "planned")
    plans.download_batches(
        spark,
        data_dir,
        output=plan_dir,
        workspace="lab/a",
        entity_type="sample",
        column="file",
    )
    attempts_df = run_downloads(
        spark, plan_dir, target="gs://inbox/", output=output, store=str(store)
    )
    assert read_files(store / "inbox") == {"lab/a/sample/file/x.gz": FILES["x.gz"]}
    skipped_df = attempts_df.where(
        "description = 'several sources have this destination'"
    )
    assert normalize_rows(skipped_df.select("source")) == [
        ("gs://a/1/same",),
        ("gs://a/2/same",),
    ]


@pytest.mark.parametrize("n_lines", [10, 250_000])
def test_write_records_produces_one_complete_file_at_any_size(spark, tmp_path, n_lines):
    lines_df = spark.range(n_lines).select(
        lit(str(tmp_path / "logs" / "long.csv")).alias("url"),
        lit("header").alias("header"),
        lit("gs://a/x").alias("source"),
        timestamp_seconds(n_lines - col("id")).alias("started_at"),
        col("id").cast("string").alias("line"),
    )
    write_records(lines_df)
    expected = "".join(f"{text}\n" for text in ["header", *reversed(range(n_lines))])
    assert read_files(tmp_path / "logs") == {"long.csv": expected.encode()}


def test_missing_copy_is_recreated_and_corrupt_copy_blocks_source_removal(
    spark, archive, store, output
):
    archive()
    (store / "vault/cold/a/x.gz").write_bytes(b"")
    (store / "vault/cold/a/deep/er/_y").unlink()
    archive()
    assert read_files(store / "vault/cold/a") == FILES | {"x.gz": b""}
    assert removable(spark, output, store) == set(FILES) - {"x.gz"}
    assert b"x.gz" not in (store / "a" / LIST).read_bytes()


def test_archive_can_list_source_files_from_inventory(
    spark, archive, store, tmp_path, output
):
    listing = [stored("gs://a/x.gz", len(FILES["x.gz"])), stored("gs://b/other")]
    archive(data_dir=write_tables(tmp_path, bucket_objects=listing))
    assert (
        removable(spark, output, store)
        == set(read_files(store / "vault/cold/a"))
        == {"x.gz"}
    )


def test_move_updates_references_only_for_copied_files(spark, tmp_path, output):
    files = {
        name: name.encode()
        for name in ["a/x", "a/taken", "a/both", "b/both", "v/taken"]
    }
    write_files(tmp_path / "store", files)
    attributes = '{"f": ["gs://a/x", "gs://a/taken", "gs://a/x", "gs://a/gone"]}'
    data_dir = write_tables(
        tmp_path,
        agenda=[row("agenda", "a", "v"), row("agenda", "b", "v")],
        bucket_objects=[
            stored(f"gs://{name}", len(name)) for name in [*files, "a/gone"]
        ],
        entities=[entity("z", "s1", attributes)],
    )
    for _ in range(2):
        report_df = move_buckets(
            spark, data_dir, output=output, store=str(tmp_path / "store")
        )
    unmoved_paths = [
        f"gs://{name}" for name in ("a/both", "a/gone", "a/taken", "b/both")
    ]
    expected = [
        ("gs://a/x", True, "gs://v/x", 2),
        *((path, False, path, 0) for path in unmoved_paths),
    ]
    assert normalize_rows(report_df) == in_order(expected)
    assert read_files(tmp_path / "store") == files | {"v/x": b"a/x"}

    version_dir = written(spark, f"{output}/moved", "")
    assert read_part_lines(f"{version_dir}removal_list") == ["gs://a/x"]
    assert (
        Path(version_dir, "logs/a-to-v.gsutil_copy_log.csv").read_text().count(",OK,")
        == 1
    )
    (updated_entity,) = read_table(version_dir, "entities")
    assert updated_entity["attributes"] == attributes.replace("gs://a/x", "gs://v/x")


def test_each_download_is_written_or_reports_failure_reason(
    spark, tmp_path, output, either_join
):
    fetched = {
        "gs://a/é *\\ ": b"\0\xff",
        "gs://a/empty": b"",
        "gs://a/" + "n" * 255: b"long",
    }
    statuses = {
        **dict.fromkeys(fetched, "fetched"),
        **dict.fromkeys(["gs://a/", "gs://a/..", "gs://a/\0", "é" * 128], "bad_name"),
        **dict.fromkeys(["gs://a/1/same", "gs://a/2/same"], "collision"),
        "gs://a/gone": "missing",
        "gs://a/locked": "unreadable",
    }
    contents = fetched | {
        "gs://a/locked": None,
        "gs://a/1/same": b"1",
        "gs://a/..": b"2",
    }
    export_tsv = "".join(
        f"{text}\n" for text in ["../file", *statuses, *fetched]
    ).encode()
    data_dir = write_tables(
        tmp_path,
        entity_exports=[row("entity_exports", "lab", "a", "sample", 200, export_tsv)],
        object_contents=[row("object_contents", *item) for item in contents.items()]
        * 2,
    )
    request = {"workspace": "lab/a", "entity_type": "sample", "column": "../file"}
    report_df = download_execute(spark, data_dir, output=output, **request)
    assert normalize_rows(report_df.select("path", "status")) == in_order(
        statuses.items()
    )
    assert normalize_rows(
        report_df.select("path", "size_bytes", "md5").dropna()
    ) == in_order(
        (path, len(data), hashlib.md5(data).hexdigest())
        for path, data in fetched.items()
    )
    assert read_files(Path(written(spark, output, "files"))) == {
        path.replace("gs://a", "lab/a/sample/%2E.%2Ffile"): data
        for path, data in fetched.items()
    }


def test_failed_write_preserves_existing_file(store):
    with pytest.raises(OSError), Storage().create(f"file://{store}/a/x.gz") as file:
        file.write(b"half")
        raise OSError("made-up failure")
    assert read_files(store / "a") == FILES
