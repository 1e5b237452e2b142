"""Tests that streaming results are independent of batch boundaries, input order and restarts."""

import random
from pathlib import Path

import pytest

from stowkeep.cleanup.sql import ANNOTATED_ROWS
from stowkeep.ingest.jobs import load_copy_logs
from stowkeep.sinks.jobs import stored_rows
from stowkeep.sources.copy_logs import LOG_HEADER
from stowkeep.streaming import jobs, sql
from stowkeep.streaming.listing import read_annotated
from tests import awkward
from tests.build import line, write_files, write_tables
from tests.compare import assert_matches_sql, normalize_rows

STREAMS = {
    jobs.stream_copy_progress: ("copy_log", sql.COPY_PROGRESS),
    jobs.stream_removal_list: ("copy_log", sql.COPIED_SOURCES),
    jobs.stream_copy_throughput: ("copy_log", sql.HOURLY_THROUGHPUT),
    jobs.stream_copy_runs: ("copy_log", sql.ACTIVITY_SESSIONS),
    jobs.stream_open_failures: ("copy_log", sql.OPEN_FAILURES),
    jobs.stream_fleet_usage: ("bucket_usage", sql.LAST_KNOWN_USAGE),
    jobs.stream_cleanup_counts: ("bucket_objects", sql.CLEANUP_COUNTS),
}


def remove_first_commit(output: str) -> None:
    """Delete the first checkpoint commit to simulate a crash right after writing the first batch."""
    for name in ("0", ".0.crc", "0.crc", ".0.crc.crc"):
        Path(output, "checkpoint", "commits", name).unlink(missing_ok=name != "0")


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_handles_late_rows_duplicates_and_batch_replay(
    spark, tmp_path, output, job
):
    table, expected_sql = STREAMS[job]
    rows = random.Random(9).sample(awkward.TABLES[table], len(awkward.TABLES[table]))
    data_dir = write_tables(tmp_path, **awkward.TABLES | {table: rows[::3]})
    job(spark, data_dir, output=output)
    remove_first_commit(output)

    write_tables(tmp_path, **{table: rows[1::3] + rows[:9]})
    write_tables(tmp_path, **{table: rows[2::3]})
    assert_matches_sql(
        job(spark, data_dir, output=output, files_per_batch=1), expected_sql, data_dir
    )
    if job is jobs.stream_cleanup_counts:
        assert_matches_sql(read_annotated(spark, output), ANNOTATED_ROWS, data_dir)


def test_successful_copy_permanently_clears_failure(spark, tmp_path, output):
    for line_no, (result, expected_counts) in enumerate(
        [("error", [1]), ("OK", []), ("error", [])]
    ):
        data_dir = write_tables(
            tmp_path, copy_log=[line("log", line_no, "gs://a/x", None, result)]
        )
        failures_df = jobs.stream_open_failures(spark, data_dir, output=output)
        assert [
            count for (count,) in normalize_rows(failures_df.select("n_errors"))
        ] == expected_counts


def test_stream_processes_growing_csv_log_incrementally(spark, tmp_path, output):
    data_dir = str(tmp_path / "data")
    log_text = f"{LOG_HEADER}\n"
    for n_lines in (1, 2):
        log_text += f"gs://a/{n_lines},gs://v/{n_lines},,,,,1,1,OK,\n"
        write_files(tmp_path / "logs", {"log.csv": log_text.encode()})
        load_copy_logs(spark, str(tmp_path / "logs"), output=data_dir)
        jobs.stream_copy_progress(spark, data_dir, output=output)
        totals_df = stored_rows(spark, f"{output}/table")
        assert normalize_rows(totals_df.select("log_name", "n_files_transferred")) == [
            ("log.csv", n_lines)
        ]


def test_late_log_line_merges_two_sessions(spark, tmp_path, output):
    for minutes, expected_counts in [([0, 60], [(1,), (1,)]), ([30], [(3,)])]:
        lines = [
            line("log", minute, "gs://a/x", "gs://v/x", minute=minute)
            for minute in minutes
        ]
        sessions_df = jobs.stream_copy_runs(
            spark, write_tables(tmp_path, copy_log=lines), output=output
        )
        assert normalize_rows(sessions_df.select("n_lines")) == expected_counts
