from datetime import date

from stowkeep.archive import jobs
from tests.build import line, row, stored, workspace, write_tables, written
from tests.compare import normalize_rows

LOG = "a-to-v.gsutil_copy_log.csv"
AGENDA = [row("agenda", "gs://a", "v", "lab", "a")]


def test_workspace_tagging_is_idempotent_and_requires_completed_move(
    spark, tmp_path, output
):
    def mark_workspaces(**tables):
        data_dir = write_tables(tmp_path, **tables)
        marked_df = jobs.archive_mark_workspaces(spark, data_dir, output=output)
        return normalize_rows(marked_df.drop("namespace", "name"))

    failed_log = [line(LOG, 1, "gs://a/x", "gs://v/a/x", "error")]
    inputs = {
        "workspaces": [workspace("a", tags=["old"])],
        "agenda": AGENDA,
        "copy_log": failed_log,
    }
    assert mark_workspaces(**inputs) == [(None, None, False, 1)]
    retry_log = [line(LOG, 2, "gs://a/x", "gs://v/a/x", minute=24 * 60)]
    assert mark_workspaces(copy_log=retry_log) == [
        ("gs://v", date(2024, 1, 2), True, 2)
    ]
    assert mark_workspaces() == [("gs://v", date(2024, 1, 2), False, 2)]


def test_reconcile_writes_audit_for_partial_move(spark, tmp_path, output):
    data_dir = write_tables(
        tmp_path,
        agenda=AGENDA,
        copy_log=[line(LOG, n, f"gs://a/{n}", f"gs://v/a/{n}") for n in (1, 2)],
        bucket_objects=[
            stored(path) for path in ("gs://a/2", "gs://a/3", f"gs://v/{LOG}")
        ],
    )
    jobs.archive_batch_reconcile(spark, data_dir, output=output)
    assert normalize_rows(spark.read.parquet(written(spark, output, "audit"))) == [
        ("a", "v", "lab", "a", LOG, 2, 2, 1, 1, False, True, False, False)
    ]
