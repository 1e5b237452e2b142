import pytest

from stowkeep.plans import jobs
from tests.awkward import SPECIAL_CHAR_NAMES
from tests.build import read_part_lines, stored, write_tables, written
from tests.compare import in_order, normalize_rows


def test_builds_copy_plan_from_agenda_file(spark, awkward_dir, output):
    jobs.archive_agenda(
        spark, awkward_dir, output=output, tag="Archive", destination="gs://cold"
    )
    agenda_path = written(spark, output, "agenda")
    assert sorted(read_part_lines(agenda_path)) == [
        "a\tgs://cold\tlab\ta",
        "idle\tgs://cold\tlab\tidle",
    ]
    plan_df = jobs.plan_copy_nested(spark, awkward_dir, agenda_file=agenda_path)
    assert ("gs://idle/big", "gs://cold/idle/big") in normalize_rows(
        plan_df.select("source", "destination")
    )


def test_agenda_validation_keeps_only_valid_entries(spark, awkward_dir, output):
    validated_df = jobs.agenda_validate(spark, awkward_dir, output=output)
    assert sorted(read_part_lines(written(spark, output, "agenda"))) == [
        "a\tvault/cold\tlab\ta",
        "b\tvault/cold\tlab\tb",
        "twin\tvault/\tlab\ttwin",
    ]
    quarantine_df = spark.read.parquet(written(spark, output, "quarantine"))
    assert normalize_rows(quarantine_df) == normalize_rows(
        validated_df.where("status != 'ok'")
    )


def test_restore_plan_reverses_nested_copy(spark, tmp_path):
    before_copy_dir = write_tables(
        tmp_path, bucket_objects=[stored(f"gs://a/{n}") for n in SPECIAL_CHAR_NAMES]
    )
    copy_plan_df = jobs.plan_copy_nested(
        spark, before_copy_dir, source="gs://a", destination="v/2024"
    )
    path_pairs = normalize_rows(copy_plan_df.select("source", "destination"))
    assert path_pairs == in_order(
        (f"gs://a/{name}", f"gs://v/2024/a/{name}") for name in SPECIAL_CHAR_NAMES
    )

    after_copy_dir = write_tables(
        tmp_path, bucket_objects=[stored(destination) for _, destination in path_pairs]
    )
    restore_plan_df = jobs.plan_restore_bucket(
        spark, after_copy_dir, workspace_bucket="a", archive="gs://v/2024"
    )
    assert normalize_rows(restore_plan_df.select("destination", "source")) == path_pairs


def test_writes_mirror_plan_for_single_bucket_pair(spark, tmp_path, output):
    data_dir = write_tables(tmp_path, bucket_objects=[stored("gs://a/a/gs://a/x", 3)])
    jobs.plan_copy_mirror(
        spark, data_dir, output=output, source="a", destination="gs://b"
    )
    assert normalize_rows(spark.read.parquet(written(spark, output, "plan"))) == [
        (
            "a",
            "b",
            "gs://a/a/gs://a/x",
            "gs://b/a/gs://a/x",
            3,
            "a-to-b.gsutil_copy_log.csv",
        )
    ]
    with pytest.raises(ValueError, match="both buckets"):
        jobs.plan_copy_mirror(spark, data_dir, source="a")


def test_ok_only_restore_quarantines_truncated_lines(spark, awkward_dir, output):
    full_plan_df = jobs.plan_restore_files(spark, awkward_dir)
    jobs.plan_restore_files(spark, awkward_dir, output=output, ok_only=True)
    plan_df = spark.read.parquet(written(spark, output, "plan"))
    assert (
        normalize_rows(plan_df)
        == normalize_rows(full_plan_df.where("was_ok"))
        != normalize_rows(full_plan_df)
    )
    quarantine_df = spark.read.parquet(written(spark, output, "quarantine"))
    assert normalize_rows(quarantine_df.select("line_no")) == [(1,), (104,), (2**40,)]
