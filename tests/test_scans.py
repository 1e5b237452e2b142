"""Tests that jobs scan only the rows and columns they need."""

import pytest
from pyspark.sql import DataFrameWriter

from stowkeep.cleanup.jobs import cleanup_submission_outputs
from stowkeep.copylog.jobs import copy_error_breakdown
from stowkeep.inventory.jobs import bucket_contents, usage_from_inventory
from stowkeep.model.jobs import table_manifest_validate
from stowkeep.plans.jobs import plan_restore_bucket
from stowkeep.sources.tables import Tables
from tests.compare import get_query_plan


@pytest.fixture
def inventory_plans(monkeypatch):
    """Capture the query plan of each write in the test that scans the inventory."""
    plans = []
    original_init = DataFrameWriter.__init__

    def capture_plan(writer, df):
        if "bucket_objects.parquet" in (plan := get_query_plan(df)):
            plans.append(plan)
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", capture_plan)
    return plans


def test_bucket_contents_shuffles_inventory_once(spark, awkward_dir, inventory_plans):
    bucket_contents(spark, awkward_dir)
    assert [plan.count("partitioning(") for plan in inventory_plans] == [1]


def test_bucket_restore_scans_only_archive_bucket(spark, awkward_dir, inventory_plans):
    plan_restore_bucket(
        spark, awkward_dir, workspace_bucket="a", archive="gs://vault/cold"
    )
    assert ["EqualTo(bucket,vault)" in plan for plan in inventory_plans] == [True]


def test_cleanup_submission_outputs_scans_inventory_once(
    spark, awkward_dir, inventory_plans
):
    nominated_df = cleanup_submission_outputs(spark, awkward_dir)
    assert len(inventory_plans) == 1 and "bucket_objects" not in get_query_plan(
        nominated_df
    )


def test_workspace_filter_is_pushed_down(spark, awkward_dir):
    tables = Tables(spark, awkward_dir, ["other lab/a"])
    assert "EqualTo(bucket,a2)" in get_query_plan(tables.bucket_objects)
    assert "EqualTo(namespace,other lab)" in get_query_plan(tables.entities)


def test_log_filter_is_pushed_down(spark, awkward_dir):
    assert "EqualTo(log_name,x)" in get_query_plan(
        copy_error_breakdown(spark, awkward_dir, logs=["x"])
    )


def test_unused_wide_columns_are_pruned(spark, awkward_dir):
    assert "md5" not in get_query_plan(usage_from_inventory(spark, awkward_dir))
    plan = get_query_plan(table_manifest_validate(spark, awkward_dir))
    assert "content" not in plan and "attributes" not in plan
