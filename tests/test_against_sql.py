"""Every job whose result SQL can state is compared with that SQL, run by DuckDB."""

import re

import pytest
from pyspark.sql import DataFrameWriter

from stowkeep.archive import jobs as archive
from stowkeep.archive import sql as archive_sql
from stowkeep.cleanup import jobs as cleanup
from stowkeep.cleanup import sql as cleanup_sql
from stowkeep.copylog import jobs as copylog
from stowkeep.copylog import sql as copylog_sql
from stowkeep.cost import jobs as cost
from stowkeep.cost import sql as cost_sql
from stowkeep.fleet import jobs as fleet
from stowkeep.fleet import sql as fleet_sql
from stowkeep.inventory import jobs as inventory
from stowkeep.inventory import sql as inventory_sql
from stowkeep.model import jobs as model
from stowkeep.model import sql as model_sql
from stowkeep.plans import jobs as plans
from stowkeep.plans import sql as plans_sql
from stowkeep.session import overriding, side_by_side
from stowkeep.streaming import jobs as streaming
from stowkeep.streaming import sql as streaming_sql
from tests.compare import assert_matches_sql, get_query_plan
from tests.conftest import LARGE_SCALE_CONF

REFERENCE_SQL = {
    model.model_paths: model_sql.PATH_OCCURRENCES,
    model.workspace_attributes_all: model_sql.WORKSPACE_ATTRIBUTES,
    model.model_value_errors: model_sql.VALUE_ERRORS,
    model.nested_list_flatten: model_sql.LIST_LEAVES,
    model.entity_type_catalogue: model_sql.TYPE_CATALOGUE,
    model.model_paths_missing: model_sql.MISSING_PATHS,
    model.model_column_footprint: model_sql.COLUMN_FOOTPRINTS,
    model.entity_set_footprint: model_sql.SET_FOOTPRINTS,
    model.workspace_dependencies: model_sql.DEPENDENCIES,
    model.workspace_move_groups: model_sql.MOVE_GROUPS,
    model.model_path_rewrite: model_sql.PATH_CHANGES,
    model.table_manifest_validate: model_sql.VALIDATED_REQUESTS,
    cleanup.cleanup_annotate: cleanup_sql.ANNOTATED_ROWS,
    cleanup.cleanup_submission_outputs: cleanup_sql.DEAD_SUBMISSION_OUTPUTS,
    cleanup.cleanup_guarded_list: cleanup_sql.SAFE_REMOVAL_LIST,
    cleanup.cleanup_summary: cleanup_sql.FLAG_SUMMARY,
    cleanup.cleanup_savings: cleanup_sql.SAVINGS,
    cleanup.cleanup_by_file_type: cleanup_sql.BY_FILE_TYPE,
    cleanup.cleanup_shared_conflicts: cleanup_sql.SHARED_CONFLICTS,
    cleanup.removal_list_review: cleanup_sql.CHECKED_REMOVAL_LISTS,
    cleanup.removal_list_compare: cleanup_sql.LISTS_AND_NOMINATIONS,
    cleanup.submission_output_sizes: cleanup_sql.OUTPUT_SIZES,
    cleanup.orphan_submission_folders: cleanup_sql.ORPHAN_FOLDERS,
    inventory.bucket_contents: inventory_sql.LISTED_CONTENTS,
    inventory.path_sizes: inventory_sql.PATH_SIZES,
    inventory.folder_sizes: inventory_sql.FOLDER_TOTALS,
    inventory.usage_from_inventory: inventory_sql.USAGE_COMPARISON,
    inventory.largest_objects: inventory_sql.LARGEST_OBJECTS,
    inventory.duplicate_objects: inventory_sql.DUPLICATE_CONTENT,
    inventory.object_age_profile: inventory_sql.AGE_PROFILE,
    inventory.approx_unreferenced_objects: inventory_sql.UNREFERENCED_OBJECTS,
    inventory.removal_apply: inventory_sql.REMOVAL_REPORT,
    inventory.move_apply_to_inventory: inventory_sql.INVENTORY_AFTER_MOVES,
    copylog.copy_log_summary: copylog_sql.LOG_TOTALS,
    copylog.copy_log_removal_list: copylog_sql.OK_SOURCES,
    copylog.copy_verify_destination: copylog_sql.VERIFIED_DESTINATIONS,
    copylog.copy_error_breakdown: copylog_sql.ERROR_BREAKDOWN,
    copylog.copy_fees_incurred: copylog_sql.INCURRED_FEES,
    copylog.copy_chain_resolve: copylog_sql.FINAL_PATHS,
    copylog.copy_log_safe_removals: copylog_sql.CLASSIFIED_SOURCES,
    copylog.missing_paths_traced: copylog_sql.MISSING_PATH_STATUS,
    fleet.fleet_report: fleet_sql.RANKED_REPORT,
    fleet.fleet_report_tags: fleet_sql.TAG_FLAGS,
    fleet.workspace_tag_list: fleet_sql.TAG_LIST,
    fleet.fleet_cost_by_tag: fleet_sql.COST_BY_TAG,
    fleet.fleet_cost_rollup: fleet_sql.COST_ROLLUP,
    fleet.fleet_monthly_change: fleet_sql.MONTHLY_CHANGE,
    fleet.usage_forecast: fleet_sql.TREND_FORECAST,
    fleet.failed_lookups: fleet_sql.LOOKUP_FAILURES,
    cost.cost_estimate: cost_sql.RECOMMENDATIONS,
    cost.cost_workspace_info: cost_sql.INFORMATION,
    cost.cost_break_even: cost_sql.BREAK_EVEN,
    cost.cost_storage_options: cost_sql.STORAGE_AND_RETRIEVAL,
    cost.cost_network: cost_sql.NETWORK_MATRIX,
    cost.cost_operations: cost_sql.OPERATION_CHARGES,
    cost.cost_fees: cost_sql.FEES,
    cost.cost_curve_monthly: cost_sql.MONTHLY_CURVE,
    cost.cost_curve_daily: cost_sql.DAILY_CURVES,
    cost.cleanup_then_archive: cost_sql.CLEANUP_SCENARIO_COMPARISON,
    cost.restore_cost_estimate: cost_sql.RESTORE_FEES,
    plans.archive_agenda: plans_sql.TAGGED_AGENDA,
    plans.agenda_validate: plans_sql.VALIDATED_AGENDA,
    plans.plan_copy_nested: plans_sql.NESTED_PLAN,
    plans.plan_copy_mirror: plans_sql.MIRROR_PLAN,
    plans.copy_resume_plan: plans_sql.REMAINING_COPIES,
    plans.mirror_collisions: plans_sql.OVERWRITTEN_PATHS,
    plans.plan_restore_bucket: plans_sql.BUCKET_RESTORES,
    plans.plan_restore_files: plans_sql.FILE_RESTORES,
    archive.archive_candidates: archive_sql.RANKED_CANDIDATES,
    archive.archive_batch_reconcile: archive_sql.RECONCILIATION,
    archive.archive_mark_workspaces: archive_sql.MARKED_WORKSPACES,
    streaming.stream_copy_progress: streaming_sql.COPY_PROGRESS,
    streaming.stream_removal_list: streaming_sql.COPIED_SOURCES,
    streaming.stream_copy_throughput: streaming_sql.HOURLY_THROUGHPUT,
    streaming.stream_copy_runs: streaming_sql.ACTIVITY_SESSIONS,
    streaming.stream_open_failures: streaming_sql.OPEN_FAILURES,
    streaming.stream_fleet_usage: streaming_sql.LAST_KNOWN_USAGE,
    streaming.stream_cleanup_counts: streaming_sql.CLEANUP_COUNTS,
}

# Steps that pair all rows, sort all rows in one task, or call Python row by row.
UNSCALABLE_PLAN_PATTERN = re.compile(
    r"CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython|ArrowEvalPython"
    r"|Sort \[.*\n.*Exchange SinglePartition"
)


@pytest.fixture(scope="module")
def cluster(spark):
    """A second session that takes the ways of a large cluster."""
    session = spark.newSession()
    with overriding(session, LARGE_SCALE_CONF):
        yield session


@pytest.fixture
def written_plans(cluster, monkeypatch):
    """The physical plans of everything that the cluster session writes during the test."""
    plans_seen = []
    make_writer = DataFrameWriter.__init__

    def record(writer, rows):
        if rows.sparkSession is cluster:
            plans_seen.append(get_query_plan(rows, "simple"))
        make_writer(writer, rows)

    monkeypatch.setattr(DataFrameWriter, "__init__", record)
    return plans_seen


@pytest.mark.parametrize("job", REFERENCE_SQL, ids=lambda job: job.__name__)
def test_job_matches_its_sql_with_plans_that_scale(
    spark, cluster, medium_dir, empty_dir, awkward_dir, written_plans, job
):
    def compare(session, data_dir):
        rows = job(session, data_dir)
        plan = get_query_plan(rows, "simple")
        assert_matches_sql(rows, REFERENCE_SQL[job], data_dir)
        return plan

    with side_by_side(spark) as start:
        start(compare, spark, medium_dir)
        start(compare, spark, empty_dir)
        last_plan = compare(cluster, awkward_dir)
    for plan in [*written_plans, last_plan]:
        assert (
            not UNSCALABLE_PLAN_PATTERN.search(plan) and "BroadcastExchange" not in plan
        ), plan
