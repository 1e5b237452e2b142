"""Fleet reporting jobs that read from a data directory.

Settings are loaded from `settings_file` if given, otherwise from the `fleet_config` table.
Non-empty `namespaces` and `tags` arguments override the configured lists.
"""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws

from stowkeep.fleet import history, reports
from stowkeep.fleet.tags import no_tags, tag_columns, list_workspace_tags
from stowkeep.fleet.usage import compute_workspace_costs, with_location
from stowkeep.sinks.files import write_delimited
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import new_version, publish_table
from stowkeep.sources.schemas import WORKSPACE_KEY
from stowkeep.sources.settings import FleetSettings
from stowkeep.sources.tables import Tables


def fleet_report(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    report_name: str | None = None,
    settings_file: str | None = None,
    namespaces: Sequence[str] = (),
) -> DataFrame:
    """List the workspaces in the selected namespaces with location, size and monthly cost.

    Writes a TSV report sorted by descending cost. The default file name uses the current UTC date.
    """
    tables = Tables(spark, data_dir)
    settings = _load_settings(tables, settings_file).overridden(namespaces)
    report = materialize(
        reports.build_ranked_report(_load_workspace_costs(tables, settings)).drop(
            "tags"
        )
    )
    _write_report(report, output, report_name)
    return report


def fleet_report_tags(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    report_name: str | None = None,
    settings_file: str | None = None,
    namespaces: Sequence[str] = (),
    tags: Sequence[str] = (),
) -> DataFrame:
    """Write the fleet report with a 0/1 indicator for each configured tag and one for none of them.

    Returns each workspace's cost with the tag indicators concatenated into a `tag_flags` string,
    so the result schema doesn't depend on the settings.
    """
    tables = Tables(spark, data_dir)
    settings = _load_settings(tables, settings_file).overridden(namespaces, tags)
    report = materialize(
        reports.build_ranked_report(_load_workspace_costs(tables, settings))
    )
    tag_cols = tag_columns(settings.tags)
    untagged_col = no_tags(settings.tags)
    _write_report(
        report.select(*reports.REPORT_COLUMNS, *tag_cols, untagged_col),
        output,
        report_name,
    )
    tag_flags = concat_ws("", *(tag_col.cast("string") for tag_col in tag_cols))
    return report.select(
        *WORKSPACE_KEY, "cost_per_month", tag_flags.alias("tag_flags"), untagged_col
    )


def workspace_tag_list(
    spark: SparkSession, data_dir: str, *, settings_file: str | None = None
) -> DataFrame:
    """List each workspace's tags in sorted order and identify those not in the configured list."""
    tables = Tables(spark, data_dir)
    return list_workspace_tags(
        tables.workspaces, _load_settings(tables, settings_file).tags
    )


def fleet_cost_by_tag(
    spark: SparkSession, data_dir: str, *, settings_file: str | None = None
) -> DataFrame:
    """Aggregate size and monthly cost for each configured tag."""
    tables = Tables(spark, data_dir)
    settings = _load_settings(tables, settings_file)
    return reports.aggregate_cost_by_tag(
        _load_workspace_costs(tables, settings), settings.tags
    )


def fleet_cost_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly cost by namespace and creator for chargeback, with subtotals and a total."""
    tables = Tables(spark, data_dir)
    return reports.roll_up_costs(
        compute_workspace_costs(
            tables.workspaces, tables.bucket_location, tables.bucket_usage
        )
    )


def fleet_monthly_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each workspace's month-end size and the change from the previous polled month."""
    return history.compute_monthly_change(Tables(spark, data_dir).bucket_usage)


def usage_forecast(
    spark: SparkSession, data_dir: str, *, days_ahead: int = 90
) -> DataFrame:
    """Forecast each workspace's storage usage from its linear trend."""
    return history.forecast_usage(Tables(spark, data_dir).bucket_usage, days_ahead)


def failed_lookups(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report failed service lookups so they can be retried.

    Writes the `failures` table.
    """
    tables = Tables(spark, data_dir)
    workspace_locations = with_location(tables.workspaces, tables.bucket_location)
    failures = reports.count_lookup_failures(
        tables.bucket_usage, tables.entity_exports, workspace_locations
    )
    return publish_table(failures, output, "failures")


def _load_settings(tables: Tables, settings_file: str | None) -> FleetSettings:
    if settings_file:
        return FleetSettings.from_json(tables.spark, settings_file)
    return FleetSettings.from_table(tables.fleet_config)


def _load_workspace_costs(tables: Tables, settings: FleetSettings) -> DataFrame:
    namespace_filter = col("namespace").isin(list(settings.namespaces))
    workspaces = tables.workspaces.where(namespace_filter)
    polls = tables.bucket_usage.where(namespace_filter)
    return compute_workspace_costs(workspaces, tables.bucket_location, polls)


def _write_report(
    report: DataFrame, output: str | None, report_name: str | None
) -> None:
    file_name = report_name or f"{datetime.now(UTC):%Y-%m-%d}.workspaces.tsv"
    with new_version(report.sparkSession, output) as version_dir:
        write_delimited(
            report.orderBy("cost_rank", *WORKSPACE_KEY), f"{version_dir}/{file_name}"
        )
