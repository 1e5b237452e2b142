"""Cost estimation jobs that read from a data directory.

The jobs cover workspaces whose latest poll returned a size and whose location is in the price list.
Pass `workspaces` as `namespace/name` strings to select a subset.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from stowkeep.cleanup.rules import CleanupRules, flag_objects
from stowkeep.cost import choices, pages
from stowkeep.cost.holdings import (
    assess_pricing_eligibility,
    filter_priceable,
    filter_unpriceable,
    with_file_counts,
    with_home_location,
)
from stowkeep.cost.restores import compute_restore_fees
from stowkeep.model.paths import referenced_paths, filter_own_bucket_paths
from stowkeep.plans.agenda import bucket_pairs
from stowkeep.plans.restores import plan_bucket_restores
from stowkeep.session import side_by_side
from stowkeep.sinks.files import write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import new_version
from stowkeep.sources.requests import resolve_agenda
from stowkeep.sources.tables import Tables

# Report builders by table name. The largest goes first so the other writes overlap with it.
_DETAIL_PAGES = {
    "daily_curves": pages.daily_curves,
    "monthly_curve": pages.monthly_curve,
    "storage": pages.storage,
    "network": pages.network,
    "operations": pages.operations,
    "retrieval": pages.retrieval,
    "fees": pages.fees,
}
_SHORT_PAGES = {
    "information": pages.information,
    "recommendations": choices.recommendations,
    "break_even": choices.break_even,
}


def cost_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workspaces: Sequence[str] = (),
    short: bool = False,
) -> DataFrame:
    """Write the archive cost estimate and recommend an option for each archive duration.

    The short report contains `information`, `recommendations` and `break_even`. The full one adds
    `storage`, `network`, `operations`, `retrieval`, `fees`, `monthly_curve` and `daily_curves`.
    Workspaces that can't be priced are written to `quarantine`.
    """
    tables = Tables(spark, data_dir, workspaces)
    assessed_df = materialize(
        with_file_counts(_load_assessed_workspaces(tables), tables.bucket_objects)
    )
    holdings = filter_priceable(assessed_df)
    table_builders = _SHORT_PAGES if short else _DETAIL_PAGES | _SHORT_PAGES
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(
            write_table, filter_unpriceable(assessed_df), f"{version_dir}/quarantine"
        )
        futures = {
            name: submit(write_table, build_table(holdings), f"{version_dir}/{name}")
            for name, build_table in table_builders.items()
        }
    return futures["recommendations"].result()


def cost_workspace_info(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workspaces: Sequence[str] = (),
) -> DataFrame:
    """Return size, reported and actual monthly cost, file counts and location per workspace.

    Workspaces that can't be priced are written to `quarantine` with the reason.
    """
    tables = Tables(spark, data_dir, workspaces)
    with new_version(spark, output) as version_dir:
        write_table(
            filter_unpriceable(_load_assessed_workspaces(tables)),
            f"{version_dir}/quarantine",
        )
    return pages.information(_load_holdings_with_counts(tables))


def cost_break_even(
    spark: SparkSession,
    data_dir: str,
    *,
    workspaces: Sequence[str] = (),
    baseline_location: str = "us",
) -> DataFrame:
    """Find each option's break-even day relative to standard storage."""
    holdings = _load_holdings_with_counts(Tables(spark, data_dir, workspaces))
    return choices.break_even(holdings, (baseline_location, "standard"))


def cost_storage_options(
    spark: SparkSession, data_dir: str, *, workspaces: Sequence[str] = ()
) -> DataFrame:
    """Compute storage and retrieval costs for each location and storage class."""
    return pages.compute_storage_and_retrieval(
        filter_priceable(_load_assessed_workspaces(Tables(spark, data_dir, workspaces)))
    )


def cost_network(
    spark: SparkSession, data_dir: str, *, workspaces: Sequence[str] = ()
) -> DataFrame:
    """Compute the network cost of transferring each workspace's data between locations."""
    return pages.network(
        filter_priceable(_load_assessed_workspaces(Tables(spark, data_dir, workspaces)))
    )


def cost_operations(
    spark: SparkSession, data_dir: str, *, workspaces: Sequence[str] = ()
) -> DataFrame:
    """Compute operation fees for copying a bucket to each storage class, with and without logs."""
    return pages.operations(
        _load_holdings_with_counts(Tables(spark, data_dir, workspaces))
    )


def cost_fees(
    spark: SparkSession, data_dir: str, *, workspaces: Sequence[str] = ()
) -> DataFrame:
    """Compute the one-time archive and restore fees for each location and storage class."""
    return pages.fees(_load_holdings_with_counts(Tables(spark, data_dir, workspaces)))


def cost_curve_monthly(
    spark: SparkSession,
    data_dir: str,
    *,
    workspaces: Sequence[str] = (),
    months: int = pages.CURVE_MONTHS,
) -> DataFrame:
    """Compute cumulative storage cost by month for each location and storage class."""
    return pages.monthly_curve(
        filter_priceable(
            _load_assessed_workspaces(Tables(spark, data_dir, workspaces))
        ),
        months,
    )


def cost_curve_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    workspaces: Sequence[str] = (),
    days: int = pages.CURVE_DAYS,
) -> DataFrame:
    """Compute cumulative cost by day: storage only, with the minimum duration, and with fees."""
    return pages.daily_curves(
        _load_holdings_with_counts(Tables(spark, data_dir, workspaces)), days
    )


def restore_cost_estimate(
    spark: SparkSession,
    data_dir: str,
    *,
    agenda_file: str | None = None,
    as_of: str = "2025-01-01",
) -> DataFrame:
    """Estimate the cost of restoring each archived bucket, including early deletion fees."""
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file))
    restore_plan = plan_bucket_restores(pairs, tables.bucket_objects, "updated_at")
    return compute_restore_fees(restore_plan, tables.bucket_location, as_of)


def cleanup_then_archive(
    spark: SparkSession, data_dir: str, *, keep: Sequence[str] = (), days: int = 360
) -> DataFrame:
    """Compare the cost of archiving each workspace before and after cleanup."""
    tables = Tables(spark, data_dir)
    paths_in_use = filter_own_bucket_paths(
        referenced_paths(tables.workspaces, tables.entities), tables.workspaces
    )
    flagged_objects = flag_objects(
        tables.bucket_objects, paths_in_use, CleanupRules(keep)
    )
    workspace_locations = with_home_location(tables.workspaces, tables.bucket_location)
    return choices.compare_cleanup_scenarios(flagged_objects, workspace_locations, days)


def _load_holdings_with_counts(tables: Tables) -> DataFrame:
    return with_file_counts(
        filter_priceable(_load_assessed_workspaces(tables)), tables.bucket_objects
    )


def _load_assessed_workspaces(tables: Tables) -> DataFrame:
    return assess_pricing_eligibility(
        tables.workspaces, tables.bucket_location, tables.bucket_usage
    )
