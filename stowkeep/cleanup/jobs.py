"""Cleanup jobs that read a data directory and write lists for review. They delete nothing.

`keep` lists file types to retain in addition to notebooks, and `submissions_only` restricts
removal candidates to workflow outputs.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import isnotnull, isnull, lit

from stowkeep.cleanup import from_files, outputs, reports, safety
from stowkeep.cleanup.rules import (
    NOMINATED,
    OBJECT_KEY,
    CleanupRules,
    annotated_rows,
    flag_objects,
)
from stowkeep.cleanup.submissions import ids_by_bucket
from stowkeep.fleet.usage import with_location
from stowkeep.functions.paths import bucket_of, is_log
from stowkeep.inventory.listings import read_listing
from stowkeep.inventory.objects import filter_by_buckets, join_owner_workspace
from stowkeep.inventory.sizes import with_path_sizes, write_size_report
from stowkeep.model.paths import (
    referenced_paths,
    filter_own_bucket_paths,
    path_occurrences,
)
from stowkeep.operators.joins import join_dimension
from stowkeep.operators.ranges import KeyRanges, look_up_range_partitioned
from stowkeep.session import side_by_side
from stowkeep.sinks.files import write_delimited, write_path_list, write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import new_version
from stowkeep.sources.requests import resolve_path_lists
from stowkeep.sources.schemas import WORKSPACE_KEY
from stowkeep.sources.tables import Tables
from stowkeep.sources.text_files import read_attribute_tables, read_list_lines


def cleanup_annotate(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workspaces: Sequence[str] = (),
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Flag listed objects with their retention reasons and nominate the rest for removal.

    Writes the tab-separated `annotated` table and the headerless `removal_list`.
    """
    tables = Tables(spark, data_dir, workspaces)
    flagged = _flag_from_tables(
        tables, CleanupRules(keep, submissions_only), all_flags=True
    )
    with new_version(spark, output) as version_dir:
        return annotated_rows(
            _write_cleanup_outputs(flagged, tables.workspaces, version_dir)
        )


def cleanup_annotate_files(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes_file: str,
    listing_file: str,
    output: str | None = None,
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Annotate objects from an attribute table and a headerless listing, e.g. after manual edits.

    Columns are resolved from the table's header, and a table with no `path` column is rejected. A
    path without a `namespace` and `name` is protected regardless of its bucket. The outputs and
    return value match `cleanup_annotate`.
    """
    tables = Tables(spark, data_dir)
    flagged = _flag_from_files(
        tables, attributes_file, listing_file, CleanupRules(keep, submissions_only)
    )
    with new_version(spark, output) as version_dir:
        return annotated_rows(
            _write_cleanup_outputs(flagged, tables.workspaces, version_dir)
        )


def cleanup_from_tables(
    spark: SparkSession,
    data_dir: str,
    *,
    attributes_dir: str,
    output: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build a removal list from per-workspace attribute tables, then size and audit it.

    Tables are read from `<attributes_dir>/<namespace>/<name>.tsv` and may have any columns besides
    `path`. Workspaces without a valid table are skipped. Writes the rejected tables as `refused`,
    the headerless `removal_list`, and its `sizes` as CSV. Returns each listed path with the count
    and size of the objects at or under it, and whether it is `in_use` by another workspace's table.
    """
    tables = Tables(spark, data_dir)
    attributes = read_attribute_tables(spark, attributes_dir)
    files = materialize(
        from_files.validate_files(
            from_files.with_workspace_from_file_name(attributes.files)
        )
    )
    valid_files = files.where(isnull("reason")).drop("reason")
    references = attributes.mentions.select("file", "path")
    references = materialize(
        join_dimension(references, valid_files, "file").drop("file")
    )
    buckets = tables.workspaces.select("bucket", *WORKSPACE_KEY)
    target_workspaces = materialize(
        buckets.join(valid_files, WORKSPACE_KEY, "left_semi")
    )
    listing = filter_by_buckets(tables.bucket_objects, target_workspaces)
    flagged = flag_objects(
        listing,
        filter_own_bucket_paths(references, target_workspaces),
        CleanupRules(keep),
    )
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(write_table, files.dropna(subset="reason"), f"{version_dir}/refused")
        write_path_list(flagged.where(NOMINATED), f"{version_dir}/removal_list")
        lines = materialize(
            read_list_lines(spark, f"{version_dir}/removal_list", "removal_list")
        )
        path_sizes = materialize(with_path_sizes(lines, tables.bucket_objects))
        write_size_report(path_sizes, f"{version_dir}/sizes")
    in_use_paths = references.select("path", lit(True).alias("in_use"))
    audited = look_up_range_partitioned(
        path_sizes, in_use_paths, ["path"], spread="line_no"
    )
    with_owners = join_owner_workspace(
        audited.withColumn("bucket", bucket_of("path")), target_workspaces
    )
    return with_owners.select(
        *OBJECT_KEY, "n_objects", "size_bytes", isnotnull("in_use").alias("in_use")
    )


def cleanup_submission_outputs(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workspaces: Sequence[str] = (),
    keep: Sequence[str] = ("bam", "bai", ".md"),
) -> DataFrame:
    """Nominate unused workflow outputs and snapshot the inputs alongside the removal list.

    Writes the `attributes` table and the `listing`, then applies the rules to those files, so
    reviewers can see the exact inputs behind `annotated` and `removal_list`.
    """
    tables = Tables(spark, data_dir, workspaces)
    occurrences = path_occurrences(tables.workspaces, tables.entities)
    listing = filter_by_buckets(tables.bucket_objects, tables.workspaces)
    ranges = KeyRanges.of(tables.bucket_objects, "path")
    objects = ranges.aggregate(listing, F.max("size_bytes").alias("size_bytes"))
    rules = CleanupRules(keep, submissions_only=True)
    with new_version(spark, output) as version_dir:
        attributes_file = f"{version_dir}/attributes"
        listing_file = f"{version_dir}/listing"
        with side_by_side(spark) as submit:
            submit(write_delimited, occurrences, attributes_file)
            objects = materialize(objects, "zstd")
            write_path_list(objects, listing_file)
        flagged = _flag_from_files(tables, attributes_file, listing_file, rules)
        nominated = _write_cleanup_outputs(
            flagged, tables.workspaces, version_dir
        ).where(NOMINATED)
    object_sizes = objects.where(~is_log("path") & ~rules.keeps_type("path"))
    with_sizes = look_up_range_partitioned(
        nominated.select(*OBJECT_KEY), object_sizes, ["path"], "inner", spread="path"
    )
    return with_sizes.select(*OBJECT_KEY, "size_bytes")


def cleanup_guarded_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Build a fleet-wide removal list, excluding busy workspaces and files referenced anywhere.

    Writes the headerless `removal_list`, and the excluded workspaces with their reasons as
    `held_back`.
    """
    tables = Tables(spark, data_dir)
    flagged = flag_objects(
        tables.bucket_objects,
        referenced_paths(tables.workspaces, tables.entities),
        CleanupRules(keep, submissions_only),
        (
            ids_by_bucket(tables.submissions, tables.workspaces)
            if submissions_only
            else None
        ),
    )
    blocked_workspaces = safety.find_blocked_workspaces(
        tables.submissions, tables.entities
    )
    with new_version(spark, output) as version_dir:
        blocked_workspaces = write_table(blocked_workspaces, f"{version_dir}/held_back")
        eligible_workspaces = tables.workspaces.join(
            blocked_workspaces, WORKSPACE_KEY, "left_anti"
        )
        nominated = join_owner_workspace(flagged.where(NOMINATED), eligible_workspaces)
        nominated = materialize(nominated.select(*OBJECT_KEY, "size_bytes"))
        write_path_list(nominated, f"{version_dir}/removal_list")
    return nominated


def cleanup_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    workspaces: Sequence[str] = (),
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Report the count and percentage of files matching each cleanup rule per workspace."""
    tables = Tables(spark, data_dir, workspaces)
    flagged = _flag_from_tables(
        tables, CleanupRules(keep, submissions_only), all_flags=True
    )
    return reports.summarize_flags(flagged, tables.workspaces)


def cleanup_savings(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Rank workspaces by estimated monthly cost savings from cleanup."""
    tables = Tables(spark, data_dir)
    workspace_locations = with_location(tables.workspaces, tables.bucket_location)
    return reports.estimate_savings(
        _flag_from_tables(tables, CleanupRules(keep, submissions_only)),
        workspace_locations,
    )


def cleanup_by_file_type(
    spark: SparkSession,
    data_dir: str,
    *,
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Break down reclaimable bytes by file type, to help choose which types to retain."""
    tables = Tables(spark, data_dir)
    return reports.summarize_by_file_type(
        _flag_from_tables(tables, CleanupRules(keep, submissions_only)),
        tables.workspaces,
    )


def cleanup_review_sample(
    spark: SparkSession,
    data_dir: str,
    *,
    size: int = 20,
    seed: int = 0,
    keep: Sequence[str] = (),
    submissions_only: bool = False,
) -> DataFrame:
    """Draw a reproducible random sample of each workspace's nominated files for manual review."""
    tables = Tables(spark, data_dir)
    flagged = _flag_from_tables(tables, CleanupRules(keep, submissions_only))
    return reports.sample_for_review(flagged, tables.workspaces, size, seed)


def cleanup_shared_conflicts(
    spark: SparkSession, data_dir: str, *, keep: Sequence[str] = ()
) -> DataFrame:
    """Find files nominated for removal that another workspace still references."""
    tables = Tables(spark, data_dir)
    occurrences = path_occurrences(tables.workspaces, tables.entities)
    return safety.find_cross_workspace_conflicts(
        occurrences, tables.workspaces, tables.bucket_objects, CleanupRules(keep)
    )


def removal_list_review(
    spark: SparkSession,
    data_dir: str,
    *,
    lists: Sequence[str] = (),
    list_file: str | None = None,
) -> DataFrame:
    """Check removal lists against the inventory and all data models."""
    tables = Tables(spark, data_dir)
    references = referenced_paths(tables.workspaces, tables.entities)
    lines = resolve_path_lists(tables, "remove", lists, list_file)
    return safety.audit_removal_lists(lines, tables.bucket_objects, references)


def removal_list_compare(
    spark: SparkSession,
    data_dir: str,
    *,
    lists: Sequence[str] = (),
    list_file: str | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compare manual removal lists with the files nominated by the cleanup rules."""
    tables = Tables(spark, data_dir)
    lines = resolve_path_lists(tables, "remove", lists, list_file)
    return safety.compare_with_nominations(
        lines, _flag_from_tables(tables, CleanupRules(keep)), tables.workspaces
    )


def submission_output_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute stored files and bytes to the workflow submissions that wrote them."""
    tables = Tables(spark, data_dir)
    return outputs.compute_output_sizes(
        _flag_from_tables(tables, CleanupRules()), tables.workspaces, tables.submissions
    )


def orphan_submission_folders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find output folders of unknown submissions, which submissions-only cleanup would miss."""
    tables = Tables(spark, data_dir)
    return outputs.find_orphan_folders(
        tables.bucket_objects, tables.workspaces, tables.submissions
    )


def _flag_from_tables(
    tables: Tables, rules: CleanupRules, all_flags: bool = False
) -> DataFrame:
    in_use_paths = filter_own_bucket_paths(
        referenced_paths(tables.workspaces, tables.entities), tables.workspaces
    )
    needs_ids = all_flags or rules.submissions_only
    submission_ids = (
        ids_by_bucket(tables.submissions, tables.workspaces) if needs_ids else None
    )
    return flag_objects(tables.bucket_objects, in_use_paths, rules, submission_ids)


def _flag_from_files(
    tables: Tables, attributes_file: str, listing_file: str, rules: CleanupRules
) -> DataFrame:
    with side_by_side(tables.spark) as submit:
        submission_ids_future = submit(
            ids_by_bucket, tables.submissions, tables.workspaces
        )
        attributes = read_attribute_tables(tables.spark, attributes_file)
        in_use_paths = from_files.get_protected_paths(attributes, tables.workspaces)
    unknown_size = lit(None).cast("bigint")
    listing = read_listing(tables.spark, listing_file).withColumn(
        "size_bytes", unknown_size
    )
    return flag_objects(listing, in_use_paths, rules, submission_ids_future.result())


def _write_cleanup_outputs(
    flagged: DataFrame, workspaces: DataFrame, version_dir: str
) -> DataFrame:
    """Write `removal_list` and `annotated`, and return flagged objects joined to their owners."""
    with_owners = materialize(
        join_owner_workspace(flagged, workspaces).drop("bucket", "size_bytes"), "zstd"
    )
    with side_by_side(flagged.sparkSession) as submit:
        submit(
            write_path_list, with_owners.where(NOMINATED), f"{version_dir}/removal_list"
        )
        submit(write_delimited, annotated_rows(with_owners), f"{version_dir}/annotated")
    return with_owners
