"""Data-model jobs that run against a data directory."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowkeep.model import extraction, footprints, rewrite, sharing, values
from stowkeep.model.paths import referenced_paths, path_occurrences
from stowkeep.plans.agenda import bucket_pairs
from stowkeep.session import side_by_side
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import cluster_by_range, write_delimited, write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sinks.versions import get_current_version, new_version
from stowkeep.sources.exports import read_export_chunks
from stowkeep.sources.requests import resolve_agenda, resolve_manifest
from stowkeep.sources.schemas import ENTITY_TABLE_KEY
from stowkeep.sources.tables import Tables, parse_workspace


def model_paths(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    workspaces: Sequence[str] = (),
) -> DataFrame:
    """List every storage path referenced by a data model or by workspace attributes.

    Writes the rows as the tab-separated `attributes` table, and the values that couldn't be
    parsed to `quarantine`.
    """
    tables = Tables(spark, data_dir, workspaces)
    errors = values.find_value_errors(tables.entities).unionByName(
        values.unreadable_workspaces(tables.workspaces), allowMissingColumns=True
    )
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(write_table, errors, f"{version_dir}/quarantine")
        occurrences = materialize(path_occurrences(tables.workspaces, tables.entities))
        write_delimited(occurrences, f"{version_dir}/attributes")
    return occurrences


def workspace_attributes_all(
    spark: SparkSession, data_dir: str, *, workspaces: Sequence[str] = ()
) -> DataFrame:
    """List all workspace attributes as key-value rows, including non-path values."""
    return values.workspace_attributes(Tables(spark, data_dir, workspaces).workspaces)


def model_value_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unparseable data-model values, which may contain undetected paths."""
    return values.find_value_errors(Tables(spark, data_dir).entities)


def nested_list_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten arbitrarily nested list values in the data models, preserving element order."""
    return values.flatten_list_values(Tables(spark, data_dir).entities)


def entity_type_catalogue(
    spark: SparkSession, data_dir: str, *, workspaces: Sequence[str] = ()
) -> DataFrame:
    """Catalogue the tables of every data model with their row and column counts."""
    return values.type_catalogue(Tables(spark, data_dir, workspaces).entities)


def model_paths_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find referenced paths that don't exist in any bucket."""
    tables = Tables(spark, data_dir)
    occurrences = path_occurrences(tables.workspaces, tables.entities)
    missing = footprints.missing_paths(occurrences, tables.bucket_objects)
    return footprints.with_bucket_kind(missing, tables.workspaces)


def model_column_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes referenced by each data-model column, in total and exclusively."""
    tables = Tables(spark, data_dir)
    path_refs = referenced_paths(tables.workspaces, tables.entities)
    return footprints.column_footprints(path_refs, tables.bucket_objects)


def entity_set_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Total the files referenced by each entity set, following entity links transitively."""
    tables = Tables(spark, data_dir)
    path_refs = referenced_paths(tables.workspaces, tables.entities)
    return footprints.set_footprints(tables.entities, path_refs, tables.bucket_objects)


def workspace_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report cross-workspace bucket dependencies, for review before a move or cleanup."""
    tables = Tables(spark, data_dir)
    path_refs = referenced_paths(tables.workspaces, tables.entities)
    return sharing.dependencies(path_refs, tables.workspaces, tables.bucket_objects)


def workspace_move_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group workspaces that must move together because they share files, even transitively."""
    tables = Tables(spark, data_dir)
    path_refs = referenced_paths(tables.workspaces, tables.entities)
    return sharing.move_groups(path_refs, tables.workspaces)


def model_path_rewrite(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    layout: rewrite.Layout = "nested",
    agenda_file: str | None = None,
) -> DataFrame:
    """Rewrite data-model paths to point to the new file locations after a bucket move.

    Writes `entities.parquet` and `workspaces.parquet` with paths in the chosen layout.
    Sources with multiple destinations are skipped and listed in `ambiguous_sources`.
    A source nested in another uses its own destination and is listed in `overlapping_sources`.
    Returns each changed path in both layouts.
    """
    tables = Tables(spark, data_dir)
    pairs = bucket_pairs(resolve_agenda(tables, agenda_file))
    occurrences = path_occurrences(tables.workspaces, tables.entities)
    changes = rewrite.path_changes(rewrite.moved_paths(occurrences, pairs))
    edits = changes.withColumnRenamed(f"{layout}_path", "new_path")
    ambiguous = rewrite.destinations_by_source(pairs).where(col("n_destinations") > 1)
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(
            write_table,
            ambiguous.drop("destination_bucket"),
            f"{version_dir}/ambiguous_sources",
        )
        submit(
            write_table,
            rewrite.overlapping_sources(pairs),
            f"{version_dir}/overlapping_sources",
        )
        rewrite.write_rewritten(tables.entities, tables.workspaces, edits, version_dir)
    return changes


def table_manifest_validate(
    spark: SparkSession, data_dir: str, *, manifest_file: str | None = None
) -> DataFrame:
    """Validate each requested table before extraction and list the available entity types."""
    tables = Tables(spark, data_dir)
    manifest = resolve_manifest(tables, manifest_file)
    return extraction.validate_requests(
        manifest, tables.entities, tables.entity_exports, tables.workspaces
    )


def entity_table_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    manifest_file: str | None = None,
    workspace: str | None = None,
    entity_type: str | None = None,
) -> DataFrame:
    """Extract the requested data-model tables from their plain or zipped exports.

    Writes `cells` (clustered so that `table_of` reads only the requested table), `headers`, and
    `rejected`, which gives the reason for each failed request. A single table requested with
    `workspace` and `entity_type` is also written in wide format, as `table`.
    """
    validated, chunks = _read_requested_exports(
        spark, data_dir, manifest_file, workspace, entity_type
    )
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(
            write_table,
            extraction.rejected_requests(validated, chunks),
            f"{version_dir}/rejected",
        )
        headers_future = submit(
            write_table, extraction.table_headers(chunks), f"{version_dir}/headers"
        )
        clustered = cluster_by_range(chunks, *ENTITY_TABLE_KEY, "rows_before")
        cells = write_table(extraction.table_cells(clustered), f"{version_dir}/cells")
        if workspace and not headers_future.result().isEmpty():
            table_key = *parse_workspace(workspace), entity_type
            write_delimited(
                extraction.build_wide_table(headers_future.result(), cells, *table_key),
                f"{version_dir}/table",
            )
    return cells


def entity_table_files(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    manifest_file: str | None = None,
    workspace: str | None = None,
    entity_type: str | None = None,
) -> DataFrame:
    """Export each requested data-model table as one tab-separated file with its original columns.

    Writes `tables/<namespace>/<name>/<namespace>.<name>.<entity type>.txt`, a file `index`, and
    `rejected`, which gives the reason for each request that produced no file.
    """
    validated, chunks = _read_requested_exports(
        spark, data_dir, manifest_file, workspace, entity_type
    )
    with new_version(spark, output) as version_dir, side_by_side(spark) as submit:
        submit(
            write_table,
            extraction.rejected_requests(validated, chunks),
            f"{version_dir}/rejected",
        )
        tables_dir = filesystem.qualify_path(spark, f"{version_dir}/tables")
        return write_table(
            extraction.write_table_files(chunks, tables_dir), f"{version_dir}/index"
        )


def table_of(
    spark: SparkSession, extract_dir: str, *, workspace: str, entity_type: str
) -> DataFrame:
    """Read one table in wide format from the output of `entity_table_extract`."""
    version_dir = get_current_version(spark, extract_dir)
    headers, cells = (
        spark.read.parquet(f"{version_dir}/{name}") for name in ("headers", "cells")
    )
    return extraction.build_wide_table(
        headers, cells, *parse_workspace(workspace), entity_type
    )


def _read_requested_exports(
    spark: SparkSession,
    data_dir: str,
    manifest_file: str | None,
    workspace: str | None,
    entity_type: str | None,
) -> tuple[DataFrame, DataFrame]:
    """Return all requests with their validation status, and the export chunks of the valid ones."""
    tables = Tables(spark, data_dir, [workspace] if workspace else ())
    manifest = resolve_manifest(tables, manifest_file, workspace, entity_type)
    validated = materialize(
        extraction.validate_requests(manifest, tables.entities, tables.entity_exports)
    )
    accepted = validated.where(col("status") == "ok")
    exports = tables.entity_exports.join(accepted, ENTITY_TABLE_KEY, "left_semi")
    return validated, materialize(read_export_chunks(exports))
