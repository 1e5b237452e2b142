"""Resolve a job's input from a single item, an input file or a stored table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from stowkeep.sources.schemas import SCHEMAS
from stowkeep.sources.tables import Tables, parse_workspace
from stowkeep.sources.text_files import (
    read_agenda,
    read_list_lines,
    read_table_manifest,
)


def resolve_agenda(
    tables: Tables,
    agenda_file: str | None = None,
    source: str | None = None,
    destination: str | None = None,
) -> DataFrame:
    """Return the agenda for a bucket pair or from a file, defaulting to the `agenda` table."""
    if bool(source) != bool(destination) or (source and agenda_file):
        raise ValueError("give both buckets of one move, or an agenda file, or neither")
    if source:
        return _single_row(tables, "agenda", source, destination, None, None)
    return read_agenda(tables.spark, agenda_file) if agenda_file else tables.agenda


def resolve_manifest(
    tables: Tables,
    manifest_file: str | None = None,
    workspace: str | None = None,
    entity_type: str | None = None,
    column: str | None = None,
) -> DataFrame:
    """Return the manifest for one entity table or from a file, defaulting to `table_manifest`."""
    if bool(workspace) != bool(entity_type) or (workspace and manifest_file):
        raise ValueError(
            "give a workspace and an entity type, or a manifest file, or neither"
        )
    if workspace:
        key = parse_workspace(workspace)
        return _single_row(tables, "table_manifest", *key, entity_type, column)
    if manifest_file:
        return read_table_manifest(tables.spark, manifest_file)
    return tables.table_manifest


def resolve_path_lists(
    tables: Tables, kind: str, names: Sequence[str] = (), list_file: str | None = None
) -> DataFrame:
    """Return the lines of `list_file` (a file or directory of part files) or the stored lists."""
    if names and list_file:
        raise ValueError("give the names of stored lists, or a list file, or neither")
    if list_file:
        return read_list_lines(tables.spark, list_file, joined_as=list_file)
    return tables.list_lines(kind, names)


def _single_row(tables: Tables, table: str, *values: str | None) -> DataFrame:
    """Build a one-row DataFrame from literals, as Spark has no size estimate for a Python list."""
    df = tables.spark.range(1, numPartitions=1).select(
        *(lit(v).cast("string") for v in values)
    )
    return df.toDF(*SCHEMAS[table].names)
