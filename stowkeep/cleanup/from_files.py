"""Derive protected paths from hand-edited attribute tables. Ambiguous cases favor retention."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, every, isnull, left, length, when

from stowkeep.functions.paths import unescape_names
from stowkeep.model.paths import filter_own_bucket_paths
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY
from stowkeep.sources.text_files import AttributeTables

TABLE_SUFFIX = ".tsv"


def get_protected_paths(tables: AttributeTables, workspaces: DataFrame) -> DataFrame:
    """Return paths referenced by their owning workspace or by rows missing a workspace key."""
    if not tables.files.agg(every("has_path")).first()[0]:
        raise ValueError("the attribute table needs a header with a column named path")
    references = materialize(tables.mentions)
    unscoped_paths = references.where(isnull("namespace") | isnull("name")).select(
        "path"
    )
    return (
        filter_own_bucket_paths(references, workspaces)
        .select("path")
        .union(unscoped_paths)
    )


def with_workspace_from_file_name(df: DataFrame) -> DataFrame:
    """Parse each row's workspace key from its `file` path, `<namespace>/<name>.tsv`."""
    path_parts = unescape_names(left("file", length("file") - len(TABLE_SUFFIX)))
    key_parts = when(
        col("file").endswith(TABLE_SUFFIX) & (array_size(path_parts) == 2), path_parts
    )
    return df.withColumns(
        {key: key_parts[index] for index, key in enumerate(WORKSPACE_KEY)}
    )


def validate_files(files: DataFrame) -> DataFrame:
    """Return each file from `with_workspace_from_file_name` with its rejection `reason` or null."""
    reason = when(isnull("name"), "misplaced").when(~col("has_path"), "no_path_column")
    return files.select("file", *WORKSPACE_KEY, reason.alias("reason"))
