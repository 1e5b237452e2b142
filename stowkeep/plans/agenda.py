"""Agendas: lists of buckets to move, each with its destination and its workspace."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, lit, startswith, when

from stowkeep.fleet.tags import has_tag, is_accessible
from stowkeep.functions.paths import (
    copy_log_name,
    removal_list_name,
    storage_path,
    without_scheme,
)
from stowkeep.operators.joins import join_large
from stowkeep.sources.schemas import SCHEMAS, WORKSPACE_KEY

BUCKET_PAIR_KEY = ["source_bucket", "destination_bucket"]
ENTRY_COLUMNS = SCHEMAS["agenda"].names


def cleaned(agenda: DataFrame) -> DataFrame:
    """Strip `gs://` from the source and destination buckets."""
    return agenda.withColumns(
        {column: without_scheme(column) for column in BUCKET_PAIR_KEY}
    )


def bucket_pairs(agenda: DataFrame) -> DataFrame:
    """Return the distinct source and destination bucket pairs where neither is null."""
    return cleaned(agenda).select(*BUCKET_PAIR_KEY).dropna().distinct()


def entry_output_paths() -> dict[str, Column]:
    """Return an entry's copy log and removal list paths in the source and destination buckets.

    The removal list paths are null if the entry does not name its workspace.
    """
    file_names = {
        "log": copy_log_name(*BUCKET_PAIR_KEY),
        "list": removal_list_name("workspace_namespace", "workspace_name"),
    }
    return {
        f"{file_type}_at_{side}": storage_path(f"{side}_bucket", name)
        for file_type, name in file_names.items()
        for side in ("source", "destination")
    }


def build_agenda_for_tag(
    workspaces: DataFrame, tag: str, destination: str
) -> DataFrame:
    """Build an agenda that moves the bucket of every accessible workspace with `tag` to `destination`."""
    return workspaces.where(is_accessible() & has_tag(tag)).select(
        col("bucket").alias("source_bucket"),
        lit(destination).alias("destination_bucket"),
        *WORKSPACE_KEY,
    )


def is_incomplete() -> Column:
    """Return whether an entry has a null or empty field."""
    return reduce(or_, (coalesce(column, lit("")) == "" for column in ENTRY_COLUMNS))


def validate_entries(agenda: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return each distinct entry with a `status` naming its first failed check, or `ok`."""
    source, destination = map(col, BUCKET_PAIR_KEY)
    entries = cleaned(agenda).groupBy(*ENTRY_COLUMNS).agg(count("*").alias("n_lines"))
    bucket_owners = workspaces.select(
        col("bucket").alias("source_bucket"), *WORKSPACE_KEY, "access_level"
    )
    sources = (
        bucket_pairs(agenda)
        .groupBy("source_bucket")
        .agg(count("*").alias("n_destinations"))
        .join(bucket_owners, "source_bucket")
    )
    is_self_copy = startswith(concat(destination, lit("/")), concat(source, lit("/")))
    is_wrong_workspace = reduce(
        or_, (col(key) != col(f"workspace_{key}") for key in WORKSPACE_KEY)
    )
    status = (
        when(is_incomplete(), "incomplete")
        .when(is_self_copy, "into_itself")
        .when(col("name").isNull(), "unknown_bucket")
        .when(is_wrong_workspace, "wrong_workspace")
        .when(~is_accessible(), "no_access")
        .when(col("n_destinations") > 1, "several_destinations")
        .otherwise("ok")
    )
    return join_large(
        entries, sources, "source_bucket", "left", spread=ENTRY_COLUMNS
    ).select(*entries.columns, status.alias("status"))
