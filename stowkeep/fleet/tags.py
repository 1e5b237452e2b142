"""Workspace tag and access helpers. Tag matching is exact and case-sensitive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_intersect,
    coalesce,
    col,
    count,
    explode,
    lit,
    row_number,
    size,
)

from stowkeep.functions.constants import typed_literal
from stowkeep.sources.schemas import WORKSPACE_KEY

NO_ACCESS = "NO ACCESS"


def is_accessible() -> Column:
    """Check whether the workspace is readable. A null access level counts as readable."""
    return ~col("access_level").eqNullSafe(NO_ACCESS)


def has_tag(tag: str) -> Column:
    """Check whether the workspace has the tag, returning false if `tags` is null."""
    return coalesce(array_contains("tags", tag), lit(False))


def tags_in_vocabulary(vocabulary: Sequence[str]) -> Column:
    """Return the workspace's distinct tags that are in the vocabulary."""
    vocabulary_array = typed_literal(list(vocabulary), "array<string>")
    return array_intersect(coalesce("tags", array()), vocabulary_array)


def tag_columns(vocabulary: Sequence[str]) -> list[Column]:
    """Build one 0/1 indicator column per tag, named like `tag01_archive`.

    Column names are case-insensitive, so the index disambiguates tags that differ only in case.
    A fixed vocabulary turns the pivot into a projection, which avoids a shuffle.
    """
    return [
        has_tag(tag).cast("int").alias(f"tag{index:02d}_{tag}")
        for index, tag in enumerate(vocabulary, start=1)
    ]


def no_tags(vocabulary: Sequence[str]) -> Column:
    """Build a 0/1 indicator column for workspaces with no vocabulary tags."""
    return (size(tags_in_vocabulary(vocabulary)) == 0).cast("int").alias("no_tags")


def list_workspace_tags(
    workspaces_df: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Return each workspace's distinct tags, numbered in sorted order."""
    return (
        workspaces_df.select(
            *WORKSPACE_KEY, explode(array_compact("tags")).alias("tag")
        )
        .groupBy(*WORKSPACE_KEY, "tag")
        .agg(count("*").cast("int").alias("n_times"))
        .select(
            *WORKSPACE_KEY,
            "tag",
            row_number()
            .over(Window.partitionBy(*WORKSPACE_KEY).orderBy("tag"))
            .alias("tag_no"),
            "n_times",
            col("tag").isin(list(vocabulary)).alias("in_vocabulary"),
        )
    )
