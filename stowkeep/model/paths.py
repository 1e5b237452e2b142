"""Extract the storage paths referenced by data models and workspace attributes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, schema_of_variant, when

from stowkeep.functions.json_values import nested_strings
from stowkeep.functions.paths import bucket_of, is_storage_path
from stowkeep.model.values import (
    NON_PATH_KEYS,
    VALUE_LIST,
    tagged_items,
    explode_attributes,
    drop_link_columns,
)
from stowkeep.operators.joins import join_dimension
from stowkeep.sources.schemas import ENTITY_KEY, WORKSPACE_KEY

# The `table_name` used for workspace-level attributes, which have no entity.
WORKSPACE_TABLE = "workspace data"

MODEL_COLUMN_KEY = [*WORKSPACE_KEY, "table_name", "column_name"]
MODEL_CELL_KEY = [*WORKSPACE_KEY, "table_name", "entity", "column_name"]


def path_occurrences(workspaces: DataFrame, entities: DataFrame) -> DataFrame:
    """Return one row per path occurrence with its cell key, after deduplicating entities."""
    candidates = entities.where(_may_contain_path()).dropDuplicates(ENTITY_KEY)
    return _extract_workspace_paths(workspaces).unionByName(
        _extract_entity_paths(candidates, entities)
    )


def referenced_paths(workspaces: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the rows of `path_occurrences`, possibly with extra duplicates.

    For callers that treat the result as a set, this avoids shuffling the attributes just to
    deduplicate entities.
    """
    candidates = entities.where(_may_contain_path())
    return _extract_workspace_paths(workspaces).unionByName(
        _extract_entity_paths(candidates, entities)
    )


def filter_own_bucket_paths(path_refs: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return `path` and `bucket` for each workspace's references to its own bucket."""
    join_keys = ["bucket", *WORKSPACE_KEY]
    with_bucket = path_refs.withColumn("bucket", bucket_of("path"))
    own_bucket_refs = join_dimension(
        with_bucket, workspaces.select(*join_keys), join_keys
    )
    return own_bucket_refs.select("path", "bucket")


def _may_contain_path() -> Column:
    """Build a cheap filter to apply before parsing. In JSON, `gs:` may be Unicode-escaped."""
    return col("attributes").contains("gs:") | col("attributes").contains("\\u00")


def _extract_workspace_paths(workspaces: DataFrame) -> DataFrame:
    """Extract paths from workspace attributes, considering only top-level string values."""
    return (
        explode_attributes(workspaces.where(_may_contain_path()), *WORKSPACE_KEY)
        .withColumns(
            {
                "table_name": lit(WORKSPACE_TABLE),
                "entity": lit(None).cast("string"),
                "path": col("value").cast("string"),
            }
        )
        .where(is_storage_path("path") & ~col("column_name").isin(*NON_PATH_KEYS))
        .select(*MODEL_CELL_KEY, "path")
    )


def _extract_entity_paths(candidates: DataFrame, entities: DataFrame) -> DataFrame:
    """Extract paths from entity attributes that are strings, nested lists or tagged value lists.

    A list or object cast to string starts with a bracket, so it is never mistaken for a path.
    """
    value = col("value")
    value_schema = col("kind")
    strings = (
        when(value_schema == "STRING", array(value.cast("string")))
        .when(value_schema == "ARRAY<STRING>", value.cast("array<string>"))
        .when(value_schema.startswith("ARRAY"), nested_strings(value))
        .otherwise(tagged_items(value, VALUE_LIST, "string"))
    )
    paths = (
        explode_attributes(candidates, *ENTITY_KEY)
        .withColumnsRenamed({"entity_type": "table_name"})
        .withColumn("kind", schema_of_variant(value))
        .select(*MODEL_CELL_KEY, explode(strings).alias("path"))
        .where(is_storage_path("path"))
    )
    return drop_link_columns(paths, entities).select(*MODEL_CELL_KEY, "path")
