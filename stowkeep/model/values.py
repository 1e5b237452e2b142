"""Explode entity and workspace attributes into one row per top-level key or list element."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    isnotnull,
    isnull,
    lit,
    map_keys,
    parse_json,
    posexplode,
    posexplode_outer,
    row_number,
    to_json,
    try_variant_get,
    when,
)

from stowkeep.functions import json_values as json
from stowkeep.functions.measures import total
from stowkeep.functions.paths import is_storage_path
from stowkeep.operators.joins import join_dimension
from stowkeep.sources.exports import is_set_type
from stowkeep.sources.schemas import (
    ENTITY_KEY,
    ENTITY_TABLE_KEY,
    TAGS_KEY,
    WORKSPACE_KEY,
)

# The two supported types of tagged list, `{"itemsType": ..., "items": [...]}`.
VALUE_LIST = "AttributeValue"
ENTITY_LIST = "EntityReference"

# Workspace attributes that hold free text or tags and are never treated as file paths.
NON_PATH_KEYS = ("description", TAGS_KEY)


def explode_attributes(
    df: DataFrame, *id_cols: str, exact_numbers: bool = False
) -> DataFrame:
    """Return one row per key of `attributes`: `column_name`, a VARIANT `value` and `value_json`."""
    # With plain `explode`, the optimizer adds a filter that builds the map two more times.
    entries = explode_outer("fields").alias("column_name", "value")
    value_json = coalesce(col("written")[col("column_name")], to_json("value"))
    return (
        json.with_json_fields(
            df.select(*id_cols, "attributes"), exact_numbers=exact_numbers
        )
        .select(*id_cols, "written", entries)
        .where(isnotnull("column_name"))
        .select(*id_cols, "column_name", "value", value_json.alias("value_json"))
    )


def tagged_items(value: Column, items_type: str, element_type: str) -> Column:
    """Return the items of a list tagged with `items_type`, or null for any other value."""
    is_tagged = json.field(value, "itemsType", "string") == items_type
    return when(is_tagged, json.field(value, "items", f"array<{element_type}>"))


def drop_link_columns(values: DataFrame, entities: DataFrame) -> DataFrame:
    """Drop table references: rows whose `column_name` is an entity type in the same workspace."""
    entity_types = entities.select(
        *WORKSPACE_KEY, col("entity_type").alias("column_name")
    ).distinct()
    return join_dimension(
        values, entity_types, [*WORKSPACE_KEY, "column_name"], "left_anti"
    )


def workspace_attributes(workspaces: DataFrame) -> DataFrame:
    """Return every workspace attribute with its type, string value and JSON representation."""
    value = col("value")
    string_value = json.string_value(value)
    is_bucket_path = is_storage_path(string_value) & ~col("column_name").isin(
        *NON_PATH_KEYS
    )
    return explode_attributes(workspaces, *WORKSPACE_KEY, exact_numbers=True).select(
        *WORKSPACE_KEY,
        "column_name",
        json.json_type(col("value_json")).alias("value_type"),
        string_value.alias("string_value"),
        "value_json",
        coalesce(is_bucket_path, lit(False)).alias("is_bucket_path"),
    )


def unreadable_workspaces(workspaces: DataFrame) -> DataFrame:
    """Return the workspaces whose non-null `attributes` can't be parsed as a JSON object."""
    parsed = json.with_json_fields(workspaces.where(isnotnull("attributes")))
    return parsed.where(isnull("fields")).select(
        *WORKSPACE_KEY, lit("unreadable").alias("problem")
    )


def find_value_errors(entities: DataFrame) -> DataFrame:
    """Find unparseable entity values, which may contain path references that cleanup would miss.

    `problem` is `unreadable` for attributes that are not a JSON object, and `unknown_items_type`
    for a tagged list with an unrecognized `itemsType`.
    """
    items_type = json.field(col("value"), "itemsType")
    is_known_type = coalesce(
        items_type.cast("string").isin(VALUE_LIST, ENTITY_LIST), lit(False)
    )
    error_type = when(col("unreadable"), "unreadable").otherwise("unknown_items_type")
    errors = (
        json.with_json_fields(entities.where(isnotnull("attributes")))
        .withColumn("unreadable", col("fields").isNull())
        .select(
            *ENTITY_KEY,
            "unreadable",
            explode_outer("fields").alias("column_name", "value"),
        )
        .where(col("unreadable") | (items_type.isNotNull() & ~is_known_type))
        .select(
            *ENTITY_KEY,
            "column_name",
            error_type.alias("problem"),
            json.string_value(items_type).alias("items_type"),
        )
        .distinct()
    )
    return drop_link_columns(errors, entities).select(*errors.columns)


def flatten_list_values(entities: DataFrame) -> DataFrame:
    """Flatten every list value to its leaves in source order, treating objects as leaves.

    Running bracket counts give each token's depth, so a single pass handles arbitrary
    nesting. Each window partition covers one attribute of one entity.
    """
    values = explode_attributes(
        entities.where(col("attributes").contains("[")).dropDuplicates(ENTITY_KEY),
        *ENTITY_KEY,
    )
    has_elements = try_variant_get("value", "$[0]", "variant").isNotNull()
    list_tokens = posexplode(when(has_elements, json.tokenize_json(col("value_json"))))
    token = col("token")
    window = (
        Window.partitionBy(*ENTITY_KEY, "column_name")
        .orderBy("position")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )

    def nesting_depth(opening: str, closing: str) -> Column:
        return F.sum(
            (token == opening).cast("int") - (token == closing).cast("int")
        ).over(window)

    outside_objects = col("open_objects") == (token == "{").cast("int")
    return (
        values.select(
            *ENTITY_KEY, "column_name", list_tokens.alias("position", "token")
        )
        .withColumns(
            {"depth": nesting_depth("[", "]"), "open_objects": nesting_depth("{", "}")}
        )
        .where(outside_objects & ~token.isin("[", "]", "}"))
        .select(
            *ENTITY_KEY,
            "column_name",
            row_number().over(window).alias("leaf_no"),
            col("depth").cast("int"),
            json.json_type(token).alias("leaf_type"),
            when(token.startswith('"'), parse_json(token).cast("string")).alias(
                "string_value"
            ),
        )
    )


def type_catalogue(entities: DataFrame) -> DataFrame:
    """Return the row and column counts of every data-model table."""
    return (
        json.with_json_fields(entities)
        .select(*ENTITY_KEY, map_keys("fields").alias("keys"))
        .distinct()
        .select(*ENTITY_TABLE_KEY, posexplode_outer("keys").alias("position", "key"))
        .groupBy(*ENTITY_TABLE_KEY, "key")
        .agg(count_if(coalesce("position", lit(0)) == 0).alias("n_first"))
        .groupBy(*ENTITY_TABLE_KEY)
        .agg(
            F.sum("n_first").alias("n_entities"),
            total("n_first", col("key").isNull()).alias("n_without_attributes"),
            count("key").alias("n_columns"),
        )
        .withColumn("is_set_type", is_set_type("entity_type"))
    )
