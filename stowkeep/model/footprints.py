"""Storage footprints and dangling file references of the data models."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    isnotnull,
    monotonically_increasing_id,
    octet_length,
    when,
)

from stowkeep.functions import json_values as json
from stowkeep.functions.measures import total
from stowkeep.inventory.objects import build_size_lookup
from stowkeep.model.paths import MODEL_COLUMN_KEY
from stowkeep.model.sharing import is_own_bucket, with_path_owner
from stowkeep.model.values import ENTITY_LIST, tagged_items, explode_attributes
from stowkeep.operators.graphs import shortest_distances
from stowkeep.operators.joins import join_large, look_up
from stowkeep.operators.ranges import sorted_distinct, look_up_range_partitioned
from stowkeep.session import side_by_side
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import ENTITY_KEY, WORKSPACE_KEY


def missing_paths(occurrences: DataFrame, listing: DataFrame) -> DataFrame:
    """Return referenced paths missing from the listing, with `n_mentions` per workspace."""
    path_counts = occurrences.groupBy(*WORKSPACE_KEY, "path").agg(
        count("*").alias("n_mentions")
    )
    existing_paths = listing.select("path")
    path_counts = materialize(path_counts, "zstd")
    return look_up_range_partitioned(
        path_counts, existing_paths, ["path"], "left_anti", spread=WORKSPACE_KEY
    )


def with_bucket_kind(missing: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Add `bucket_kind`, classifying each `missing_paths` row by bucket ownership."""
    bucket_kind = (
        when(col("owner_name").isNull(), "outside")
        .when(is_own_bucket(), "own")
        .otherwise("other_workspace")
    )
    return with_path_owner(missing, workspaces, "left").select(
        *WORKSPACE_KEY, "path", "bucket", bucket_kind.alias("bucket_kind"), "n_mentions"
    )


def column_footprints(mentions: DataFrame, listing: DataFrame) -> DataFrame:
    """Aggregate the files and bytes each column references, and the bytes exclusive to it."""
    column_paths = materialize(mentions.select(*MODEL_COLUMN_KEY, "path").distinct())
    column_counts = column_paths.groupBy("path").agg(count("*").alias("n_columns"))
    path_lookup = build_size_lookup(listing).unionByName(
        column_counts, allowMissingColumns=True
    )
    return (
        look_up(column_paths, path_lookup, "path", spread=MODEL_COLUMN_KEY)
        .groupBy(*MODEL_COLUMN_KEY)
        .agg(
            count("*").alias("n_paths"),
            count("is_stored").alias("n_existing"),
            total("size_bytes").alias("total_bytes"),
            total("size_bytes", col("n_columns") == 1).alias("exclusive_bytes"),
        )
    )


def set_footprints(
    entities: DataFrame, mentions: DataFrame, listing: DataFrame
) -> DataFrame:
    """Aggregate the entities and files reachable from each set entity.

    Entities and files get numeric surrogate keys first. This keeps names and paths out of the
    graph traversal and the set-file pairs, which far outnumber both sets and files.
    """
    keyed_entities = entities.select(
        _entity_key("entity_type", "entity").alias("key"), *ENTITY_KEY
    )
    entities_with_ids = _with_unique_id(sorted_distinct(keyed_entities, "key"), "node")
    nodes = entities_with_ids.select("key", "node")
    with side_by_side(entities.sparkSession) as submit:
        reachable_future = submit(_find_reachable_from_sets, entities, nodes)
        files = _referenced_files_by_node(mentions, listing, nodes)
    reachable = reachable_future.result()
    reach_stats = reachable.groupBy("root").agg(
        count("*").alias("n_reached"), F.max("distance").alias("max_depth")
    )

    sets = entities_with_ids.where(_is_set_type()).select(
        *ENTITY_KEY, col("node").alias("root")
    )
    members = reachable.select("root", "node").union(sets.select("root", "root"))
    file_stats = (
        join_large(members, files, "node", spread="root")
        .select("root", "file", "size_bytes")
        .distinct()
        .groupBy("root")
        .agg(count("*").alias("n_paths"), total("size_bytes").alias("total_bytes"))
    )
    return (
        sets.join(reach_stats, "root", "left")
        .join(file_stats, "root", "left")
        .drop("root")
        .fillna(0)
    )


def _with_unique_id(df: DataFrame, id_col: str) -> DataFrame:
    """Add a unique ID column and materialize the result so the IDs stay stable."""
    return materialize(df.withColumn(id_col, monotonically_increasing_id()))


def _referenced_files_by_node(
    mentions: DataFrame, listing: DataFrame, nodes: DataFrame
) -> DataFrame:
    """Return each entity's `node` ID with the `file` ID and size of every file it references."""
    entity_paths = mentions.where(isnotnull("entity")).withColumn(
        "key", _entity_key("table_name", "entity")
    )
    entity_paths = materialize(entity_paths.select("key", "path"), "zstd")
    node_paths = look_up_range_partitioned(
        entity_paths, nodes, ["key"], "inner", spread="path"
    )
    node_paths = materialize(node_paths.select("node", "path"), "zstd")
    file_ids = _with_unique_id(
        sorted_distinct(node_paths.select("path"), "path"), "file"
    )
    path_lookup = file_ids.unionByName(
        listing.select("path", "size_bytes"), allowMissingColumns=True
    )
    node_files = look_up_range_partitioned(
        node_paths, path_lookup, ["path"], spread="node"
    )
    return materialize(node_files.drop("path").distinct())


def _find_reachable_from_sets(entities: DataFrame, nodes: DataFrame) -> DataFrame:
    links = materialize(_build_reference_edges(entities), "zstd")
    links = look_up_range_partitioned(
        links, nodes, ["key"], "inner", spread="target_key"
    )
    links = materialize(links.drop("key"), "zstd")
    targets = nodes.toDF("target_key", "target")
    edges = look_up_range_partitioned(
        links, targets, ["target_key"], "inner", spread="node"
    )
    return shortest_distances(
        materialize(edges.select("node", "target", "from_root").distinct())
    )


def _is_set_type() -> Column:
    return col("entity_type").endswith("_set")


def _entity_key(entity_type: Column | str, entity: Column | str) -> Column:
    """Encode an entity's composite key as a string, appending part lengths to avoid collisions."""
    parts = *WORKSPACE_KEY, entity_type, entity
    return concat_ws(
        " ", *parts, *(octet_length(part).cast("string") for part in parts)
    )


def _build_reference_edges(entities: DataFrame) -> DataFrame:
    """Build an edge for each attribute value or entity-list item that references an entity."""
    value, link = col("value"), col("link")
    items = coalesce(tagged_items(value, ENTITY_LIST, "variant"), array())
    target_type = json.string_value(json.field(link, "entityType"))
    target_name = json.string_value(json.field(link, "entityName"))
    return (
        explode_attributes(entities, *ENTITY_KEY)
        .select(*ENTITY_KEY, explode(concat(array(value), items)).alias("link"))
        .where(target_type.isNotNull() & target_name.isNotNull())
        .select(
            _entity_key("entity_type", "entity").alias("key"),
            _entity_key(target_type, target_name).alias("target_key"),
            _is_set_type().alias("from_root"),
        )
    )
