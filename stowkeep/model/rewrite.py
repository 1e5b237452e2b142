"""Rewrite data-model paths to their new locations after a bucket move."""

import json
import re
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    concat,
    count,
    isnull,
    length,
    lit,
    struct,
    substr,
)

from stowkeep.functions.json_values import STRING_TOKEN
from stowkeep.functions.paths import storage_path
from stowkeep.model.paths import MODEL_CELL_KEY
from stowkeep.operators.multisets import repeat_rows
from stowkeep.operators.prefixes import join_on_folder_prefix
from stowkeep.session import side_by_side
from stowkeep.sinks.files import write_table
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import ENTITY_KEY, WORKSPACE_KEY
from stowkeep.workers import Rows, map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

Layout = Literal["nested", "mirror"]

_KEY_STRING_OR_BRACKET = re.compile(
    rf"(?P<string>{STRING_TOKEN})(?P<colon>\s*:)?|[\[\]{{}}]"
)


def destinations_by_source(pairs: DataFrame) -> DataFrame:
    """Return the destination count and minimum destination per source, given distinct pairs."""
    return pairs.groupBy("source_bucket").agg(
        count("*").alias("n_destinations"),
        F.min("destination_bucket").alias("destination_bucket"),
    )


def moving_pairs(pairs: DataFrame) -> DataFrame:
    """Return the pairs whose source has exactly one destination, excluding self-mappings."""
    buckets_differ = col("source_bucket") != col("destination_bucket")
    return destinations_by_source(pairs).where(
        (col("n_destinations") == 1) & buckets_differ
    )


def moved_paths(occurrences: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return one row per path occurrence under a moved source, using the longest prefix match.

    Adds the source prefix as `folder`, and its replacements as `nested_folder` and `mirror_folder`.
    """
    mappings = _build_folder_mappings(pairs)
    matches = join_on_folder_prefix(occurrences, mappings)
    longest_prefix = F.max(struct(*mappings.columns, "count")).alias("move")
    match_counts = matches.groupBy(matches.columns).count()
    best_matches = match_counts.groupBy(occurrences.columns).agg(longest_prefix)
    return repeat_rows(
        materialize(best_matches.select(*occurrences.columns, "move.*")), "count"
    )


def overlapping_sources(pairs: DataFrame) -> DataFrame:
    """Return every pair of moved source folders where `inner` is nested under `outer`."""
    folders = _build_folder_mappings(pairs).select("folder")
    nested = join_on_folder_prefix(folders.toDF("path"), folders).where(
        col("path") != col("folder")
    )
    return nested.select(col("path").alias("inner"), col("folder").alias("outer"))


def path_changes(moved: DataFrame) -> DataFrame:
    """Return the old path and the new path in each layout for every row of `moved_paths`."""
    relative_path = substr("path", length("folder") + 1)
    return moved.select(
        *MODEL_CELL_KEY,
        col("path").alias("old_path"),
        concat("nested_folder", relative_path).alias("nested_path"),
        concat("mirror_folder", relative_path).alias("mirror_path"),
    )


def write_rewritten(
    entities: DataFrame, workspaces: DataFrame, edits: DataFrame, folder: str
) -> None:
    """Write both tables, replacing `old_path` with `new_path` in the cells listed in `edits`."""
    entity_edits = edits.dropna(subset="entity").withColumnRenamed(
        "table_name", "entity_type"
    )
    tables = {
        "entities": _rewrite_attributes(
            entities.dropDuplicates(ENTITY_KEY), entity_edits, ENTITY_KEY
        ),
        "workspaces": _rewrite_attributes(
            workspaces, edits.where(isnull("entity")), WORKSPACE_KEY
        ),
    }
    with side_by_side(edits.sparkSession) as submit:
        for name, df in tables.items():
            submit(write_table, df, f"{folder}/{name}.parquet")


def replace_paths(attributes: str, edits: dict[tuple[str, str], str]) -> str:
    """Replace paths in a valid JSON object. `edits` maps (top-level key, old path) to new path.

    Only strings recognized as paths are replaced. All other text is copied verbatim,
    preserving key order, whitespace and number formatting.
    """
    parts, offset = [], 0
    # JSON path of the current token: a key for each open object, None for each open list.
    key_stack: list[str | None] = []
    for match in _KEY_STRING_OR_BRACKET.finditer(attributes):
        if match[0] in "[{":
            key_stack.append(None)
        elif match[0] in "]}":
            key_stack.pop()
        elif match["colon"]:
            key_stack[-1] = json.loads(match["string"])
        elif (new_path := edits.get((key_stack[0], json.loads(match[0])))) and (
            set(key_stack[1:]) <= {None} or key_stack[1:] == ["items", None]
        ):
            parts += attributes[offset : match.start()], json.dumps(new_path)
            offset = match.end()
    return "".join(parts) + attributes[offset:]


def _build_folder_mappings(pairs: DataFrame) -> DataFrame:
    source = col("source_bucket")
    destination = col("destination_bucket")
    empty_segment = lit("")
    return moving_pairs(pairs).select(
        storage_path(source, empty_segment).alias("folder"),
        storage_path(destination, source, empty_segment).alias("nested_folder"),
        storage_path(destination, empty_segment).alias("mirror_folder"),
    )


def _rewrite_attributes(
    rows: DataFrame, edits: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Apply path edits to `attributes`, sending only the affected rows to Python workers.

    The number of edits collected for a row is bounded by the number of paths it contains.
    """
    edit = array("column_name", "old_path", "new_path")
    affected = rows.join(
        edits.groupBy(*key_cols).agg(collect_set(edit).alias("edits")), key_cols
    )
    rewritten = map_partitions(
        affected, _apply_path_edits, rows.schema.toNullable().toDDL()
    )
    return rewritten.unionByName(
        rows.join(edits.select(*key_cols).distinct(), key_cols, "left_anti")
    )


def _apply_path_edits(rows: Rows) -> Rows:
    for row in rows:
        edits = {(key, old_path): new_path for key, old_path, new_path in row["edits"]}
        yield row | {"attributes": replace_paths(row["attributes"], edits)}
