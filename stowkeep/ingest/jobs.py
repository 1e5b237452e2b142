"""Ingestion jobs, which read a folder of raw files rather than a data folder.

`land_tables` builds a complete data folder. Each `load_` job updates one table incrementally.
Pass a data folder as `output` to have all other jobs read the updated table from then on.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, coalesce, col, concat_ws, lit, map_keys

from stowkeep.functions.json_values import with_json_fields
from stowkeep.functions.paths import base_name
from stowkeep.ingest.landing import READERS
from stowkeep.ingest.refresh import merge_responses, fetch_times
from stowkeep.session import side_by_side
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import write_table
from stowkeep.sinks.stored_table import StoredTable
from stowkeep.sinks.versions import new_version, resolve_output_root, publish_table
from stowkeep.sources.folders import list_files
from stowkeep.sources.payloads import RESPONSE_SPECS, read_responses
from stowkeep.sources.schemas import ENTITY_KEY, REFRESH_SCHEMAS, SCHEMAS, WORKSPACE_KEY
from stowkeep.sources.tables import get_stored_table

# Success markers, checksums and temporary files written by Spark, Hadoop and this library.
_MARKER_FILE_PATTERN = r"(?s)\A(_SUCCESS|_COMPLETE|\..*\.crc|\.[0-9a-f]{32}\.draft)\z"


def land_tables(
    spark: SparkSession, landing_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a data folder from a folder of raw files and return row counts per table.

    The data folder is written as a new version under `output`, with rejected records in its
    `quarantine` subfolder. Tables with no entry in the landing folder are skipped.
    """
    counts = []
    with new_version(spark, output) as version_dir:
        for table in sorted(
            READERS.keys() & filesystem.list_child_names(spark, landing_dir)
        ):
            valid_df, rejected_df = READERS[table](spark, f"{landing_dir}/{table}")
            columns = (SCHEMAS | REFRESH_SCHEMAS)[table].names
            valid_df = write_table(
                valid_df.select(columns), f"{version_dir}/{table}.parquet"
            )
            quarantine_path = f"{version_dir}/quarantine/{table}"
            n_rejected = (
                0
                if rejected_df is None
                else write_table(rejected_df, quarantine_path).count()
            )
            counts.append((table, valid_df.count(), n_rejected))
    return spark.createDataFrame(
        counts, "table_name string, n_rows bigint, n_rejected bigint"
    )


def load_copy_logs(
    spark: SparkSession, log_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load a folder of CSV copy logs into a typed table, quarantining malformed records.

    Lines are upserted into `<output>/copy_log` by log and line number, so reloading the logs
    adds only newly appended lines. Malformed records go to `<output>/quarantine`.
    """
    return _load_table(spark, "copy_log", log_dir, output)


def load_workspaces(
    spark: SparkSession, payload_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load JSON workspace list responses into a refreshable table.

    Records are upserted into `<output>/workspaces` by namespace and name, unless the stored
    record was modified later. Records missing a key or bucket go to `<output>/quarantine`.
    Returns the table with tag and attribute counts.
    """
    workspaces_df = _load_table(spark, "workspaces", payload_dir, output)
    return with_json_fields(workspaces_df).select(
        *WORKSPACE_KEY,
        "bucket",
        "access_level",
        "last_modified",
        "created_by",
        array_size("tags").alias("n_tags"),
        _n_attributes(),
    )


def load_entities(
    spark: SparkSession, payload_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load JSON workspace entity responses into a refreshable table.

    Delegates to `load_answers` and returns the table with attribute counts.
    """
    entities_df = load_answers(spark, payload_dir, kind="entities", output=output)
    return with_json_fields(entities_df).select(*ENTITY_KEY, _n_attributes())


def load_answers(
    spark: SparkSession,
    payload_dir: str,
    *,
    kind: Literal["entities", "submissions", "usage", "location"],
    output: str | None = None,
) -> DataFrame:
    """Refresh one table from per-workspace JSON responses, which may arrive out of order.

    `<output>/<kind>` holds only the rows from each workspace's latest valid response, and
    `<output>/fetch_times` records when it was fetched. Failed, truncated and malformed responses
    go to `<output>/quarantine` with the rejection reason. Returns the refreshed table.
    """
    root = resolve_output_root(spark, output)
    responses = read_responses(spark, payload_dir, RESPONSE_SPECS[kind])
    target_table = _get_or_seed_table(spark, root, kind)
    fetch_times_table = fetch_times(spark, root, kind)
    if target_table.exists():
        fetch_times_table.seed(
            target_table.read()
            .groupBy(WORKSPACE_KEY)
            .agg(F.max("fetched_at").alias("fetched_at"))
        )
    with side_by_side(spark) as submit:
        submit(
            publish_table, responses.rejected, f"{root}/quarantine/{kind}", "rejected"
        )
        merge_responses(responses, target_table, fetch_times_table)
    return target_table.read()


def list_folder_tree(
    spark: SparkSession, root: str, *, output: str | None = None
) -> DataFrame:
    """Recursively list a folder into an inventory of paths and sizes, excluding marker files.

    Writes the `inventory` table.
    """
    if not filesystem.exists(spark, root):
        raise FileNotFoundError(f"there is no folder {root}")
    root_col = lit(filesystem.qualify_path(spark, root).rstrip("/")).alias("root")
    files_df = list_files(spark.range(1, numPartitions=1).select(root_col))
    inventory_df = files_df.where(
        ~base_name("relative_path").rlike(_MARKER_FILE_PATTERN)
    ).select(
        concat_ws("/", "root", "relative_path").alias("path"),
        *files_df.drop("root").columns,
    )
    return publish_table(inventory_df, output, "inventory")


def _n_attributes() -> Column:
    return coalesce(array_size(map_keys("fields")), lit(0)).alias("n_attributes")


def _get_or_seed_table(spark: SparkSession, root: str, table: str) -> StoredTable:
    """Return the stored table, seeding it from the landed table if `root` is a data folder."""
    stored_table = get_stored_table(spark, root, table)
    landed_path = f"{root}/{table}.parquet"
    if filesystem.exists(spark, landed_path):
        stored_table.seed(
            spark.read.schema(stored_table.schema).parquet(landed_path).distinct()
        )
    return stored_table


def _load_table(
    spark: SparkSession, table: str, source_dir: str, output: str | None
) -> DataFrame:
    root = resolve_output_root(spark, output)
    updates_df, rejected_df = READERS[table](spark, source_dir)
    target_table = _get_or_seed_table(spark, root, table)
    updates_df = updates_df.select(*target_table.schema.names)
    if target_table.exists():
        updates_df = updates_df.subtract(target_table.read())
        if table == "workspaces":
            updates_df = _drop_stale_workspaces(updates_df, target_table.read())
    with side_by_side(spark) as submit:
        submit(publish_table, rejected_df, f"{root}/quarantine/{table}", "rejected")
        submit(target_table.merge, updates_df)
    return target_table.read()


def _drop_stale_workspaces(updates_df: DataFrame, stored_df: DataFrame) -> DataFrame:
    stored_times_df = stored_df.select(
        *WORKSPACE_KEY, col("last_modified").alias("known")
    )
    is_stale = coalesce("last_modified", lit("")) < coalesce("known", lit(""))
    return updates_df.join(stored_times_df, WORKSPACE_KEY, "left").where(~is_stale)
