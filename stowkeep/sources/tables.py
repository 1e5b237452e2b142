"""Read the input tables in a data directory."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from stowkeep.sinks import filesystem
from stowkeep.sinks.stored_table import PARTS_GLOB, StoredTable
from stowkeep.sources.schemas import (
    HTTP_OK,
    MERGE_KEYS,
    REFRESH_SCHEMAS,
    SCHEMAS,
    WORKSPACE_KEY,
)


class Tables:
    """Exposes each table in `SCHEMAS` as an attribute, read from `<data_dir>/<table>.parquet`.

    A `StoredTable` of the same name in the data directory takes precedence.
    Refreshed usage and location responses are merged with the landed polls and lookups on read.
    If `workspaces` is given, each as `namespace/name`, workspace-scoped tables are
    restricted to those workspaces by filters pushed down to the Parquet scan.
    """

    workspaces: DataFrame
    bucket_location: DataFrame
    bucket_usage: DataFrame
    entities: DataFrame
    submissions: DataFrame
    bucket_objects: DataFrame
    copy_log: DataFrame
    agenda: DataFrame
    table_manifest: DataFrame
    entity_exports: DataFrame
    path_lists: DataFrame
    fleet_config: DataFrame
    object_contents: DataFrame

    def __init__(
        self, spark: SparkSession, data_dir: str, workspaces: Sequence[str] = ()
    ):
        self.spark = spark
        self._data_dir = str(data_dir).rstrip("/")
        self._chosen = [parse_workspace(workspace) for workspace in workspaces]

    def __getattr__(self, table: str) -> DataFrame:
        """Load a table lazily and memoize it, so that a job lists its files only once."""
        if table not in SCHEMAS:
            raise AttributeError(f"no input table is called {table}")
        df = self._read(table)
        if self._chosen and table == "bucket_objects":
            buckets = self.workspaces.select("bucket").take(len(self._chosen))
            df = df.where(col("bucket").isin([bucket for (bucket,) in buckets]))
        elif self._chosen and set(WORKSPACE_KEY) <= set(df.columns):
            df = df.where(reduce(or_, (is_workspace(*key) for key in self._chosen)))
        setattr(self, table, df)
        return df

    def logs(self, names: Sequence[str] = ()) -> DataFrame:
        """Return copy log rows, optionally filtered by log name."""
        return self.copy_log.where(_optional_isin("log_name", names))

    def list_lines(self, kind: str, names: Sequence[str] = ()) -> DataFrame:
        """Return path list lines of one kind (`size` or `remove`), optionally filtered by name."""
        return self.path_lists.where(
            (col("list_kind") == kind) & _optional_isin("list_name", names)
        )

    def stream(self, table: str, files_per_batch: int | None = None) -> DataFrame:
        """Read a table as a file stream, from either a single file or a growing directory."""
        reader = self.spark.readStream.schema(SCHEMAS[table])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Log lines are never deleted, and their streams deduplicate rows repeated by a snapshot.
        if (
            table == "copy_log"
            and get_stored_table(self.spark, self._data_dir, table).exists()
        ):
            return reader.parquet(f"{self._data_dir}/{table}/*/{PARTS_GLOB}")
        if not filesystem.exists(self.spark, f"{self._data_dir}/{table}.parquet"):
            raise FileNotFoundError(f"{self._data_dir} has no table {table}")
        # The file stream source accepts a single file only through a glob pattern.
        return reader.parquet(f"{self._data_dir}/{{{table}.parquet}}")

    def _read(self, table: str) -> DataFrame:
        if (
            table in MERGE_KEYS
            and (stored := get_stored_table(self.spark, self._data_dir, table)).exists()
        ):
            return stored.read().select(SCHEMAS[table].names)
        df = self.spark.read.schema(SCHEMAS[table]).parquet(
            f"{self._data_dir}/{table}.parquet"
        )
        kind = {"bucket_usage": "usage", "bucket_location": "location"}.get(table)
        if (
            not kind
            or not (
                responses := get_stored_table(self.spark, self._data_dir, kind)
            ).exists()
        ):
            return df
        if kind == "usage":
            poll_columns = {"polled_at": col("fetched_at"), "status_code": lit(HTTP_OK)}
            key = [*WORKSPACE_KEY, "polled_at"]
            updates = responses.read().withColumns(poll_columns)
        else:
            key = ["bucket"]
            updates = responses.read().join(self._read("workspaces"), WORKSPACE_KEY)
        return updates.select(df.columns).unionByName(
            df.join(updates, key, "left_anti")
        )


def get_stored_table(spark: SparkSession, base_dir: str, table: str) -> StoredTable:
    """Return the mergeable `StoredTable` at `<base_dir>/<table>` for a table in `MERGE_KEYS`."""
    return StoredTable(
        spark,
        f"{base_dir}/{table}",
        (SCHEMAS | REFRESH_SCHEMAS)[table],
        MERGE_KEYS[table],
    )


def parse_workspace(text: str) -> tuple[str, str]:
    """Split `namespace/name` at its first slash."""
    namespace, slash, name = text.partition("/")
    if not slash:
        raise ValueError(f"a workspace is written namespace/name, not {text!r}")
    return namespace, name


def is_workspace(namespace: str, name: str) -> Column:
    """Return a predicate matching rows that belong to the given workspace."""
    return (col("namespace") == namespace) & (col("name") == name)


def _optional_isin(column: str, values: Sequence[str]) -> Column:
    return col(column).isin(list(values)) if values else lit(True)
