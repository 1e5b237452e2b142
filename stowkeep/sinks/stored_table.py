"""A keyed Parquet table that supports upserts and deletes."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, min_by, struct
from pyspark.sql.types import BooleanType, StructField, StructType

from stowkeep.operators.joins import fits_broadcast
from stowkeep.operators.ranges import look_up_range_partitioned
from stowkeep.sinks import filesystem
from stowkeep.sinks.files import read_tables
from stowkeep.sinks.versions import (
    list_complete_versions,
    get_current_version,
    new_version,
)

DELETED_COLUMN = "is_deleted"
# Each version contains one of these two subdirectories. PARTS_GLOB matches either.
SNAPSHOT, CHANGES = "snapshot", "changes"
PARTS_GLOB = f"{{{SNAPSHOT},{CHANGES}}}"
# Spark persists column metadata in Parquet, so the key columns can be recovered from the files.
_KEY_MARKER = "is_key"


@dataclass(frozen=True)
class StoredTable:
    """A merge-on-read table: a snapshot plus later change sets, each an atomic version.

    A merge writes only the changed rows, regardless of table size. Change sets hold full rows,
    so replaying a merge after a failure is idempotent. Once there are `max_change_sets` change
    sets, they are compacted into a new snapshot.
    """

    spark: SparkSession
    root: str
    schema: StructType
    key: Sequence[str]
    max_change_sets: int = 16

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> Self:
        """Open the table at `root`, using the schema and key of its latest version."""
        schema = spark.read.parquet(
            f"{get_current_version(spark, root)}/{PARTS_GLOB}"
        ).schema
        key_columns = [
            field.name for field in schema if field.metadata.get(_KEY_MARKER)
        ]
        data_fields = [field for field in schema if field.name != DELETED_COLUMN]
        return cls(spark, root, StructType(data_fields), key_columns)

    def exists(self) -> bool:
        return any(list_complete_versions(self.spark, self.root))

    def seed(self, df: DataFrame) -> None:
        """Initialize the table from `df`. Do nothing if it already exists."""
        if not self.exists():
            self.replace(df)

    def replace(self, df: DataFrame) -> None:
        """Overwrite the table with `df`, which must have unique keys."""
        self._write(df, SNAPSHOT)

    def merge(self, df: DataFrame, delete_where: Column | bool = False) -> None:
        """Upsert rows, or delete their keys if they match `delete_where`. Keys must be unique."""
        self._write(df, CHANGES, lit(delete_where).alias(DELETED_COLUMN))
        _, change_sets = self._live_parts()
        if len(change_sets) >= self.max_change_sets:
            self.replace(self.read())

    def read(self) -> DataFrame:
        """Return the current rows. Later merges don't affect the returned DataFrame."""
        snapshots, change_sets = self._live_parts()
        base_df = read_tables(self.spark, snapshots, self.schema)
        if not change_sets:
            return base_df
        changes_df = self._last_changes(change_sets)
        upserts_df = changes_df.where(~col(DELETED_COLUMN)).select(*self.schema.names)
        changed_keys_df = read_tables(self.spark, change_sets, self.schema).select(
            *self.key
        )
        if not snapshots or fits_broadcast(changed_keys_df):
            unchanged_df = base_df.join(changed_keys_df, list(self.key), "left_anti")
        else:
            unchanged_df = look_up_range_partitioned(
                base_df, changed_keys_df, self.key, "left_anti", spread=self.key
            )
        return upserts_df.unionByName(unchanged_df)

    def _write(self, df: DataFrame, subdir: str, *extra_columns: Column) -> None:
        columns = [
            col(name).alias(name, metadata={_KEY_MARKER: name in self.key})
            for name in self.schema.names
        ]
        with new_version(self.spark, self.root) as version_dir:
            df.select(*columns, *extra_columns).write.parquet(f"{version_dir}/{subdir}")

    def _live_parts(self) -> tuple[list[str], list[str]]:
        """Return the paths of the latest snapshot, if any, and later change sets, newest first."""
        change_sets = []
        for version_dir in list_complete_versions(self.spark, self.root):
            if filesystem.exists(self.spark, f"{version_dir}/{SNAPSHOT}"):
                return [f"{version_dir}/{SNAPSHOT}"], change_sets
            change_sets.append(f"{version_dir}/{CHANGES}")
        return [], change_sets

    def _last_changes(self, change_sets: list[str]) -> DataFrame:
        schema = StructType([*self.schema, StructField(DELETED_COLUMN, BooleanType())])
        change_dfs = [read_tables(self.spark, [path], schema) for path in change_sets]
        if len(change_dfs) == 1:
            return change_dfs[0]
        ranked_dfs = (
            df.withColumn("age", lit(age)) for age, df in enumerate(change_dfs)
        )
        latest = min_by(struct(*schema.names), "age").alias("row")
        return (
            reduce(DataFrame.unionByName, ranked_dfs)
            .groupBy(*self.key)
            .agg(latest)
            .select("row.*")
        )
