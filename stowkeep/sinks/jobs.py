"""Jobs that inspect other jobs' outputs. Each takes a directory of numbered versions."""

from pyspark.sql import DataFrame, SparkSession

from stowkeep.sinks import filesystem
from stowkeep.sinks.stored_table import CHANGES, StoredTable
from stowkeep.sinks.versions import BATCH, list_all_versions, list_complete_versions


def stored_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read any table maintained by merges, such as the `table` of a running stream."""
    return StoredTable.open(spark, table_dir).read()


def obsolete_versions(spark: SparkSession, versions_dir: str) -> DataFrame:
    """List the directories of superseded versions, which are safe to delete.

    Change sets and micro-batches depend on earlier versions; any other version supersedes them.
    Versions after the latest complete one may still be in progress and are excluded.
    """
    active_dirs = []
    for version_dir in list_complete_versions(spark, versions_dir):
        active_dirs.append(version_dir)
        if not {CHANGES, BATCH} & set(filesystem.list_child_names(spark, version_dir)):
            break
    version_by_dir = {
        path: number for number, path in list_all_versions(spark, versions_dir)
    }
    latest = max((version_by_dir[path] for path in active_dirs), default=0)
    obsolete = [
        (path,)
        for path in version_by_dir.keys() - active_dirs
        if version_by_dir[path] < latest
    ]
    return spark.createDataFrame(sorted(obsolete), "path string")
