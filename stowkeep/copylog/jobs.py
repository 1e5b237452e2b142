"""Copy log jobs over a data folder. `logs` selects the logs to process and defaults to all."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stowkeep.copylog import audits, chains, lines, removals
from stowkeep.model.footprints import missing_paths
from stowkeep.model.paths import referenced_paths, path_occurrences
from stowkeep.session import side_by_side
from stowkeep.sinks.files import write_path_list, write_table
from stowkeep.sinks.sorted_text import fetch_lines, write_sorted
from stowkeep.sinks.versions import get_current_version, new_version, publish_table
from stowkeep.sources.tables import Tables


def copy_log_summary(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    logs: Sequence[str] = (),
) -> DataFrame:
    """Summarize each log: files and bytes attempted and transferred, and whether all succeeded.

    Writes the `summaries` table.
    """
    totals = lines.compute_log_totals(Tables(spark, data_dir).logs(logs))
    return publish_table(totals.drop("last_ended_at"), output, "summaries")


def copy_log_removal_list(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    logs: Sequence[str] = (),
) -> DataFrame:
    """List the source files that were copied successfully and may now be deleted.

    Writes `removal_lists` as evenly sized files, an `index` that `fetch_removal_list` uses to
    look up a list by log name, and the `lines` table, which maps each path to its log line.
    """
    sources = lines.get_copied_sources(Tables(spark, data_dir).logs(logs))
    with new_version(spark, output) as version_dir:
        sources = write_table(sources, f"{version_dir}/lines")
        lists_dir = f"{version_dir}/removal_lists"
        index = write_sorted(
            sources, lists_dir, key="log_name", order=["line_no"], line="path"
        )
        write_table(index, f"{version_dir}/index")
    return sources


def fetch_removal_list(spark: SparkSession, listed: str, *, log: str) -> DataFrame:
    """Fetch one log's removal list from the output of `copy_log_removal_list`."""
    version_dir = get_current_version(spark, listed)
    index = spark.read.parquet(f"{version_dir}/index")
    return fetch_lines(index, f"{version_dir}/removal_lists", log).toDF("path")


def copy_log_safe_removals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Find the copied sources that can be deleted without losing data or breaking references.

    Writes the headerless `removal_list`, and `verdicts` for all sources that still exist.
    """
    tables = Tables(spark, data_dir)
    references = referenced_paths(tables.workspaces, tables.entities)
    verdicts = removals.classify_sources(
        tables.copy_log, tables.bucket_objects, references
    )
    with new_version(spark, output) as version_dir:
        verdicts = write_table(verdicts, f"{version_dir}/verdicts")
        removable = verdicts.where(col("status") == removals.REMOVABLE)
        write_path_list(removable, f"{version_dir}/removal_list")
    return verdicts


def copy_verify_destination(
    spark: SparkSession, data_dir: str, *, logs: Sequence[str] = ()
) -> DataFrame:
    """Check every successful copy against the inventory by size and checksum."""
    tables = Tables(spark, data_dir)
    return audits.verify_destinations(tables.logs(logs), tables.bucket_objects)


def copy_error_breakdown(
    spark: SparkSession, data_dir: str, *, logs: Sequence[str] = ()
) -> DataFrame:
    """Group unsuccessful attempts by cause and count how many succeeded on retry."""
    return audits.summarize_errors(Tables(spark, data_dir).logs(logs))


def copy_fees_incurred(
    spark: SparkSession, data_dir: str, *, logs: Sequence[str] = ()
) -> DataFrame:
    """Compute the network and per-file fees incurred by each log's successful copies."""
    tables = Tables(spark, data_dir)
    return audits.compute_incurred_fees(tables.logs(logs), tables.bucket_location)


def copy_chain_resolve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copied file through later moves and restores to its final path."""
    tables = Tables(spark, data_dir)
    return chains.resolve_final_paths(tables.copy_log, tables.bucket_objects)


def missing_paths_traced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace missing files through the copy logs to help repair broken data model references."""
    tables = Tables(spark, data_dir)
    occurrences = path_occurrences(tables.workspaces, tables.entities)
    with side_by_side(spark) as submit:
        missing_future = submit(missing_paths, occurrences, tables.bucket_objects)
        final_paths = chains.resolve_final_paths(tables.copy_log, tables.bucket_objects)
    return chains.with_move_status(missing_future.result(), final_paths)
