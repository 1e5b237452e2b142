"""Safety checks to run before an irreversible deletion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, when

from stowkeep.cleanup.rules import NOMINATED, OBJECT_KEY, CleanupRules
from stowkeep.functions.measures import object_totals, total
from stowkeep.functions.paths import is_log
from stowkeep.inventory.objects import build_size_lookup
from stowkeep.model.sharing import OWNER, is_own_bucket, with_path_owner
from stowkeep.model.values import find_value_errors
from stowkeep.operators.joins import look_up
from stowkeep.operators.multisets import with_membership
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY

# A submission in one of these states will write no more files.
TERMINAL_STATES = ("Done", "Failed", "Aborted")


def find_blocked_workspaces(submissions: DataFrame, entities: DataFrame) -> DataFrame:
    """Return the workspaces that are unsafe to clean up, with one row per workspace and `reason`.

    A running submission has outputs that no data model references yet, and a value that can't
    be parsed may reference any file.
    """
    running = submissions.where(~col("status").isin(*TERMINAL_STATES))
    return (
        running.select(*WORKSPACE_KEY, lit("submission_running").alias("reason"))
        .union(find_value_errors(entities).select(*WORKSPACE_KEY, "problem"))
        .distinct()
    )


def find_cross_workspace_conflicts(
    occurrences: DataFrame,
    workspaces: DataFrame,
    listing: DataFrame,
    rules: CleanupRules,
) -> DataFrame:
    """Return unprotected objects referenced only by other workspaces, with reference counts."""
    unprotected = occurrences.where(~is_log("path") & ~rules.keeps_type("path"))
    reference_counts = unprotected.groupBy(*OBJECT_KEY).agg(
        count("*").alias("n_mentions")
    )
    external = materialize(
        with_path_owner(reference_counts, workspaces)
        .groupBy(*OWNER, "path")
        .agg(
            count("*").alias("n_workspaces"),
            F.sum("n_mentions").alias("n_mentions"),
            bool_or(is_own_bucket()).alias("owner_uses_it"),
        )
        .where(~col("owner_uses_it"))
        .withColumnsRenamed(dict(zip(OWNER, WORKSPACE_KEY)))
    )
    return look_up(
        external, build_size_lookup(listing), "path", "inner", spread="path"
    ).select("path", *WORKSPACE_KEY, "size_bytes", "n_workspaces", "n_mentions")


def compare_with_nominations(
    list_lines: DataFrame, flagged: DataFrame, workspaces: DataFrame
) -> DataFrame:
    """Summarize the overlap between manually listed and rule-nominated objects per workspace.

    `chosen_by` is `both`, `hand` or `rules`. Objects marked `hand` would be kept by the rules.
    """
    by_hand = col("is_listed")
    by_rules = col(NOMINATED)
    chosen_by = (
        when(by_hand & by_rules, "both").when(by_hand, "hand").otherwise("rules")
    )
    return (
        with_membership(flagged, "is_listed", list_lines, ["path"])
        .where(by_hand | by_rules)
        .groupBy("bucket", chosen_by.alias("chosen_by"))
        .agg(*object_totals())
        .join(workspaces, "bucket")
        .select(*WORKSPACE_KEY, "chosen_by", "n_objects", "total_bytes")
    )


def audit_removal_lists(
    lines: DataFrame, listing: DataFrame, references: DataFrame
) -> DataFrame:
    """Count the paths in each removal list that exist, and how many of those are still in use."""
    entries = lines.groupBy("list_name", "path").agg(count("*").alias("n_lines"))
    referenced = references.select("path", lit(True).alias("is_mentioned"))
    path_lookup = build_size_lookup(listing).unionByName(
        referenced, allowMissingColumns=True
    )
    in_use = col("is_stored") & col("is_mentioned")
    return (
        look_up(entries, path_lookup, "path", spread="list_name")
        .groupBy("list_name")
        .agg(
            F.sum("n_lines").alias("n_lines"),
            count("path").alias("n_paths"),
            count("is_stored").alias("n_existing"),
            (count("path") - count("is_stored")).alias("n_missing"),
            total("size_bytes").alias("bytes_existing"),
            count_if(in_use).alias("n_in_use"),
            total("size_bytes", in_use).alias("bytes_in_use"),
        )
    )
