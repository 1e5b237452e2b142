"""Fleet cost report, cost breakdowns and lookup failure counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    explode,
    explode_outer,
    grouping,
    lit,
    when,
)

from stowkeep.fleet.tags import tags_in_vocabulary
from stowkeep.functions.constants import typed_literal
from stowkeep.functions.measures import total
from stowkeep.operators.ordering import with_rank
from stowkeep.sources.schemas import HTTP_SUCCESS_CODES, WORKSPACE_KEY

REPORT_COLUMNS = [
    *WORKSPACE_KEY,
    "bucket",
    "location_type",
    "location",
    "location_request_successful",
    "storage_bytes",
    "storage_gib",
    "storage_tib",
    "cost_per_month",
    "cost_rank",
    "last_modified",
    "created_by",
]


def build_ranked_report(costs_df: DataFrame) -> DataFrame:
    """Return `REPORT_COLUMNS` and `tags`, ranking workspaces by descending cost with nulls last."""
    unranked_df = costs_df.select(
        *(c for c in REPORT_COLUMNS if c != "cost_rank"), "tags"
    )
    return with_rank(unranked_df, "cost_rank", "cost_per_month").select(
        *REPORT_COLUMNS, "tags"
    )


def roll_up_costs(costs_df: DataFrame) -> DataFrame:
    """Aggregate costs per creator within a namespace, per namespace, and overall.

    The `level` column identifies the aggregation level of each row.
    """
    aggregates = [
        count("*").alias("n_workspaces"),
        count_if(col("storage_bytes").isNull()).alias("n_unknown"),
        *_cost_aggregates(),
    ]
    level = (
        when(grouping("created_by") == 0, "creator")
        .otherwise("namespace")
        .alias("level")
    )
    group_cols = ["namespace", "created_by"]
    subtotals_df = costs_df.groupingSets([group_cols, group_cols[:1]], *group_cols).agg(
        level, *aggregates
    )
    # Unlike a grouping set, a global aggregate returns a row even for empty input.
    grand_total_df = costs_df.agg(lit("all").alias("level"), *aggregates)
    rollup_df = subtotals_df.unionByName(grand_total_df, allowMissingColumns=True)
    return rollup_df.select("level", *rollup_df.drop("level").columns)


def aggregate_cost_by_tag(costs_df: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    """Aggregate costs for every vocabulary tag, grouping workspaces with none under a null tag."""
    tagged_df = costs_df.withColumn(
        "tag", explode_outer(tags_in_vocabulary(vocabulary))
    )
    all_tags_df = costs_df.sparkSession.range(1, numPartitions=1).select(
        explode(typed_literal([*vocabulary, None], "array<string>")).alias("tag")
    )
    return (
        tagged_df.unionByName(all_tags_df, allowMissingColumns=True)
        .groupBy("tag")
        .agg(count("bucket").alias("n_workspaces"), *_cost_aggregates())
    )


def count_lookup_failures(
    polls_df: DataFrame, exports_df: DataFrame, workspace_locations_df: DataFrame
) -> DataFrame:
    """Count failed usage polls, exports and location lookups per workspace and status code."""
    is_failure = ~col("status_code").isin(*HTTP_SUCCESS_CODES)
    usage_failures_df = (
        polls_df.where(is_failure).distinct().withColumn("lookup", lit("usage"))
    )
    export_failures_df = exports_df.where(is_failure).withColumn(
        "lookup", lit("export")
    )
    location_failures_df = workspace_locations_df.where(
        col("location_request_successful") == 0
    ).select(*WORKSPACE_KEY, lit("location").alias("lookup"))
    return (
        usage_failures_df.unionByName(export_failures_df, allowMissingColumns=True)
        .unionByName(location_failures_df, allowMissingColumns=True)
        .groupBy("lookup", *WORKSPACE_KEY, "status_code")
        .agg(count("*").alias("n_failures"), F.max("polled_at").alias("last_failed_at"))
    )


def _cost_aggregates() -> list[Column]:
    return [
        total(measure).alias(measure) for measure in ("storage_bytes", "cost_per_month")
    ]
