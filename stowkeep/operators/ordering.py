"""Running aggregates, ranks and top-k that avoid sorting an entire group in a single task."""

from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    dense_rank,
    lit,
    size,
    when,
)

from stowkeep.functions.constants import typed_literal
from stowkeep.operators.joins import salt_column
from stowkeep.sinks.scratch import materialize

RANK_RANGES = 128


def with_running_aggregate(
    df: DataFrame,
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
    *,
    group: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
) -> DataFrame:
    """Add the running sum, minimum or maximum of `value` within each group.

    `block` splits a group into task-sized blocks and must be non-decreasing in `order`.
    The group-wide window processes only one aggregate per block. The aggregate of all preceding
    blocks is then prepended to each block as a carry-in row, which avoids a join.
    """
    data_rows = df.withColumns(
        {"_block": block, output_col: value, "_is_data": lit(True)}
    )
    preceding_blocks = (
        Window.partitionBy(*group)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_in_rows = (
        data_rows.groupBy(*group, "_block")
        .agg(agg_func(output_col).alias(output_col))
        .withColumn(output_col, agg_func(output_col).over(preceding_blocks))
        .where(col(output_col).isNotNull())
        .withColumn("_is_data", lit(False))
    )
    block_window = (
        Window.partitionBy(*group, "_block")
        .orderBy("_is_data", *order)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        data_rows.unionByName(carry_in_rows, allowMissingColumns=True)
        .withColumn(output_col, agg_func(output_col).over(block_window))
        .where("_is_data")
        .drop("_block", "_is_data")
    )


def with_rank(df: DataFrame, output_col: str, order_col: str) -> DataFrame:
    """Add the global rank by `order_col` descending, nulls last. Ties share a rank and leave gaps.

    Values are split into ranges at quantile boundaries. Each range is ranked independently and
    offset by the row count of the higher ranges. Each boundary value gets its own range. Every
    frequent value is a boundary, and since its rows all tie, they can be salted across tasks.
    """
    df = materialize(df.withColumn("_value", coalesce(order_col, lit(float("-inf")))))
    value = col("_value")
    probabilities = [step / RANK_RANGES for step in range(RANK_RANGES + 1)]
    quantiles = sorted(
        set(df.approxQuantile("_value", probabilities, 0.1 / RANK_RANGES))
    )
    boundaries = typed_literal(quantiles, "array<double>")
    is_boundary = array_contains(boundaries, value)
    n_boundaries_above = size(F.filter(boundaries, lambda boundary: boundary > value))
    binned = df.withColumn("_range", 2 * n_boundaries_above + is_boundary.cast("int"))

    n_ranges = 2 * len(quantiles) + 1
    range_counts = dict(binned.groupBy("_range").count().take(n_ranges))
    offsets = list(
        accumulate((range_counts.get(n, 0) for n in range(n_ranges)), initial=0)
    )
    window = Window.partitionBy(
        "_range", when(is_boundary, salt_column(*df.columns))
    ).orderBy(value.desc())
    rank = typed_literal(offsets, "array<bigint>")[col("_range")] + F.rank().over(
        window
    )
    return binned.withColumn(output_col, rank).drop("_value", "_range")


def top_k_per_group(
    df: DataFrame,
    output_col: str,
    k: int,
    *,
    group: Sequence[str],
    order: Sequence[Column | str],
) -> DataFrame:
    """Return the top `k` distinct rows per group, ranked from 1. Only identical rows may tie.

    A first pass takes the top `k` per group and salt, so the final pass sees at most `k` rows per
    salt for each group. Spark also pushes the limit into each task before the first shuffle,
    so only a small fraction of the rows is shuffled.
    """

    def select_top_k(candidates: DataFrame, *keys: Column | str) -> DataFrame:
        rank = dense_rank().over(Window.partitionBy(*keys).orderBy(*order))
        return candidates.withColumn(output_col, rank).where(col(output_col) <= k)

    partial_top_k = select_top_k(df, *group, salt_column(*df.columns))
    return select_top_k(partial_top_k.drop(output_col).distinct(), *group)
