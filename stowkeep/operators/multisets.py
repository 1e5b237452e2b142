"""Multiset operations: membership flags, deduplication and row replication."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, sequence

REPEAT_BLOCK_SIZE = 10_000


def with_membership(
    df: DataFrame, output_col: str, members: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Flag rows whose key appears at least once in `members`. Assumes `df` has no hot keys."""
    member_flags = members.select(*on).distinct().withColumn(output_col, lit(True))
    return df.join(member_flags, list(on), "left").withColumn(
        output_col, col(output_col).isNotNull()
    )


def deduplicate_within_batches(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the first row per key in each Arrow batch. Stateless and requires no shuffle."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed = pa.table(batch.select(keys)).append_column(
                "row", [range(len(batch))]
            )
            first_indices = indexed.group_by(keys, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return df.mapInArrow(deduplicate, df.schema)


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row `count_col` times. `df` is read twice, so it should be materialized.

    Very large counts are split into blocks and repartitioned across tasks to avoid skew.
    """
    count = col(count_col)
    block_starts = sequence(lit(0), count - 1, lit(REPEAT_BLOCK_SIZE))
    blocks = (
        df.where(count > REPEAT_BLOCK_SIZE)
        .withColumn("_start", explode(block_starts))
        .repartition(*df.columns, "_start")
        .withColumn(count_col, least(count - col("_start"), lit(REPEAT_BLOCK_SIZE)))
        .drop("_start")
    )
    return (
        df.where(count.between(1, REPEAT_BLOCK_SIZE))
        .unionByName(blocks)
        .withColumn("_copy", explode(sequence(lit(1), count)))
        .drop("_copy", count_col)
    )
