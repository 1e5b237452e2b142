"""Aggregations and lookups that range-partition long keys, such as paths, instead of hashing them.

Adjacent paths share long prefixes. Hash partitioning scatters them, so each is shuffled and stored
at nearly full length, whereas range partitioning keeps them together and they compress well.
AQE sees only the compressed size and would give a task far more rows than it can hold, so the
rows are counted first and the number of partitions is derived from the count.

Range partitioning can't split a single key, so the count also detects hot keys, which fall back
to hash partitioning. Inputs are read several times, so they should be materialized.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from math import ceil
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, when, xxhash64

from stowkeep.operators.joins import ColumnNames, look_up, bloom_prefilter

ROWS_PER_RANGE = 250_000
# Number of hash slots used to count keys, which bounds the data collected to the driver.
_NUM_SLOTS = 16_384


@dataclass(frozen=True)
class KeyRanges:
    """The number of range partitions needed for `keys`, and the hash slots too large to fit in one."""

    keys: Sequence[str]
    n_ranges: int
    hot_slots: Sequence[int]

    @classmethod
    def of(cls, df: DataFrame, *keys: str) -> Self:
        """Count rows and detect hot slots in a single pass that shuffles only partial counts."""
        hot_slots_agg = collect_list(when(col("count") > ROWS_PER_RANGE, col("slot")))
        slot_counts = df.groupBy(_slot(keys).alias("slot")).count()
        n_rows, hot_slots = slot_counts.agg(F.sum("count"), hot_slots_agg).first()
        return cls(keys, ceil((n_rows or 0) / ROWS_PER_RANGE), hot_slots)

    def is_hot(self) -> Column:
        """Return true for hot keys and for the few other keys that hash to the same slots."""
        return _slot(self.keys).isin(self.hot_slots) if self.hot_slots else lit(False)

    def cut(self, df: DataFrame) -> DataFrame:
        """Range-partition `df` by the keys."""
        if self.n_ranges <= 1:
            return df.repartitionByRange(*self.keys)
        cores = df.sparkSession.sparkContext.defaultParallelism
        return df.repartitionByRange(max(self.n_ranges, cores), *self.keys)

    def aggregate(self, df: DataFrame, *aggregates: Column) -> DataFrame:
        """Aggregate to one row per key, sorted within each partition."""
        non_hot = (
            self.cut(df.where(~self.is_hot())).groupBy(*self.keys).agg(*aggregates)
        )
        hot = df.where(self.is_hot()).groupBy(*self.keys).agg(*aggregates)
        return (non_hot.union(hot) if self.hot_slots else non_hot).sortWithinPartitions(
            *self.keys
        )


def sorted_distinct(df: DataFrame, *keys: str) -> DataFrame:
    """Return the distinct rows, globally sorted by `keys`."""
    ranges = KeyRanges.of(df, *keys)
    if ranges.hot_slots:
        df = df.where(~ranges.is_hot()).union(df.where(ranges.is_hot()).distinct())
    return ranges.cut(df).distinct().sortWithinPartitions(*keys)


def look_up_range_partitioned(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    spread: ColumnNames,
) -> DataFrame:
    """Like `look_up`, but with a single range shuffle. Key types must match on both sides."""
    value_cols = [column for column in table.columns if column not in keys]
    left_cols = [column for column in df.columns if column not in keys]
    candidates = bloom_prefilter(table.dropna(subset=list(keys)), df, keys)
    combined = df.withColumn("_offered", lit(False)).unionByName(
        candidates.withColumn("_offered", lit(True)), allowMissingColumns=True
    )
    ranges = KeyRanges.of(combined, *keys)
    is_hot = ranges.is_hot()
    key_window = Window.partitionBy(*keys)
    found = col("_found")
    lookup_values = {column: F.max(column).over(key_window) for column in value_cols}
    join_filter = {
        "left": lit(True),
        "inner": found,
        "left_semi": found,
        "left_anti": ~found,
    }[how]
    range_joined = (
        ranges.cut(combined.where(~is_hot))
        .withColumns({"_found": F.max("_offered").over(key_window), **lookup_values})
        .where(~col("_offered") & join_filter)
        .select(*keys, *left_cols, *(value_cols if how in ("left", "inner") else ()))
    )
    if not ranges.hot_slots:
        return range_joined
    hot_joined = look_up(
        df.where(is_hot), table.where(is_hot), keys, how, spread=spread
    )
    return range_joined.unionByName(hot_joined)


def _slot(keys: Sequence[str]) -> Column:
    return pmod(xxhash64(*keys), lit(_NUM_SLOTS))
