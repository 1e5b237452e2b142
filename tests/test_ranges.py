"""Compare range-partitioned aggregations and lookups with native Spark, with and without skew."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif, when

from stowkeep.operators import ranges
from stowkeep.operators.ranges import (
    KeyRanges,
    sorted_distinct,
    look_up_range_partitioned,
)
from tests.compare import normalize_rows


@pytest.fixture(params=["one range", "hot key"])
def rows(request, spark, monkeypatch):
    """Return a skewed DataFrame where 75% of rows have key 0 and a few have a null key."""
    if request.param == "hot key":
        monkeypatch.setattr(ranges, "ROWS_PER_RANGE", 200)
    key = when(col("id") % 4 > 0, 0).when(col("id") > 8, col("id") % 97)
    return spark.range(2_000, numPartitions=2).withColumn("key", key)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_range_partitioned_lookup_matches_native_join(spark, rows, how):
    key = nullif(col("id") % 50, lit(7)).alias("key")
    lookup_df = spark.range(100, numPartitions=2).select(key, col("id").alias("value"))
    max_per_key_df = lookup_df.groupBy("key").agg(F.max("value").alias("value"))
    result_df = look_up_range_partitioned(rows, lookup_df, ["key"], how, spread="id")
    assert normalize_rows(result_df) == normalize_rows(
        rows.join(max_per_key_df, "key", how)
    )


def test_range_aggregation_matches_native_group_by(rows):
    totals_df = KeyRanges.of(rows, "key").aggregate(rows, F.sum("id"))
    assert normalize_rows(totals_df) == normalize_rows(
        rows.groupBy("key").agg(F.sum("id"))
    )


def test_sorted_distinct_deduplicates_and_sorts(rows):
    keys_df = sorted_distinct(rows.select("key"), "key")
    assert [key for (key,) in keys_df.collect()] == [None, *range(97)]


def test_only_keys_exceeding_rows_per_range_are_hot(rows):
    hot_keys_df = (
        rows.where(KeyRanges.of(rows, "key").is_hot()).select("key").distinct()
    )
    assert normalize_rows(hot_keys_df) == (
        [(0,)] if ranges.ROWS_PER_RANGE < 1_500 else []
    )
