"""Test operators against built-in Spark or brute-force results on data with one hot key."""

import random
from collections import Counter
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    expr,
    least,
    lit,
    md5,
    sign,
    spark_partition_id,
    when,
)

from stowkeep.operators import multisets
from stowkeep.operators.graphs import (
    connected_components,
    resolve_chain_roots,
    shortest_distances,
)
from stowkeep.operators.joins import (
    join_dimension,
    join_large,
    look_up,
    bloom_prefilter,
)
from stowkeep.operators.ordering import (
    top_k_per_group,
    with_rank,
    with_running_aggregate,
)
from stowkeep.operators.prefixes import join_on_folder_prefix
from stowkeep.session import overriding
from stowkeep.sinks.scratch import materialize
from tests.build import make_df
from tests.compare import in_order, get_query_plan, normalize_rows


def max_partition_fraction(df) -> float:
    """Return the fraction of rows in the largest partition."""
    row_counts = Counter(
        partition_id for (partition_id,) in df.select(spark_partition_id()).collect()
    )
    return max(row_counts.values()) / row_counts.total()


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where 75% of rows have key 0 and a few have a null key."""
    key = when(col("id") % 4 > 0, 0).when(col("id") > 8, col("id") % 97)
    return spark.range(4_000).withColumn("key", key)


@pytest.fixture
def table(spark):
    """Return a lookup table with two rows for each key from 0 to 49."""
    return spark.range(100).select(
        (col("id") % 50).alias("key"), col("id").alias("value")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_joins_match_builtin_join(skewed, table, how, either_join):
    for join in (join_dimension, join_large):
        joined_df = join(skewed, table, "key", how, spread="id")
        assert normalize_rows(joined_df) == normalize_rows(
            skewed.join(table, "key", how)
        )
    max_values_df = table.groupBy("key").agg(F.max("value").alias("value"))
    result_df = look_up(skewed, table, "key", how, spread="id")
    assert normalize_rows(result_df) == normalize_rows(
        skewed.join(max_values_df, "key", how)
    )


@pytest.mark.parametrize("join", [join_dimension, join_large, look_up])
def test_hot_key_is_distributed_across_partitions_without_aqe(
    spark, skewed, table, join, at_scale
):
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            max_partition_fraction(join(skewed, table, "key", "left", spread="id"))
            < 1 / 3
        )


def test_duplicate_rows_are_distributed_across_partitions(spark, table, at_scale):
    duplicates_df = spark.range(4_000, numPartitions=32).select(
        sign(col("id")).cast("bigint")
    )
    with overriding(spark, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = join_dimension(
            duplicates_df.toDF("key"), table, "key", spread="key"
        )
        assert max_partition_fraction(joined_df) < 1 / 2


def test_dimension_is_broadcast_based_on_measured_size(spark, skewed):
    hashes_df = spark.range(50_000).select(
        col("id").alias("key"), md5(col("id").cast("string"))
    )
    dimension_df = hashes_df.toDF("key", "value")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        small_join_df = join_dimension(
            skewed, dimension_df.where("key < 9"), "key", spread="id"
        )
        large_join_df = join_dimension(skewed, dimension_df, "key", spread="id")
        assert "Broadcast" in get_query_plan(small_join_df)
        assert "Broadcast" not in get_query_plan(large_join_df)


def test_bloom_prefilter_has_no_false_negatives_at_any_size(spark):
    df = spark.range(5_000)
    keys_df = spark.range(50).select(col("id").cast("int"))
    for threshold, max_rows in [
        ("-1", 5_000),
        ("100", 5_000),
        ("8k", 1_000),
        ("10m", 60),
    ]:
        with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
            filtered_rows = normalize_rows(bloom_prefilter(df, keys_df, "id"))
        assert (
            filtered_rows[:50] == normalize_rows(keys_df)
            and len(filtered_rows) <= max_rows
        )


def test_bloom_prefilter_stays_selective_with_more_keys_than_slots(spark):
    df = spark.range(20_000)
    keys_df = spark.range(2_000)
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "8k"}):
        filtered_rows = normalize_rows(bloom_prefilter(df, keys_df, "id"))
    assert (
        filtered_rows[:2_000] == normalize_rows(keys_df) and len(filtered_rows) <= 3_000
    )


def test_running_sum_accumulates_across_blocks(skewed):
    running_sum_df = with_running_aggregate(
        skewed,
        "sum",
        F.sum,
        col("id"),
        group=["key"],
        block=expr("id div 300"),
        order=["id"],
    )
    hot_key_rows = [
        (row_id, total)
        for row_id, key, total in normalize_rows(running_sum_df)
        if key == 0
    ]
    assert [total for _, total in hot_key_rows] == list(
        accumulate(row_id for row_id, _ in hot_key_rows)
    )
    assert normalize_rows(running_sum_df.where("key is null").select("sum")) == [
        (0,),
        (4,),
        (12,),
    ]


def test_rank_is_descending_with_nulls_last(spark):
    rng = random.Random(1)
    values = [
        rng.choice([None, 0.0, 0.0, rng.random(), -rng.random()]) for _ in range(1_500)
    ]
    ranked_df = with_rank(
        make_df(spark, enumerate(values), "id int, value double"), "rank", "value"
    )
    non_null_values = [value for value in values if value is not None]
    assert normalize_rows(ranked_df) == [
        (
            row_id,
            value,
            1 + sum(value is None or other > value for other in non_null_values),
        )
        for row_id, value in enumerate(values)
    ]


def test_top_k_per_group_ignores_duplicates(skewed):
    top_k_df = top_k_per_group(
        skewed.union(skewed), "place", 3, group=["key"], order=[desc("id")]
    )
    assert normalize_rows(top_k_df.where("key = 0")) == [
        (3997, 0, 3),
        (3998, 0, 2),
        (3999, 0, 1),
    ]


def test_repeat_rows_matches_counts_across_blocks(spark):
    counts = {"none": 0, "one": 1, "block": multisets.REPEAT_BLOCK_SIZE, "many": 25_001}
    repeated_df = multisets.repeat_rows(
        make_df(spark, counts.items(), "row string, n bigint"), "n"
    )
    assert Counter(row for (row,) in normalize_rows(repeated_df)) == +Counter(counts)


def test_prefix_join_matches_exactly_the_ancestor_folders(spark, either_join):
    paths = [
        "gs://a/x/y/z",
        "gs://a/xy/z",
        "gs://a/x/",
        "gs://a/x",
        "gs://a//x",
        "gs://b/x/y",
        "x",
    ]
    folders = [
        "gs://a/",
        "gs://a/x/",
        "gs://a/x/y/",
        "gs://a//",
        "gs://c/",
        "gs://b/%/",
    ]
    joined_df = join_on_folder_prefix(
        make_df(spark, zip(paths), "path string"),
        make_df(spark, zip(folders), "folder string"),
    )
    expected = [
        (folder, path)
        for folder in folders
        for path in paths
        if path.startswith(folder)
    ]
    assert normalize_rows(joined_df) == in_order(expected)


def test_chains_resolve_to_their_roots(spark):
    edges_df = spark.range(100).select(
        col("id").alias("node"), (col("id") + 1).alias("target")
    )
    assert normalize_rows(resolve_chain_roots(edges_df)) == [
        (node, 100, 100 - node) for node in range(100)
    ]


@pytest.mark.parametrize("edges_per_task", [3, 1_000])
def test_connected_components_match_label_propagation(spark, edges_per_task):
    rng = random.Random(2)
    nodes = rng.sample([f"n{i}" for i in range(90)], 90)
    edges = [
        *zip(nodes[:30], nodes[1:31]),
        *(rng.choices(nodes[31:], k=2) for _ in range(40)),
    ]
    labels = {node: node for node in nodes}
    for src, dst in edges * len(nodes):
        labels[src] = labels[dst] = min(labels[src], labels[dst])
    components_df = connected_components(
        make_df(spark, edges, "node string, target string"), edges_per_task
    )
    assert normalize_rows(components_df) == in_order(
        pair for pair in labels.items() if pair[0] != pair[1]
    )


@pytest.mark.parametrize("edges_per_slice", [2, 1_000])
def test_shortest_distances_match_bellman_ford(spark, at_scale, edges_per_slice):
    rng = random.Random(3)
    edges = {("s0", "s1"), ("s1", "s0"), ("s0", "s0")}
    edges |= {(f"l{rng.randrange(25)}", f"l{rng.randrange(25)}") for _ in range(70)}
    roots = {"s0", "l0", "l1", "l2"}
    distances = {(root, root): 0 for root in roots}
    for node, target in [*edges] * 25:
        for root in (root for root in roots if (root, node) in distances):
            distances[root, target] = min(
                distances.get((root, target), 99), distances[root, node] + 1
            )
    rows = [(*edge, edge[0] in roots) for edge in edges]
    schema = "node string, target string, from_root boolean"
    result_df = shortest_distances(
        materialize(make_df(spark, rows, schema)), edges_per_slice
    )
    assert normalize_rows(result_df) == in_order(
        (*pair, hops) for pair, hops in distances.items() if hops
    )


def test_deduplicates_within_batches_without_shuffle(spark):
    df = spark.range(9_000, numPartitions=3).select(
        least(col("id"), lit(5)).alias("key")
    )
    deduplicated_df = multisets.deduplicate_within_batches(df, ["key"])
    assert [key for (key,) in normalize_rows(deduplicated_df)] == [
        0,
        1,
        2,
        3,
        4,
        5,
        5,
        5,
    ]
    assert "Exchange" not in get_query_plan(deduplicated_df)
