"""Traces files through successive moves and restores."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    isnotnull,
    lit,
    monotonically_increasing_id,
    struct,
    when,
)

from stowkeep.copylog.lines import is_ok, explode_endpoints
from stowkeep.functions.times import MINUTE, slot_number
from stowkeep.inventory.objects import build_size_lookup
from stowkeep.operators.graphs import resolve_chain_roots
from stowkeep.operators.joins import join_large, look_up, bloom_prefilter
from stowkeep.operators.ordering import with_running_aggregate
from stowkeep.operators.ranges import KeyRanges, look_up_range_partitioned
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import LOG_LINE_KEY, WORKSPACE_KEY

# A skewed path's events are sorted in time blocks of this length, to spread them across tasks.
_TIME_BLOCK = MINUTE


def resolve_final_paths(copy_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the final path and hop count of the file first copied from each source.

    A hop is a successful line with a destination and an end time. Each hop links to the first
    strictly later hop from its destination, so chains cannot contain cycles.
    Chains are traversed by numeric hop id rather than by long path strings.
    """
    hops = _get_numbered_hops(copy_log)
    arrivals = hops.select(
        "node", col("destination").alias("path"), col("ended_at").alias("arrived_at")
    )
    inventory = bloom_prefilter(
        build_size_lookup(listing).drop("size_bytes"), arrivals, "path"
    )
    hop_info = materialize(_find_starts_and_links(hops, inventory), "zstd")
    first_hops = hop_info.where("is_first").select("original_path", "node")
    roots = resolve_chain_roots(
        hop_info.where(isnotnull("target")).select("node", "target")
    )
    last_hops = look_up_range_partitioned(
        first_hops, roots, ["node"], spread="original_path"
    ).select(
        "original_path",
        coalesce("target", "node").alias("node"),
        (coalesce("steps", lit(0)) + 1).alias("n_hops"),
    )
    last_hops = materialize(last_hops, "zstd")
    existing = hop_info.where("is_stored").select("node", "is_stored")
    destinations = arrivals.unionByName(existing, allowMissingColumns=True)
    return look_up_range_partitioned(
        last_hops, destinations, ["node"], spread="original_path"
    ).select(
        "original_path",
        col("path").alias("final_path"),
        "n_hops",
        "arrived_at",
        isnotnull("is_stored").alias("final_exists"),
    )


def with_move_status(missing: DataFrame, final_paths: DataFrame) -> DataFrame:
    """Add `final_path` from `resolve_final_paths` and a `status` to each workspace's missing paths.

    The status is `moved` if the final path exists, `lost_after_move` if not, or `never_copied`.
    """
    status = (
        when(col("final_exists"), "moved")
        .when(~col("final_exists"), "lost_after_move")
        .otherwise("never_copied")
    )
    by_origin = final_paths.withColumnRenamed("original_path", "path")
    return join_large(
        materialize(missing), by_origin, "path", "left", spread=WORKSPACE_KEY
    ).select(*WORKSPACE_KEY, "path", "n_mentions", "final_path", status.alias("status"))


def _get_numbered_hops(copy_log: DataFrame) -> DataFrame:
    """Return the hops with a unique `node` id, materialized to keep the ids stable."""
    hops = copy_log.where(is_ok()).dropna(subset=["destination", "ended_at"])
    node = monotonically_increasing_id().alias("node")
    return materialize(
        hops.select(node, "source", "destination", "ended_at", *LOG_LINE_KEY), "zstd"
    )


def _find_starts_and_links(hops: DataFrame, inventory: DataFrame) -> DataFrame:
    """Find chain starts, links and existing destinations in one shuffle with the inventory.

    `is_first` marks the first hop from `original_path`, and `is_stored` one whose destination
    exists. `target` is the next hop: a running minimum over the destination's outgoing hops in
    reverse time order.
    """
    line = when(~col("arrives"), struct(*LOG_LINE_KEY, "destination")).alias("line")
    events = explode_endpoints(hops).select("path", "ended_at", "arrives", "node", line)
    combined = events.unionByName(inventory, allowMissingColumns=True)
    ranges = KeyRanges.of(combined, "path")
    is_hot = ranges.is_hot()
    is_arrival = col("arrives")
    latest_first = Window.partitionBy("path").orderBy(desc("ended_at"), desc("arrives"))
    running_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = latest_first.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    hop_cols = {
        "is_first": ~is_arrival
        & (col("node") == _earliest_hop().over(full_window)["node"]),
        "target": when(is_arrival, _earliest_hop().over(running_window)["node"]),
        "is_stored": is_arrival & F.max("is_stored").over(full_window),
    }
    non_skewed = (
        ranges.cut(combined.where(~is_hot))
        .withColumns(hop_cols)
        .where(col("is_first") | isnotnull("target") | col("is_stored"))
        .select(
            when(col("is_first"), col("path")).alias("original_path"), "node", *hop_cols
        )
    )
    if not ranges.hot_slots:
        return non_skewed
    existing = look_up(
        events.where(is_hot & is_arrival),
        inventory.where(is_hot),
        "path",
        "inner",
        spread="node",
    )
    hop_info = non_skewed.unionByName(
        _link_skewed_paths(events.where(is_hot)), allowMissingColumns=True
    )
    return hop_info.unionByName(
        existing.select("node", "is_stored"), allowMissingColumns=True
    )


def _earliest_hop() -> Column:
    """Aggregate a path's events into its earliest outgoing hop."""
    return F.min(when(~col("arrives"), struct("ended_at", "line", "node")))


def _link_skewed_paths(events: DataFrame) -> DataFrame:
    """Find chain starts and links for paths with too many events for a single task."""
    by_timestamp = events.groupBy("path", "ended_at", "arrives").agg(
        _earliest_hop().alias("hop")
    )
    by_timestamp = materialize(by_timestamp)
    first_hops = (
        by_timestamp.where(~col("arrives"))
        .groupBy(col("path").alias("original_path"))
        .agg(F.min("hop")["node"].alias("node"), lit(True).alias("is_first"))
    )
    with_next_hop = with_running_aggregate(
        by_timestamp,
        "next_hop",
        F.min,
        col("hop"),
        group=["path"],
        block=-slot_number("ended_at", _TIME_BLOCK),
        order=[desc("ended_at"), desc("arrives")],
    )
    next_hops = with_next_hop.where(
        col("arrives") & col("next_hop").isNotNull()
    ).select("path", "ended_at", col("next_hop.node").alias("target"))
    links = join_large(
        events.where("arrives"), next_hops, ["path", "ended_at"], spread="node"
    )
    return first_hops.unionByName(
        links.select("node", "target"), allowMissingColumns=True
    )
