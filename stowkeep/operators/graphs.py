"""Chain resolution, connected components and reachability, implemented as iterative joins.

Each iteration is materialized to shared scratch space, and the algorithms run until convergence,
so there is no depth limit.
"""

from functools import partial, reduce
from itertools import batched, count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from stowkeep.operators.joins import join_large
from stowkeep.sinks.scratch import materialize
from stowkeep.workers import Rows, map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)

# Maximum number of edges a task holds in memory while contracting components.
EDGES_PER_TASK = 500_000
# Approximate limit on the number of edges a task traverses from a single node.
EDGES_PER_SLICE = 10_000
_MAX_UNION_PARTS = 16


def resolve_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve each node to its root, given acyclic `(node, target)` edges, one per node.

    Returns `(node, target, steps)`, where `target` has no outgoing edge. Pointer jumping doubles
    the distance covered in each iteration, so a chain of n edges takes about log2(n) iterations.
    """
    pending = materialize(edges.withColumns({"steps": lit(1), "done": lit(False)}))
    resolved = []
    while not resolved or not pending.isEmpty():
        next_hops = _union_all([pending, *resolved]).select(
            col("node").alias("target"),
            struct("target", "steps", "done").alias("onward"),
        )
        updated = materialize(
            join_large(pending, next_hops, "target", "left", spread="node").select(
                "node",
                coalesce("onward.target", "target").alias("target"),
                (col("steps") + coalesce("onward.steps", lit(0))).alias("steps"),
                coalesce("onward.done", lit(True)).alias("done"),
            )
        )
        resolved.append(updated.where("done"))
        pending = updated.where(~col("done"))
    return _union_all(resolved).drop("done")


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each node with its component's minimum node, given undirected `(node, target)` edges.

    Nodes are strings or numbers. Returns `(node, component)`, omitting each component's minimum.
    Each iteration hooks nodes to their smallest lower-valued neighbour and contracts the resulting
    trees to their roots. Every two iterations at least halve the number of non-isolated nodes.
    """
    node_type = edges.schema["node"].dataType.simpleString()

    def contract_edges(pairs: DataFrame, max_edges: int) -> DataFrame:
        distinct_edges = (
            pairs.where(col("node") != col("target"))
            .select("node", "target")
            .distinct()
        )
        coalesced = distinct_edges.coalesce(max_edges // edges_per_task + 1)
        contract_partition = partial(_contract_to_stars, edges_per_task=edges_per_task)
        return materialize(
            map_partitions(
                coalesced, contract_partition, f"node {node_type}, target {node_type}"
            )
        )

    edges = materialize(edges)
    edges = contract_edges(edges, edges.count())
    root_mappings = []
    while n_edges := edges.count():
        parents = edges.groupBy("node").agg(F.min("target").alias("target"))
        roots = resolve_chain_roots(parents).drop("steps")
        root_mappings.append(roots)
        edges = contract_edges(
            _relabel(_relabel(edges, roots, "node"), roots, "target"), n_edges
        )
    labels = (
        resolve_chain_roots(_union_all(root_mappings))
        if len(root_mappings) > 1
        else _union_all(root_mappings or [edges])
    )
    return labels.select("node", col("target").alias("component"))


def shortest_distances(
    edges: DataFrame, edges_per_slice: int = EDGES_PER_SLICE
) -> DataFrame:
    """Run a breadth-first search from all roots at once, with one join per level.

    `edges` is a materialized table of distinct, directed `(node, target, from_root)` rows. Returns
    `(root, node, distance)` for each node reachable from a root, excluding the root itself. To
    avoid skew, each node's edges are split into slices and the roots that reach it are salted.
    """
    n_slices = ceil(F.count("*") / edges_per_slice).alias("n_slices")
    slice_counts = materialize(edges.groupBy("node").agg(n_slices))
    salt_cols = ["node", "target"]
    sliced_edges = join_large(edges, slice_counts, "node", spread=salt_cols).select(
        *edges.columns, pmod(xxhash64("target"), "n_slices").alias("slice")
    )
    target_slice_counts = slice_counts.withColumnRenamed("node", "target")
    edges = materialize(
        join_large(
            sliced_edges, target_slice_counts, "target", "left", spread=salt_cols
        )
    )

    frontier = edges.where(col("from_root") & (col("node") != col("target"))).select(
        col("node").alias("root"), col("target").alias("node"), "n_slices"
    )
    levels = []
    for distance in count(1):
        levels.append(frontier.select("root", "node", lit(distance).alias("distance")))
        if len(levels) > _MAX_UNION_PARTS:
            levels = [materialize(_union_all(levels))]
        slice_ids = explode(sequence(lit(0), col("n_slices") - 1)).alias("slice")
        frontier_slices = frontier.select("root", "node", slice_ids)
        if frontier_slices.isEmpty():
            return _union_all(levels)
        frontier = materialize(
            join_large(frontier_slices, edges, ["node", "slice"], spread="root")
            .select("root", col("target").alias("node"), "n_slices")
            .where(col("root") != col("node"))
            .distinct()
            .join(_union_all(levels), ["root", "node"], "left_anti")
        )


def _contract_to_stars(edges: Rows, edges_per_task: int) -> Rows:
    """Run union-find on each batch of edges, linking nodes to their component's minimum node."""
    for batch in batched(edges, edges_per_task):
        parents = {}
        for edge in batch:
            min_root, max_root = sorted(
                _root(parents, edge[endpoint]) for endpoint in ("node", "target")
            )
            if min_root != max_root:
                parents[max_root] = min_root
        yield from ({"node": node, "target": _root(parents, node)} for node in parents)


def _root(parents: dict[str, str], node: str) -> str:
    """Find the root of a node's tree, using path halving to speed up later lookups."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _relabel(edges: DataFrame, roots: DataFrame, endpoint: str) -> DataFrame:
    labels = roots.select(col("node").alias(endpoint), col("target").alias("root"))
    joined = join_large(edges, labels, endpoint, "left", spread=["node", "target"])
    return joined.withColumn(endpoint, coalesce("root", endpoint)).drop("root")


def _union_all(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)
