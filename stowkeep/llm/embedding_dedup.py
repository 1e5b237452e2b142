"""Cluster near-duplicate embeddings using an inverted multi-index and exact verification."""

from collections.abc import Iterator
from itertools import islice
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    exists,
    explode,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from stowkeep.llm import corpus
from stowkeep.llm.arrays import RaggedArray, ranges, compute_spanning_edges
from stowkeep.llm.corpus import store
from stowkeep.llm.multi_index import MultiIndex, l2_normalize
from stowkeep.operators.graphs import connected_components

# Ratio of query vectors to cell members in a tile. Queries are compared in batches.
_QUERIES_PER_CELL_MEMBER = 4
_QUERY_BATCH_SIZE = 512


def with_similar_vectors(
    vectors: DataFrame,
    *,
    min_cosine: float = 0.9,
    recall: float = 0.98,
    cell_size: int = 128,
    max_sample: int = 30_000,
    tile_size: int = 1024,
) -> DataFrame:
    """Link `(vec_id, embedding)` rows with a float64 cosine similarity of at least `min_cosine`.

    Adds `n_links`, `component_id` (the smallest id in the row's connected component) and `kept`,
    overwriting existing columns with these names. Codebooks are trained on at most `max_sample`
    vectors, targeting about `cell_size` vectors per cell. Every vector is indexed and probes
    enough cells to achieve `recall` for pairs at the threshold; recall is higher for more similar
    pairs. Pairs below the threshold are never linked. Large cells are split into tiles of about
    `tile_size` members, each of which emits only link counts and spanning edges.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never
    linked, nor are vectors of different dimensions. Duplicate rows link to each other, and rows
    tied for the smallest id are all kept. Null ids sort last.
    """
    embedding = col("embedding")
    is_finite = forall(embedding, lambda x: F.abs(x.cast("double")) < float("inf"))
    is_valid = is_finite & exists(embedding, lambda x: x != 0)
    key = when(is_valid, struct(*(xxhash64(lit(seed), embedding) for seed in (1, 2))))
    with corpus.passing_steps(vectors.sparkSession) as save_result:
        points = store(
            vectors.where(is_valid)
            .groupBy(key.alias("key"), "embedding")
            .agg(
                F.min(corpus.rank("vec_id")).alias("first_id"),
                count("*").alias("copies"),
            )
            .withColumn("node", monotonically_increasing_id())
        )
        assignments = store(
            _assign_probe_cells(points, min_cosine, recall, cell_size, max_sample)
        )
        matches = store(_verify_candidates(assignments, min_cosine, tile_size))
        labels = store(connected_components(matches.select("node", "target").dropna()))
        link_counts = matches.groupBy("node").agg(F.sum("n_links").alias("n_links"))
        labeled_points = store(
            points.drop("embedding")
            .join(labels, "node", "left")
            .join(link_counts, "node", "left")
            .withColumn("component", coalesce("component", "node"))
        )
        min_ids = store(
            labeled_points.groupBy("component").agg(F.min("first_id").alias("least"))
        )
        results = save_result(labeled_points.join(min_ids, "component"))

    def build_columns(result: Column) -> dict[str, Column]:
        row_rank = corpus.rank("vec_id")
        min_rank = coalesce(result["least"], row_rank)
        return {
            "n_links": zeroifnull(result["n_links"]) + zeroifnull(result["copies"] - 1),
            "component_id": corpus.id_from_rank(min_rank),
            "kept": min_rank == row_rank,
        }

    return corpus.join_results(vectors, key, results, build_columns)


def _assign_probe_cells(
    points: DataFrame, min_cosine: float, recall: float, cell_size: int, max_sample: int
) -> DataFrame:
    """Add the `cells` to probe: each point's own cell, followed by nearby cells with higher ids.

    Skipping lower cell ids means each pair is searched from one side only and counted once.
    """
    n_points, width = points.agg(count("*"), F.max(size("embedding"))).first()
    if not n_points:
        return points.withColumn("cells", array().cast("array<long>"))
    hash_bucket = pmod(xxhash64("key"), lit(n_points))
    sample_df = (
        points.where(hash_bucket < 2 * max_sample).orderBy("key").limit(max_sample)
    )
    sample = l2_normalize(
        _to_scaled_matrix(sample_df.select("embedding").toArrow()["embedding"], width)
    )
    index = MultiIndex.fit(
        sample, max(min(isqrt(n_points // cell_size), len(sample) // 8), 1)
    )
    n_probes = index.cells_for_recall(sample, min_cosine, recall)
    broadcast_index = corpus.broadcast_with_code(points.sparkSession, index)

    @arrow_udf("array<long>")
    def find_probe_cells(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_size = broadcast_index.value.vectors_at_once
        for column in columns:
            for start in range(0, len(column), batch_size):
                batch = l2_normalize(
                    _to_scaled_matrix(column[start : start + batch_size], width)
                )
                cells = np.column_stack(
                    list(islice(broadcast_index.value.nearest_cells(batch), n_probes))
                )
                probe_mask = cells >= cells[:, :1]
                yield RaggedArray.of_lengths(
                    cells[probe_mask], probe_mask.sum(axis=1)
                ).to_lists()

    return points.withColumn("cells", find_probe_cells("embedding"))


def _verify_candidates(
    points: DataFrame, min_cosine: float, tile_size: int
) -> DataFrame:
    """Verify pairs by tile, returning partial `(node, n_links)` counts and `(node, target)` edges."""
    probes = points.select(
        "node", "copies", "embedding", posexplode("cells").alias("nth", "cell")
    )
    probes = probes.withColumn("at_home", col("nth") == 0)
    tile_grids = store(
        probes.groupBy("cell")
        .agg(
            ceil(count_if("at_home") / tile_size).alias("n_rows"),
            ceil(count("*") / (tile_size * _QUERIES_PER_CELL_MEMBER)).alias(
                "n_columns"
            ),
        )
        .where(col("n_rows") > 0)
    )

    def assign_tiles(count_col: str, replicate: Column) -> Column:
        salt = array(pmod(xxhash64("node"), count_col))
        return explode(
            when(replicate, sequence(lit(0), col(count_col) - 1)).otherwise(salt)
        )

    tiles = (
        probes.join(tile_grids, "cell")
        .withColumn("resides", explode(array_distinct(array(lit(False), "at_home"))))
        .withColumn("row", assign_tiles("n_rows", ~col("resides")))
        .withColumn("column", assign_tiles("n_columns", col("resides")))
        .drop("nth", "n_rows", "n_columns")
    )
    return tiles.groupBy("cell", "row", "column").applyInArrow(
        lambda tile: _verify_tile(tile, min_cosine),
        "node long, n_links long, target long",
    )


def _verify_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    nodes, copies, in_own_cell, is_member = (
        tile[name].to_numpy() for name in ("node", "copies", "at_home", "resides")
    )
    dims = RaggedArray.of_lists(tile["embedding"]).lengths
    vectors = _to_scaled_matrix(tile["embedding"], dims.max())
    norms = np.linalg.norm(vectors, axis=1)
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    n_links = np.zeros(len(nodes), np.int64)
    edges = (nodes[:0], nodes[:0])
    for batch in np.array_split(queries, len(queries) // _QUERY_BATCH_SIZE + 1):
        cosines = (
            vectors[batch] @ vectors[members].T / np.outer(norms[batch], norms[members])
        )
        rows, columns = np.nonzero(cosines >= min_cosine)
        left, right = batch[rows], members[columns]
        is_valid = (dims[left] == dims[right]) & (
            ~in_own_cell[left] | (nodes[left] < nodes[right])
        )
        left, right = left[is_valid], right[is_valid]
        np.add.at(n_links, np.append(left, right), copies[np.append(right, left)])
        edges = compute_spanning_edges(
            np.append(edges[0], nodes[left]), np.append(edges[1], nodes[right])
        )
    linked = np.flatnonzero(n_links)
    link_counts = pa.table({"node": nodes[linked], "n_links": n_links[linked]})
    spanning_edges = pa.table(edges, names=["node", "target"])
    return pa.concat_tables([link_counts, spanning_edges], promote_options="default")


def _to_scaled_matrix(column: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to a float64 matrix, scaling each row by a power of two to avoid overflow."""
    vectors = RaggedArray.of_lists(column)
    matrix = np.zeros((len(vectors), width))
    matrix[vectors.owners(), ranges(0, vectors.lengths)] = vectors.values
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
