from collections import Counter
from math import inf, nan

import numpy as np
import pytest

from stowkeep.llm.embedding_dedup import with_similar_vectors
from stowkeep.llm.multi_index import MultiIndex, l2_normalize
from tests.llm import brute_force
from tests.llm.corpora import row_counts, make_df

SCHEMA = "vec_id long, embedding array<double>"
RESULT_COLUMNS = "vec_id", "n_links", "component_id", "kept"


def rotate_vectors(rng, vectors, cosines):
    """Rotate each unit vector in a random direction to the given cosine similarity with the original."""
    noise = rng.standard_normal(vectors.shape)
    orthogonal = l2_normalize(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines[:, None] * vectors + np.sqrt(1 - cosines**2)[:, None] * orthogonal


def exact_adjacency_matrix(vectors):
    unit_vectors = l2_normalize(vectors)
    return (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)


def test_nearest_cells_visits_every_cell_in_distance_order():
    vectors = l2_normalize(np.random.default_rng(0).standard_normal((50, 7)))
    index = MultiIndex.fit(vectors, 4)
    centroids = np.array([np.append(a, b) for a in index.first for b in index.second])
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assert (
        np.column_stack(list(index.nearest_cells(vectors))) == distances.argsort(axis=1)
    ).all()


def test_full_recall_matches_brute_force(spark, at_scale):
    rng = np.random.default_rng(1)
    random_vectors = rng.standard_normal((200, 6))
    dense_cluster = random_vectors[0] + 0.05 * rng.standard_normal((150, 6))
    vectors = np.concatenate(
        [random_vectors, dense_cluster, random_vectors[:20], random_vectors[:5]]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = exact_adjacency_matrix(vectors)
    component_ids = brute_force.connected_component_ids(
        ids, list(zip(*adjacency.nonzero()))
    )
    vectors_df = make_df(spark, list(zip(ids, vectors.tolist())), SCHEMA)
    result_df = with_similar_vectors(vectors_df, recall=1, cell_size=30, tile_size=32)
    expected = zip(
        ids, adjacency.sum(axis=1), component_ids, np.equal(ids, component_ids)
    )
    assert row_counts(result_df, *RESULT_COLUMNS) == Counter(expected)


def test_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(2)
    originals = l2_normalize(rng.standard_normal((1500, 64)))
    vectors = np.concatenate(
        [originals, rotate_vectors(rng, originals, rng.uniform(0.89, 0.92, 1500))]
    )
    vectors_df = make_df(spark, list(enumerate(vectors.tolist())), SCHEMA)
    result_df = with_similar_vectors(vectors_df, cell_size=16)
    n_links = result_df.orderBy("vec_id").select("n_links").toArrow()[0].to_numpy()
    expected = exact_adjacency_matrix(vectors).sum(axis=1)
    assert (n_links <= expected).all()
    assert n_links.sum() >= 0.95 * expected.sum() > 1000
    assert (
        MultiIndex.fit(vectors, 13).cells_for_recall(vectors, 0.9, 0.98) < 13 * 13 / 3
    )


def test_invalid_vectors_have_no_matches_and_tied_ids_are_kept(spark):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [1.0, nan], [1.0, -inf]]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1.0, 0.0]),
        (20, [1.0, 0.0]),
        (None, [1e300, 1.0]),
        (21, [1e-300, -0.0]),
        (22, [1.0, 0.0, 0.0]),
        (None, [-1.0, 0.0]),
    ]
    result_df = with_similar_vectors(make_df(spark, rows, SCHEMA))
    assert row_counts(result_df, *RESULT_COLUMNS) == Counter(
        [
            *((n, 0, n, True) for n in range(12)),
            *[(20, 3, 20, True)] * 2,
            (None, 3, 20, False),
            (21, 3, 20, False),
            (22, 0, 22, True),
            (None, 0, None, True),
        ]
    )
    assert set(row_counts(result_df, "node")) == {("extra",)}


@pytest.mark.parametrize("rows", [[], [(1, [2.0])]], ids=["empty", "one number"])
def test_handles_table_too_small_to_index(spark, rows):
    result_df = with_similar_vectors(make_df(spark, rows, SCHEMA))
    assert list(row_counts(result_df, *RESULT_COLUMNS)) == [(1, 0, 1, True)] * len(rows)
