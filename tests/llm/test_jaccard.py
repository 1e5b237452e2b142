import random
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowkeep.llm.arrays import RaggedArray
from stowkeep.llm.jaccard import with_near_duplicate_groups
from stowkeep.llm.shingles import SizeBands, find_similar_pairs
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_docs,
    row_counts,
    apply_random_edits,
    make_df,
    random_text,
    words,
)


def families():
    """Generate edit chains, star-shaped clusters near the threshold, and dissimilar texts with shared boilerplate."""
    rng, texts = random.Random(5), []
    for size in (3, 8, 20, 45, 70, 110, 170):
        texts.append(random_text(rng, size))
        texts += [
            apply_random_edits(rng, texts[-1], rng.randint(1, 1 + size // 25))
            for _ in range(25)
        ]
        for _ in range(25):
            texts.append(
                apply_random_edits(rng, texts[-1], rng.randint(1, 1 + size // 40))
            )
    boilerplate = random_text(rng, 80)
    texts += [
        f"{boilerplate} {random_text(rng, rng.randrange(5, 30))}" for _ in range(60)
    ]
    return list(zip(rng.sample(range(1000), len(texts)), texts))


def small_vocabulary_docs():
    """Generate documents from a tiny vocabulary, so posting lists are long and most matches are borderline."""
    rng = random.Random(6)
    vocabulary = sorted(set(words(rng, 40)))[:22]
    return [
        (n, " ".join(rng.sample(vocabulary, rng.randint(1, 13)))) for n in range(400)
    ]


CASES = {
    "awkward": (edge_case_docs(), 4, 85),
    "families": (families(), 5, 80),
    "small universe": (small_vocabulary_docs(), 1, 65),
    "empty": ([], 4, 85),
}


@pytest.mark.parametrize("case", CASES)
def test_near_duplicate_groups_match_brute_force(spark, at_scale, case):
    docs, width, percent = CASES[case]
    grouped_df = with_near_duplicate_groups(
        make_df(spark, docs),
        shingle_words=width,
        percent=percent,
        shingles_per_block=2000,
    )
    expected = brute_force.near_duplicate_groups(docs, width, percent)
    assert row_counts(grouped_df, "doc_id", "n_shingles", "component_id") == Counter(
        expected
    )
    representatives = row_counts(
        grouped_df.where("is_first and n_shingles > 0"), "doc_id", "text", "key"
    )
    component_ids = {
        component_id for _, n_shingles, component_id in expected if n_shingles
    }
    assert Counter(doc_id for doc_id, _, _ in representatives) == Counter(component_ids)


def test_similarity_threshold_is_inclusive(spark):
    text_specs = ("a", 20), ("a", 17), ("b", 20), ("b", 16)
    texts = [
        " ".join(f"{prefix}{n}" for n in range(size)) for prefix, size in text_specs
    ]
    docs_df = make_df(spark, list(enumerate(texts)))
    grouped_df = with_near_duplicate_groups(docs_df, shingle_words=1, percent=85)
    assert set(row_counts(grouped_df, "doc_id", "component_id")) == {
        (0, 0),
        (1, 0),
        (2, 2),
        (3, 3),
    }


@settings(deadline=None, max_examples=300)
@given(st.integers(1, 400), st.integers(50, 100), st.floats(0, 0.5), st.integers(0, 99))
def test_similar_sets_match_enough_segments_in_shared_band(
    n_common, percent, left_fraction, seed
):
    n_different = n_common * (100 - percent) // percent
    n_left_only = int(n_different * left_fraction)
    universe = np.random.default_rng(seed).integers(
        0, 2**64, n_common + n_different, np.uint64
    )
    members = np.append(universe[: n_left_only + n_common], universe[n_left_only:])
    sets = RaggedArray(members, np.array([0, n_left_only + n_common, len(members)]))
    bands = SizeBands(percent)
    smaller = bands.partition(sets.take([0]), False)
    partitions = [
        bands.partition(sets.take([1]), use_lower_band)
        for use_lower_band in (False, True)
    ]
    (larger,) = [
        partition
        for partition in partitions
        if partition.bands.tolist() == smaller.bands.tolist()
    ]

    n_equal = np.count_nonzero(smaller.signatures.values == larger.signatures.values)
    n_deletion_matches = sum(
        np.isin(a.signatures.values, b.deletions()).sum()
        for a, b in ((smaller, larger), (larger, smaller))
    )
    assert n_equal >= max(
        bands.equal_segments(smaller)[0], bands.equal_segments(larger)[0], 1
    )
    assert 2 * n_equal + n_deletion_matches > bands.spare_units(larger)[0]


def test_block_verification_uses_exact_intersection_counts():
    sets = [set(range(start, start + 3000)) for start in (0, 243, 244, 5000)]
    block = RaggedArray.of_lengths(
        np.concatenate([sorted(members) for members in sets]), [3000] * 4
    )
    pairs = permutations(range(4), 2)
    row_indices = np.arange(4)
    expected = [
        (a, b) for a, b in pairs if brute_force.is_similar(sets[a], sets[b], 85)
    ]
    assert (
        list(zip(*find_similar_pairs(block, row_indices, row_indices, 85))) == expected
    )
    assert (0, 1) in expected and (0, 2) not in expected
