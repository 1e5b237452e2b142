import random
import re
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowkeep.llm import decontamination
from stowkeep.llm.decontamination import find_leaks, with_contamination
from stowkeep.llm.tiling import find_greedy_tiles
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_docs,
    row_counts,
    apply_random_edits,
    make_df,
    random_text,
    words,
)

ITEMS_SCHEMA = "item_id long, text string"
TOKEN_LISTS = st.lists(st.integers(0, 2), max_size=60)


def tokenize_text(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())


@settings(deadline=None)
@given(TOKEN_LISTS, TOKEN_LISTS, TOKEN_LISTS, st.integers(1, 20))
def test_greedy_tiling_matches_brute_force(pattern, prefix, suffix, min_match):
    text = prefix + pattern[5:] + suffix
    lengths = [tile.length for tile in find_greedy_tiles(pattern, text, min_match)]
    assert lengths == brute_force.tile_lengths(pattern, text, min_match)


@pytest.mark.parametrize(
    "filter_words", [1 << 22, 4], ids=["roomy filter", "full filter"]
)
def test_find_leaks_matches_all_pairs_tiling(
    spark, at_scale, monkeypatch, filter_words
):
    monkeypatch.setattr(decontamination, "MAX_FILTER_WORDS", filter_words)
    rng = random.Random(1)
    template = random_text(rng, 14)
    texts = [f"{template} {random_text(rng, size)}" for size in (3, 10, 14, 15, 30, 40)]
    texts += ["la " * 30, "two words", "", None]
    items = [*enumerate(texts), (0, texts[0]), (None, texts[5])]
    docs = [
        (n, apply_random_edits(rng, f"{random_text(rng, 9)} {texts[n % 7]}", n // 7))
        for n in range(140)
    ]
    docs += [(200, template), (200, template), (None, "la " * 12 + "x " + "la " * 5)]
    expected = Counter()
    for doc_id, text in set(docs):
        for item_id, item_text in set(items):
            lengths = brute_force.tile_lengths(
                tokenize_text(item_text), tokenize_text(text), 4
            )
            if (
                lengths
                and (coverage := sum(lengths) / len(tokenize_text(item_text))) >= 0.5
            ):
                expected[doc_id, item_id, coverage, len(lengths), max(lengths)] += 1
    leaks_df = find_leaks(make_df(spark, docs), make_df(spark, items, ITEMS_SCHEMA))
    assert (
        row_counts(leaks_df, "doc_id", "item_id", "coverage", "n_tiles", "longest_tile")
        == expected
    )


def test_flags_reordered_and_reformatted_items_but_not_clean_documents(spark):
    rng = random.Random(2)
    item_words = words(rng, 30)
    chunks = [" ".join(item_words[start : start + 5]) for start in range(25, -1, -5)]
    contaminated_docs = [
        (900, f"{random_text(rng, 200_000)} {' | '.join(chunks)}"),
        (None, ", ".join(item_words).upper()),
        *[(901, " ".join(item_words[:15]))] * 2,
    ]
    clean_docs = [*edge_case_docs(), (900, " ".join(item_words[:14]))]
    benchmark_df = make_df(
        spark, [(8, " ".join(item_words)), (7, " ".join(item_words))], ITEMS_SCHEMA
    )
    flagged_df = with_contamination(
        make_df(spark, contaminated_docs + clean_docs), benchmark_df
    )
    columns = (
        "doc_id",
        "contaminated",
        "n_leaked_items",
        "leaked_item",
        "coverage",
        "key",
    )
    assert row_counts(flagged_df, *columns) == Counter(
        [
            (doc_id, True, 2, 7, 0.5 if doc_id == 901 else 1, "extra")
            for doc_id, _ in contaminated_docs
        ]
        + [(doc_id, False, 0, None, 0, "extra") for doc_id, _ in clean_docs]
    )


@pytest.mark.parametrize("n_docs, n_items", [(0, 1), (1, 0)])
def test_empty_corpus_or_benchmark_gives_no_leaks(spark, n_docs, n_items):
    row = (1, "one two three four five")
    flagged_df = with_contamination(
        make_df(spark, [row] * n_docs), make_df(spark, [row] * n_items, ITEMS_SCHEMA)
    )
    assert list(row_counts(flagged_df, "contaminated")) == [(False,)] * n_docs
