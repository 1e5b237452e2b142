"""Tests for substring deduplication at the byte level (suffix arrays) and word level (FM-indexes)."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stowkeep.llm.arrays import RaggedArray
from stowkeep.llm.fm_index import FMIndex, WaveletTree
from stowkeep.llm.passages import ByteWindows, WordWindows
from stowkeep.llm.substring_dedup import remove_repeated_words
from stowkeep.llm.suffix_array import suffix_arrays
from stowkeep.llm.suffix_dedup import remove_repeated_bytes
from tests.llm import brute_force
from tests.llm.corpora import edge_case_docs, row_counts, make_df

SMALL_ALPHABET_TEXTS = st.lists(
    st.lists(st.integers(0, 2), max_size=30).map(bytes), min_size=1, max_size=5
)


def repetitive_docs():
    """Generate documents from a tiny vocabulary, so short windows overlap and repeat in many patterns."""
    rng = random.Random(3)
    texts = (rng.choices(["a", "b", "ab", "é"], k=rng.randrange(40)) for _ in range(80))
    return [(rng.randrange(60), " ".join(words)) for words in texts]


CASES = {
    "awkward": (edge_case_docs(), 50, 35, {}),
    "crowded anchors": (
        repetitive_docs(),
        13,
        6,
        {"passages_per_anchor": 2, "shard_bytes": 500},
    ),
    "empty": ([], 50, 35, {}),
}


@settings(deadline=None)
@given(SMALL_ALPHABET_TEXTS | st.lists(st.binary(max_size=40), min_size=1, max_size=4))
def test_suffix_arrays_sort_suffixes_of_each_text(texts):
    batch = RaggedArray.of_bytes(texts)
    for text, start, suffix_array in zip(
        texts, batch.starts, RaggedArray(suffix_arrays(batch), batch.bounds)
    ):
        assert [text[pos:] for pos in suffix_array - start] == sorted(
            text[pos:] for pos in range(len(text))
        )


@settings(deadline=None)
@given(
    SMALL_ALPHABET_TEXTS,
    st.lists(st.integers(0, 4), max_size=30).map(bytes),
    st.integers(1, 3),
)
def test_matching_statistics_return_longest_match_lengths(texts, query, min_count):
    texts = [*texts, b"\0\1\2"]
    counts = Counter(
        substring
        for text in texts
        for size in range(1, 31)
        for substring in brute_force.windows(text, size)
    )
    expected = [
        sum(
            counts[query[start:end]] >= min_count
            for end in range(start + 1, len(query) + 1)
        )
        for start in range(len(query))
    ]
    index = FMIndex(RaggedArray.of_bytes(texts))
    actual = index.matching_statistics(
        RaggedArray.of_bytes([query]), np.array([min_count])
    )
    assert actual.values.tolist() == expected


def test_wavelet_tree_size_is_close_to_entropy():
    _, symbols, counts = np.unique(
        np.random.default_rng(0).zipf(1.5, 50_000),
        return_inverse=True,
        return_counts=True,
    )
    entropy = -(counts * np.log2(counts / len(symbols))).sum() / len(symbols)
    assert (
        64 * len(WaveletTree(symbols).words) / len(symbols)
        < entropy + 2
        < np.log2(len(counts))
    )


@pytest.mark.parametrize("gram", [1, 17, 35])
@pytest.mark.parametrize("windows", [ByteWindows(35), WordWindows(35)], ids=str)
def test_each_window_is_in_one_passage_and_equal_windows_share_an_anchor(windows, gram):
    def extract_windows(data):
        symbols = data if isinstance(windows, ByteWindows) else tuple(data.split())
        return brute_force.windows(symbols, windows.width)

    texts = [brute_force.utf8(text) for _, text in edge_case_docs()]
    spans = windows.cut(RaggedArray.of_bytes(texts), gram)
    (passages,) = windows.spell(RaggedArray.of_bytes(texts), [spans])
    actual, anchors_by_window = [], defaultdict(set)
    for passage, anchor in zip(passages.to_pylist(), spans.anchor):
        for window in extract_windows(passage):
            actual.append(window)
            anchors_by_window[window].add(anchor)
    assert actual == [window for text in texts for window in extract_windows(text)]
    assert max(map(len, anchors_by_window.values())) == 1
    assert spans.n_windows.max() <= windows.width


@pytest.mark.parametrize("case", CASES)
def test_removes_byte_spans_seen_in_earlier_documents(spark, at_scale, case):
    docs, width, _, options = CASES[case]
    deduped_df = remove_repeated_bytes(make_df(spark, docs), width=width, **options)
    assert row_counts(
        deduped_df, "doc_id", "text", "key", "kept_bytes", "n_removed"
    ) == Counter(
        (
            doc_id,
            text,
            "extra",
            kept_bytes,
            len(brute_force.utf8(text)) - len(kept_bytes),
        )
        for (doc_id, text), kept_bytes in zip(docs, brute_force.kept_bytes(docs, width))
    )


@pytest.mark.parametrize("case", CASES)
def test_removes_all_occurrences_of_repeated_word_spans(spark, at_scale, case):
    docs, _, width, options = CASES[case]
    deduped_df = remove_repeated_words(make_df(spark, docs), width=width, **options)
    word_counts = [len(brute_force.utf8(text).split()) for _, text in docs]
    assert row_counts(
        deduped_df, "doc_id", "text", "key", "kept_text", "n_words", "n_removed"
    ) == Counter(
        (
            *doc,
            "extra",
            b" ".join(kept_words).decode(),
            n_words,
            n_words - len(kept_words),
        )
        for doc, kept_words, n_words in zip(
            docs, brute_force.deduplicate_words(docs, width), word_counts
        )
    )


def test_spans_are_maximal_and_kept_text_drops_partial_utf8_characters(spark):
    docs = [(1, "abcdé"), (2, "wxyz"), (3, "1wxyzabcdü2wxyz")]
    (row,) = (
        remove_repeated_bytes(make_df(spark, docs), width=4)
        .where("doc_id = 3")
        .collect()
    )
    assert row.removed_spans == [1, 10, 12, 16]
    assert (row.kept_bytes, row.kept_text) == (b"1\xbc2", "12")
