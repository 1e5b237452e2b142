"""Tests for token counting and packing, checked against unchunked encoding with the tokenizers library."""

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, normalizers

from stowkeep.llm.arrays import RaggedArray, iter_bounded_slices
from stowkeep.llm.inputs import (
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    resolve_tokenizer_path,
)
from stowkeep.llm.packing import assemble_sequences, pack_documents, pack_sum_of_squares
from stowkeep.llm.tokens import Encoder, find_safe_split_points, with_token_counts
from tests.compare import get_query_plan
from tests.llm.corpora import edge_case_docs, row_counts, make_df

TEXT_FRAGMENTS = [*"aZ1.~' \n\t\r\v\f\x1c\x85\xa0    　é́Σ😀", "'s", "<|endoftext|>"]
CORPORA = {"awkward": edge_case_docs(), "empty": []}


@pytest.fixture(scope="module", params=[COUNTING_TOKENIZER, PACKING_TOKENIZER])
def encoders(request):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(request.param))
    return tokenizer, Encoder(tokenizer.to_str(), remembered_bytes=2_000)


def encode_unchunked(tokenizer: Tokenizer, texts: list) -> list[list[int]]:
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@settings(deadline=None, max_examples=500)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_splitting_at_safe_boundaries_preserves_tokens(encoders, texts):
    tokenizer, encoder = encoders
    actual = encoder.ids(RaggedArray.of_bytes([text.encode() for text in texts]))
    assert [ids.tolist() for ids in actual] == encode_unchunked(tokenizer, texts)


@pytest.mark.parametrize("gap", ["\t", "\r\n", "\r", "\f"])
def test_splits_long_text_without_spaces(encoders, gap):
    tokenizer, encoder = encoders
    text = gap.join(f"cell{n % 50}" for n in range(5_000))
    texts = RaggedArray.of_bytes([text.encode()])
    assert np.diff(find_safe_split_points(texts)).max() <= len(f"{gap}cell49")
    assert [ids.tolist() for ids in encoder.ids(texts)] == encode_unchunked(
        tokenizer, [text]
    )


def test_batches_are_balanced_by_bytes():
    slices = iter_bounded_slices(np.cumsum([0, 4, 4, 2, 30, 0, 9, 2]), 10)
    assert list(slices) == [slice(0, 3), slice(3, 4), slice(4, 6), slice(6, 7)]


@pytest.mark.parametrize("corpus", CORPORA)
def test_token_counts_match_unchunked_encoding_without_shuffle(spark, corpus):
    docs = CORPORA[corpus]
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER)
    counts_df = with_token_counts(
        make_df(spark, docs), tokenizer_path, batch_bytes=3_000
    )
    ids_per_doc = encode_unchunked(
        Tokenizer.from_file(tokenizer_path), [text for _, text in docs]
    )
    expected = Counter((*doc, "extra", len(ids)) for doc, ids in zip(docs, ids_per_doc))
    assert row_counts(counts_df, "doc_id", "text", "key", "n_tokens") == expected
    assert "Exchange" not in get_query_plan(counts_df)


def test_rejects_tokenizer_incompatible_with_splitting(spark, tmp_path):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER))
    tokenizer.normalizer = normalizers.Prepend("_")
    tokenizer.save(str(tmp_path / "prefixed.json"))
    with pytest.raises(ValueError, match="white space"):
        with_token_counts(make_df(spark, []), str(tmp_path / "prefixed.json"))


@settings(deadline=None)
@given(st.lists(st.integers(1, 12), max_size=60))
def test_each_placement_minimizes_sum_of_squares(lengths):
    free_space = {}

    def placement_cost(bin_id: int, length: int) -> int:
        counts = Counter((free_space | {bin_id: free_space[bin_id] - length}).values())
        return sum(count**2 for gap, count in counts.items() if gap)

    for piece_index, (length, bin_id, offset) in enumerate(
        zip(lengths, *pack_sum_of_squares(lengths, 12))
    ):
        if costs := [
            placement_cost(candidate, length)
            for candidate, gap in free_space.items()
            if gap >= length
        ]:
            assert placement_cost(bin_id, length) == min(costs)
        else:
            assert bin_id == piece_index
        assert length <= free_space.get(bin_id, 12) == 12 - offset
        free_space[bin_id] = 12 - offset - length


def test_packing_is_near_optimal():
    rng = random.Random(0)
    lengths = [int(rng.lognormvariate(6.4, 1)) % 2048 + 1 for _ in range(9_000)]
    bin_ids, _ = pack_sum_of_squares(sorted(lengths, reverse=True), 2048)
    assert len(set(bin_ids)) <= 1.002 * sum(lengths) / 2048


@pytest.mark.parametrize("corpus", CORPORA)
def test_documents_round_trip_through_packed_sequences(spark, corpus):
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER)
    docs = CORPORA[corpus] and [
        *CORPORA[corpus],
        *((n, " a" * n) for n in (62, 63, 64, 127, 128)),
    ]
    packed_df = pack_documents(
        make_df(spark, docs),
        tokenizer_path,
        capacity=64,
        with_ids=True,
        pieces_per_group=50,
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "ids").collect()
    )
    actual, sequence_lengths = Counter(), Counter()
    for piece in packed_df.orderBy("offset").collect():
        ids = sequences[piece.sequence_id][piece.offset : piece.offset + piece.length]
        assert piece.offset == sequence_lengths[piece.sequence_id] <= 64 - piece.length
        assert piece.ids_crc32 == zlib.crc32(np.array(ids, "<u4"))
        sequence_lengths[piece.sequence_id] += piece.length
        actual[piece.doc_id, piece.piece, piece.start, *ids] += 1

    expected = Counter()
    for (doc_id, _), ids in zip(
        docs,
        encode_unchunked(Tokenizer.from_file(tokenizer_path), [t for _, t in docs]),
    ):
        ends = range(len(ids) + 1, 0, -64)[::-1]
        for piece_index, (start, end) in enumerate(zip([0, *ends], ends)):
            expected[
                doc_id, piece_index, start, *ids[start:end], *[0] * (end > len(ids))
            ] += 1
    assert actual == expected
