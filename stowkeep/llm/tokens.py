"""Token counts and token IDs for full texts, encoded in batches inside Arrow UDFs."""

from collections.abc import Iterator
from functools import cached_property
from itertools import batched
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import AddedToken, Tokenizer

from stowkeep.llm.arrays import RaggedArray, iter_bounded_slices, iter_text_slices
from stowkeep.llm.corpus import broadcast_with_code, utf8_bytes

ENCODING_BYTES = 4 << 20

# When a worker's fragment cache exceeds this size, the newer half of its entries is evicted.
_CACHE_BYTES = 48 << 20
# `tokenizers` stores far more than an ID per token, and is fastest on batches of short inputs.
_INPUT_BYTES = 400
_INPUTS_PER_CALL = 32

# The second-to-last UTF-8 byte of every non-ASCII whitespace character is one of these.
_WIDE_SPACE_BYTES = (0x80, 0x81, 0x9A, 0xC2)
# The separator spans a safe split point, so no fragment can contain it.
_SEPARATOR = "~ "
_PROBE_TEXT = "It's  12 o'clock.\n\n New line,\tend\r\nof\x0cit . \n"


def with_token_counts(
    docs: DataFrame, tokenizer_path: str, *, batch_bytes: int = ENCODING_BYTES
) -> DataFrame:
    """Add `n_tokens`, the token count of each full text, using a `tokenizers` JSON file.

    No special tokens, truncation or padding are applied. A null or empty text has 0 tokens. Rows
    are processed independently, so IDs and duplicates don't matter. An existing `n_tokens` column
    is overwritten. There is no shuffle: each task encodes about `batch_bytes` at a time,
    regardless of text length, and only the counts are returned to the JVM.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_path)

    @arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch, batch_bytes):
                yield pa.array(encoder.value.counts(texts))

    return docs.withColumn("n_tokens", count_tokens(utf8_bytes()))


def broadcast_encoder(spark: SparkSession, tokenizer_path: str) -> Broadcast:
    """Broadcast an `Encoder`, rejecting tokenizers incompatible with `find_safe_split_points`."""
    tokenizer = Tokenizer.from_str(Path(tokenizer_path).read_text(encoding="utf-8"))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = RaggedArray.of_bytes([_PROBE_TEXT.encode()])
    texts = [
        _PROBE_TEXT,
        *(
            str(part, "utf-8")
            for part in RaggedArray(probe.values, find_safe_split_points(probe))
        ),
    ]
    full_encoding, *part_encodings = tokenizer.encode_batch_fast(
        texts, add_special_tokens=False
    )
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if full_encoding.ids != [
        token for part in part_encodings for token in part.ids
    ] or any(
        token.rstrip or len(f"{token.content}.".split()) > 1 for token in added_tokens
    ):
        raise ValueError(
            f"{tokenizer_path} has tokens that run from a word into white space"
        )
    return broadcast_with_code(spark, Encoder(tokenizer.to_str()))


def find_safe_split_points(texts: RaggedArray) -> np.ndarray:
    """Return the byte offsets where texts can be split without changing their tokenization.

    These are the text boundaries and the positions where ASCII whitespace follows non-whitespace.
    """
    data = texts.values
    is_split = np.zeros(len(data) + 1, bool)
    is_space = (data == 0x20) | (data >= 0x09) & (data <= 0x0D)
    is_split[1:-1] = is_space[1:] & (data[:-1] > 0x20)
    after_multibyte = np.flatnonzero(is_split[2:-1] & (data[1:-1] > 0x7F)) + 2
    is_split[after_multibyte] = ~np.isin(data[after_multibyte - 2], _WIDE_SPACE_BYTES)
    is_split[texts.bounds] = True
    return np.flatnonzero(is_split)


class Encoder:
    """Tokenizer wrapper that splits texts at safe points and caches each fragment's token IDs."""

    def __init__(self, tokenizer_json: str, remembered_bytes: int = _CACHE_BYTES):
        self._definition = tokenizer_json
        self._remembered_bytes = remembered_bytes
        self._known = pa.array([], pa.binary())
        self._ids = RaggedArray(np.empty(0, "<u4"), np.zeros(1, np.int64))

    def counts(self, texts: RaggedArray) -> np.ndarray:
        """Return the token count of each text."""
        fragments = self._fragments_of(texts)
        return RaggedArray(self._ids.lengths[fragments.values], fragments.bounds).sums()

    def ids(self, texts: RaggedArray) -> RaggedArray:
        """Return the token IDs of each text as little-endian uint32 values."""
        fragments = self._fragments_of(texts)
        ids = self._ids.take(fragments.values)
        return RaggedArray(ids.values, ids.bounds[fragments.bounds])

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        return tokenizer

    def _fragments_of(self, texts: RaggedArray) -> RaggedArray:
        """Return each text as indices into the fragment cache, encoding and caching any misses."""
        if self._known.nbytes + self._ids.values.nbytes > self._remembered_bytes:
            self._known = self._known[: len(self._known) // 2]
            bounds = self._ids.bounds[: len(self._known) + 1]
            self._ids = RaggedArray(self._ids.values[: bounds[-1]], bounds)
        split_points = find_safe_split_points(texts)
        dict_encoded = (
            RaggedArray(texts.values, split_points).to_binary().dictionary_encode()
        )
        dict_idx = pc.index_in(self._known, dict_encoded.dictionary)
        cache_idx = np.full(len(dict_encoded.dictionary), -1)
        cache_idx[dict_idx.drop_null()] = pc.indices_nonzero(dict_idx.is_valid())
        cache_misses = np.flatnonzero(cache_idx < 0)
        cache_idx[cache_misses] = len(self._known) + np.arange(len(cache_misses))
        self._learn(dict_encoded.dictionary.take(cache_misses))
        return RaggedArray(
            cache_idx[dict_encoded.indices], np.searchsorted(split_points, texts.bounds)
        )

    def _learn(self, fragments: pa.Array) -> None:
        delimited = RaggedArray.of_bytes(
            pc.binary_join_element_wise(fragments, b"", _SEPARATOR.encode())
        )
        stops = [
            rows.stop for rows in iter_bounded_slices(delimited.bounds, _INPUT_BYTES)
        ]
        chunks = RaggedArray(delimited.values, delimited.bounds[[0, *stops]])
        inputs = (str(chunk, "utf-8", "replace") for chunk in chunks)
        encoded = [
            np.array(encoding.ids, "<u4")
            for batch in batched(inputs, _INPUTS_PER_CALL)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]
        ids = np.concatenate([np.empty(0, "<u4"), *encoded])
        is_separator = ids == self._tokenizer.token_to_id(_SEPARATOR)
        ends = (
            len(self._ids.values)
            + np.flatnonzero(is_separator)
            - np.arange(len(fragments))
        )
        self._known, self._ids = (
            pa.concat_arrays([self._known, fragments]),
            RaggedArray(
                np.append(self._ids.values, ids[~is_separator]),
                np.append(self._ids.bounds, ends),
            ),
        )
