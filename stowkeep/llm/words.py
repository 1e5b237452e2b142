"""Tokenize batches of UTF-8 texts and hash their words and n-grams."""

from dataclasses import dataclass

import numpy as np

from stowkeep.llm.arrays import RaggedArray, lengths_to_offsets, ranges

# Word-byte lookup tables: all but ASCII whitespace, or only letters, digits and non-ASCII bytes.
NOT_SPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or bytes([byte]).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class WordSpans:
    """Byte ranges of the words in a batch. The spans of text `i` start at index `bounds[i]`."""

    texts: RaggedArray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def spellings(self) -> RaggedArray:
        """Return one row of bytes per word."""
        return RaggedArray.of_lengths(
            self.texts.values[self.inside], self.ends - self.starts
        )

    def hashes(self) -> RaggedArray:
        """Return a 64-bit hash of each word, with one row per text."""
        n_chunks = (self.ends - self.starts + 7) >> 3
        offsets = ranges(0, n_chunks) << 3
        sizes = np.minimum(np.repeat(self.ends - self.starts, n_chunks) - offsets, 8)
        chunks = sliding_uint64(self.texts.values)[
            np.repeat(self.starts, n_chunks) + offsets
        ]
        chunk_hashes = mix64(
            (chunks & LOW_BYTE_MASKS[sizes])
            + (offsets + sizes).view(np.uint64) * GOLDEN_RATIO_64
        )
        return RaggedArray(
            np.add.reduceat(chunk_hashes, lengths_to_offsets(n_chunks)[:-1]),
            self.bounds,
        )

    def numbered(self) -> tuple[RaggedArray, RaggedArray]:
        """Dictionary-encode the words, returning the word IDs per text and the vocabulary."""
        encoded = self.spellings().to_binary().dictionary_encode()
        return RaggedArray(
            encoded.indices.to_numpy(), self.bounds
        ), RaggedArray.of_bytes(encoded.dictionary)


def find_words(texts: RaggedArray, word_byte_table: bytes = NOT_SPACE) -> WordSpans:
    """Tokenize each text into maximal runs of word bytes."""
    is_word_byte = np.frombuffer(
        texts.values.tobytes().translate(word_byte_table), bool
    )
    continues_word = np.zeros(len(is_word_byte) + 1, bool)
    continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
    continues_word[texts.bounds] = False
    starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
    ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
    return WordSpans(
        texts, is_word_byte, starts, ends, np.searchsorted(starts, texts.bounds)
    )


def lower_ascii(texts: RaggedArray) -> RaggedArray:
    """Lowercase only the ASCII letters in each text."""
    return RaggedArray(
        np.frombuffer(texts.values.tobytes().lower(), np.uint8), texts.bounds
    )


def lower(texts: RaggedArray) -> RaggedArray:
    """Lowercase each text using Unicode case mapping."""
    return RaggedArray.of_bytes(
        [str(text, "utf-8", "replace").lower().encode() for text in texts]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = (values ^ (values >> 30)) * _FIRST_MULTIPLIER
    values ^= values >> 27
    values *= _SECOND_MULTIPLIER
    values ^= values >> 31
    return values


def sliding_uint64(data: np.ndarray) -> np.ndarray:
    """Read a little-endian uint64 at every byte offset, zero-padding past the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=1)


def rolling_hashes(hashes: np.ndarray, width: int, stride: int = 1) -> np.ndarray:
    """Hash every sliding window of `width` values, whose elements are `stride` apart."""
    n_windows = max(len(hashes) - (width - 1) * stride, 0)
    combined = hashes[:n_windows].copy()
    for offset in range(stride, width * stride, stride):
        combined *= GOLDEN_RATIO_64
        combined += hashes[offset : offset + n_windows]
    return mix64(combined)


def ngram_hashes(hashes: RaggedArray, width: int) -> RaggedArray:
    """Hash each row's n-grams of length `width`. Shorter rows produce no hashes."""
    counts = np.maximum(hashes.lengths - width + 1, 0)
    window_hashes = rolling_hashes(hashes.values, width)
    return RaggedArray.of_lengths(window_hashes[ranges(hashes.starts, counts)], counts)
