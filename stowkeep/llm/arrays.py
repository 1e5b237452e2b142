"""Ragged arrays backed by flat NumPy buffers, for vectorized processing of whole batches."""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

# Bytes of text a task processes at a time. Intermediate arrays are tens of times larger.
BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class RaggedArray:
    """An array of variable-length rows, where row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_lengths(cls, values: np.ndarray, lengths: np.ndarray) -> Self:
        return cls(values, lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, column: pa.Array | pa.ChunkedArray | list[bytes]) -> Self:
        """Build from the bytes of a string or binary column. The column must not contain nulls."""
        column = (
            pa.array(column, pa.binary())
            if isinstance(column, list)
            else _combine_chunks(column)
        )
        if not len(column):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = column.cast(pa.large_binary())
        _, offsets, data = column.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        return cls(
            np.frombuffer(data, np.uint8)[bounds[0] : bounds[-1]], bounds - bounds[0]
        )

    @classmethod
    def of_lists(cls, column: pa.Array | pa.ChunkedArray) -> Self:
        """Build from a numeric list column. The column must not contain nulls."""
        column = _combine_chunks(column)
        return cls.of_lengths(
            column.flatten().to_numpy(), column.value_lengths().to_numpy()
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return map(self.__getitem__, range(len(self)))

    @property
    def starts(self) -> np.ndarray:
        return self.bounds[:-1]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row."""
        totals = np.zeros(len(self), self.values.dtype)
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(self.values, self.starts[non_empty])
        return totals

    def take(self, rows: np.ndarray | slice) -> Self:
        return self.spans(self.starts[rows], self.bounds[1:][rows] - self.starts[rows])

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> Self:
        """Return a new array whose rows are the given spans of the flat values."""
        return self.of_lengths(self.values[ranges(starts, lengths)], lengths)

    def to_binary(self) -> pa.Array:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array. Hashes become int64, as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), values)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each run in which all keys are constant."""
    is_boundary = np.zeros(len(keys[0]) + 1, bool)
    is_boundary[0] = is_boundary[-1] = True
    for key in keys:
        is_boundary[1:-1] |= key[1:] != key[:-1]
    offsets = is_boundary.nonzero()[0]
    return offsets[:-1], offsets[1:] - offsets[:-1]


def iter_bounded_slices(
    offsets: np.ndarray, limit: int = BATCH_BYTES
) -> Iterator[slice]:
    """Yield row slices of at most `limit` values. A row over the limit gets its own slice."""
    start = 0
    while start < len(offsets) - 1:
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def iter_text_slices(
    column: pa.Array, limit: int = BATCH_BYTES
) -> Iterator[RaggedArray]:
    """Yield the texts of a column in chunks of about `limit` bytes."""
    for row_slice in iter_bounded_slices(RaggedArray.of_bytes(column).bounds, limit):
        yield RaggedArray.of_bytes(column[row_slice])


def iter_text_batches(
    batches: Iterator[pa.RecordBatch], limit: int = BATCH_BYTES
) -> Iterator[tuple[pa.RecordBatch, RaggedArray]]:
    """Yield sub-batches with their `text` bytes, about `limit` bytes of text at a time."""
    for batch in batches:
        for row_slice in iter_bounded_slices(
            RaggedArray.of_bytes(batch["text"]).bounds, limit
        ):
            yield batch[row_slice], RaggedArray.of_bytes(batch["text"][row_slice])


def compute_spanning_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to at most one per node, pointing to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([left, right]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = nodes != nodes[roots]
    return nodes[is_non_root], nodes[roots[is_non_root]]


def _combine_chunks(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
