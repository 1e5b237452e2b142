"""Pack tokenized documents into training sequences with sum-of-squares bin packing.

The algorithm (Csirik, Johnson, Kenyon, Orlin, Shor and Weber, 2006) counts open sequences by gap
(remaining capacity) and places each piece so as to minimize the sum of the squared counts. This
keeps a few gaps of every size available, so later pieces can find an exact fit.
"""

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    flatten,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from stowkeep.llm.arrays import RaggedArray, ranges, iter_text_batches
from stowkeep.llm.corpus import store, utf8_bytes
from stowkeep.llm.tokens import ENCODING_BYTES, broadcast_encoder

PIECES_PER_GROUP = 50_000

_PIECES_SCHEMA = "doc_id long, piece int, start long, length long, ids_crc32 long"
_NEW_SEQUENCE, _NO_SUCH_GAP = 1 << 29, 1 << 30


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    *,
    capacity: int = 2048,
    end_id: int = 0,
    with_ids: bool = False,
    pieces_per_group: int = PIECES_PER_GROUP,
) -> DataFrame:
    """Tokenize all documents and pack them into sequences of at most `capacity` tokens.

    `end_id` is appended to every document, so a null or empty text yields only that token. Only
    documents longer than `capacity` are split: the first piece holds the remainder and the others
    are full. Rows with null or duplicate ids are packed as usual, and other columns are ignored.

    Returns `(doc_id, piece, start, length, ids_crc32, sequence_id, offset)` per piece, plus `ids`
    if `with_ids` is set. Packing uses only the lengths and runs in hash-partitioned groups of about
    `pieces_per_group` pieces, so large sources or many duplicates do not cause task skew.
    """
    split_docs = _split_into_pieces(docs, tokenizer_file, capacity, end_id, with_ids)
    pieces = store(split_docs.withColumn("piece_id", monotonically_increasing_id()))
    piece_metadata = pieces.drop("ids")
    is_full = col("length") == capacity
    full_pieces = piece_metadata.where(is_full).withColumns(
        {"sequence_id": col("piece_id"), "offset": lit(0).cast("long")}
    )
    n_groups = max(1, -(-piece_metadata.where(~is_full).count() // pieces_per_group))

    def pack_group(group: pa.Table) -> pa.Table:
        tiebreakers = [(name, "ascending") for name in ("doc_id", "piece_id")]
        group = group.drop_columns("group").sort_by(
            [("length", "descending"), *tiebreakers]
        )
        first_pieces, offsets = pack_sum_of_squares(
            group["length"].to_pylist(), capacity
        )
        group = group.append_column("sequence_id", group["piece_id"].take(first_pieces))
        return group.append_column("offset", pa.array(offsets, pa.int64()))

    packed = (
        piece_metadata.where(~is_full)
        .withColumn("group", pmod(xxhash64("piece_id"), lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            pack_group,
            f"{_PIECES_SCHEMA}, piece_id long, sequence_id long, offset long",
        )
        .unionByName(full_pieces)
    )
    if with_ids:
        packed = packed.join(pieces.select("piece_id", "ids").hint("merge"), "piece_id")
    return packed.drop("piece_id")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces packed using `with_ids` into `(sequence_id, ids, doc_ids, offsets)`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        flatten("pieces.ids").alias("ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def pack_sum_of_squares(
    lengths: list[int], capacity: int
) -> tuple[list[int], list[int]]:
    """Pack pieces in order, returning each piece's sequence and its offset in that sequence.

    A sequence is identified by the index of its first piece. Ties are broken by tightest fit. A
    new sequence is opened only if no open one has enough capacity: the input is finite, so gaps
    created only for future pieces would stay unfilled.
    """
    sequences_by_gap = [[] for _ in range(capacity + 1)]
    # Change in the sum of squares when a gap's count goes down or up. Full sequences don't count.
    removal_cost = np.full(capacity + 1, _NO_SUCH_GAP, np.int32)
    insertion_cost = np.ones(capacity + 1, np.int32)
    removal_cost[capacity], insertion_cost[0] = _NEW_SEQUENCE, 0
    first_pieces, offsets = [], []
    for piece, length in enumerate(lengths):
        new_gap = int(
            (removal_cost[length:] + insertion_cost[: capacity + 1 - length]).argmin()
        )
        old_gap = new_gap + length
        first_piece = sequences_by_gap[old_gap].pop() if old_gap < capacity else piece
        sequences_by_gap[new_gap].append(first_piece)
        for gap in (old_gap, new_gap):
            if 0 < gap < capacity:
                count = len(sequences_by_gap[gap])
                removal_cost[gap] = 1 - 2 * count if count else _NO_SUCH_GAP
                insertion_cost[gap] = 1 + 2 * count
        first_pieces.append(first_piece)
        offsets.append(capacity - old_gap)
    return first_pieces, offsets


def _split_into_pieces(
    docs: DataFrame, tokenizer_file: str, capacity: int, end_id: int, with_ids: bool
) -> DataFrame:
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch, texts in iter_text_batches(batches, ENCODING_BYTES):
            token_ids = encoder.value.ids(texts)
            n_full, first_length = np.divmod(token_ids.lengths, capacity)
            doc_indices = np.repeat(np.arange(len(token_ids)), n_full + 1)
            piece_indices = ranges(0, n_full + 1)
            ends = first_length[doc_indices] + 1 + piece_indices * capacity
            lengths = np.minimum(ends, capacity)
            pieces = RaggedArray.of_lengths(
                np.insert(token_ids.values, token_ids.bounds[1:], end_id), lengths
            )
            columns = {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "ids_crc32": pa.array(map(zlib.crc32, pieces), pa.int64()),
            }
            if with_ids:
                columns["ids"] = pieces.to_lists().cast(pa.list_(pa.int32()))
            yield pa.record_batch(columns)

    texts = docs.select(col("doc_id").cast("long"), utf8_bytes().alias("text"))
    return texts.mapInArrow(
        tokenize_and_split,
        f"{_PIECES_SCHEMA}, ids array<int>" if with_ids else _PIECES_SCHEMA,
    )
