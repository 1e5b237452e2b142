"""Distributed duplicate detection for large numbers of 64-bit keys.

A corpus yields roughly one key per ten bytes. One row per key would be larger than the text
itself, so each task shuffles one array per hash bucket, and buckets are sorted independently.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from stowkeep.llm.arrays import RaggedArray, find_runs
from stowkeep.llm.corpus import choose_group_count
from stowkeep.llm.words import mix64

KEYS_PER_BUCKET = 500_000

# Sentinel for keys already identified as duplicates map-side, which need not be co-located.
_DUPLICATE_MARKER = 0


class KeyBatch(NamedTuple):
    """A batch of hash keys, each with its source text ID and a caller-defined slot number."""

    key: np.ndarray
    text_id: np.ndarray
    slot: np.ndarray


def find_repeated_keys(
    df: DataFrame,
    extract_keys: Callable[[Iterator[pa.RecordBatch]], Iterator[KeyBatch]],
    n_keys: int,
    within_texts: bool = False,
) -> DataFrame:
    """Return `(text_id, slot)` for every occurrence of a key found in at least two texts.

    `n_keys` estimates the total key count. With `within_texts`, repeats within one text count too.
    To avoid skew, a task sends a hot key to its bucket only once per batch. The other occurrences
    are partitioned by text ID, so copies of a key do not accumulate in a single bucket.
    """
    n_buckets = choose_group_count(df.sparkSession, n_keys, KEYS_PER_BUCKET)

    def partition_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for key_batch in extract_keys(batches):
            buffer.append(key_batch)
            if sum(len(batch.key) for batch in buffer) >= KEYS_PER_BUCKET:
                yield _group_keys_by_bucket(buffer, n_buckets, within_texts)
                buffer = []
        if buffer:
            yield _group_keys_by_bucket(buffer, n_buckets, within_texts)

    def find_bucket_duplicates(bucket: pa.Table) -> pa.Table:
        key = RaggedArray.of_bytes(bucket["key"]).values.view(np.uint64)
        text_id = RaggedArray.of_bytes(bucket["text_id"]).values.view(np.int64)
        slot = RaggedArray.of_bytes(bucket["slot"]).values.view(np.int32)
        is_dup, _ = _find_repeats(key, text_id, within_texts)
        output_mask = (is_dup | (key == _DUPLICATE_MARKER)) & (text_id >= 0)
        return pa.table({"text_id": text_id[output_mask], "slot": slot[output_mask]})

    bucketed_df = df.mapInArrow(
        partition_keys, "bucket int, key binary, text_id binary, slot binary"
    )
    return bucketed_df.groupBy("bucket").applyInArrow(
        find_bucket_duplicates, "text_id long, slot int"
    )


def _group_keys_by_bucket(
    batches: list[KeyBatch], n_buckets: int, within_texts: bool
) -> pa.RecordBatch:
    key, text_id, slot = map(np.concatenate, zip(*batches))
    is_dup, representatives = _find_repeats(key, text_id, within_texts)
    bucket = np.append(
        np.where(is_dup, mix64(text_id.view(np.uint64)), key), key[representatives]
    )
    columns = {
        "key": np.append(
            np.where(is_dup, _DUPLICATE_MARKER, key), key[representatives]
        ),
        "text_id": np.append(text_id, np.full(len(representatives), -1)),
        "slot": np.append(slot, np.zeros_like(representatives)).astype(np.int32),
    }
    bucket = (bucket % n_buckets).astype(np.min_scalar_type(n_buckets))
    order = np.argsort(bucket, kind="stable")
    starts, sizes = find_runs(bucket[order])
    arrays = {
        name: RaggedArray.of_lengths(values[order], sizes).to_binary()
        for name, values in columns.items()
    }
    return pa.record_batch({"bucket": bucket[order[starts]].astype(np.int32), **arrays})


def _find_repeats(
    keys: np.ndarray, text_ids: np.ndarray, within_texts: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return a duplicate mask over `keys` and one representative index per duplicated key."""
    order = np.argsort(keys)
    starts, counts = find_runs(keys[order])
    source_ids = order if within_texts else text_ids[order]
    is_dup_run = np.minimum.reduceat(source_ids, starts) < np.maximum.reduceat(
        source_ids, starts
    )
    is_dup = np.zeros(len(keys), bool)
    is_dup[order[is_dup_run.repeat(counts)]] = True
    return is_dup, order[starts[is_dup_run]]
