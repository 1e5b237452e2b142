"""Sorted text output per key (e.g. one list per log), where keys may be heavily skewed.

Rows for all keys are sorted together and split into evenly sized files. A byte-range index
locates each key's lines, so they can be fetched or concatenated into a single file.
"""

from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from operator import itemgetter
from uuid import uuid4

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, explode, lit, split

from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.sinks import filesystem
from stowkeep.sinks.scratch import materialize, new_scratch_path, short_lived_scratch
from stowkeep.sources.storage import Storage
from stowkeep.workers import (
    Rows,
    for_each_partition,
    map_partitions,
    register_pickle_by_value,
)

register_pickle_by_value(__name__)

_INDEX_SCHEMA = "key string, file string, offset bigint, length bigint"


def write_sorted(
    df: DataFrame, folder: str, *, key: str, order: Sequence[str], line: Column | str
) -> DataFrame:
    """Lazily write each `line` with a trailing LF when the returned index is materialized.

    Only files listed in the index are valid, since failed tasks may leave orphan files behind.
    """
    folder = filesystem.qualify_path(df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for first_batch in batches:
            file_name = f"part-{TaskContext.get().partitionId():09d}-{uuid4().hex}.txt"
            with Storage().create(f"{folder}/{file_name}") as file:
                for batch in chain([first_batch], batches):
                    yield _append_lines(batch, file, file_name)

    sorted_df = df.repartitionByRange(key, *order).sortWithinPartitions(key, *order)
    text_df = sorted_df.select(
        col(key).alias("key"), concat(line, lit("\n")).alias("text")
    )
    return text_df.mapInArrow(write_partition, _INDEX_SCHEMA)


def fetch_lines(index_df: DataFrame, folder: str, key: str) -> DataFrame:
    """Read a key's lines from `write_sorted` output in order. An unknown key returns no rows."""
    folder = filesystem.qualify_path(index_df.sparkSession, folder)

    def read_partition(ranges: Rows) -> Rows:
        return (
            {"text": text[:-1].decode()}
            for text in _read_pieces(Storage(), folder, ranges)
        )

    ranges_df = index_df.where(col("key") == key).orderBy("file", "offset")
    text_df = map_partitions(ranges_df, read_partition, "text string", rows_per_batch=1)
    return text_df.select(explode(split("text", "\n")).alias("line"))


def write_single_files(
    df: DataFrame, *, order: Sequence[str], line: Column | str
) -> None:
    """Write one file per `url`. Only the final concatenation of each file is sequential."""
    spark = df.sparkSession
    with short_lived_scratch(spark):
        parts_dir = new_scratch_path(spark, "parts")

        def concatenate_parts(ranges: Rows) -> None:
            storage = Storage()
            for url, url_ranges in groupby(ranges, itemgetter("key")):
                with storage.create(url) as file:
                    file.writelines(_read_pieces(storage, parts_dir, url_ranges))

        index_df = materialize(
            write_sorted(df, parts_dir, key="url", order=order, line=line)
        )
        sorted_df = repartition_across_cores(index_df, "key").sortWithinPartitions(
            "key", "file", "offset"
        )
        for_each_partition(sorted_df, concatenate_parts)


def _append_lines(
    batch: pa.RecordBatch, file: pa.NativeFile, file_name: str
) -> pa.RecordBatch:
    key_runs = pc.run_end_encode(batch["key"])
    bounds = [0, *key_runs.run_ends.to_pylist()]
    offsets, lengths = [], []
    for text in pc.binary_join(pa.ListArray.from_arrays(bounds, batch["text"]), ""):
        offsets.append(file.tell())
        lengths.append(file.write(text.as_buffer()))
    ranges = {"file": [file_name] * len(offsets), "offset": offsets, "length": lengths}
    return pa.record_batch({"key": key_runs.values, **ranges})


def _read_pieces(storage: Storage, folder: str, ranges: Rows) -> Iterator[bytes]:
    for file_name, file_ranges in groupby(ranges, itemgetter("file")):
        with storage.open(f"{folder}/{file_name}") as file:
            yield from (
                file.read_at(entry["length"], entry["offset"]) for entry in file_ranges
            )
