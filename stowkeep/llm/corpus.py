"""Document schema conventions and checkpointing helpers shared by all operators.

Documents have an integer `doc_id` and a `text`. Null text is treated as empty. Ids may be null
or duplicated: every row is a document, and null ids sort last. An operator that adds columns
preserves all rows and all other columns, and overwrites columns of the same name.
"""

import pickle
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
)

from stowkeep.operators.partitions import get_target_parallelism
from stowkeep.session import overriding
from stowkeep.sinks.files import read_tables
from stowkeep.sinks.scratch import materialize, new_scratch_path, short_lived_scratch

LAST_RANK = 2**63 - 1

# Shuffle files are no longer needed once an intermediate result is materialized.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def utf8_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return coalesce(col(column), lit("")).cast("binary")


def rank(column: str = "doc_id") -> Column:
    """Convert an id to a null-safe sort and join key, mapping null to `LAST_RANK`."""
    return coalesce(col(column).cast("long"), lit(LAST_RANK))


def id_from_rank(rank_col: Column) -> Column:
    """Convert a rank back to its nullable id."""
    return when(rank_col != LAST_RANK, rank_col)


def document_key(id_column: str = "doc_id") -> Column:
    """Build a key from the id and text hash. Operators treat rows with equal keys as identical."""
    return F.struct(
        rank(id_column).alias("rank"), xxhash64(utf8_bytes()).alias("text_hash")
    )


def temp_column_name() -> str:
    """Return a temporary column name that won't collide with the caller's columns."""
    return f"_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column, *field_names: str) -> DataFrame:
    """Evaluate a struct once and add the given fields as columns."""
    temp_col = temp_column_name()
    fields = {name: col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def join_results(
    df: DataFrame,
    join_key: Column,
    results: DataFrame,
    build_columns: Callable[[Column], dict[str, Column]],
) -> DataFrame:
    """Left join `results` on its unique `key` column and add the columns from `build_columns`.

    `build_columns` receives the matching row as a struct, or null if there is no match.
    Both sides are freshly shuffled, so adaptive query execution can split skewed keys.
    """
    key_col = temp_column_name()
    result_col = temp_column_name()
    result_structs = results.select(F.struct("*").alias(result_col))
    joined = df.withColumn(key_col, join_key).join(
        result_structs, col(key_col) == col(result_col)["key"], "left"
    )
    return joined.withColumns(build_columns(col(result_col))).drop(key_col, result_col)


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Materialize the distinct texts as `(text, first_id, copies, text_id, key, n_bytes)`.

    Partial aggregation merges duplicates before the shuffle, so frequent texts don't cause skew.
    `first_id` and `key` come from the duplicate with the lowest rank. `text_id` is a surrogate
    key that is only valid within this materialized table.
    """
    deduplicated = docs.groupBy(utf8_bytes().alias("text")).agg(
        F.min(rank()).alias("first_id"), count("*").alias("copies")
    )
    metadata_columns = {
        "text_id": monotonically_increasing_id(),
        "key": document_key("first_id"),
        "n_bytes": octet_length("text"),
    }
    return store(deduplicated.withColumns(metadata_columns))


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared checkpoint directory and delete its shuffle files."""
    with overriding(df.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(df, "zstd")


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the intermediate results materialized in a `with` block on exit.

    Yields a function that saves the final result so that it outlives the block.
    """
    path = new_scratch_path(spark, "result")

    def save_result(df: DataFrame) -> DataFrame:
        with overriding(spark, _SHUFFLE_CLEANUP_CONF):
            df.write.option("parquet.enable.dictionary", False).parquet(path)
        return read_tables(spark, [path], df.schema)

    with short_lived_scratch(spark):
        yield save_result


def total(df: DataFrame, column: Column | str) -> int:
    """Return the sum of an integer column, or 0 if it has no values."""
    return df.agg(F.sum(column)).first()[0] or 0


def choose_group_count(spark: SparkSession, total_size: int, group_size: int) -> int:
    """Choose enough hash groups to use all cores and keep each near or below `group_size`."""
    return max(-(-total_size // group_size), 4 * get_target_parallelism(spark))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its code, so executors don't need the code installed."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)
