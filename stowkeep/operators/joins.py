"""Skew-tolerant equi-joins for a left side with hot keys, e.g. one bucket with a third of all rows.

The right side is broadcast only if it is within `spark.sql.autoBroadcastJoinThreshold`.
Otherwise, the join key is salted with a hash of the `spread` columns, which is deterministic
across task retries. Both sides of the salted join are fresh shuffles, the only plan shape in
which adaptive query execution (AQE) can further split a partition that is still skewed.

`how` is `inner`, `left`, `left_semi` or `left_anti`.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bitwise_not,
    bool_or,
    broadcast,
    call_function,
    col,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
    xxhash64,
)

from stowkeep.functions.constants import typed_literal
from stowkeep.sinks.scratch import materialize

# A dimension is replicated once per salt, so keep its salt count low. A large table is replicated
# only for the salts that each key actually uses, tracked as a bitmask in a positive bigint.
NUM_SALTS = 16
_SALT_BITS = 63
_SALT = "_salt"

# Broadcast size of one Bloom filter slot, and a slot limit that Spark can safely broadcast.
_BYTES_PER_SLOT = 24
_MAX_SLOTS = 2**24
# Offsets into a key's hash that select which bits to set in its slot.
_BIT_SHIFTS = (46, 52, 58)

# Maximum on-disk size of a dimension per shuffle partition for a shuffle hash join.
_MAX_HASH_JOIN_BYTES = 32 * 2**20

ColumnNames = str | Sequence[str]


def join_dimension(
    rows: DataFrame,
    dimension: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread: ColumnNames = ()
) -> DataFrame:
    """Join `rows` to a much smaller dimension table using a broadcast or salted join.

    Spark greatly overestimates the size of joined or aggregated tables, so a dimension that looks
    too large to broadcast is materialized and measured. If still too large, it is replicated per salt.

    Without `spread`, rows are salted by input partition ID. This keeps adjacent rows together,
    so sorted paths compress much better in the shuffle.
    """
    can_broadcast = fits_broadcast(dimension)
    if not can_broadcast and _get_broadcast_threshold(dimension) > 0:
        dimension = materialize(dimension)
        can_broadcast = fits_broadcast(dimension)
    if can_broadcast:
        return rows.join(broadcast(dimension), _as_list(on), how)
    replicated = dimension.withColumn(
        _SALT, explode(sequence(lit(0), lit(NUM_SALTS - 1)))
    )
    salt = (
        salt_column(*_as_list(spread)) if spread else spark_partition_id() % NUM_SALTS
    )
    hinted = hint_hash_join_if_small(replicated, NUM_SALTS * estimated_size(dimension))
    return (
        rows.withColumn(_SALT, salt)
        .join(hinted, [_SALT, *_as_list(on)], how)
        .drop(_SALT)
    )


def join_large(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "inner",
    *,
    spread: ColumnNames
) -> DataFrame:
    """Join distinct rows to a table that is too large to replicate for every salt.

    The table is first joined to the distinct keys of `rows`, which have no skew. Matching
    rows are then replicated only for the salts that their key uses.
    """
    keys = _as_list(on)
    if fits_broadcast(table):
        return rows.join(broadcast(table), keys, how)
    salted = _with_salt_bit(rows, spread)
    salt_masks = salted.groupBy(*keys).agg(bit_or(_SALT).alias(_SALT))
    return _join_salted_lookup(salted, salt_masks.join(table, keys), keys, how)


def look_up(
    rows: DataFrame,
    table: DataFrame,
    on: ColumnNames,
    how: str = "left",
    *,
    spread: ColumnNames
) -> DataFrame:
    """Like `join_large`, but for a table with duplicate keys, such as the inventory.

    Each key resolves to the maximum of each non-key column. A single aggregation both deduplicates
    the table and drops keys absent from `rows`, so the table is shuffled only once.
    """
    keys = _as_list(on)
    salted = _with_salt_bit(rows, spread)
    max_values = [
        F.max(column).alias(column) for column in table.columns if column not in keys
    ]
    lookup = (
        salted.select(*keys, _SALT)
        .unionByName(bloom_prefilter(table, rows, keys), allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            bit_or(_SALT).alias(_SALT),
            bool_or(isnull(_SALT)).alias("_found"),
            *max_values
        )
        .where(col("_found") & isnotnull(_SALT))
        .drop("_found")
    )
    return _join_salted_lookup(salted, lookup, keys, how)


def bloom_prefilter(
    rows: DataFrame, filter_keys: DataFrame, on: ColumnNames
) -> DataFrame:
    """Filter `rows` with a Bloom filter built from `filter_keys`, without shuffling `rows`.

    Matching rows are always kept. The filter has as many 64-bit slots as the broadcast threshold
    allows, and only non-empty slots are broadcast. False positives increase as more keys share a slot.
    """
    n_slots = min(_get_broadcast_threshold(rows) // _BYTES_PER_SLOT, _MAX_SLOTS)
    if n_slots < 2:
        return rows
    keys = [col(key).cast(rows.schema[key].dataType) for key in _as_list(on)]
    slot = _hash_bucket(n_slots, *keys)
    mask = bloom_bit_mask(xxhash64(*keys), _BIT_SHIFTS)
    bloom_filter = filter_keys.groupBy(slot.alias("_slot")).agg(
        bit_or(mask).alias("_bits")
    )
    all_bits_set = mask.bitwiseAND(bitwise_not("_bits")) == 0
    return rows.join(
        broadcast(bloom_filter), (slot == col("_slot")) & all_bits_set, "left_semi"
    )


def bloom_bit_mask(key_hash: Column, shifts: Sequence[int]) -> Column:
    """Build a 64-bit mask with one bit per shift, indexed by the low six bits of the shifted hash."""
    one = lit(1).cast("bigint")
    positions = (shiftright(key_hash, shift).cast("int") for shift in shifts)
    bits = (call_function("shiftleft", one, position) for position in positions)
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)


def fits_broadcast(table: DataFrame) -> bool:
    """Return whether the table's estimated size is within the session's broadcast threshold."""
    return estimated_size(table) <= _get_broadcast_threshold(table)


def estimated_size(table: DataFrame) -> int:
    """Return Spark's size estimate in bytes; for a file-backed table, this is the total file size."""
    return int(str(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def hint_hash_join_if_small(table: DataFrame, size_bytes: int) -> DataFrame:
    """Hint a shuffle hash join if this side's partitions are small, to avoid sorting the other side."""
    n_partitions = table.sparkSession._jconf.numShufflePartitions()
    return (
        table.hint("shuffle_hash")
        if size_bytes <= n_partitions * _MAX_HASH_JOIN_BYTES
        else table
    )


def salt_column(*columns: Column | str) -> Column:
    """Return a salt in `[0, NUM_SALTS)` by hashing the columns and the row's partition ID.

    The partition ID helps distribute exact duplicates and is stable across task retries.
    """
    return _hash_bucket(NUM_SALTS, *columns, spark_partition_id())


def _hash_bucket(n_buckets: int, *columns: Column | str) -> Column:
    return pmod(xxhash64(*columns), lit(n_buckets)).cast("int")


def _with_salt_bit(rows: DataFrame, spread: ColumnNames) -> DataFrame:
    """Salt by column values only, since the rows are read twice and their partitioning may differ."""
    position = _hash_bucket(_SALT_BITS, *_as_list(spread))
    return rows.withColumn(
        _SALT, call_function("shiftleft", lit(1).cast("bigint"), position)
    )


def _join_salted_lookup(
    salted: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    """Replicate each lookup row per bit set in its salt mask (usually one), then join."""
    salt_mask = col(_SALT)
    all_bits = typed_literal(
        [1 << position for position in range(_SALT_BITS)], "array<bigint>"
    )
    set_bits = when(bit_count(salt_mask) == 1, array(salt_mask)).otherwise(
        F.filter(all_bits, lambda bit: bit.bitwiseAND(salt_mask) != 0)
    )
    replicated = lookup.withColumn(_SALT, explode(set_bits))
    return salted.join(replicated, [_SALT, *keys], how).drop(_SALT)


def _get_broadcast_threshold(table: DataFrame) -> int:
    return table.sparkSession._jconf.autoBroadcastJoinThreshold()


def _as_list(names: ColumnNames) -> list[str]:
    return [names] if isinstance(names, str) else list(names)
