"""Finds the submission ids contained in paths using an equi-join.

Testing every path against every id of its workspace is quadratic. Instead, a few candidate
substrings are extracted from each path and used as join keys. No id is missed regardless of
its format, which only affects the number of candidates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_sort,
    array_union,
    bit_or,
    bitwise_not,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    contains,
    count,
    exists,
    explode_outer,
    flatten,
    format_string,
    get,
    least,
    left,
    lit,
    log2,
    pmod,
    posexplode,
    posexplode_outer,
    position,
    regexp_extract_all,
    regexp_replace,
    row_number,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)

from stowkeep.functions.paths import object_name
from stowkeep.operators.joins import (
    bloom_bit_mask,
    fits_broadcast,
    join_dimension,
    bloom_prefilter,
)
from stowkeep.operators.ranges import KeyRanges, look_up_range_partitioned
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY

SUBMISSION_KEY = ["bucket", "submission_id"]

# Java matches an enumerated character class with one lookup; ranges are several times slower.
_HEX = "[0123456789abcdef]"
_UUID_TAIL = "".join(f"-{_HEX}{{{length}}}" for length in (4, 4, 4, 12))
# Using a lookbehind for the first group also finds a UUID that overlaps the end of another.
_OVERLAPPING_UUID_PATTERN = _UUID_TAIL + "(?<=(.{36}))"

# A path's stem is its bucket plus this many characters. The length doesn't affect the results;
# this value usually lets all outputs of a submission share a single lookup.
_STEM_LENGTH = len("/submissions/") + 36

# A bucket's Bloom filter has one 64-bit word per id, up to this limit. The shifts select the
# parts of an id's hash that determine which bits it sets in its word.
_MAX_FILTER_WORDS = 16_384
_BIT_SHIFTS = (34, 40, 46, 52, 58)


def ids_by_bucket(submissions: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Return the distinct `SUBMISSION_KEY` pairs of workspace bucket and submission id."""
    buckets = workspaces.select(*WORKSPACE_KEY, "bucket")
    with_bucket = join_dimension(
        submissions, buckets, WORKSPACE_KEY, spread="submission_id"
    )
    return materialize(with_bucket.select(*SUBMISSION_KEY).distinct())


def with_candidate_ids(df: DataFrame, ids: DataFrame) -> DataFrame:
    """Add `candidates`: substrings of `path` that include every matching id of its `bucket`.

    Most ids are UUIDs, which are extracted by regex. A bucket's nonstandard ids are profiled by
    their lengths, their characters and a bounded-size Bloom filter. Substrings are filtered
    against that profile within each row, so very few false positives are emitted.
    """
    uuids = regexp_extract_all(object_name("path"), lit(_OVERLAPPING_UUID_PATTERN), 1)
    matches = regexp_extract_all("path", col("pattern"), 1)
    substrings = transform(
        matches, lambda m: transform("lengths", lambda n: left(m, n))
    )
    likely_ids = F.filter(
        flatten(substrings), lambda s: exists(array(xxhash64(s)), _might_contain)
    )
    candidates = array_union(uuids, coalesce(likely_ids, array()))
    with_profile = join_dimension(df, _profile_nonstandard_ids(ids), "bucket", "left")
    return with_profile.select(*df.columns, candidates.alias("candidates"))


def with_submission_flag(
    listing: DataFrame, extra_rows: DataFrame, ids: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate `listing` and `extra_rows` by `path`, and add `from_submission`.

    Paths are shuffled once regardless of the number of ids, and are sorted within partitions.
    Aggregates must ignore nulls. Inputs are read several times, so they should be materialized.
    """
    if not fits_broadcast(ids):
        return _flag_by_prefix(
            listing, extra_rows, ids, aggregates
        ).sortWithinPartitions("path")
    id_lookup = broadcast(ids.withColumn("holds_id", lit(True)))
    probes = with_candidate_ids(listing, ids).select(
        *listing.columns,
        posexplode_outer("candidates").alias("position", "submission_id"),
    )
    is_first = coalesce("position", lit(0)) == 0
    values = [
        when(is_first, col(name)).alias(name) for name in listing.drop("path").columns
    ]
    joined = probes.join(id_lookup, SUBMISSION_KEY, "left").where(
        is_first | col("holds_id")
    )
    df = joined.select("path", *values, "holds_id").unionByName(
        extra_rows, allowMissingColumns=True
    )
    ranges = KeyRanges.of(
        listing.select("path").union(extra_rows.select("path")), "path"
    )
    return ranges.aggregate(
        df, *aggregates, (count("holds_id") > 0).alias("from_submission")
    )


def _flag_by_prefix(
    listing: DataFrame,
    extra_rows: DataFrame,
    ids: DataFrame,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Flag paths with one id lookup per shared prefix, sorting matched prefixes with the paths.

    Rows are range-partitioned by stem, so a prefix sorts just before its paths in their partition.
    If a stem has too many paths for one task, each of those paths becomes its own stem.
    """
    paths = listing.unionByName(extra_rows, allowMissingColumns=True).withColumn(
        "is_path", lit(True)
    )
    df = _with_stem(paths)
    candidates = _with_stem(with_candidate_ids(listing, ids))
    ranges = KeyRanges.of(df, "stem")
    if ranges.hot_slots:
        stem = when(ranges.is_hot(), concat("stem", "rest")).otherwise(col("stem"))
        new_keys = {
            "stem": stem,
            "rest": when(ranges.is_hot(), "").otherwise(col("rest")),
        }
        df = df.withColumns(new_keys)
        candidates = candidates.withColumns(new_keys)
        ranges = KeyRanges.of(df, "stem")
    df = df.unionByName(
        _find_prefixes_with_ids(candidates, ids), allowMissingColumns=True
    )

    # UTF-8 never contains 0xFF, so every string starting with a prefix sorts below prefix + 0xFF.
    suffix = col("rest").cast("binary")
    upper_bound = when(col("holds_id"), concat(suffix, lit(b"\xff")))
    window = (
        Window.partitionBy("stem")
        .orderBy("rest")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    matches_prefix = coalesce(suffix < F.max(upper_bound).over(window), lit(False))
    flag_aggregates = [F.max(flag).alias(flag) for flag in ("is_path", "holds_id")]

    def aggregate_and_flag(subset: DataFrame) -> DataFrame:
        return (
            subset.groupBy("stem", "rest")
            .agg(*aggregates, *flag_aggregates)
            .select(concat("stem", "rest").alias("path"), "*")
            .withColumn("from_submission", matches_prefix)
            .where("is_path")
            .drop("stem", "rest", "is_path", "holds_id")
        )

    non_skewed = aggregate_and_flag(ranges.cut(df.where(~ranges.is_hot())))
    return (
        non_skewed.union(aggregate_and_flag(df.where(ranges.is_hot())))
        if ranges.hot_slots
        else non_skewed
    )


def _with_stem(df: DataFrame) -> DataFrame:
    """Split each `path` into `stem` and `rest` columns."""
    with_offset = df.withColumn(
        "cut", F.length(substring_index("path", "/", 3)) + _STEM_LENGTH
    )
    parts = {"stem": left("path", "cut"), "rest": substr("path", col("cut") + 1)}
    return with_offset.withColumns(parts).drop("path", "cut")


def _find_prefixes_with_ids(candidates: DataFrame, ids: DataFrame) -> DataFrame:
    """Return prefixes containing an id of their bucket, with `rest` truncated after the id."""
    probes = candidates.withColumn("submission_id", explode_outer("candidates"))
    id_start = position("submission_id", concat("stem", "rest"))
    truncated_rest = left(
        "rest", id_start - 1 + F.length("submission_id") - F.length("stem")
    )
    prefixes = (
        bloom_prefilter(probes.dropna(subset="submission_id"), ids, SUBMISSION_KEY)
        .select(*SUBMISSION_KEY, "stem", truncated_rest.alias("rest"))
        .distinct()
        .sortWithinPartitions("stem", "rest")
    )
    prefixes = materialize(prefixes, "zstd")
    matched = look_up_range_partitioned(
        prefixes, ids, SUBMISSION_KEY, "left_semi", spread=["stem", "rest"]
    )
    return matched.select("stem", "rest", lit(True).alias("holds_id"))


def _profile_nonstandard_ids(ids: DataFrame) -> DataFrame:
    """Return the `lengths`, Bloom `filter` and regex `pattern` of each bucket's nonstandard ids.

    Bucket names aren't searched for UUIDs, so an id within its bucket's name counts as nonstandard.
    """
    is_uuid = col("submission_id").rlike(rf"\A{_HEX}{{8}}{_UUID_TAIL}\z")
    characters = posexplode(split("submission_id", "")).alias("position", "character")
    pattern = format_string(
        "(?=([%s][%s]{%d,%d}))",
        _character_class(when(col("position") == 0, col("character"))),
        _character_class(col("character")),
        F.min("length") - 1,
        F.max("length") - 1,
    )
    nonstandard_ids = ids.where(~is_uuid | contains("bucket", "submission_id"))
    return (
        nonstandard_ids.select(
            "bucket", F.length("submission_id").alias("length"), characters
        )
        .groupBy("bucket")
        .agg(collect_set("length").alias("lengths"), pattern.alias("pattern"))
        .join(_build_bloom_filters(nonstandard_ids), "bucket")
    )


def _build_bloom_filters(ids: DataFrame) -> DataFrame:
    """Build each bucket's Bloom `filter` at full size, then fold it to fit the words in use."""
    hashed = xxhash64("submission_id")
    words = ids.groupBy("bucket", pmod(hashed, _MAX_FILTER_WORDS).alias("place")).agg(
        bit_or(bloom_bit_mask(hashed, _BIT_SHIFTS)).alias("bits")
    )
    size = F.pow(2, ceil(log2(count("*").over(Window.partitionBy("bucket"))))).cast(
        "int"
    )
    word_rank = row_number().over(Window.partitionBy("bucket").orderBy("place"))
    # Emit two zero words per word as padding, so every index of the folded filter has a row.
    word_indices = array(col("place"), 2 * col("nth"), 2 * col("nth") + 1)
    return (
        words.withColumns(
            {"size": least(size, lit(_MAX_FILTER_WORDS)), "nth": word_rank}
        )
        .select("*", posexplode(word_indices).alias("kind", "unfolded"))
        .groupBy("bucket", (col("unfolded") % col("size")).alias("place"))
        .agg(bit_or(when(col("kind") == 0, col("bits")).otherwise(0)).alias("bits"))
        .groupBy("bucket")
        .agg(array_sort(collect_list(struct("place", "bits")))["bits"].alias("filter"))
    )


def _might_contain(hashed: Column) -> Column:
    word = get("filter", pmod(hashed, F.size("filter")).cast("int"))
    return bloom_bit_mask(hashed, _BIT_SHIFTS).bitwiseAND(bitwise_not(word)) == 0


def _character_class(character: Column) -> Column:
    """Aggregate characters into the escaped body of a regex character class."""
    return regexp_replace(array_join(collect_set(character), ""), r"\p{Punct}", r"\\$0")
