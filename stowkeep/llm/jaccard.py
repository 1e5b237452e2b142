"""Group near-duplicate documents with an exact Jaccard join on partitioned shingle sets.

See `shingles` for the partitioning scheme. The join has five steps, none of which introduces
false negatives:

1. Filter out sets that share too few segment subsets with other sets.
2. Build an inverted index of the remaining subsets and their single-shingle deletions.
3. For each set, skip as many of its longest posting lists as the pigeonhole principle allows,
   and probe the rest.
4. Verify each set against one *hub*, the most frequent representative of its posting lists. This
   connects most of any near-duplicate group at a cost linear in the group's size.
5. Verify sets that share a posting list but are not yet connected, in blocks of bounded size.

Wherever a join key may be skewed, both sides are materialized or reshuffled so that adaptive
query execution can split the skewed partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    arrow_udf,
    bool_or,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    dense_rank,
    desc,
    explode,
    greatest,
    lead,
    least,
    lit,
    max_by,
    min_by,
    mode,
    pmod,
    row_number,
    sha2,
    size,
    struct,
    unhex,
    when,
    xxhash64,
)

from stowkeep.llm import corpus
from stowkeep.llm.arrays import (
    RaggedArray,
    iter_bounded_slices,
    compute_spanning_edges,
    iter_text_batches,
    iter_text_slices,
)
from stowkeep.llm.corpus import store
from stowkeep.llm.repeats import KeyBatch, find_repeated_keys
from stowkeep.llm.shingles import SizeBands, build_shingle_sets, find_similar_pairs
from stowkeep.operators.graphs import connected_components

SHINGLES_PER_BLOCK = 1 << 19

# Added to each set's shingle count when sizing blocks, which bounds the number of sets per block.
_OVERHEAD_PER_SET = 256
_SHINGLES_PER_BATCH = 1 << 17
_POSTING_LIST_KEY = ["signature", "deleted"]
_ROLES = ["host", "guest"]


def with_near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = 5,
    percent: int = 80,
    shingles_per_block: int = SHINGLES_PER_BLOCK,
) -> DataFrame:
    """Link documents whose word shingle sets have a Jaccard similarity of at least `percent`.

    Adds `n_shingles`, `component_id` (the smallest id in the document's connected component) and
    `is_first`, which marks one document per group. Existing columns with these names are replaced.

    A null, empty or blank text has no shingles and forms its own group. Null ids sort last. If
    different texts tie for the smallest id, only one is marked first, but rows with the same id
    and text are marked together. Shingles are compared by their 64-bit hashes.
    """
    bands = SizeBands(percent)
    digest = unhex(sha2(corpus.utf8_bytes(), 256))
    with corpus.passing_steps(docs.sparkSession) as store_result:
        texts = corpus.deduplicate_texts(docs)
        sets = store(_build_candidate_sets(texts, shingle_words, bands))
        postings = _build_inverted_index(sets, bands)
        allocated = store(_allocate_probes(postings))
        probes = allocated.where("is_probed")
        hubs = allocated.where("is_dearest")
        labels = store(connected_components(_find_hub_edges(hubs, sets, percent)))
        members = store(_assign_blocks(sets, hubs, labels, shingles_per_block))
        edges = _verify_blocks(
            _find_candidate_block_pairs(probes, postings, members),
            members,
            sets,
            percent,
        )
        merged_labels = store(connected_components(edges))
        labelled = _with_component_label(
            texts.select("text_id", "key"), "text_id", labels, "group"
        )
        grouped = store(
            _with_component_label(labelled, "group", merged_labels, "group")
        )
        first_keys = store(grouped.groupBy("group").agg(F.min("key").alias("first")))
        n_shingles = (
            size(_shingles_column(shingle_words)).cast("long").alias("n_shingles")
        )
        text_stats = texts.select("text_id", digest.alias("key"), n_shingles)
        results = store_result(
            text_stats.join(grouped.drop("key").join(first_keys, "group"), "text_id")
        )

    def build_output_columns(result: Column) -> dict[str, Column]:
        first_key = when(result["n_shingles"] > 0, result["first"]).otherwise(
            col(doc_key_col)
        )
        return {
            "n_shingles": result["n_shingles"],
            "component_id": corpus.id_from_rank(first_key["rank"]),
            "is_first": first_key == col(doc_key_col),
        }

    doc_key_col = corpus.temp_column_name()
    keyed_docs = docs.withColumn(doc_key_col, corpus.document_key())
    return corpus.join_results(keyed_docs, digest, results, build_output_columns).drop(
        doc_key_col
    )


def _shingles_column(width: int) -> Column:
    @arrow_udf("array<long>")
    def compute_shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield build_shingle_sets(texts, width).to_lists()

    return compute_shingles("text")


def _build_candidate_sets(texts: DataFrame, width: int, bands: SizeBands) -> DataFrame:
    """Return `(text_id, typicality, shingles, size)` for sets that may have a near duplicate.

    `typicality` increases with the number of subsets that a set shares with other sets.
    """

    def iter_subset_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[KeyBatch]:
        for batch, text_bytes in iter_text_batches(batches):
            sets = build_shingle_sets(text_bytes, width)
            for cross_band in (False, True):
                partitioned = bands.partition(sets, cross_band)
                min_matches = bands.equal_segments(partitioned) * (
                    -1 if cross_band else 1
                )
                text_ids = batch["text_id"].to_numpy()[partitioned.rows]
                counts = partitioned.signatures.lengths
                yield KeyBatch(
                    partitioned.signatures.values,
                    text_ids.repeat(counts),
                    min_matches.repeat(counts),
                )

    n_subsets = corpus.total(texts, "n_bytes") // 10
    shared_subsets = find_repeated_keys(
        texts.select("text_id", "text"), iter_subset_keys, n_subsets
    )
    own_band_matches = F.max(when(col("slot") > 0, col("count")).otherwise(0))
    candidates = store(
        shared_subsets.groupBy("text_id", "slot")
        .count()
        .where(col("count") >= F.abs("slot"))
        .groupBy("text_id")
        .agg((own_band_matches + F.hash("text_id") / 2**32).alias("typicality"))
    )
    candidate_texts = texts.join(candidates, "text_id")
    sets = candidate_texts.select(
        "text_id", "typicality", _shingles_column(width).alias("shingles")
    )
    return sets.withColumn("size", size("shingles"))


def _build_inverted_index(sets: DataFrame, bands: SizeBands) -> DataFrame:
    """Return a posting for each subset and each single-shingle deletion that matches a subset."""

    def build_postings(deleted: bool) -> DataFrame:
        def explode_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                batch_sets = RaggedArray.of_lists(batch["shingles"])
                for rows in iter_bounded_slices(batch_sets.bounds, _SHINGLES_PER_BATCH):
                    for cross_band in (False, True):
                        yield _build_index_batch(
                            batch[rows],
                            batch_sets.take(rows),
                            bands,
                            cross_band,
                            deleted,
                        )

        schema = (
            "text_id long, typicality double, visiting boolean, spare int, "
            "segment int, signature long"
        )
        return sets.mapInArrow(explode_signatures, schema).withColumn(
            "deleted", lit(deleted)
        )

    subsets = store(build_postings(deleted=False))
    signatures = store(subsets.select("signature").distinct())
    return subsets.unionByName(
        store(build_postings(deleted=True).join(signatures, "signature", "left_semi"))
    )


def _build_index_batch(
    batch: pa.RecordBatch,
    sets: RaggedArray,
    bands: SizeBands,
    cross_band: bool,
    deleted: bool,
) -> pa.RecordBatch:
    partitioned = bands.partition(
        RaggedArray(sets.values.view(np.uint64), sets.bounds), cross_band
    )
    segment_indices = (
        partitioned.homes if deleted else np.arange(len(partitioned.signatures.values))
    )
    set_indices = partitioned.signatures.owners()[segment_indices]
    return pa.record_batch(
        {
            "text_id": batch["text_id"].take(partitioned.rows[set_indices]),
            "typicality": batch["typicality"].take(partitioned.rows[set_indices]),
            "visiting": np.full(len(segment_indices), cross_band),
            "spare": bands.spare_units(partitioned)[set_indices].astype(np.int32),
            "segment": (
                segment_indices - partitioned.signatures.starts[set_indices]
            ).astype(np.int32),
            "signature": (
                partitioned.deletions() if deleted else partitioned.signatures.values
            ).view(np.int64),
        }
    )


def _allocate_probes(postings: DataFrame) -> DataFrame:
    """Return the posting lists to probe, the most expensive list and the `hub` per set and band.

    Each segment has two probe units. The first is the posting list of identical subsets. The
    second covers subsets with one shingle added or removed, and only counts in combination with
    the first. A unit's cost is the number of other sets in its lists. Zero-cost units yield no
    candidates and need no row. A list's representative (`head`) is the member with the highest
    `typicality`.
    """
    posting_lists = store(
        postings.where(~col("visiting"))
        .groupBy(_POSTING_LIST_KEY)
        .agg(count("*").alias("length"), max_by("text_id", "typicality").alias("head"))
    )
    is_first_unit = ~col("shortened") & ~col("deleted")
    self_match = (is_first_unit & ~col("visiting")).cast("int")
    probe_units = (
        postings.drop("typicality")
        .withColumnRenamed("deleted", "shortened")
        .join(posting_lists, "signature")
        .withColumns(
            {"unit": 2 - is_first_unit.cast("int"), "cost": col("length") - self_match}
        )
        .where(~(col("shortened") & col("deleted")) & (col("cost") > 0))
        .repartition("text_id")
    )
    segment_window = Window.partitionBy("text_id", "visiting", "segment").orderBy(
        "unit"
    )
    cumulative_costs = probe_units.withColumns(
        {
            "price": F.sum("cost").over(segment_window),
            "takes_both": (col("unit") == 1)
            & lead("unit").over(segment_window).isNull(),
        }
    )
    cost_desc_window = Window.partitionBy("text_id", "visiting").orderBy(
        desc("price"), desc("unit"), "segment"
    )
    n_skipped = dense_rank().over(cost_desc_window) + count_if("takes_both").over(
        cost_desc_window
    )
    full_window = cost_desc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return cumulative_costs.select(
        "text_id",
        "visiting",
        *_POSTING_LIST_KEY,
        (n_skipped > col("spare")).alias("is_probed"),
        (row_number().over(cost_desc_window) == 1).alias("is_dearest"),
        mode("head").over(full_window).alias("hub"),
    ).where("is_probed or is_dearest")


def _find_hub_edges(hubs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    text_sets = sets.select("text_id", "shingles").hint("merge")
    hub_sets = sets.select(col("text_id").alias("hub"), col("shingles").alias("theirs"))
    pairs = hubs.where(col("text_id") != col("hub")).join(text_sets, "text_id")
    intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
    total_size = size("shingles").cast("long") + size("theirs")
    is_similar = (100 + percent) * intersection_size >= percent * total_size
    similar_pairs = pairs.join(hub_sets.hint("merge"), "hub").where(is_similar)
    return similar_pairs.select(
        col("text_id").alias("node"), col("hub").alias("target")
    )


def _assign_blocks(
    sets: DataFrame, hubs: DataFrame, labels: DataFrame, shingles_per_block: int
) -> DataFrame:
    """Assign sets to verification blocks, returning `(text_id, label, party, block)`.

    Sets with the same `label` are known to be connected. Sets connected to their hub share its
    `party`, however many blocks they span. Sets that failed to match the same hub tend to be
    similar, so they are blocked together, and each of those blocks gets its own `party`.
    """
    hubs = hubs.groupBy("text_id").agg(min_by("hub", "visiting").alias("hub"))
    members = sets.select("text_id", "size").join(hubs, "text_id", "left")
    members = _with_component_label(
        members.withColumn("hub", coalesce("hub", "text_id")), "hub", labels, "home"
    )
    members = _with_component_label(members, "text_id", labels, "label")
    members = store(members.withColumn("connected", col("label") == col("home")))
    size_in_blocks = F.sum(col("size") + _OVERHEAD_PER_SET) / shingles_per_block
    group_sizes = store(
        members.groupBy("home", "connected").agg(size_in_blocks.alias("room"))
    )
    bucket = pmod(xxhash64("text_id"), ceil("room"))
    fill_ratio = col("room") / ceil("room")
    group_bucket = when(col("connected"), -1).otherwise(bucket)
    return members.join(group_sizes, ["home", "connected"]).select(
        "text_id",
        "label",
        struct("home", group_bucket.alias("part")).alias("party"),
        struct(
            fill_ratio.alias("fill"), "home", "connected", bucket.alias("part")
        ).alias("block"),
    )


def _find_candidate_block_pairs(
    probes: DataFrame, postings: DataFrame, members: DataFrame
) -> DataFrame:
    """Return pairs of blocks that share a posting list and are not known to be connected.

    The block with the higher fill ratio is the `host`, and the other is the `guest`.
    """

    def map_to_blocks(df: DataFrame) -> DataFrame:
        return store(
            df.join(members, "text_id")
            .select(*_POSTING_LIST_KEY, "party", "block")
            .distinct()
        )

    probe_blocks = map_to_blocks(probes)
    probed_keys = store(probe_blocks.select(_POSTING_LIST_KEY).distinct())
    probed_postings = postings.where(~col("visiting")).join(
        probed_keys, _POSTING_LIST_KEY
    )
    indexed_blocks = map_to_blocks(probed_postings).toDF(
        *_POSTING_LIST_KEY, "other_party", "other"
    )
    candidate_pairs = (
        probe_blocks.join(indexed_blocks.drop("other").distinct(), _POSTING_LIST_KEY)
        .where(~col("block.connected") | (col("party") != col("other_party")))
        .join(indexed_blocks, [*_POSTING_LIST_KEY, "other_party"])
    )
    pair_columns = greatest("block", "other").alias("host"), least(
        "block", "other"
    ).alias("guest")
    return store(candidate_pairs.select(*pair_columns).distinct())


def _verify_blocks(
    block_pairs: DataFrame, members: DataFrame, sets: DataFrame, percent: int
) -> DataFrame:
    """Return enough `(node, target)` label edges to connect all similar sets in the block pairs.

    Each `host` block is compared with its `guest` blocks in batches (`sitting`) of about one full
    block, to avoid replicating it for every small block.
    """

    def verify_batch(batch: pa.Table) -> pa.Table:
        left_rows, right_rows = (
            np.flatnonzero(batch[role].to_numpy()) for role in _ROLES
        )
        matches = find_similar_pairs(
            RaggedArray.of_lists(batch["shingles"]), left_rows, right_rows, percent
        )
        labels = (batch["label"].to_numpy()[side] for side in matches)
        return pa.table(compute_spanning_edges(*labels), names=["node", "target"])

    batch_counts = block_pairs.groupBy("host").agg(
        ceil(F.sum("guest.fill")).alias("n_sittings")
    )
    batch_id = xxhash64("host", pmod(xxhash64("guest"), "n_sittings"))
    batch_blocks = (
        block_pairs.join(batch_counts, "host")
        .withColumn("block", explode(array(*_ROLES)))
        .groupBy(batch_id.alias("sitting"), "block")
        .agg(*(bool_or(col("block") == col(role)).alias(role) for role in _ROLES))
    )
    batch_members = batch_blocks.join(members, "block").select(
        "text_id", "label", "sitting", *_ROLES
    )
    batch_sets = batch_members.join(
        sets.select("text_id", "shingles").hint("merge"), "text_id"
    )
    return batch_sets.groupBy("sitting").applyInArrow(
        verify_batch, "node long, target long"
    )


def _with_component_label(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Add the component label of `node_col` as `output_col`, defaulting to the node itself."""
    joined = df.join(labels.toDF(node_col, "component"), node_col, "left")
    return joined.withColumn(output_col, coalesce("component", node_col)).drop(
        "component"
    )
