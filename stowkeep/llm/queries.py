"""Queries that run each operator with production settings on a full table in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, octet_length, sha2, size

from stowkeep.llm import warc
from stowkeep.llm.corpus import store, utf8_bytes
from stowkeep.llm.decontamination import with_contamination
from stowkeep.llm.embedding_dedup import with_similar_vectors
from stowkeep.llm.inputs import (
    CONTEXT_TOKENS,
    COUNTING_TOKENIZER,
    PACKING_TOKENIZER,
    TOXICITY_THRESHOLD,
    read_table,
    resolve_tokenizer_path,
)
from stowkeep.llm.jaccard import with_near_duplicate_groups
from stowkeep.llm.packing import pack_documents
from stowkeep.llm.quality import fit_quality
from stowkeep.llm.substring_dedup import remove_repeated_words
from stowkeep.llm.suffix_dedup import remove_repeated_bytes
from stowkeep.llm.tokens import with_token_counts
from stowkeep.llm.toxicity import fit_toxicity
from stowkeep.llm.training import Classifier, in_fold, with_scores
from stowkeep.sinks.scratch import new_scratch_path


def token_counts(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag documents that exceed the context length."""
    docs = read_table(spark, data_dir, "documents")
    return with_token_counts(
        docs, resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    ).select(
        "doc_id",
        _size(utf8_bytes()).alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), width=50
    ).select(
        "doc_id",
        _size(utf8_bytes()).alias("n_bytes"),
        "n_removed",
        (size("removed_spans") / 2).cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, read them back and return each page's record metadata."""
    pages = read_table(spark, data_dir, "pages")
    records = warc.read_archives(
        warc.write_archives(pages, new_scratch_path(spark, "archives"))
    )
    stat_cols = {
        "payload_bytes": _size("payload"),
        "payload_digest": sha2("payload", 256),
    }
    stats_df = store(
        warc.extract_pages(records).withColumns(stat_cols).drop("payload", "url")
    )
    resolved_df = warc.resolve_revisits(stats_df, *stat_cols)
    return resolved_df.select("page_id", *stat_cols, "record_type", "refers_to")


def sequence_packing(
    spark: SparkSession, data_dir: str, *, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the training sequence and offset assigned to each document chunk."""
    docs = read_table(spark, data_dir, "documents")
    tokenizer_path = resolve_tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(docs, tokenizer_path, capacity=CONTEXT_TOKENS)


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 35-word sequences repeated anywhere in the corpus."""
    return remove_repeated_words(
        read_table(spark, data_dir, "documents"), width=35
    ).select(
        "doc_id", "n_words", "n_removed", sha2("kept_text", 256).alias("kept_sha256")
    )


def embedding_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's edge count and connected component at cosine similarity >= 0.9."""
    grouped_df = with_similar_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.9
    )
    return grouped_df.select("vec_id", "n_links", "component_id", "kept")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents covering half of a benchmark item and report each one's best-covered item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return with_contamination(docs, benchmark).select(
        "doc_id", "contaminated", "coverage", "n_leaked_items", "leaked_item"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out a third of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(3, 1)
    return _predict(docs, fit_quality(docs, labels.where(~held_out)), held_out, 0.5)


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by linking pairs with Jaccard similarity >= 85% on 4-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    grouped_df = with_near_duplicate_groups(docs, shingle_words=4, percent=85)
    return grouped_df.select("doc_id", "n_shingles", "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a quarter of the labels from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = in_fold(4, 2)
    return _predict(
        docs, fit_toxicity(docs, labels.where(~held_out)), held_out, TOXICITY_THRESHOLD
    )


def _predict(
    docs: DataFrame, model: Classifier, held_out: Column, threshold: float
) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return with_scores(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def _size(column: Column | str) -> Column:
    return octet_length(column).cast("long")
