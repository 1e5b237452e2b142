"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the directory containing the `labels`
and `benchmark` tables. Every stage except the last preserves its input columns, regardless of
their names. Null text is treated as empty, null IDs sort last, and empty input yields empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, octet_length, struct, when

from stowkeep.llm import inputs
from stowkeep.llm.corpus import document_key, store
from stowkeep.llm.decontamination import with_contamination
from stowkeep.llm.jaccard import with_near_duplicate_groups
from stowkeep.llm.packing import pack_documents
from stowkeep.llm.suffix_dedup import remove_repeated_bytes
from stowkeep.llm.toxicity import fit_toxicity
from stowkeep.llm.training import with_scores


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. If there are no toxic labels, keep all documents."""
    model = fit_toxicity(docs, inputs.read_table(spark, sf_dir, "labels"))
    scored = with_scores(_wrap_rows_in_struct(docs), model)
    return scored.where(col("score") < inputs.TOXICITY_THRESHOLD).select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest ID in each group of exact and near duplicates.

    Texts with no words are only deduplicated when both the ID and the text match.
    """
    canonical_docs = with_near_duplicate_groups(_wrap_rows_in_struct(docs)).where(
        "is_first"
    )
    return (
        canonical_docs.select("row", document_key().alias("key"))
        .dropDuplicates(["key"])
        .select("row.*")
    )


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller ID.

    Documents emptied by the removal are dropped. Unaffected texts pass through unchanged, even if
    null or empty. `n_chars`, if present, is recomputed for trimmed texts.
    """
    is_trimmed = col("n_removed") > 0
    deduplicated = remove_repeated_bytes(_wrap_rows_in_struct(docs))
    remaining = deduplicated.where(
        ~is_trimmed | (col("n_removed") < octet_length("text"))
    )
    trimmed_row = col("row").withField("text", col("kept_text"))
    if "n_chars" in docs.columns:
        n_chars = length("kept_text").cast(docs.schema["n_chars"].dataType)
        trimmed_row = trimmed_row.withField("n_chars", n_chars)
    rows = remaining.select(
        when(is_trimmed, trimmed_row).otherwise(col("row")).alias("row")
    )
    return rows.select("row.*")


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that overlap with at least half of a benchmark item."""
    flagged = with_contamination(
        _wrap_rows_in_struct(docs), inputs.read_table(spark, sf_dir, "benchmark")
    )
    return flagged.where(~col("contaminated")).select("row.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack every chunk of every row into training sequences. Empty text yields one end token."""
    tokenizer_path = inputs.resolve_tokenizer_path(inputs.PACKING_TOKENIZER)
    return pack_documents(docs, tokenizer_path, capacity=inputs.CONTEXT_TOKENS)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to the shared checkpoint directory."""
    docs = inputs.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs


def _wrap_rows_in_struct(docs: DataFrame) -> DataFrame:
    """Nest each row in a struct to avoid name collisions with columns added by operators."""
    return docs.select("doc_id", "text", struct("*").alias("row"))
