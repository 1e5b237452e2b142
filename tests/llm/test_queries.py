"""Tests for the queries and pipeline on the sample tables, and for each stage on edge cases."""

import hashlib
import random
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import avg, col, expr, length

import corpus_pipeline
from stowkeep.llm import queries, sql
from stowkeep.llm.corpus import store
from stowkeep.llm.inputs import read_table
from tests.compare import normalize_rows
from tests.llm import brute_force
from tests.llm.corpora import (
    edge_case_docs,
    row_counts,
    apply_random_edits,
    make_df,
    random_text,
)
from tests.llm.test_classifiers import INSULTS, LABELS_SCHEMA, make_toxic_text

REFERENCE_SQL = {
    queries.warc_round_trip: sql.PAGE_RECORDS,
    queries.substring_dedup: sql.UNREPEATED_WORDS,
    queries.jaccard_groups: sql.NEAR_DUPLICATE_GROUPS,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, medium_dir, query):
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.register(table, read_table(spark, medium_dir, table).toArrow())
        expected = connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    actual = query(spark, medium_dir).toArrow()
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert normalize_rows(actual) == normalize_rows(expected)


def test_suffix_array_dedup_matches_brute_force(spark, small_dir):
    docs = read_table(spark, small_dir, "documents").select("doc_id", "text").collect()
    result_df = queries.suffix_array_dedup(spark, small_dir)
    assert row_counts(
        result_df, "doc_id", expr("n_bytes - n_removed"), "kept_sha256"
    ) == Counter(
        (doc_id, len(kept_bytes), hashlib.sha256(kept_bytes).hexdigest())
        for (doc_id, _), kept_bytes in zip(docs, brute_force.kept_bytes(docs, 50))
    )


@pytest.mark.parametrize(
    ("query", "label"),
    [(queries.quality_scores, "quality"), (queries.toxicity_scores, "toxic")],
)
def test_held_out_accuracy_is_high_for_both_classes(spark, large_dir, query, label):
    labels_df = read_table(spark, large_dir, "labels")
    held_out_df = store(
        query(spark, large_dir).where("held_out").join(labels_df, "doc_id")
    )
    accuracy = avg((col("predicted") == col(label)).cast("int"))
    assert held_out_df.agg(accuracy).first()[0] >= 0.97
    assert (
        min(recall for _, recall in held_out_df.groupBy(label).agg(accuracy).collect())
        >= 0.85
    )


def test_each_stage_affects_only_its_target_documents(spark, tmp_path):
    rng = random.Random(4)
    clean_docs = {1000 + n: random_text(rng, 150) for n in range(120)}
    toxic_docs = {2000 + n: make_toxic_text(rng, INSULTS) for n in range(40)}
    item_text = random_text(rng, 30)
    unique_prefix = "Über 100 words of its own:"
    injected_docs = {
        3000: clean_docs[1000],
        3001: apply_random_edits(rng, clean_docs[1001], 1),
        3002: unique_prefix + clean_docs[1002][:400],
        3003: f"{random_text(rng, 50)} {item_text}",
    }
    labels = [(n, int(n in toxic_docs), 1) for n in [*clean_docs, *toxic_docs] if n % 4]
    make_df(spark, labels, LABELS_SCHEMA).write.parquet(f"{tmp_path}/labels.parquet")
    benchmark_df = make_df(spark, [(1, item_text)], "item_id long, text string")
    benchmark_df.write.parquet(f"{tmp_path}/benchmark.parquet")
    df = make_df(
        spark, [*edge_case_docs(), *(clean_docs | toxic_docs | injected_docs).items()]
    )
    df = store(df.withColumn("n_chars", length("text").cast("long")))

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    in_test_range = col("doc_id").between(1000, 4000)
    for (_, stage), expected_drops in zip(
        filter_stages, [set(toxic_docs), {3000, 3001}, set(), {3003}], strict=True
    ):
        input_df = df
        df = store(stage(spark, df, str(tmp_path)))
        assert df.dtypes == input_df.dtypes
        actual_drops = row_counts(input_df.where(in_test_range), "doc_id") - row_counts(
            df, "doc_id"
        )
        assert {doc_id for (doc_id,) in actual_drops} == expected_drops
    assert dict(
        list(row_counts(df.where(in_test_range), "doc_id", "text"))
    ) == clean_docs | {3002: unique_prefix}
    assert df.where("not n_chars <=> length(text)").isEmpty()
    assert set(row_counts(df, "row", "key")) == {("extra", "extra")}
    assert row_counts(df.where("doc_id in (1, 2, 4, 5, 6, 8)"), "doc_id") == Counter(
        zip([1, 2, 4, 8])
    )
    assert row_counts(
        pack(spark, df, str(tmp_path)).where("piece = 0"), "doc_id"
    ) == row_counts(df, "doc_id")


def test_pipeline_returns_empty_output_for_empty_input(spark, small_dir, tmp_path):
    for table in ("documents", "labels", "benchmark"):
        empty_df = read_table(spark, small_dir, table).limit(0)
        empty_df.write.parquet(f"{tmp_path}/{table}.parquet")
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert packed_df.isEmpty() and "sequence_id" in packed_df.columns
