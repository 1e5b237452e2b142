"""Tests for the toxicity and quality classifiers. All toxic and low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from stowkeep.llm import toxicity
from stowkeep.llm.arrays import RaggedArray
from stowkeep.llm.quality import fit_quality
from stowkeep.llm.training import Examples, in_fold, sample_examples, with_scores
from tests.llm.corpora import edge_case_docs, row_counts, make_df, random_text, words

LABELS_SCHEMA = "doc_id long, toxic int, quality int"
INSULTS = ["numbskull", "blockhead", "dunderhead"]


def make_toxic_text(rng: random.Random, insults: list[str]) -> str:
    tokens = words(rng, rng.randint(20, 80)) + rng.choices(insults, k=4)
    return " ".join(rng.sample(tokens, len(tokens)))


def make_low_quality_text(rng: random.Random) -> str:
    return " ".join(word + rng.choice([" |", "###", "$$$"]) for word in words(rng, 80))


def test_toxicity_model_generalizes_to_unseen_misspellings():
    rng = random.Random(0)
    texts = [
        make_toxic_text(rng, INSULTS) if n % 5 == 0 else random_text(rng, 60)
        for n in range(500)
    ]
    labels = (np.arange(500) % 5 == 0).astype(int)
    examples = Examples(
        RaggedArray.of_bytes([t.encode() for t in texts]), labels, np.full(500, 1 / 500)
    )
    model = toxicity.train(examples, n_buckets=1 << 17, dimensions=4, epochs=25)
    unseen_texts = [
        make_toxic_text(rng, ["NUMBSKUL", "bl0ckheads", "dunderhed!"])
        for _ in range(50)
    ]
    unseen_texts += [random_text(rng, 60) for _ in range(50)] + [""]
    scores = model.scores(
        RaggedArray.of_bytes([text.encode() for text in unseen_texts])
    )
    assert scores[:50].min() > 0.5 and scores[50:].max() < 0.3


@pytest.mark.parametrize(
    "fit", [toxicity.fit_toxicity, fit_quality], ids=["toxicity", "quality"]
)
def test_scores_every_row_using_only_its_full_text(spark, fit):
    rng = random.Random(1)
    bad_docs = [
        (1000 + n, f"{make_low_quality_text(rng)} {make_toxic_text(rng, INSULTS)}")
        for n in range(80)
    ]
    good_docs = [(2000 + n, random_text(rng, rng.randint(60, 200))) for n in range(160)]
    labels = [(n, 1, 0) for n, _ in bad_docs[:60]] + [
        (n, 0, 1) for n, _ in good_docs[:120]
    ] * 2
    labels += [(None, 1, 1), (1, None, None), (2, 7, 7), (99_999, 1, 0)]
    bad_docs.append(
        (3000, random_text(rng, 3_000) + "".join(text for _, text in bad_docs) * 40)
    )
    docs_df = make_df(spark, [*edge_case_docs(), *bad_docs, *good_docs])
    scored_df = with_scores(
        docs_df, fit(docs_df, make_df(spark, labels, LABELS_SCHEMA))
    )
    rows = row_counts(scored_df, "text", "score", "key")
    scores = {text: score for text, score, key in rows if key == "extra"}
    assert len(scores) == len(rows) and rows.total() == docs_df.count()
    assert (
        all(0 <= score <= 1 for score in scores.values())
        and scores[None] == scores[""] < 0.3
    )
    for held_out_docs, is_bad in ((bad_docs[60:], True), (good_docs[120:], False)):
        assert {scores[text] >= 0.5 for _, text in held_out_docs} == {
            is_bad != (fit is fit_quality)
        }


@pytest.mark.parametrize(
    ("docs", "labels", "expected"),
    [
        ([], [(1, 1, 1)], [[], []]),
        ([(1, "a")], [], [[0], [0.5]]),
        ([(1, "a")], [(1, 1, 0)], [[1], [0]]),
    ],
    ids=["no documents", "no labels", "one class"],
)
def test_insufficient_training_data_gives_constant_score(spark, docs, labels, expected):
    docs, labels = make_df(spark, docs), make_df(spark, labels, LABELS_SCHEMA)
    scored_dfs = (
        with_scores(docs, fit(docs, labels))
        for fit in (toxicity.fit_toxicity, fit_quality)
    )
    assert [
        [score for (score,) in row_counts(df, "score")] for df in scored_dfs
    ] == expected


def test_training_handles_null_and_blank_texts(spark):
    docs_df = make_df(spark, list(enumerate([None, " ", "\n", "\t"])))
    labels_df = make_df(spark, [(n, n % 2, n % 2) for n in range(4)], LABELS_SCHEMA)
    for fit in (toxicity.fit_toxicity, fit_quality):
        assert (
            with_scores(docs_df, fit(docs_df, labels_df))
            .where("score between 0 and 1")
            .count()
            == 4
        )


@pytest.mark.parametrize(("max_rows", "max_bytes"), [(20, 10**6), (10**6, 2_000)])
def test_sample_respects_size_limits_and_weights_preserve_class_priors(
    spark, max_rows, max_bytes
):
    docs_df = make_df(spark, [(n % 300, f"{n:0100}") for n in range(600)])
    labels_df = make_df(spark, [(n, int(n < 30), 0) for n in range(300)], LABELS_SCHEMA)
    examples = sample_examples(
        docs_df, labels_df, "toxic", max_rows=max_rows, max_bytes=max_bytes
    )
    assert np.bincount(examples.labels).tolist() == [10, 10]
    assert examples.texts.lengths.tolist() == [100] * 20
    assert examples.weights @ examples.labels == pytest.approx(0.1)


def test_folds_are_assigned_by_id_checksum(spark):
    docs_df = make_df(spark, [(None, ""), (0, ""), (1, ""), (2, "")])
    assignments = row_counts(
        docs_df.withColumn("held_out", in_fold(3, 1)), "doc_id", "held_out"
    )
    assert dict(list(assignments)) == {None: False, 0: False, 1: False, 2: True}
