"""Evaluate the models on held-out data against simple baselines."""

import math

import numpy as np
import pandas as pd
import pytest

from stowkeep.learning import jobs
from stowkeep.learning.clusters import STORAGE_FEATURES
from stowkeep.plans.sql import REMAINING_COPIES
from tests.build import (
    timestamp_at,
    line,
    read_table,
    row,
    stored,
    submission,
    workspace,
    write_tables,
)
from tests.compare import assert_same_rows, normalize_rows, sql_rows

CUTOFF = pd.Timestamp("2024-10-01", tz="UTC")


def distinct(data_dir: str, table_name: str) -> pd.DataFrame:
    return pd.DataFrame(read_table(data_dir, table_name)).drop_duplicates()


def roc_auc(labels: pd.Series, scores: pd.Series) -> float:
    n_pos, n_neg = labels.sum(), (~labels).sum()
    return (scores.rank()[labels].sum() - n_pos * (n_pos + 1) / 2) / (n_pos * n_neg)


def timed_line(
    line_no: int, size: int | None, minutes: float, result: str = "OK"
) -> dict:
    return line(
        "log",
        line_no,
        "s",
        "gs://v/x",
        result,
        minutes,
        source_size=size,
        started_at=timestamp_at(),
    )


@pytest.mark.parametrize("tables", ["small_dir", "medium_dir", "large_dir"])
def test_duration_model_outperforms_median_baseline(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    log = distinct(data_dir, "copy_log")
    log["seconds"] = (log.ended_at - log.started_at).dt.total_seconds()
    labeled = log[(log.result == "OK") & log.source_size.notna() & (log.seconds > 0)]
    train_median = labeled.seconds[labeled.line_no % 5 > 0].median()

    scored = jobs.copy_duration_model(spark, data_dir).toPandas().merge(labeled)
    assert len(scored) == (labeled.line_no % 5 == 0).sum()
    assert np.allclose(scored.actual_seconds, scored.seconds)
    log_mae = np.log(scored.predicted_seconds / scored.seconds).abs().mean()
    assert log_mae <= 0.75 * np.log(train_median / scored.seconds).abs().mean()


def test_failure_model_auc_is_comparable_to_size_baseline(spark, large_dir):
    log = distinct(large_dir, "copy_log")
    holdout = log[log.result.isin(["OK", "error"]) & (log.line_no % 5 == 0)]
    scored = jobs.copy_failure_model(spark, large_dir).toPandas().merge(holdout)
    assert len(scored) == len(holdout) and scored.failed.equals(
        scored.result == "error"
    )
    baseline_auc = roc_auc(scored.failed, scored.source_size.fillna(0))
    assert roc_auc(scored.failed, scored.p_error) >= baseline_auc - 0.05
    assert scored.p_error.mean() == pytest.approx(scored.failed.mean(), rel=0.2)


def test_activity_model_auc_is_comparable_to_recency_baseline(spark, large_dir):
    submitted_at = (
        distinct(large_dir, "submissions").set_index(["namespace", "name"]).submitted_at
    )
    last_submitted_at = submitted_at[submitted_at < CUTOFF].groupby(level=[0, 1]).max()
    future_submissions = submitted_at[
        submitted_at.between(CUTOFF, CUTOFF + pd.Timedelta(days=90), "left")
    ]
    scored = jobs.workspace_activity_model(spark, large_dir).toPandas()
    scored = scored.set_index(["namespace", "name"]).sort_index()
    assert scored.index.equals(last_submitted_at.index)
    assert list(scored.was_active) == list(scored.index.isin(future_submissions.index))
    baseline_auc = roc_auc(scored.was_active, last_submitted_at)
    assert roc_auc(scored.was_active, scored.p_active) >= baseline_auc - 0.05


@pytest.mark.parametrize(
    ("job", "changed"),
    [(jobs.copy_duration_model, (900, "OK")), (jobs.copy_failure_model, (1, "error"))],
)
def test_holdout_labels_do_not_leak_into_predictions(spark, tmp_path, job, changed):
    training = [
        timed_line(5 * n + 1, 10**n, n + 1, "OK" if n % 3 else "error")
        for n in range(9)
    ]

    def get_predictions(folder: str, outcome: tuple) -> list[float]:
        holdout = [timed_line(5 * n, 10**n, *outcome) for n in range(9)]
        data_dir = write_tables(tmp_path / folder, copy_log=training + holdout)
        return [record[-1] for record in normalize_rows(job(spark, data_dir))]

    assert (
        get_predictions("first", (1, "OK")) == get_predictions("second", changed) != []
    )


def test_submissions_after_cutoff_do_not_leak_into_predictions(spark, tmp_path):
    def get_predictions(days: range) -> list[tuple]:
        new_submissions = [
            submission(f"w{day % 9}", f"s{day}", submitted_at=timestamp_at(days=day))
            for day in days
        ]
        predictions_df = jobs.workspace_activity_model(
            spark, write_tables(tmp_path, submissions=new_submissions)
        )
        return normalize_rows(predictions_df.drop("was_active"))

    assert (
        get_predictions(range(0, 274, 20)) == get_predictions(range(274, 366, 10)) != []
    )


@pytest.mark.parametrize(
    "job",
    [jobs.copy_duration_model, jobs.copy_failure_model, jobs.workspace_activity_model],
)
def test_model_returns_predictions_without_training_data(spark, tmp_path, job):
    data_dir = write_tables(
        tmp_path,
        copy_log=[
            timed_line(5, 2**62, 1),
            line("log", 10, "", None, "error", source_size=None),
        ],
        submissions=[submission("a", "s", submitted_at=timestamp_at(days=200))],
    )
    predictions = [record[-1] for record in normalize_rows(job(spark, data_dir))]
    assert predictions and all(0 < value < math.inf for value in predictions)


def test_forecast_covers_remaining_copies(spark, any_dir):
    forecast = normalize_rows(jobs.copy_plan_forecast(spark, any_dir))
    select_list = "source_bucket, destination_bucket, count(*), coalesce(sum(size_bytes), 0)::BIGINT"
    expected = sql_rows(
        f"SELECT {select_list} FROM ({REMAINING_COPIES}) GROUP BY ALL", any_dir
    )
    assert [record[:4] for record in forecast] == expected
    for _, _, n_files, _, serial_seconds, longest_seconds, expected_errors in forecast:
        assert 0 < longest_seconds <= serial_seconds and 0 <= expected_errors <= n_files


def test_saved_models_forecast_unseen_copy_plan(spark, tmp_path):
    """Every copy takes a minute per gigabyte, and one in four fails."""
    sizes = [int(10 ** (7 + n / 100)) for n in range(400)]
    results = ["OK", "OK", "OK", "error"]
    data_dir = write_tables(
        tmp_path,
        copy_log=[
            timed_line(n, size, size / 1e9, results[n % 4])
            for n, size in enumerate(sizes)
        ],
        agenda=[row("agenda", "a", "v")],
        bucket_objects=[stored(f"gs://a/{n}", n * 10**9) for n in range(1, 21)],
    )
    model_paths = {
        name: str(tmp_path / name) for name in ("duration_model", "failure_model")
    }
    jobs.copy_duration_model(spark, data_dir, output=model_paths["duration_model"])
    jobs.copy_failure_model(spark, data_dir, output=model_paths["failure_model"])
    forecast = jobs.copy_plan_forecast(spark, data_dir, **model_paths).first()
    assert forecast.serial_seconds == pytest.approx(60 * sum(range(1, 21)), rel=0.1)
    assert forecast.expected_errors == pytest.approx(5, rel=0.1)


@pytest.mark.parametrize("tables", ["medium_dir", "large_dir", "awkward_dir"])
def test_clusters_are_compact_and_converged(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    clusters_df = jobs.workspace_storage_clusters(spark, data_dir)
    objects = distinct(data_dir, "bucket_objects").fillna({"size_bytes": 0})
    workspace_objects = objects.merge(pd.DataFrame(read_table(data_dir, "workspaces")))
    expected_features = [
        (
            *key,
            math.log10(1 + len(sizes)),
            math.log10(1 + sizes.sum()),
            (sizes < 2**20).mean(),
        )
        for key, sizes in workspace_objects.groupby(["namespace", "name"]).size_bytes
    ]
    assert_same_rows(normalize_rows(clusters_df.drop("cluster_no")), expected_features)

    assignments = clusters_df.toPandas()
    points = assignments[STORAGE_FEATURES].to_numpy()
    centroids = assignments.groupby("cluster_no")[STORAGE_FEATURES].mean()
    assert list(centroids.index) == list(range(5))
    sq_distances = ((points[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[
        np.arange(len(assignments)), assignments.cluster_no
    ]
    assert (assigned_sq_distances <= sq_distances.min(axis=1)).mean() >= 0.95
    assert (
        assigned_sq_distances.sum() <= 0.3 * ((points - points.mean(axis=0)) ** 2).sum()
    )


def test_small_input_gets_one_cluster_per_distinct_feature_vector(spark, tmp_path):
    sizes = {"a": 1, "b": 1, "c": 2**30}
    data_dir = write_tables(
        tmp_path,
        workspaces=[workspace(name) for name in [*sizes, "empty"]],
        bucket_objects=[stored(f"gs://{name}/x", size) for name, size in sizes.items()],
    )
    clusters_df = jobs.workspace_storage_clusters(spark, data_dir)
    assert normalize_rows(clusters_df.select("name", "cluster_no")) == [
        ("a", 0),
        ("b", 0),
        ("c", 1),
    ]
