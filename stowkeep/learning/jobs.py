"""Model training jobs that run against a data directory. Training is deterministic."""

from pyspark.sql import DataFrame, SparkSession

from stowkeep.learning import activity, clusters, copies
from stowkeep.plans.agenda import bucket_pairs
from stowkeep.plans.copies import plan_nested_copies, remaining_copies
from stowkeep.sinks.versions import get_current_version, new_version
from stowkeep.sources.requests import resolve_agenda
from stowkeep.sources.schemas import LOG_LINE_KEY
from stowkeep.sources.tables import Tables


def copy_duration_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train the copy duration model and return its predictions for the holdout set.

    Saves the `model` for `copy_plan_forecast`.
    """
    timed_copies = copies.get_timed_copies(Tables(spark, data_dir).copy_log)
    model = copies.fit_duration(timed_copies.where(~copies.is_held_out()))
    with new_version(spark, output) as version_dir:
        model.save(f"{version_dir}/model")
    predictions = copies.with_predicted_duration(
        timed_copies.where(copies.is_held_out()), model
    )
    return predictions.select(*LOG_LINE_KEY, "actual_seconds", "predicted_seconds")


def copy_failure_model(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Train the copy failure model and return its predictions for the holdout set.

    Saves the `model` for `copy_plan_forecast`.
    """
    labeled_copies = copies.get_labeled_copies(Tables(spark, data_dir).copy_log)
    model = copies.fit_failure(labeled_copies.where(~copies.is_held_out()))
    with new_version(spark, output) as version_dir:
        model.save(f"{version_dir}/model")
    predictions = copies.with_failure_risk(
        labeled_copies.where(copies.is_held_out()), model
    )
    return predictions.select(*LOG_LINE_KEY, "failed", "p_error")


def copy_plan_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    agenda_file: str | None = None,
    duration_model: str | None = None,
    failure_model: str | None = None,
) -> DataFrame:
    """Estimate how long the agenda's remaining moves will take and how many files will fail.

    `duration_model` and `failure_model` are the output paths of the training jobs. If either is
    omitted, that model is trained on all the copy logs.
    """
    tables = Tables(spark, data_dir)
    if duration_model:
        duration_glm = copies.CopyModel.load(
            f"{get_current_version(spark, duration_model)}/model"
        )
    else:
        duration_glm = copies.fit_duration(copies.get_timed_copies(tables.copy_log))
    if failure_model:
        failure_glm = copies.CopyModel.load(
            f"{get_current_version(spark, failure_model)}/model"
        )
    else:
        failure_glm = copies.fit_failure(copies.get_labeled_copies(tables.copy_log))
    plan = plan_nested_copies(
        bucket_pairs(resolve_agenda(tables, agenda_file)), tables.bucket_objects
    )
    return copies.forecast_moves(
        remaining_copies(plan, tables.copy_log), duration_glm, failure_glm
    )


def workspace_activity_model(
    spark: SparkSession,
    data_dir: str,
    *,
    train_cutoff: str = "2024-07-01",
    cutoff: str = "2024-10-01",
    days: int = 90,
) -> DataFrame:
    """Predict whether each workspace will be used soon, as only idle ones are worth archiving."""
    submissions = Tables(spark, data_dir).submissions
    return activity.predict_activity(submissions, train_cutoff, cutoff, days)


def workspace_storage_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Cluster workspaces by their storage features, so rules can be chosen per cluster."""
    tables = Tables(spark, data_dir)
    storage_features = clusters.compute_storage_features(
        tables.bucket_objects, tables.workspaces
    )
    return clusters.with_clusters(storage_features, k)
