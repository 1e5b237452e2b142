"""Predict whether a workspace will be used again soon from its submission history."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    floor,
    log2,
    when,
)

from stowkeep.functions.times import DAY, age_micros, epoch_micros
from stowkeep.learning.cells import prepare_training_cells
from stowkeep.sources.schemas import WORKSPACE_KEY

_FEATURE_COLUMNS = ["idle_step", "recent_step", "total_step"]


def build_activity_examples(
    submissions: DataFrame, cutoff: str, window_days: int
) -> DataFrame:
    """Build features and a `was_active` label for each workspace used before the cutoff.

    The features are idle time and recent and total submission counts, binned on a log scale.
    The label indicates a submission in the `window_days` days starting at the cutoff.
    """
    age = age_micros("submitted_at", cutoff)
    is_before_cutoff = age > 0

    def to_log_bin(value: Column, bins_per_doubling: int) -> Column:
        return floor(log2(value + 1) * bins_per_doubling)

    return (
        submissions.select("submission_id", *WORKSPACE_KEY, "submitted_at")
        .distinct()
        .groupBy(*WORKSPACE_KEY)
        .agg(
            to_log_bin(F.min(when(is_before_cutoff, age)) / DAY, 4).alias("idle_step"),
            to_log_bin(
                count_if(is_before_cutoff & (age <= window_days * DAY)), 1
            ).alias("recent_step"),
            to_log_bin(count_if(is_before_cutoff), 1).alias("total_step"),
            bool_or(~is_before_cutoff & (-age < window_days * DAY)).alias("was_active"),
        )
        .where(col("idle_step").isNotNull())
    )


def predict_activity(
    submissions: DataFrame, train_cutoff: str, cutoff: str, window_days: int
) -> DataFrame:
    """Train on the examples at `train_cutoff` and predict `p_active` per workspace at `cutoff`."""
    if epoch_micros(train_cutoff) + window_days * DAY > epoch_micros(cutoff):
        raise ValueError(
            "the training period must end by the cutoff, or it would see the future"
        )
    features = array_to_vector(array(*_FEATURE_COLUMNS).cast("array<double>"))
    cells = (
        build_activity_examples(submissions, train_cutoff, window_days)
        .groupBy(*_FEATURE_COLUMNS, col("was_active").cast("double").alias("label"))
        .agg(count("*").alias("weight"))
    )
    regression = LogisticRegression(weightCol="weight", regParam=0.02, tol=1e-4)
    model = regression.fit(
        prepare_training_cells(cells).withColumn("features", features)
    )
    examples = build_activity_examples(submissions, cutoff, window_days).withColumn(
        "features", features
    )
    return model.transform(examples).select(
        *WORKSPACE_KEY,
        "was_active",
        vector_to_array("probability")[1].alias("p_active")
    )
