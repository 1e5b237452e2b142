"""Models that predict copy duration and failure probability.

Both use log-binned file size (ten bins per order of magnitude) and a hash of the destination
bucket. This gives a few thousand distinct feature combinations regardless of log volume, so a
single aggregation reduces the logs to weighted cells and the optimizer iterates only over those.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import (
    GeneralizedLinearRegression,
    GeneralizedLinearRegressionModel,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_insert,
    array_repeat,
    avg,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exp,
    floor,
    greatest,
    lit,
    log,
    log10,
    pmod,
    unix_micros,
    xxhash64,
)

from stowkeep.copylog.lines import deduplicate_lines, is_error, is_ok
from stowkeep.functions.measures import total
from stowkeep.functions.paths import bucket_of
from stowkeep.functions.times import SECOND
from stowkeep.learning.cells import prepare_training_cells
from stowkeep.plans.agenda import BUCKET_PAIR_KEY

CopyModel = GeneralizedLinearRegressionModel

# Lines whose number is a multiple of this are held out for model evaluation.
HOLD_OUT_EVERY = 5

_STEPS_PER_DECADE = 10
_DESTINATION_SLOTS = 32
# Scaled-down features need larger coefficients, so destination is regularized more than size.
_DESTINATION_SCALE = 0.25
# Knots of the linear spline over log10(size).
_SIZE_KNOTS = (0, 5, 6, 7, 8, 9, 10)
_CELL_KEY = ["size_step", "destination_slot"]


def is_held_out() -> Column:
    """Return whether a log line belongs to the holdout set."""
    return col("line_no") % HOLD_OUT_EVERY == 0


def get_timed_copies(copy_log: DataFrame) -> DataFrame:
    """Return successful copies with a known size and a positive duration (`actual_seconds`)."""
    seconds = (unix_micros("ended_at") - unix_micros("started_at")) / SECOND
    timed_copies = copy_log.withColumn("actual_seconds", seconds).where(
        is_ok() & col("source_size").isNotNull() & (col("actual_seconds") > 0)
    )
    return deduplicate_lines(
        with_model_inputs(timed_copies, "source_size"), *_CELL_KEY, "actual_seconds"
    )


def get_labeled_copies(copy_log: DataFrame) -> DataFrame:
    """Return copies that either succeeded or failed, with a boolean `failed` label."""
    labeled_copies = copy_log.where(is_ok() | is_error()).withColumn(
        "failed", is_error()
    )
    return deduplicate_lines(
        with_model_inputs(labeled_copies, "source_size"), *_CELL_KEY, "failed"
    )


def with_model_inputs(copies: DataFrame, size_col: str) -> DataFrame:
    """Add the binned size and hashed `destination` bucket features. A null size is treated as 0."""
    log_size = log10(coalesce(size_col, lit(0)) + 1.0)
    hash_slot = pmod(xxhash64(bucket_of("destination")), lit(_DESTINATION_SLOTS))
    return copies.withColumns(
        {
            "size_step": floor(log_size * _STEPS_PER_DECADE),
            "destination_slot": hash_slot,
        }
    )


def fit_duration(timed_copies: DataFrame) -> CopyModel:
    """Fit a ridge regression that predicts log-transformed duration."""
    # Decimal sums are exact, so the fit doesn't depend on row order.
    log_seconds = avg(log("actual_seconds").cast("decimal(18,12)")).cast("double")
    return _fit_glm(timed_copies, log_seconds, "gaussian", penalty=1e-4)


def fit_failure(labeled_copies: DataFrame) -> CopyModel:
    """Fit a logistic regression, with L2 regularization to avoid overfitting rare destinations."""
    return _fit_glm(
        labeled_copies, count_if("failed") / count("*"), "binomial", penalty=5e-3
    )


def with_predicted_duration(copies: DataFrame, model: CopyModel) -> DataFrame:
    """Add `predicted_seconds` to rows that have the model input columns."""
    predictions = model.transform(_with_feature_vector(copies))
    return predictions.select(
        *copies.columns, exp("prediction").alias("predicted_seconds")
    )


def with_failure_risk(copies: DataFrame, model: CopyModel) -> DataFrame:
    """Add the failure probability `p_error` to rows that have the model input columns."""
    predictions = model.transform(_with_feature_vector(copies))
    return predictions.select(*copies.columns, col("prediction").alias("p_error"))


def forecast_moves(
    plan: DataFrame, duration_model: CopyModel, failure_model: CopyModel
) -> DataFrame:
    """Forecast total copy time, longest single-file time and error count per planned move."""
    predictions = with_failure_risk(
        with_predicted_duration(with_model_inputs(plan, "size_bytes"), duration_model),
        failure_model,
    )
    return predictions.groupBy(*BUCKET_PAIR_KEY).agg(
        count("*").alias("n_files"),
        total("size_bytes").alias("total_bytes"),
        F.sum("predicted_seconds").alias("serial_seconds"),
        F.max("predicted_seconds").alias("longest_seconds"),
        F.sum("p_error").alias("expected_errors"),
    )


def _fit_glm(
    copies: DataFrame, mean_label: Column, family: str, penalty: float
) -> CopyModel:
    cells = copies.groupBy(*_CELL_KEY).agg(
        mean_label.alias("label"), count("*").alias("weight")
    )
    regression = GeneralizedLinearRegression(
        family=family, weightCol="weight", regParam=penalty, tol=1e-4
    )
    return regression.fit(_with_feature_vector(prepare_training_cells(cells)))


def _with_feature_vector(copies: DataFrame) -> DataFrame:
    log_size = (col("size_step") + 0.5) / _STEPS_PER_DECADE
    spline_basis = [greatest(log_size - knot, lit(0.0)) for knot in _SIZE_KNOTS]
    zeros = array_repeat(lit(0.0), _DESTINATION_SLOTS - 1)
    position = col("destination_slot").cast("int") + 1
    scaled_one_hot = array_insert(zeros, position, lit(_DESTINATION_SCALE))
    return copies.withColumn(
        "features", array_to_vector(concat(array(*spline_basis), scaled_one_hot))
    )
