"""Storage usage history and forecasts for each workspace."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lag,
    lit,
    max_by,
    month,
    regr_intercept,
    regr_slope,
    unix_micros,
    year,
)

from stowkeep.fleet.usage import is_valid_measurement
from stowkeep.functions.measures import GIB
from stowkeep.functions.times import DAY, utc_month_start
from stowkeep.operators.joins import join_dimension
from stowkeep.sources.schemas import WORKSPACE_KEY


def compute_monthly_change(polls: DataFrame) -> DataFrame:
    """Compute the final and peak size per polled month, and the change from the previous one.

    Polls are aggregated by month first, so each window partition has one row per month.
    """
    month_window = Window.partitionBy(*WORKSPACE_KEY).orderBy("month_start")
    month_index = year("month_start") * 12 + month("month_start")
    return (
        _get_valid_measurements(polls)
        .groupBy(*WORKSPACE_KEY, utc_month_start("polled_at").alias("month_start"))
        .agg(
            count("*").alias("n_polls"),
            max_by("usage_bytes", "polled_at").alias("end_bytes"),
            F.max("usage_bytes").alias("peak_bytes"),
        )
        .withColumn(
            "change_bytes", col("end_bytes") - lag("end_bytes").over(month_window)
        )
        .withColumn("months_since", month_index - lag(month_index).over(month_window))
    )


def forecast_usage(polls: DataFrame, days_ahead: int) -> DataFrame:
    """Forecast each workspace's size `days_ahead` days after its last poll by linear regression.

    Timestamps and sizes are made relative to the last poll in exact integer arithmetic, so the
    least-squares fit is independent of the epoch and constant usage gives a slope of exactly 0.
    """
    measurements = _get_valid_measurements(polls)
    last_polls = measurements.groupBy(*WORKSPACE_KEY).agg(
        F.max("polled_at").alias("last_polled_at"),
        max_by("usage_bytes", "polled_at").alias("last_bytes"),
    )
    delta_days = (unix_micros("polled_at") - unix_micros("last_polled_at")) / DAY
    delta_gib = (col("usage_bytes") - col("last_bytes")) / GIB
    forecast = col("last_bytes") / GIB + col("offset") + col("gib_per_day") * days_ahead
    return (
        join_dimension(measurements, last_polls, WORKSPACE_KEY, spread="polled_at")
        .groupBy(*last_polls.columns)
        .agg(
            count("*").alias("n_polls"),
            regr_slope(delta_gib, delta_days).alias("gib_per_day"),
            regr_intercept(delta_gib, delta_days).alias("offset"),
        )
        .where(col("n_polls") >= 2)
        .withColumn("forecast_gib", greatest(forecast, lit(0.0)))
        .select(
            *WORKSPACE_KEY, "n_polls", "last_polled_at", "gib_per_day", "forecast_gib"
        )
    )


def _get_valid_measurements(polls: DataFrame) -> DataFrame:
    return (
        polls.where(is_valid_measurement())
        .select(*WORKSPACE_KEY, "polled_at", "usage_bytes")
        .distinct()
    )
