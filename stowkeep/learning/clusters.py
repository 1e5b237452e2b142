"""Cluster workspaces by file count, total size and fraction of small files."""

import math

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    count,
    count_if,
    lit,
    log10,
    var_pop,
)

from stowkeep.functions.constants import typed_literal
from stowkeep.functions.measures import MIB, total
from stowkeep.inventory.objects import deduplicate_objects
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.schemas import WORKSPACE_KEY

STORAGE_FEATURES = ["log_files", "log_bytes", "small_share"]

# k-means can converge to a poor local optimum. Restart until no cluster is empty and the inertia
# is at most this fraction of the total sum of squares. If no run qualifies, use the best one.
_TARGET_INERTIA_RATIO = 0.25
_MAX_STARTS = 10
# A run has converged when no centroid moves by more than this fraction of the standard deviation.
_CONVERGENCE_RATIO = 0.002
_POINTS_PER_PARTITION = 100_000


def compute_storage_features(listing: DataFrame, workspaces: DataFrame) -> DataFrame:
    """Compute `STORAGE_FEATURES` for each non-empty workspace. Files under 1 MiB count as small."""
    is_small = coalesce("size_bytes", lit(0)) < MIB
    return (
        deduplicate_objects(listing, "size_bytes")
        .groupBy("bucket")
        .agg(
            log10(count("*") + 1).alias("log_files"),
            log10(total("size_bytes") + 1).alias("log_bytes"),
            (count_if(is_small) / count("*")).alias("small_share"),
        )
        .join(workspaces, "bucket")
        .select(*WORKSPACE_KEY, *STORAGE_FEATURES)
    )


def with_clusters(df: DataFrame, k: int) -> DataFrame:
    """Add a 0-based `cluster_no` for `k` clusters, or one per distinct feature vector if fewer."""
    df = materialize(df)
    points = materialize(df.groupBy(*STORAGE_FEATURES).agg(count("*").alias("weight")))
    feature_array = array(*STORAGE_FEATURES)
    n_points = points.count()
    if n_points <= k:
        centroids = typed_literal(
            sorted(points.select(*STORAGE_FEATURES).take(k)), "array<array<double>>"
        )
        return df.withColumn(
            "cluster_no", (array_position(centroids, feature_array) - 1).cast("int")
        )

    # Initialization depends on row order, so partition and sort by the features for determinism.
    n_partitions = n_points // _POINTS_PER_PARTITION + 1
    sorted_points = points.repartition(
        n_partitions, *STORAGE_FEATURES
    ).sortWithinPartitions(*STORAGE_FEATURES)
    n_rows, variance = df.agg(
        count("*"), sum(var_pop(column) for column in STORAGE_FEATURES)
    ).first()
    features = {"features": array_to_vector(feature_array)}
    model = _fit_best_model(sorted_points.withColumns(features), k, n_rows, variance)
    return model.transform(df.withColumns(features)).drop("features")


def _fit_best_model(
    points: DataFrame, k: int, total_weight: int, variance: float
) -> KMeansModel:
    k_means = KMeans(
        k=k,
        weightCol="weight",
        predictionCol="cluster_no",
        initSteps=3,
        maxIter=200,
        tol=_CONVERGENCE_RATIO * math.sqrt(variance),
    )
    runs = []
    for seed in range(_MAX_STARTS):
        model = k_means.setSeed(seed).fit(points)
        n_empty = k - sum(size > 0 for size in model.summary.clusterSizes)
        inertia = model.summary.trainingCost
        runs.append((n_empty, inertia, seed, model))
        if n_empty == 0 and inertia <= _TARGET_INERTIA_RATIO * variance * total_weight:
            break
    n_empty, *_, model = min(runs)
    if n_empty:
        raise ValueError(f"k-means left {n_empty} of {k} clusters empty; ask for fewer")
    return model
