"""Training sets aggregated into weighted cells: one row per combination of binned inputs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from stowkeep.sinks.scratch import materialize

_PRIOR_WEIGHT = 0.01


def prepare_training_cells(cells: DataFrame) -> DataFrame:
    """Prepare cells with numeric features, a `label` and a `weight` for training.

    Adds two low-weight pseudo-observations with labels 0 and 1, so a model can be fitted even on
    empty or single-class data. The cell count is bounded by the feature grid rather than the data
    volume, so the cells are placed in a single sorted partition to make training deterministic.
    """
    feature_columns = cells.drop("label", "weight").columns
    prior = cells.sparkSession.range(2, numPartitions=1).select(
        *(lit(0).alias(name) for name in feature_columns),
        col("id").cast("double").alias("label"),
        lit(_PRIOR_WEIGHT).alias("weight"),
    )
    return materialize(
        cells.unionByName(prior).repartition(1).sortWithinPartitions(*cells.columns)
    )
