"""Partitioning for rows that are small but expensive to process."""

from pyspark.sql import DataFrame, SparkSession

from stowkeep.session import is_local

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"


def repartition_across_cores(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition `df` to use all cores.

    AQE sizes partitions by bytes, so it would coalesce a small table into a single task even if
    each row explodes into thousands, or represents a file to copy or a folder to list.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), *keys)


def get_target_parallelism(spark: SparkSession) -> int:
    """Return a partition count that covers the current cores and allows a cluster to scale up."""
    cores = spark.sparkContext.defaultParallelism
    return (
        cores
        if is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )
