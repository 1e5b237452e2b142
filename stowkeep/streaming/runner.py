"""Run checkpointed streaming queries that resume where the previous run stopped."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from stowkeep.operators.partitions import SHUFFLE_PARTITIONS, get_target_parallelism
from stowkeep.session import overriding
from stowkeep.sinks.stored_table import StoredTable

# Late rows are always accepted, so state is never evicted and must be stored on disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting the keys for the progress report would cost a read before every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run(
    spark: SparkSession,
    writer: DataStreamWriter,
    root: str,
    poll_seconds: int | None = None,
) -> None:
    """Process all available data and return, or trigger every `poll_seconds` if it is set."""
    if poll_seconds:
        writer = writer.trigger(processingTime=f"{poll_seconds} seconds")
    else:
        writer = writer.trigger(availableNow=True)
    # The first run fixes the number of state partitions, and adaptive execution can't alter it.
    defaults = STATE_STORE_DEFAULTS | {
        SHUFFLE_PARTITIONS: str(get_target_parallelism(spark))
    }
    missing_conf = {
        key: value for key, value in defaults.items() if not spark.conf.get(key, None)
    }
    with overriding(spark, missing_conf):
        query = writer.option("checkpointLocation", f"{root}/checkpoint").start()
    try:
        query.awaitTermination()
    finally:
        query.stop()


def upsert_stream(
    updates: DataFrame,
    root: str,
    key: Sequence[str],
    poll_seconds: int | None = None,
    *,
    delete_where: Column | bool = False,
    finish: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Upsert the changed rows of a streaming aggregate into `<root>/table` and return that table.

    `finish` is applied to the changed rows of each batch. The rows hold totals rather than
    increments, so replaying a batch after a restart is idempotent.
    """
    spark = updates.sparkSession
    empty_df = spark.createDataFrame([], updates.schema)
    table = StoredTable(spark, f"{root}/table", finish(empty_df).schema, key)
    writer = updates.writeStream.outputMode("update").foreachBatch(
        lambda batch_df, _: table.merge(finish(batch_df), delete_where)
    )
    run(spark, writer, root, poll_seconds)
    return table.read()
