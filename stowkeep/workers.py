"""Support for the few modules whose helpers run inside Python tasks."""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import batched

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Rows = Iterable[dict]


def register_pickle_by_value(module_name: str) -> None:
    """Send a module's functions along with each task, so executors needn't install the package."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def map_partitions(
    rows: DataFrame,
    function: Callable[[Rows], Rows],
    schema: str,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Pass each partition's rows through a generator. They travel as Arrow batches both ways."""
    result = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(result)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        produced = function(row for batch in batches for row in batch.to_pylist())
        for some in batched(produced, rows_per_batch):
            yield pa.RecordBatch.from_pylist(list(some), arrow_schema)

    return rows.mapInArrow(convert, result)


def for_each_partition(rows: DataFrame, action: Callable[[Rows], None]) -> None:
    """Run an action on each partition's rows. A task may be retried, so it must bear repeating."""

    def run(partition: Rows) -> Rows:
        action(partition)
        return []

    map_partitions(rows, run, "unused int").write.format("noop").mode("append").save()
