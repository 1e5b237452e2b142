"""Look up the actual size and checksum of the files referenced by a URL column."""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.sources.storage import Storage
from stowkeep.workers import Rows, map_partitions, register_pickle_by_value

register_pickle_by_value(__name__)


def with_file_stats(
    df: DataFrame, url: Column | str, *, checksum: bool = False
) -> DataFrame:
    """Add `found_bytes` and, if `checksum` is set, a hex `found_md5`; null for missing files."""

    def stat_files(rows: Rows) -> Rows:
        storage = Storage()
        for row in rows:
            size = storage.size(row["_url"]) if row["_url"] else None
            if checksum and size is not None:
                with storage.open(row["_url"]) as file:
                    row["found_md5"] = hashlib.file_digest(file, "md5").hexdigest()
            yield row | {"found_bytes": size}

    df = df.drop("found_bytes", "found_md5")
    schema = f"{df.schema.toNullable().toDDL()}, found_bytes bigint, found_md5 string"
    with_url_df = df.withColumn("_url", col(url) if isinstance(url, str) else url)
    return map_partitions(
        repartition_across_cores(with_url_df, *df.columns), stat_files, schema
    )
