"""Writes planned downloads from a table of file contents to one directory per request."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    concat_ws,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)

from stowkeep.functions.paths import base_name, escaped_name
from stowkeep.operators.joins import join_large, look_up
from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.plans.downloads import REQUEST_KEY
from stowkeep.sinks.scratch import materialize
from stowkeep.sources.probes import with_file_stats
from stowkeep.sources.storage import Storage
from stowkeep.workers import Rows, for_each_partition

FETCHED = "fetched"
MAX_NAME_BYTES = 255


def fetch_files(
    downloads_df: DataFrame, contents_df: DataFrame, output_dir: str
) -> DataFrame:
    """Write files to `<output_dir>/files` and return a `status` per distinct request and path.

    `size_bytes` and `md5` describe the written file. Files are staged in a separate directory,
    so a request's directory never contains a partially written file.
    """
    file_name = col("file_name")
    destination_key = [*REQUEST_KEY, "file_name"]
    requested_df = downloads_df.select(*REQUEST_KEY, "path").distinct()
    requested_df = materialize(requested_df.withColumn("file_name", base_name("path")))
    collisions_df = materialize(
        requested_df.groupBy(destination_key).count().where(col("count") > 1)
    )
    flagged_df = materialize(
        join_large(requested_df, collisions_df, destination_key, "left", spread="path")
    )
    is_too_long = octet_length(file_name) > MAX_NAME_BYTES
    status = (
        when(
            file_name.isin("", ".", "..") | file_name.contains("\0") | is_too_long,
            "bad_name",
        )
        .when(isnotnull("count"), "collision")
        .when(isnull("is_stored"), "missing")
        .when(isnull("content"), "unreadable")
        .otherwise(FETCHED)
    )
    lookup_df = contents_df.select("path", "content", lit(True).alias("is_stored"))
    with_content_df = look_up(flagged_df, lookup_df, "path", spread=REQUEST_KEY)
    status_df = materialize(with_content_df.withColumn("status", status))

    def write_partition(rows: Rows) -> None:
        storage = Storage()
        for row in rows:
            with storage.create(row["url"], drafts=f"{output_dir}/drafts") as file:
                file.write(row["content"])

    target_url = concat_ws(
        "/", lit(f"{output_dir}/files"), *map(escaped_name, REQUEST_KEY), file_name
    )
    url = when(col("status") == FETCHED, target_url)
    pending_df = status_df.select(url.alias("url"), "content").dropna()
    for_each_partition(repartition_across_cores(pending_df, "url"), write_partition)
    stats_df = with_file_stats(
        status_df.select(*REQUEST_KEY, "path", file_name, "status"), url, checksum=True
    )
    return stats_df.withColumnsRenamed(
        {"found_bytes": "size_bytes", "found_md5": "md5"}
    )
