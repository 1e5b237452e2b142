"""Audits of completed copies: destination verification, error summaries and incurred fees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from stowkeep.copylog.lines import deduplicate_lines, is_ok, explode_endpoints
from stowkeep.cost import rates
from stowkeep.functions.measures import GIB, total
from stowkeep.functions.paths import bucket_of
from stowkeep.operators.joins import join_dimension, look_up
from stowkeep.sources.schemas import LOG_LINE_KEY


def verify_destinations(copy_log: DataFrame, listing: DataFrame) -> DataFrame:
    """Assign each successful line a `verdict` by checking the object now at its destination.

    Sources and destinations are looked up together, so the inventory is read only once.
    """
    lines = deduplicate_lines(
        copy_log.where(is_ok()), "source", "destination", "source_size", "md5"
    )
    endpoints = explode_endpoints(lines).select(
        *LOG_LINE_KEY, "path", "arrives", "source_size", "md5"
    )
    inventory = listing.select(
        "path",
        "size_bytes",
        col("md5").alias("stored_md5"),
        lit(True).alias("is_stored"),
    )
    is_destination = col("arrives")
    same_size = col("source_size") == col("size_bytes")
    same_checksum = col("md5") == col("stored_md5")
    verdict = (
        when(isnull("is_stored"), "missing")
        .when(~same_size, "size_differs")
        .when(~same_checksum, "checksum_differs")
        .when(same_size & same_checksum, "verified")
        .otherwise("unverifiable")
    )
    return (
        look_up(endpoints, inventory, "path", spread=LOG_LINE_KEY)
        .groupBy(*LOG_LINE_KEY)
        .agg(
            F.max(when(~is_destination, col("path"))).alias("source"),
            F.max(when(is_destination, col("path"))).alias("destination"),
            F.max(when(is_destination, verdict)).alias("verdict"),
            bool_or(~is_destination & isnotnull("is_stored")).alias("source_exists"),
        )
    )


def summarize_errors(copy_log: DataFrame) -> DataFrame:
    """Count unsuccessful lines by log and cause, and how many succeeded later in the same log."""
    join_key = ["log_name", "source"]
    failures = deduplicate_lines(
        copy_log.where(~is_ok()), "source", "result", "description", "bytes_transferred"
    )
    successes = copy_log.where(is_ok()).select(
        *join_key, col("line_no").alias("last_ok")
    )
    return (
        look_up(failures, successes, join_key, spread="line_no")
        .groupBy("log_name", "result", "description")
        .agg(
            count("*").alias("n_lines"),
            count_distinct("source").alias("n_sources"),
            total("bytes_transferred").alias("wasted_bytes"),
            count_if(col("last_ok") > col("line_no")).alias("n_recovered"),
        )
    )


def compute_incurred_fees(copy_log: DataFrame, locations: DataFrame) -> DataFrame:
    """Compute the network and per-file fees of each log's successful lines.

    Lines are pre-aggregated per bucket pair before the join with bucket locations.
    """
    routes = (
        deduplicate_lines(
            copy_log.withColumns(
                {side: bucket_of(side) for side in ("source", "destination")}
            ),
            "source",
            "destination",
            "result",
            "bytes_transferred",
        )
        .groupBy("log_name", "source", "destination")
        .agg(
            count_if(is_ok()).alias("n_ok"),
            total("bytes_transferred", is_ok()).alias("bytes"),
        )
    )
    priced_locations = locations.select("bucket", rates.priced_location("location"))
    for side in ("source", "destination"):
        location_lookup = priced_locations.toDF(side, f"{side}_location")
        routes = join_dimension(
            routes, location_lookup, side, "left", spread="log_name"
        )
    is_cross_location = col("source_location") != col("destination_location")
    return (
        routes.groupBy("log_name")
        .agg(
            total("n_ok").alias("n_ok"),
            total("n_ok", is_cross_location.isNull()).alias("n_unpriced"),
            total("bytes", is_cross_location).alias("crossing_bytes"),
        )
        .withColumn("network_fee", rates.NETWORK_RATE * col("crossing_bytes") / GIB)
        .withColumn(
            "operations_fee",
            rates.operations_fee("n_ok", rates.CLASS_A_RATES["standard"]),
        )
    )
