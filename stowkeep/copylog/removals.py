"""Determines which copied sources are safe to delete.

A successful log line only shows that a copy was once made. Since then the source may have been
overwritten, the copy lost, or the file archived and restored so that each is the other's source.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, lit, struct, when

from stowkeep.copylog.lines import is_ok, explode_endpoints
from stowkeep.operators.joins import look_up
from stowkeep.sinks.scratch import materialize

REMOVABLE = "removable"


def classify_sources(
    copy_log: DataFrame, listing: DataFrame, references: DataFrame
) -> DataFrame:
    """Assign a `status` to each successfully copied source that still exists.

    A copy is intact if it matches the source's current size and checksum. The first matching
    status applies: `no_intact_copy`; `copy_is_a_source` if every intact copy was itself copied
    and so may also be deleted; `still_mentioned` if a data model references it; else `removable`.
    """
    pairs = materialize(
        copy_log.where(is_ok()).select("source", "destination").distinct()
    )
    true_lit = lit(True)
    inventory = listing.select("path", "size_bytes", "md5", true_lit.alias("is_stored"))
    referenced = references.select("path", true_lit.alias("is_mentioned"))
    sources = pairs.select(col("source").alias("path"), true_lit.alias("is_source"))
    path_lookup = inventory.unionByName(
        referenced, allowMissingColumns=True
    ).unionByName(sources, allowMissingColumns=True)

    metadata = struct(*path_lookup.drop("path").columns)
    src, dest = col("here"), col("there")
    is_intact = (src["size_bytes"] == dest["size_bytes"]) & (src["md5"] == dest["md5"])
    status = (
        when(count_if(is_intact) == 0, "no_intact_copy")
        .when(count_if(is_intact & dest["is_source"].isNull()) == 0, "copy_is_a_source")
        .when(bool_or(src["is_mentioned"]), "still_mentioned")
        .otherwise(REMOVABLE)
    )
    return (
        look_up(explode_endpoints(pairs), path_lookup, "path", spread=pairs.columns)
        .groupBy(*pairs.columns)
        .agg(
            F.max(when(~col("arrives"), metadata)).alias("here"),
            F.max(when(col("arrives"), metadata)).alias("there"),
        )
        .where(src["is_stored"])
        .groupBy(col("source").alias("path"))
        .agg(
            F.max(src["size_bytes"]).alias("size_bytes"),
            count("destination").alias("n_copies"),
            count_if(is_intact).alias("n_intact"),
            status.alias("status"),
        )
    )
