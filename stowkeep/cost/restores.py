"""Estimate the cost of restoring archived buckets from each possible storage class."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    lit,
    struct,
    substring_index,
    unix_micros,
    when,
    zeroifnull,
)

from stowkeep.cost import rates
from stowkeep.functions.constants import typed_literal
from stowkeep.functions.measures import GIB, integer_divide, total
from stowkeep.functions.times import DAY, epoch_micros
from stowkeep.operators.joins import join_dimension

ROUTE_KEY = ["workspace_bucket", "archive_root"]


def compute_restore_fees(
    restore_plan: DataFrame, locations: DataFrame, as_of: str
) -> DataFrame:
    """Compute restore fees per route and storage class. `restore_plan` must include `updated_at`.

    A file removed before its class's minimum storage duration is billed for the remaining days.
    Files are aggregated for all classes in a single pass, before any join or explode.
    """
    age_days = greatest(
        integer_divide(epoch_micros(as_of) - unix_micros("updated_at"), DAY), lit(0)
    )
    size_gib = zeroifnull("size_bytes") / GIB
    class_aggs = [
        struct(
            lit(storage_class).alias("storage_class"),
            lit(rates.RETRIEVAL_RATES[storage_class]).alias("retrieval_rate"),
            F.sum(size_gib * greatest(min_days - age_days, lit(0))).alias(
                "unserved_gib_days"
            ),
        )
        for storage_class, min_days in rates.MINIMUM_DAYS.items()
    ]
    routes = restore_plan.groupBy(
        *ROUTE_KEY, substring_index("archive_root", "/", 1).alias("archive")
    ).agg(
        count("*").alias("n_files"),
        total("size_bytes").alias("total_bytes"),
        array(class_aggs).alias("classes"),
    )
    location_lookup = locations.select("bucket", rates.priced_location("location"))
    for bucket_col, location_col in (("workspace_bucket", "home"), ("archive", "away")):
        routes = join_dimension(
            routes,
            location_lookup.toDF(bucket_col, location_col),
            bucket_col,
            "left",
            spread=ROUTE_KEY,
        )

    total_gib = col("total_bytes") / GIB
    is_cross_location = col("home") != col("away")
    monthly_rates = typed_literal(
        rates.STORAGE_RATES, "map<string,map<string,double>>"
    )[col("away")]
    daily_rate = when(
        is_cross_location.isNotNull(),
        monthly_rates[col("storage_class")] / rates.DAYS_PER_MONTH,
    )
    fees = {
        "operations_fee": rates.operations_fee(
            "n_files", rates.CLASS_A_RATES["standard"]
        ),
        "retrieval_fee": total_gib * col("retrieval_rate"),
        "network_fee": total_gib * rates.NETWORK_RATE * is_cross_location.cast("int"),
        "early_deletion_fee": col("unserved_gib_days") * daily_rate,
    }
    return (
        routes.select("*", inline("classes"))
        .withColumns({**fees, "total_fee": sum(fees.values())})
        .select(
            *ROUTE_KEY, "storage_class", "n_files", "total_bytes", *fees, "total_fee"
        )
    )
