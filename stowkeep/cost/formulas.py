"""Column expressions for the cost of storing data in a given location and storage class.

The expressions read `usage_gib`, `n_files` and `home` (the bucket's current location).
An `option` is an element of `rates.option_rates`.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, greatest, when

from stowkeep.cost import rates
from stowkeep.functions.constants import typed_literal

# Relative tolerance for treating costs as equal, so floating-point error can't break a tie.
TIE_TOLERANCE = 1e-9


def monthly_storage_cost(option: Column) -> Column:
    """Return the storage cost for one month."""
    return option["storage"] * col("usage_gib")


def daily_storage_cost(option: Column) -> Column:
    """Return the storage cost for one day."""
    return monthly_storage_cost(option) / rates.DAYS_PER_MONTH


def retrieval(option: Column) -> Column:
    """Return the cost of retrieving all the data once."""
    return option["retrieval"] * col("usage_gib")


def network(source: Column, destination: Column) -> Column:
    """Return the network cost of transferring all the data between two locations."""
    return when(source == destination, 0.0).otherwise(
        rates.NETWORK_RATE * col("usage_gib")
    )


def fees(option: Column) -> dict[str, Column]:
    """Return the one-time fees to archive to an option and restore to standard storage in `home`."""
    network_fee = network(col("home"), option["location"])
    archive_ops_fee = rates.operations_fee("n_files", option["class_a"])
    restore_ops_fee = rates.operations_fee("n_files", rates.CLASS_A_RATES["standard"])
    archive_total = network_fee + archive_ops_fee
    restore_total = network_fee + restore_ops_fee + retrieval(option)
    return {
        "archive_fee_network": network_fee,
        "archive_fee_operations": archive_ops_fee,
        "retrieval_fee_network": network_fee,
        "retrieval_fee_operations": restore_ops_fee,
        "retrieval_fee_retrieval": retrieval(option),
        "archive_fee_total": archive_total,
        "retrieval_fee_total": restore_total,
        "fees_total": archive_total + restore_total,
    }


def cost_with_min_duration(option: Column, day: Column) -> Column:
    """Return storage cost up to `day`, billing at least the minimum duration plus the transfer day."""
    return daily_storage_cost(option) * greatest(day, option["minimum_days"] + 1)


def cost_with_fees(option: Column, day: Column) -> Column:
    """Return an option's total cost, including fees, if the data is restored on `day`."""
    return cost_with_min_duration(option, day) + fees(option)["fees_total"]


def cost_to_remain(day: Column) -> Column:
    """Return the cost of standard storage in `home` up to `day`, with no transfer and no fees."""
    standard_rates = {
        location: prices["standard"] for location, prices in rates.STORAGE_RATES.items()
    }
    rate = typed_literal(standard_rates, "map<string,double>")[col("home")]
    return rate * col("usage_gib") / rates.DAYS_PER_MONTH * day


def is_cheaper_or_tied(cost: Column, other_cost: Column) -> Column:
    """Check whether `cost` is at most `other_cost`, within `TIE_TOLERANCE`."""
    return cost <= other_cost * (1 + TIE_TOLERANCE)
