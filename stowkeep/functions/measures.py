"""Byte units, totals and exact percentages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, col, count, lit, when

GB = 10**9
MIB = 2**20
GIB = 2**30
TIB = 2**40


def total(column: str, where: Column | None = None) -> Column:
    """Sum a column with an optional filter, treating nulls as 0 and returning 0 for empty input."""
    value = col(column) if where is None else when(where, col(column))
    return coalesce(F.sum(value), lit(0))


def object_totals() -> list[Column]:
    """Return the `n_objects` and `total_bytes` aggregates. Assumes one row per object."""
    return [count("*").alias("n_objects"), total("size_bytes").alias("total_bytes")]


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without converting to floating point."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def percent(numerator: Column, denominator: Column) -> Column:
    """Compute `100 * numerator / denominator`, rounded half to even at two decimal places.

    Uses integer arithmetic because a double can't distinguish an exact tie from a near tie.
    """
    basis_points = integer_divide(numerator * 10_000, denominator)
    twice_remainder = numerator * 10_000 % denominator * 2
    round_up = (twice_remainder > denominator) | (
        (twice_remainder == denominator) & (basis_points % 2 == 1)
    )
    return (basis_points + round_up.cast("int")) / 100.0
