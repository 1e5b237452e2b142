"""Find the cheapest storage option for each archive duration and each option's break-even day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    count,
    count_if,
    explode,
    flatten,
    greatest,
    isnotnull,
    least,
    lit,
    sequence,
    stack,
    struct,
    transform,
    try_divide,
)

from stowkeep.cleanup.rules import NOMINATED
from stowkeep.cost import formulas, rates
from stowkeep.cost.pages import CURVE_DAYS, select_option_measures
from stowkeep.functions.measures import GIB, total
from stowkeep.inventory.objects import aggregate_per_workspace
from stowkeep.sources.schemas import WORKSPACE_KEY

# Archive durations, in days, for which an estimate recommends an option.
HORIZONS = (7, 15, 30, 45, 60, 90, 120, 150, 180, 270, 360, 540)

BASELINE = ("us", "standard")


def with_cheapest_option(holdings: DataFrame, day: Column) -> DataFrame:
    """Add `location`, `storage_class` and `cumulative_cost` of the cheapest option up to `day`."""

    def price_option(option: Column) -> Column:
        return struct(
            option["location"].alias("location"),
            option["storage_class"].alias("storage_class"),
            formulas.cost_with_fees(option, day).alias("cumulative_cost"),
        )

    min_cost = array_min("offers.cumulative_cost")
    cheapest = F.filter(
        "offers", lambda x: formulas.is_cheaper_or_tied(x["cumulative_cost"], min_cost)
    )[0]
    return (
        holdings.withColumn(
            "offers", transform(rates.option_rates(*rates.OPTIONS), price_option)
        )
        .withColumn("best", cheapest)
        .select(*holdings.columns, "best.*")
    )


def recommendations(
    holdings: DataFrame, horizons: Sequence[int] = HORIZONS
) -> DataFrame:
    """Return the cheapest option per archive duration. A negative `cost_difference` is a saving."""
    day = col("days_archived")
    horizons_df = holdings.withColumn("days_archived", explode(lit(list(horizons))))
    return with_cheapest_option(horizons_df, day).select(
        *WORKSPACE_KEY,
        day,
        "location",
        "storage_class",
        "cumulative_cost",
        formulas.cost_to_remain(day).alias("cost_to_remain"),
        (col("cumulative_cost") - formulas.cost_to_remain(day)).alias(
            "cost_difference"
        ),
    )


def break_even(
    holdings: DataFrame, baseline: tuple[str, str] = BASELINE, days: int = CURVE_DAYS
) -> DataFrame:
    """Find the first day, up to `days`, on which each option costs no more than the baseline.

    Both cost curves are constant and then linear, so break-even falls on day 1 or where the
    baseline's linear segment intersects the option's constant or linear segment. Instead of
    scanning every day, only days near these points are evaluated, using the daily curve's formula.
    """
    option = col("option")
    baseline_option = rates.option_rates(baseline)[0]
    alternatives = rates.option_rates(
        *(opt for opt in rates.OPTIONS if opt != baseline)
    )
    tolerance_factor = 1 + formulas.TIE_TOLERANCE
    baseline_slope = formulas.daily_storage_cost(baseline_option) * tolerance_factor
    extra_fees = (
        formulas.fees(option)["fees_total"]
        - formulas.fees(baseline_option)["fees_total"] * tolerance_factor
    )
    candidate_points = array(
        lit(1.0),
        try_divide(
            extra_fees + formulas.cost_with_min_duration(option, lit(1)), baseline_slope
        ),
        try_divide(extra_fees, baseline_slope - formulas.daily_storage_cost(option)),
    )

    def get_nearby_days(point: Column) -> Column:
        day = least(greatest(point, lit(1.0)), lit(float(days))).cast("int")
        return sequence(day, least(day + 2, lit(days)))

    def breaks_even(day: Column) -> Column:
        cost, baseline_cost = (
            formulas.cost_with_fees(opt, day) for opt in (option, baseline_option)
        )
        return formulas.is_cheaper_or_tied(cost, baseline_cost)

    break_even_day = array_min(
        F.filter(flatten(transform(candidate_points, get_nearby_days)), breaks_even)
    )
    options_df = holdings.withColumn("option", explode(alternatives))
    return select_option_measures(options_df, break_even_day.alias("break_even_day"))


def compare_cleanup_scenarios(
    flagged_objects: DataFrame, workspaces: DataFrame, days: int
) -> DataFrame:
    """Return each workspace's cheapest option before (`as_is`) and after (`cleaned`) cleanup."""
    is_retained = ~col(NOMINATED)
    totals = aggregate_per_workspace(
        flagged_objects,
        workspaces.where(isnotnull("home")),
        count("*").alias("all_files"),
        total("size_bytes").alias("all_bytes"),
        count_if(is_retained).alias("kept_files"),
        total("size_bytes", is_retained).alias("kept_bytes"),
    )
    as_is = lit("as_is"), "all_files", "all_bytes"
    cleaned = lit("cleaned"), "kept_files", "kept_bytes"
    scenarios = stack(lit(2), *as_is, *cleaned).alias(
        "scenario", "n_files", "total_bytes"
    )
    holdings = totals.select(*WORKSPACE_KEY, "home", scenarios).withColumn(
        "usage_gib", col("total_bytes") / GIB
    )
    return with_cheapest_option(holdings, lit(days)).drop("home", "usage_gib")
