"""Report tables for a cost estimate, each a projection of the priceable holdings.

Options and days are exploded from array literals, so none of the tables needs a join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, lit, sequence, when

from stowkeep.cost import formulas, rates
from stowkeep.functions.measures import GB
from stowkeep.operators.partitions import repartition_across_cores
from stowkeep.sources.schemas import WORKSPACE_KEY

CURVE_MONTHS = 19
CURVE_DAYS = 550


def explode_options(holdings: DataFrame) -> DataFrame:
    """Explode each row into one row per storage `option`."""
    return holdings.withColumn("option", explode(rates.option_rates(*rates.OPTIONS)))


def select_option_measures(df: DataFrame, *measures: Column | str) -> DataFrame:
    """Select the workspace key, the option's location and storage class, and the given measures."""
    return df.select(
        *WORKSPACE_KEY, "option.location", "option.storage_class", *measures
    )


def information(holdings: DataFrame) -> DataFrame:
    """Return size, file counts and location. The platform reports cost per GB but bills per GiB."""
    usage_gb = col("storage_bytes") / GB
    rate = rates.STORAGE_RATES["us"]["standard"]
    return holdings.select(
        *WORKSPACE_KEY,
        "bucket",
        "location_type",
        col("home").alias("location"),
        usage_gb.alias("usage_gb"),
        "usage_gib",
        (usage_gb * rate).alias("reported_monthly_cost"),
        (col("usage_gib") * rate).alias("actual_monthly_cost"),
        "n_files",
        "n_files_no_logs",
    )


def compute_storage_and_retrieval(holdings: DataFrame) -> DataFrame:
    """Compute the monthly storage, daily storage and retrieval costs for each option."""
    option = col("option")
    return select_option_measures(
        explode_options(holdings),
        formulas.monthly_storage_cost(option).alias("monthly_cost"),
        formulas.daily_storage_cost(option).alias("daily_cost"),
        formulas.retrieval(option).alias("retrieval_cost"),
    )


def storage(holdings: DataFrame) -> DataFrame:
    """Compute the monthly and daily storage costs for each option."""
    return compute_storage_and_retrieval(holdings).drop("retrieval_cost")


def retrieval(holdings: DataFrame) -> DataFrame:
    """Compute the full retrieval cost per storage class, which is the same in every location."""
    single_location_df = compute_storage_and_retrieval(holdings).where(
        col("location") == rates.LOCATIONS[0]
    )
    return single_location_df.select(*WORKSPACE_KEY, "storage_class", "retrieval_cost")


def network(holdings: DataFrame) -> DataFrame:
    """Build the matrix of network costs for transferring all the data between locations."""
    source = col("from_location")
    cost_cols = [
        formulas.network(source, lit(destination)).alias(
            f"cost_to_{destination.replace('-', '_')}"
        )
        for destination in rates.LOCATIONS
    ]
    return holdings.withColumn(
        "from_location", explode(lit(list(rates.LOCATIONS)))
    ).select(
        *WORKSPACE_KEY, source, *cost_cols, (source == col("home")).alias("is_current")
    )


def operations(holdings: DataFrame) -> DataFrame:
    """Compute the operation fees for copying to each storage class, with and without logs."""
    cost_cols = [
        rates.operations_fee("n_files", rate).alias(f"cost_{storage_class}")
        for storage_class, rate in rates.CLASS_A_RATES.items()
    ]
    n_files = when(col("with_logs"), col("n_files")).otherwise(col("n_files_no_logs"))
    return (
        holdings.withColumn("with_logs", explode(lit([True, False])))
        .withColumn("n_files", n_files)
        .select(*WORKSPACE_KEY, "with_logs", "n_files", *cost_cols)
    )


def fees(holdings: DataFrame) -> DataFrame:
    """Compute the itemized and total one-time fees for each option."""
    fee_cols = [fee.alias(name) for name, fee in formulas.fees(col("option")).items()]
    return select_option_measures(explode_options(holdings), *fee_cols)


def monthly_curve(holdings: DataFrame, months: int = CURVE_MONTHS) -> DataFrame:
    """Compute cumulative storage cost by month, ignoring minimum durations and fees."""
    cost = formulas.monthly_storage_cost(col("option")) * col("month_no")
    months_df = _explode_options_and_steps(holdings, "month_no", months)
    return select_option_measures(months_df, "month_no", cost.alias("cumulative_cost"))


def daily_curves(holdings: DataFrame, days: int = CURVE_DAYS) -> DataFrame:
    """Compute cumulative cost by day: storage only, with the minimum duration, and with fees too."""
    option, day = col("option"), col("day_no")
    return select_option_measures(
        _explode_options_and_steps(holdings, "day_no", days),
        day,
        (formulas.daily_storage_cost(option) * day).alias("cost_plain"),
        formulas.cost_with_min_duration(option, day).alias("cost_min_duration"),
        formulas.cost_with_fees(option, day).alias("cost_with_fees"),
    )


def _explode_options_and_steps(
    holdings: DataFrame, step_col: str, n_steps: int
) -> DataFrame:
    """Explode each row into one row per option and time step from 1 to `n_steps`."""
    steps = sequence(lit(1), lit(n_steps), lit(1))
    return explode_options(
        repartition_across_cores(holdings, *WORKSPACE_KEY)
    ).withColumn(step_col, explode(steps))
