"""The cloud storage price list, in dollars."""

from pyspark.sql import Column
from pyspark.sql.functions import col, lower, when

from stowkeep.functions.constants import typed_literal

# Storage price per GiB-month.
STORAGE_RATES = {
    "us": {"standard": 0.026, "nearline": 0.010, "coldline": 0.007, "archive": 0.004},
    "us-central1": {
        "standard": 0.020,
        "nearline": 0.010,
        "coldline": 0.004,
        "archive": 0.0012,
    },
}
# Minimum storage duration in days, billed even if the data is moved or deleted earlier.
MINIMUM_DAYS = {"standard": 0, "nearline": 30, "coldline": 90, "archive": 365}
# Retrieval price per GiB.
RETRIEVAL_RATES = {"standard": 0.0, "nearline": 0.01, "coldline": 0.02, "archive": 0.05}
# Writes (class A) and reads (class B), per OPERATIONS_PER_UNIT. Estimates count only writes.
CLASS_A_RATES = {"standard": 0.05, "nearline": 0.10, "coldline": 0.10, "archive": 0.50}
CLASS_B_RATES = {"standard": 0.004, "nearline": 0.01, "coldline": 0.05, "archive": 0.50}
OPERATIONS_PER_UNIT = 10_000
# Transfer price per GiB between locations. Transfers within a location are free.
NETWORK_RATE = 0.01
DAYS_PER_MONTH = 30

LOCATIONS = tuple(STORAGE_RATES)
STORAGE_CLASSES = tuple(MINIMUM_DAYS)

# All (location, storage class) pairs, in tie-breaking order for equal costs.
OPTIONS = tuple(
    (location, storage_class)
    for location in LOCATIONS
    for storage_class in STORAGE_CLASSES
)

_OPTION_SCHEMA = """struct<
    location: string, storage_class: string, storage: double, minimum_days: int,
    retrieval: double, class_a: double
>"""


def option_rates(*options: tuple[str, str]) -> Column:
    """Return the options and their rates as an array literal, used instead of a lookup table."""
    prices = [
        {
            "location": location,
            "storage_class": storage_class,
            "storage": STORAGE_RATES[location][storage_class],
            "minimum_days": MINIMUM_DAYS[storage_class],
            "retrieval": RETRIEVAL_RATES[storage_class],
            "class_a": CLASS_A_RATES[storage_class],
        }
        for location, storage_class in options
    ]
    return typed_literal(prices, f"array<{_OPTION_SCHEMA}>")


def priced_location(location_col: str) -> Column:
    """Normalize a bucket location such as `US` to its price list key, or null if it has no rates."""
    return when(
        col(location_col).isin([name.upper() for name in LOCATIONS]),
        lower(location_col),
    )


def operations_fee(file_count_col: str, rate: Column | float) -> Column:
    """Return the fee for one operation per file."""
    return col(file_count_col) * rate / OPERATIONS_PER_UNIT
