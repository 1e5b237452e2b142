"""Date and time arithmetic in UTC, independent of the session time zone."""

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import date_from_unix_date, lit, pmod, trunc, unix_micros

from stowkeep.functions.measures import integer_divide

# Durations in microseconds, the resolution of Spark timestamps.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def epoch_micros(iso_timestamp: str) -> int:
    """Convert an ISO date or timestamp to epoch microseconds, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(iso_timestamp)
    aware = parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)
    return (aware - datetime.fromtimestamp(0, UTC)) // timedelta(microseconds=1)


def age_micros(time: Column | str, as_of: str) -> Column:
    """Return the microseconds elapsed from `time` to `as_of`, negative if `time` is later."""
    return lit(epoch_micros(as_of)) - unix_micros(time)


def slot_number(time: Column | str, slot_micros: int) -> Column:
    """Return the index since the Unix epoch of the `slot_micros`-long slot containing `time`."""
    micros = unix_micros(time)
    return integer_divide(micros - pmod(micros, lit(slot_micros)), slot_micros)


def utc_date(time: Column | str) -> Column:
    """Return the timestamp's date in UTC."""
    return date_from_unix_date(slot_number(time, DAY).cast("int"))


def utc_month_start(time: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return trunc(utc_date(time), "month")
