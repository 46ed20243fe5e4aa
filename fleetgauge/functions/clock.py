"""Arithmetic on zone-less timestamps that is the same in every session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, date_format, expr, lit, trunc

MICROS_PER_SECOND = 1_000_000

_EPOCH = "1970-01-01"
_MICROSECOND = "INTERVAL '0.000001' SECOND"


def to_timestamp_ntz(text: str) -> Column:
    return lit(text).cast("timestamp_ntz")


def to_micros(moment: Column) -> Column:
    """Microseconds since 1970 on the timestamp's own clock.

    ``unix_micros`` would go through the session zone and jump at daylight saving changes.
    """
    return call_function("div", moment - to_timestamp_ntz(_EPOCH), expr(_MICROSECOND))


def from_micros(micros: Column) -> Column:
    return to_timestamp_ntz(_EPOCH) + micros * expr(_MICROSECOND)


def truncate_to_month(moment: str) -> Column:
    """The first day of the timestamp's month."""
    return trunc(col(moment).cast("date"), "month")


def format_month(month: str) -> Column:
    return date_format(month, "yyyy-MM")


def flight_minute() -> Column:
    """``t_s`` in whole minutes, rounded down, without a detour through doubles."""
    truncated = call_function("div", col("t_s"), lit(60))
    return (truncated - (col("t_s") % 60 < 0).cast("int")).alias("flight_minute")
