"""UTC date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    lpad,
    pmod,
    timestamp_micros,
    unix_micros,
)

# Durations in microseconds, the unit of Spark timestamps.
MILLISECOND = 1000
SECOND = 1000 * MILLISECOND
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the number of whole periods since the Unix epoch, flooring pre-epoch timestamps too."""
    epoch_micros = unix_micros(timestamp)
    return call_function(
        "div", epoch_micros - pmod(epoch_micros, lit(period_micros)), lit(period_micros)
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_micros(period_number(timestamp, HOUR) * HOUR)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(period_number(timestamp, DAY).cast("int"))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / SECOND


def iso_millis(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601 in UTC with millisecond precision, e.g. 2024-06-25T08:00:00.250Z."""

    def format_field(unit: int, next_unit: int, width: int) -> Column:
        return lpad(
            pmod(period_number(timestamp, unit), lit(next_unit // unit)).cast("string"),
            width,
            "0",
        )

    time_part = concat_ws(
        ":",
        format_field(HOUR, DAY, 2),
        format_field(MINUTE, HOUR, 2),
        format_field(SECOND, MINUTE, 2),
    )
    date_part = utc_date(timestamp).cast("string")
    return concat(
        date_part,
        lit("T"),
        time_part,
        lit("."),
        format_field(MILLISECOND, SECOND, 3),
        lit("Z"),
    )
