"""Times in UTC with microsecond precision, whatever the session's time zone is."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    date_from_unix_date,
    expr,
    left,
    length,
    lit,
    pmod,
    replace,
    right,
    rpad,
    substring,
    timestamp_micros,
    unix_micros,
    when,
)

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_HOUR_MINUTE = r"([01]\d|2[0-3]):[0-5]\d"
_RFC_3339 = rf"\A(?!0000)\d{{4}}-\d\d-\d\dT{_HOUR_MINUTE}:[0-5]\d(\.\d+)?(Z|[+-]{_HOUR_MINUTE})\z"


def floor_div(value: Column, divisor: int) -> Column:
    """Exact integer division towards minus infinity."""
    return call_function("div", value - pmod(value, lit(divisor)), lit(divisor))


def micros_between(start: Column | str, end: Column | str) -> Column:
    """`end` minus `start` in whole microseconds."""
    return unix_micros(end) - unix_micros(start)


def add_micros(time: Column | str, micros: Column | int) -> Column:
    """`time` moved by a number of microseconds."""
    return timestamp_micros(unix_micros(time) + micros)


def floor_time(time: Column | str, width: int) -> Column:
    """The start of the clock-aligned period of `width` microseconds that holds `time`."""
    return add_micros(time, -pmod(unix_micros(time), lit(width)))


def utc_day(time: Column | str) -> Column:
    """The UTC date of `time`."""
    return date_from_unix_date(floor_div(unix_micros(time), DAY).cast("int"))


def from_epoch_nanos(nanos: Column) -> Column:
    """Epoch nanoseconds cut to microseconds; 0 means that the time is unknown."""
    return when(nanos != 0, timestamp_micros(floor_div(nanos, 1000)))


def parse_time(text: Column) -> Column:
    """Strict RFC 3339 text as a timestamp, cut to microseconds; null for anything else."""
    # Casts stop at offsets of 18 hours, while the format allows up to 23:59.
    wall_clock = concat(left(text, length(text) - 6), lit("Z")).try_cast("timestamp")
    offset = right(text, lit(6)).try_cast("interval hour to minute")
    return when(
        text.rlike(_RFC_3339), coalesce(text.try_cast("timestamp"), wall_clock - offset)
    )


def _format_utc_timestamp(time: Column | str) -> Column:
    """'2026-02-03 04:05:06.07' in UTC, without trailing zeros in the fraction."""
    since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(time)
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


def format_iso_timestamp(time: Column | str, separator: str = "T") -> Column:
    """'2026-02-03T04:05:06.070000+00:00', without the fraction when it is zero."""
    width = when(unix_micros(time) % SECOND == 0, 19).otherwise(26)
    text = rpad(_format_utc_timestamp(time), width, "0")
    return concat(replace(text, lit(" "), lit(separator)), lit("+00:00"))


def format_time_of_day(time: Column | str) -> Column:
    """The time of day as 'HH:mm:ss.SSS', with further digits cut off."""
    padding = when(unix_micros(time) % SECOND == 0, ".000").otherwise("00")
    return substring(concat(_format_utc_timestamp(time), padding), 12, 12)
