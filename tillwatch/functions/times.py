"""UTC date and time helpers that use epoch values to stay independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    date_from_unix_date,
    lit,
    pmod,
    regexp_extract,
    regexp_replace,
    timestamp_add,
    timestamp_seconds,
    translate,
    unix_seconds,
    when,
)

from tillwatch.functions.numbers import ColumnOrName, as_column, floor_div

SECONDS_PER_HOUR = 3600
SECONDS_PER_DAY = 86400
MICROS_PER_SECOND = 1_000_000

# Night is defined as midnight up to this hour (exclusive).
NIGHT_END_HOUR = 7

# Epoch seconds of 0001-01-01 00:00:00 and 9999-12-31 23:59:59.
_FIRST_SECOND = -62135596800
_LAST_SECOND = 253402300799

_PLAIN_TIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_FULL_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(\.\d+)?Z\z"
_ISO_TIME_PATTERN = (
    r"\A(\d{4})(-?)(\d\d)\2(\d\d)"
    r"(?:[T ](\d\d)(:?)(\d\d)(?:\6(\d\d(?:[.,]\d+)?))?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def date_to_epoch_seconds(day: date) -> int:
    """Convert a date to epoch seconds at midnight UTC."""
    return (day - date(1970, 1, 1)).days * SECONDS_PER_DAY


def epoch_seconds_to_timestamp(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a timestamp; null outside the years 1 to 9999."""
    in_range = epoch_seconds.between(_FIRST_SECOND, _LAST_SECOND)
    return timestamp_seconds(when(in_range, epoch_seconds))


def second_of_day(time: ColumnOrName) -> Column:
    """Return the number of seconds since midnight UTC."""
    return pmod(unix_seconds(time), lit(SECONDS_PER_DAY))


def night_flag(time: ColumnOrName, end_hour: int = NIGHT_END_HOUR) -> Column:
    """Return 1 for UTC hours in ``[0, end_hour)``, else 0. Late evening does not count as night."""
    return (second_of_day(time) < end_hour * SECONDS_PER_HOUR).cast("int")


def utc_date(time: ColumnOrName) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor_div(unix_seconds(time), SECONDS_PER_DAY).cast("int")
    )


def hour_start(time: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return timestamp_seconds(
        floor_div(unix_seconds(time), SECONDS_PER_HOUR) * SECONDS_PER_HOUR
    )


def format_millis(epoch_millis: ColumnOrName) -> Column:
    """Format epoch milliseconds as UTC ``yyyy-MM-dd HH:mm:ss``; null outside years 1 to 9999."""
    seconds = unix_seconds(epoch_seconds_to_timestamp(floor_div(epoch_millis, 1000)))
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    return timestamp_add("SECOND", seconds, epoch).cast("string")


def parse_time(text: ColumnOrName) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as UTC; null for other formats or invalid dates."""
    utc_text = when(as_column(text).rlike(_PLAIN_TIME_PATTERN), concat(text, lit("Z")))
    return utc_text.try_cast("timestamp")


def parse_iso_time(text: Column) -> Column:
    """Parse a basic or extended ISO 8601 date with optional time and offset (default UTC)."""

    def extract_group(group: int, default: str) -> Column:
        matched = regexp_extract(text, _ISO_TIME_PATTERN, group)
        return when(matched == "", default).otherwise(matched)

    normalized = concat(
        regexp_replace(text, _ISO_TIME_PATTERN, "$1-$3-$4T"),
        concat_ws(
            ":",
            extract_group(5, "00"),
            extract_group(7, "00"),
            translate(extract_group(8, "00"), ",", "."),
        ),
        extract_group(9, "Z"),
    )
    iso_text = when(text.rlike(_FULL_ISO_TIME_PATTERN), text).when(
        text.rlike(_ISO_TIME_PATTERN), normalized
    )
    return iso_text.try_cast("timestamp")
