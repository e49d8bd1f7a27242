"""Date and timestamp helpers that are independent of the session time zone.

`date_format`, `date_trunc` and `unix_micros` use that time zone, so they shift timestamps in a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    date_sub,
    day,
    lit,
    month,
    regexp_replace,
    substring_index,
    trim,
    try_make_timestamp_ntz,
    weekday,
    when,
    year,
)

_DATE_PATTERN = r"^ *+(?!0000)([0-9]{4})(-?)([0-9]{2})\2([0-9]{2}) *+\z"
_DASHED_DATE_PATTERN = r"^ *+(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} *+\z"
_TIME_PATTERN = r"^ *+(?:[01]?[0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9])? *+\z"


def timestamp_ntz_literal(text: str) -> Column:
    """Create a `timestamp_ntz` literal from a string such as '2024-10-01'."""
    return lit(text).cast("timestamp_ntz")


def parse_day(text: Column) -> Column:
    """Parse a date in yyyy-MM-dd or yyyyMMdd format, returning null if it is invalid."""
    iso_date = when(text.rlike(_DASHED_DATE_PATTERN), text)
    return iso_date.when(
        text.rlike(_DATE_PATTERN), regexp_replace(text, _DATE_PATTERN, "$1-$3-$4")
    ).try_cast("date")


def combine_date_and_time(date: Column, time_text: Column) -> Column:
    """Combine a date and an H:mm or H:mm:ss string into a timestamp, returning null if either is invalid."""
    timestamp_text = concat(date.cast("string"), lit(" "), trim(time_text))
    return when(
        time_text.rlike(_TIME_PATTERN), timestamp_text.try_cast("timestamp_ntz")
    )


def at_hour(time: Column, hour: Column, minute: Column | int = 0) -> Column:
    """Return the timestamp at the given hour and minute on the date of `time`, or null if either is out of range."""
    return try_make_timestamp_ntz(
        year(time), month(time), day(time), hour, lit(minute), lit(0)
    )


def minute_start(time: Column) -> Column:
    """Truncate a timestamp to the minute."""
    return at_hour(time, F.hour(time), F.minute(time))


def week_start(time: Column) -> Column:
    """Return the date of the Monday that starts the timestamp's week."""
    return date_sub(time.cast("date"), weekday(time))


def month_label(time: Column) -> Column:
    """Format a timestamp or date as yyyy-MM."""
    return substring_index(time.cast("date").cast("string"), "-", 2)


def wall_micros(time: Column) -> Column:
    """Return wall-clock microseconds since 1970-01-01 00:00, preserving timestamp sort order."""
    return (
        (time - timestamp_ntz_literal("1970-01-01")).cast("decimal(20,6)") * 1_000_000
    ).cast("long")
