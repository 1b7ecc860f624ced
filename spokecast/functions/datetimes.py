"""Parse timezone-naive timestamps and extract their components.

All timestamps are `timestamp_ntz`. This module avoids Spark's `to_timestamp`, `date_trunc` and
`timestampdiff` because they convert through the session time zone, which shifts timestamps that
fall in a daylight saving time gap.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    dayofmonth,
    hour,
    instr,
    lit,
    lpad,
    make_dt_interval,
    minute,
    substring_index,
    when,
)

# Supported formats: d-M-y H:m, M/d/y H:m and yyyy-MM-dd HH:mm:ss. Year 0 is rejected.
DAY_FIRST_PATTERN = r"^\d\d?-\d\d?-(?!0+ )\d{1,4} \d\d?:\d\d?\z"
MONTH_FIRST_PATTERN = r"^\d\d?/\d\d?/(?!0+ )\d{1,4} \d\d?:\d\d?\z"
YEAR_FIRST_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def parse_datetime(text: Column) -> Column:
    """Parse `text` as a timestamp in one of the three supported formats, or return null.

    Whitespace is not trimmed, and short years are not expanded to a century. Invalid dates return
    null regardless of ANSI mode.
    """
    normalized = (
        when(
            text.rlike(DAY_FIRST_PATTERN),
            _to_year_first(text, "-", month_at=2, day_at=1),
        )
        .when(
            text.rlike(MONTH_FIRST_PATTERN),
            _to_year_first(text, "/", month_at=1, day_at=2),
        )
        .when(text.rlike(YEAR_FIRST_PATTERN), text)
    )
    return normalized.try_cast("timestamp_ntz")


def _to_year_first(text: Column, separator: str, month_at: int, day_at: int) -> Column:
    date_part = substring_index(text, " ", 1)
    time_part = substring_index(text, " ", -1)
    year = lpad(substring_index(date_part, separator, -1), 4, "0")
    month, day = (
        substring_index(substring_index(text, separator, position), separator, -1)
        for position in (month_at, day_at)
    )
    return concat(year, lit("-"), month, lit("-"), day, lit(" "), time_part)


def is_year_first(text: Column) -> Column:
    """Check whether `text` is a valid timestamp in yyyy-MM-dd HH:mm:ss format."""
    return text.rlike(YEAR_FIRST_PATTERN) & text.try_cast("timestamp_ntz").isNotNull()


def spelling(text: Column, parsed_timestamp: Column) -> Column:
    """Classify the datetime format of `text`, given its `parse_datetime` result."""
    return (
        when(text.isNull() | (text == ""), "missing")
        .when(parsed_timestamp.isNull(), "unreadable")
        .when(text.contains("/"), "month_first")
        .when(instr(text, "-") == len("yyyy-"), "year_first")
        .otherwise("day_first")
    )


def wall_clock(value: date | str | None) -> Column:
    """Build a `timestamp_ntz` literal. `F.lit` would apply the system time zone to a `datetime`."""
    return lit(None if value is None else str(value)).cast("timestamp_ntz")


def calendar_parts(timestamp: Column) -> dict[str, Column]:
    """Return the year, month, day of month, hour and minute of `timestamp`, keyed by name."""
    return {
        "year": F.year(timestamp),
        "month": F.month(timestamp),
        "day": dayofmonth(timestamp),
        "hour": hour(timestamp),
        "minute": minute(timestamp),
    }


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(timestamp)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the exact difference in seconds as a decimal; negative if `end` precedes `start`."""
    return (end - start).cast("decimal(18,6)")


def epoch_micros(timestamp: Column) -> Column:
    """Return microseconds since 1970-01-01, without time zone conversion."""
    return (seconds_between(wall_clock("1970-01-01"), timestamp) * 1_000_000).cast(
        "bigint"
    )
