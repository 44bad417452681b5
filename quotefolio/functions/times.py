"""Date and TIMESTAMP_NTZ helpers. All results are independent of the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_add,
    explode,
    expr,
    floor,
    least,
    lit,
    make_dt_interval,
    regexp_replace,
    rtrim,
    sequence,
    timestamp_diff,
    to_date,
    trunc,
    unix_date,
    weekday,
    when,
)

# Matches an ISO-8601 calendar date with an optional time, in extended or basic format.
ISO_8601 = (
    r"(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>\d\d)"
    r"(?:(?<colon>:?)(?<minute>\d\d)(?:\k<colon>(?<second>\d\d)(?:[.,](?<fraction>\d+))?)?)?"
    r"(?:Z|[+-]\d\d(?::?\d\d)?)?)?"
)
_TIMESTAMP_REPLACEMENT = (
    "${year}-${month}-${day} ${hour}:${minute}:${second}.${fraction}"
)

# Inclusive epoch-second bounds for the years 1 to 9999.
_MIN_EPOCH_SECONDS = -62_135_596_800
_MAX_EPOCH_SECONDS = 253_402_300_799


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a TIMESTAMP_NTZ literal. ``F.lit`` would interpret it in the system time zone."""
    return lit(value and value.isoformat()).cast("timestamp_ntz")


def parse_iso(text: Column | str) -> Column:
    """Parse an ISO-8601 timestamp, ignoring its UTC offset; null for any other input.

    A date without a time is parsed as midnight.
    """
    normalized = regexp_replace(
        text, rf"(?s)\A(?:{ISO_8601}|.*)\z", _TIMESTAMP_REPLACEMENT
    )
    return rtrim(normalized, lit(" :.")).try_cast("timestamp_ntz")


def from_epoch(seconds: Column) -> Column:
    """Convert epoch seconds to a UTC timestamp; null outside the years 1 to 9999."""
    elapsed = expr("INTERVAL 1 SECOND") * seconds
    in_range = seconds.between(_MIN_EPOCH_SECONDS, _MAX_EPOCH_SECONDS)
    return when(in_range, timestamp_ntz_lit(datetime(1970, 1, 1)) + elapsed)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Shift ``timestamp`` by a fixed number of seconds, which may be negative."""
    return timestamp + make_dt_interval(secs=lit(seconds))


def time_bucket(timestamp: Column | str, seconds: int) -> Column:
    """Return the index of the fixed-width time bucket that contains ``timestamp``."""
    return floor(
        timestamp_diff("SECOND", timestamp_ntz_lit(datetime.min), timestamp) / seconds
    )


def day_of(timestamp: Column | str) -> Column:
    """Return the calendar date of a timestamp."""
    return to_date(timestamp)


def month_start(timestamp: Column | str) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(day_of(timestamp), "month")


def explode_date_range(start_date: Column, end_date: Column) -> Column:
    """Generate one row per date in an inclusive range; no rows if it is reversed or null."""
    return explode(when(start_date <= end_date, sequence(start_date, end_date)))


def is_weekend(day: Column | str) -> Column:
    """Return whether ``day`` is a Saturday or a Sunday."""
    return weekday(day) >= 5


def weekdays_between(start_date: Column, end_date: Column) -> Column:
    """Count the weekdays (Monday to Friday) between two dates, excluding both endpoints."""

    def count_weekdays_before(day: Column) -> Column:
        whole_weeks = floor((unix_date(day) - weekday(day)) / 7)
        return 5 * whole_weeks + least(weekday(day), lit(5))

    return count_weekdays_before(end_date) - count_weekdays_before(
        date_add(start_date, 1)
    )
