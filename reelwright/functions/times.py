"""Timestamp parsing and formatting. Unparseable input yields null instead of raising an error."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    lit,
    regexp_replace,
    replace,
    to_date,
    trunc,
    try_to_timestamp,
    weekday,
    when,
)

ISO_TIME = r"\A\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?(?:Z|[+-]\d\d(?::?\d\d)?)?)?\z"
ISO_BASIC_TIME = (
    r"\A(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d(?:[.,]\d+)?(?:Z|[+-]\d\d(?:\d\d)?)?)\z"
)
ACCESS_TIME = r"\A\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d{4}\z"


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 calendar timestamp in extended or basic format, assuming UTC if it has no offset."""
    # Spark's cast requires the extended format and seconds before any offset, and rejects decimal commas.
    with_seconds = regexp_replace(text, r"\A(.{16})(?=[Z+-])", "$1:00")
    with_separators = regexp_replace(text, ISO_BASIC_TIME, "$1-$2-$3T$4:$5:$6")
    normalized = when(text.rlike(ISO_TIME), with_seconds).when(
        text.rlike(ISO_BASIC_TIME), with_separators
    )
    return replace(normalized, lit(","), lit(".")).try_cast("timestamp")


def format_iso_time(timestamp: Column | str) -> Column:
    """Format a timestamp as ISO 8601, with microseconds and an offset."""
    return date_format(timestamp, "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx")


def parse_access_time(text: Column) -> Column:
    """Parse a web server access log timestamp, such as ``14/Mar/2025:21:00:05 +0300``."""
    return when(
        text.rlike(ACCESS_TIME), try_to_timestamp(text, lit("dd/MMM/yyyy:HH:mm:ss Z"))
    )


def is_weekend(timestamp: Column | str) -> Column:
    """Check whether a date or timestamp falls on a Saturday or Sunday."""
    return weekday(timestamp) >= 5


def week_start(timestamp: Column | str) -> Column:
    """Return the date of the Monday on or before a timestamp."""
    return trunc(to_date(timestamp), "week")
