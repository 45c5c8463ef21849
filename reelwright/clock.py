"""Helpers for a run's as-of time. Jobs never read the wall clock, so every run is reproducible."""

from datetime import UTC, date, datetime, time

# Default as-of time for jobs called from Python. The CLI always requires an explicit value.
DEFAULT_AS_OF = datetime(2025, 3, 14, 18, tzinfo=UTC)


def parse_time(text: str) -> datetime:
    """Parse an ISO 8601 timestamp to a UTC datetime, assuming UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return (
        parsed.replace(tzinfo=UTC) if parsed.tzinfo is None else parsed.astimezone(UTC)
    )


def utc_date(as_of: datetime) -> date:
    """Return the UTC date of ``as_of``."""
    return as_of.astimezone(UTC).date()


def start_of_day(as_of: datetime) -> datetime:
    """Truncate ``as_of`` to the start of its UTC day."""
    return datetime.combine(utc_date(as_of), time.min, tzinfo=UTC)
