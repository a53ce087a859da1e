"""Event timestamp parsing and helpers for the as-of time used in reports."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

# An ISO 8601 date with optional time, fractional seconds and UTC offset. Spark's cast is too
# lenient to use without validation: it parses "10:00:00" as today and "2025" as January 1.
TIMESTAMP_PATTERN = (
    r"\A *\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d:\d\d(?:\.\d+)?(Z|[+-]\d\d:?\d\d)?)? *\z"
)


def _parse_time_as(text: Column, data_type: str) -> Column:
    # The session time zone is already UTC, and stripping "Z" avoids a time zone lookup per row.
    return F.when(
        text.rlike(TIMESTAMP_PATTERN),
        F.substring_index(text, "Z", 1).try_cast(data_type),
    )


def parse_instant(text: Column) -> Column:
    """Parse text as a timestamp, assuming UTC if it has no offset; null if invalid."""
    return _parse_time_as(text, "timestamp")


def parse_wall_clock(text: Column) -> Column:
    """Parse text as a local ``timestamp_ntz``, ignoring any offset; null if invalid."""
    return _parse_time_as(text, "timestamp_ntz")


def written_offset(text: Column) -> Column:
    """Extract the UTC offset of a valid timestamp string as ``+05:30``, or ``none`` if absent."""
    offset = F.replace(F.regexp_extract(text, TIMESTAMP_PATTERN, 1), F.lit(":"))
    return (
        F.when(offset == "", "none")
        .when(offset.isin("Z", "-0000"), "+00:00")
        .otherwise(F.concat_ws(":", offset.substr(1, 3), offset.substr(4, 2)))
    )


def time_bucket(timestamp: Column, seconds: int) -> Column:
    """Return the timestamp's bucket index, using buckets of ``seconds`` from the Unix epoch."""
    return F.floor(F.unix_seconds(timestamp) / seconds)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the seconds from ``start`` to ``end`` after truncating each to whole seconds."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def as_utc(dt: datetime) -> datetime:
    """Convert a datetime to UTC. Naive datetimes are treated as UTC, not system local time."""
    if dt.tzinfo is None:
        return dt.replace(tzinfo=timezone.utc)
    return dt.astimezone(timezone.utc)


def timestamp_lit(dt: datetime) -> Column:
    """Return a timestamp literal."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp")


def timestamp_ntz_lit(dt: datetime) -> Column:
    """Return a ``timestamp_ntz`` literal with the datetime's UTC date and time."""
    return F.lit(as_utc(dt).isoformat()).cast("timestamp_ntz")


def interval_lit(duration: timedelta) -> Column:
    """Return an interval literal."""
    return F.expr(f"INTERVAL {duration // timedelta(microseconds=1)} MICROSECONDS")
