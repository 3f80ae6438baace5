"""Helpers for event timestamps and calendar reporting periods."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    from_utc_timestamp,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    to_utc_timestamp,
    unix_micros,
)
from pyspark.sql.types import DataType, DateType, TimestampNTZType

UTC = "UTC"
MICROS_PER_GRAIN = {"hour": 3_600_000_000, "day": 86_400_000_000}


def start_of_day(day: date, zone: str = UTC, days_back: int = 0) -> Column:
    """Return the start-of-day timestamp in `zone` for the date `days_back` days before `day`."""
    start = datetime.combine(day - timedelta(days=days_back), time(), ZoneInfo(zone))
    return timestamp_seconds(lit(int(start.timestamp())))


def as_instant(value: Column, data_type: DataType) -> Column:
    """Convert a time column to a timestamp. Dates and timestamps without a time zone are interpreted as UTC."""
    if isinstance(data_type, (DateType, TimestampNTZType)):
        since_epoch = value.cast("timestamp_ntz") - expr(
            "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
        )
        return timestamp_micros(
            call_function("div", since_epoch, expr("INTERVAL '0.000001' SECOND"))
        )
    return value.try_cast("timestamp")


def is_at_or_after(value: Column, data_type: DataType, start: Column) -> Column:
    """Check whether a time column, interpreted as in `as_instant`, is at or after the constant timestamp `start`.

    Converting the constant instead of the column allows predicate pushdown, so the scan skips older files.
    """
    if isinstance(data_type, TimestampNTZType):
        since_epoch = expr("INTERVAL '0.000001' SECOND") * unix_micros(start)
        return value >= expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch
    if isinstance(data_type, DateType):
        return value > date_from_unix_date(
            period_number(timestamp_micros(unix_micros(start) - 1))
        )
    return as_instant(value, data_type) >= start


def to_micros(dt: datetime) -> int:
    """Convert a datetime to microseconds since the Unix epoch."""
    return (
        dt.astimezone(timezone.utc) - datetime(1970, 1, 1, tzinfo=timezone.utc)
    ) // timedelta(microseconds=1)


def from_micros(micros: int | None) -> Column:
    """Build a constant timestamp column from microseconds since the Unix epoch."""
    return timestamp_micros(lit(micros).cast("long"))


def period_start(
    timestamp: Column | str, grain: str = "day", zone: str = UTC
) -> Column:
    """Truncate `timestamp` to the start of its hour or calendar day in `zone`.

    The two occurrences of the repeated hour at the end of daylight saving time remain separate periods.
    """
    local_time = timestamp if zone == UTC else from_utc_timestamp(timestamp, zone)
    elapsed_micros = pmod(unix_micros(local_time), lit(MICROS_PER_GRAIN[grain]))
    if zone == UTC or grain == "hour":
        return timestamp_micros(unix_micros(timestamp) - elapsed_micros)
    return to_utc_timestamp(
        timestamp_micros(unix_micros(local_time) - elapsed_micros), zone
    )


def add_hours(timestamp: Column | str, hours: Column | int) -> Column:
    """Add `hours` of elapsed time to `timestamp`."""
    return timestamp_micros(unix_micros(timestamp) + hours * MICROS_PER_GRAIN["hour"])


def period_number(timestamp: Column | str, grain: str = "day") -> Column:
    """Return the index of the UTC hour or day containing `timestamp`, counted from the Unix epoch."""
    start_micros = unix_micros(period_start(timestamp, grain))
    return call_function("div", start_micros, lit(MICROS_PER_GRAIN[grain]))
