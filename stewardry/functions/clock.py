"""Date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stewardry.functions.rounding import integer_divide

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Nightly refresh schedule.
REFRESH_HOUR = 2
REFRESH_ZONE = "America/New_York"


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from `start` to `end`."""
    return F.unix_micros(end) - F.unix_micros(start)


def _floored_micros(timestamp: Column | str, unit_micros: int) -> Column:
    micros = F.unix_micros(timestamp)
    return micros - F.pmod(micros, F.lit(unit_micros))


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    return F.timestamp_micros(_floored_micros(timestamp, MICROS_PER_HOUR))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        integer_divide(
            _floored_micros(timestamp, MICROS_PER_DAY), F.lit(MICROS_PER_DAY)
        ).cast("int")
    )


def next_refresh_date(
    timestamp: Column, hour: int = REFRESH_HOUR, timezone: str = REFRESH_ZONE
) -> Column:
    """Return the local date of the first nightly refresh at or after `timestamp`.

    If a daylight saving transition skips the refresh hour, the refresh runs an hour later.
    """
    local_date = utc_date(F.from_utc_timestamp(timestamp, timezone))
    refresh_time = F.make_timestamp_ltz(
        F.year(local_date),
        F.month(local_date),
        F.day(local_date),
        F.lit(hour),
        F.lit(0),
        F.lit(0),
        F.lit(timezone),
    )
    return F.date_add(local_date, (timestamp > refresh_time).cast("int"))
