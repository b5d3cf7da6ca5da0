"""UTC calendar fields and durations.

Everything is computed from microseconds since the epoch, so results do not depend on the session's time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

LAST_NIGHT_HOUR = 5


def period_number(timestamp: Column | str, period_micros: int) -> Column:
    """Return the index, counted from the epoch, of the tumbling window of `period_micros` containing `timestamp`."""
    micros = F.unix_micros(timestamp)
    return F.call_function(
        "div", micros - F.pmod(micros, F.lit(period_micros)), F.lit(period_micros)
    )


def utc_date(timestamp: Column | str) -> Column:
    return F.date_from_unix_date(period_number(timestamp, MICROS_PER_DAY).cast("int"))


def utc_hour(timestamp: Column | str) -> Column:
    return F.pmod(period_number(timestamp, MICROS_PER_HOUR), F.lit(24)).cast("int")


def utc_hour_start(timestamp: Column | str) -> Column:
    return F.timestamp_micros(
        period_number(timestamp, MICROS_PER_HOUR) * MICROS_PER_HOUR
    )


def is_night(timestamp: Column | str) -> Column:
    """Return 1 for UTC hours 0 through 5, and 0 for other hours or a null timestamp."""
    return F.when(utc_hour(timestamp) <= LAST_NIGHT_HOUR, 1).otherwise(0)


def elapsed(start: Column | str, end: Column | str, unit_micros: int) -> Column:
    """Return the time from `start` to `end` in fractional units of `unit_micros`, with microsecond precision."""
    return (F.unix_micros(end) - F.unix_micros(start)) / unit_micros
