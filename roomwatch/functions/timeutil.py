"""Time arithmetic that does not depend on the session time zone.

Dates, hours and buckets are derived from epoch seconds, so results are UTC
whatever ``spark.sql.session.timeZone`` says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole seconds that still fit a signed 64-bit microsecond timestamp.
MIN_EPOCH_SECOND = -9223372036854
MAX_EPOCH_SECOND = 9223372036854


def epoch_seconds(ts: Column) -> Column:
    """Timestamp to epoch seconds as double, fraction kept."""
    return F.unix_micros(ts) / F.lit(1_000_000.0)


def floor_seconds_to_time(seconds: Column) -> Column:
    """Epoch seconds (double) rounded down to a whole-second timestamp.

    Null when the value is null or does not fit the timestamp range.
    """
    whole = F.floor(seconds)
    return F.when(whole.between(MIN_EPOCH_SECOND, MAX_EPOCH_SECOND),
                  F.timestamp_seconds(whole))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def floor_time(ts: Column, seconds: int) -> Column:
    """Truncate a timestamp to a multiple of ``seconds`` since the epoch."""
    micros = seconds * 1_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / F.lit(micros)) * F.lit(micros))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour."""
    return floor_time(ts, 3600)


def utc_hour_of_day(ts: Column) -> Column:
    """Hour of day 0-23 in UTC."""
    return F.pmod(F.floor(F.unix_micros(ts) / F.lit(3_600_000_000)), F.lit(24)).cast("int")


def seconds_between(later: Column, earlier: Column) -> Column:
    """Difference of two timestamps in seconds, as double."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
