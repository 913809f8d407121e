"""UTC time buckets computed from epoch microseconds.

These agree with epoch-aligned tumbling windows and do not depend on the
session time zone, so a report's day and hour boundaries are always UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floor_to(ts: Column | str, seconds: int) -> Column:
    """Start of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(seconds * MICROS)))


def minute_start(ts: Column | str) -> Column:
    return floor_to(ts, MINUTE)


def hour_start(ts: Column | str) -> Column:
    return floor_to(ts, HOUR)


def bucket_index(ts: Column | str, seconds: int) -> Column:
    """Number of the epoch-aligned bucket of ``seconds`` holding ``ts``."""
    us = F.unix_micros(_col(ts))
    width = seconds * MICROS
    return ((us - F.pmod(us, F.lit(width))) / F.lit(width)).cast("long")


def utc_day(ts: Column | str) -> Column:
    return F.date_from_unix_date(bucket_index(ts, DAY).cast("int"))


def utc_hour_of_day(ts: Column | str) -> Column:
    return F.pmod(bucket_index(ts, HOUR), F.lit(24)).cast("int")


def seconds_between(later: Column | str, earlier: Column | str) -> Column:
    """``later - earlier`` in seconds, exact to the microsecond."""
    return (F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))) / F.lit(float(MICROS))


def plus_seconds(ts: Column | str, seconds: float) -> Column:
    return F.timestamp_micros(F.unix_micros(_col(ts)) + F.lit(int(seconds * MICROS)))
