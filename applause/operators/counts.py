"""Counting in event-time windows and the display scaling of counts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applause.functions.timebuckets import floor_to, plus_seconds

# Counts up to this many show as 1.0; above it, as count / unit.
SCALE_UNIT = 1000


def window_counts(
    df: DataFrame,
    keys: list[str],
    time_col: str = "event_time",
    seconds: int = 60,
) -> DataFrame:
    """Rows per key in epoch-aligned tumbling windows of ``seconds``.

    NULL keys form their own group; rows with a NULL time are dropped; empty
    windows give no row. Partial counts are combined map-side before the
    shuffle, so hot keys cost no more than cold ones.
    """
    start = floor_to(time_col, seconds)
    return (
        df.filter(F.col(time_col).isNotNull())
        .groupBy(*keys, start.alias("window_start"))
        .agg(F.count(F.lit(1)).alias("count"))
        .withColumn("window_end", plus_seconds("window_start", seconds))
    )


def scaled(count: Column, unit: int = SCALE_UNIT) -> Column:
    """1.0 when ``count <= unit``, else ``count / unit``, unrounded."""
    return F.when(count <= F.lit(unit), F.lit(1.0)).otherwise(count / F.lit(float(unit)))


def scale_counts(df: DataFrame, unit: int = SCALE_UNIT, count_col: str = "count") -> DataFrame:
    return df.withColumn("scaled_count", scaled(F.col(count_col), unit))


def reaction_summary(counted_records: DataFrame, seconds: int = 60, unit: int = SCALE_UNIT) -> DataFrame:
    """Per emoji and tumbling window: count and scaled count."""
    out = scale_counts(window_counts(counted_records, ["emoji_type"], "event_time", seconds), unit)
    return out.select("emoji_type", "window_start", "window_end", "count", "scaled_count")


def window_seconds(duration: str) -> int:
    """Seconds in a duration such as ``"1 minute"`` or ``"2 hours"``."""
    n, unit = duration.split()
    factor = {"second": 1, "minute": 60, "hour": 3600, "day": 86400}[unit.rstrip("s")]
    return int(n) * factor


