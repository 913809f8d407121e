"""Reaction counts and their views: per emoji, per minute, per day, per sender."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.emoji import STANDARD_EMOJI, is_standard
from applause.functions.text import wire_record
from applause.functions.timebuckets import (

    HOUR,
    MINUTE,
    floor_to,
    plus_seconds,
    utc_day,
    utc_hour_of_day,
)
from applause.operators.counts import reaction_summary, scaled
from applause.operators.decode import TYPED_COLUMNS
from applause.plans.common import not_malformed, counted_records, records
from applause.session import job_dir, materialize
from applause.sources.sinks import replace_table
from applause.sources.tables import read_table


def typed_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Every topic record decoded into user, emoji and event time, broken ones
    kept with their state (``ok``, ``missing_fields`` or ``malformed``)."""
    return records(spark, root, TYPED_COLUMNS)


def _summary(spark: SparkSession, root: str, topic: DataFrame | None = None) -> DataFrame:
    c = counted_records(spark, root, ["emoji_type", "event_time"], topic=topic)
    return reaction_summary(c, seconds=MINUTE)


def reaction_summary_backfill(spark: SparkSession, root: str) -> DataFrame:
    """Per emoji and one-minute window: count and scaled count, over the whole
    topic, written as a table partitioned by the window's UTC date. A rerun
    replaces the table."""
    out = _summary(spark, root).withColumn("window_date", utc_day("window_start"))
    # A day holds a few thousand rows: one file per date, not one per task.
    out = out.repartition("window_date")
    path = job_dir(spark, "reaction_summary_backfill", root)
    table = replace_table(out, path, partition_by=["window_date"])
    return table.select("emoji_type", "window_start", "window_end", "count", "scaled_count")


def summary_from_offsets(spark: SparkSession, root: str, start_offsets: dict[int, int] | int = 1000) -> DataFrame:
    """The reaction summary over records at or after a starting offset per
    partition, for replays after a known point. An int applies to every
    partition; a dict maps partition to starting offset (others are skipped).
    The offset filter reaches the parquet scan."""
    topic = read_table(spark, root, "reaction_topic")
    if isinstance(start_offsets, int):
        topic = topic.filter(F.col("offset") >= F.lit(start_offsets))
    else:
        cond = F.lit(False)
        for p, o in start_offsets.items():
            cond = cond | ((F.col("partition") == F.lit(p)) & (F.col("offset") >= F.lit(o)))
        topic = topic.filter(cond)
    return _summary(spark, root, topic).select("emoji_type", "window_start", "count", "scaled_count")


def daily_scaled_counts(spark: SparkSession, root: str, unit: int = 1000) -> DataFrame:
    """Per emoji and UTC day: count and scaled count (1.0 up to ``unit``)."""
    c = counted_records(spark, root, ["emoji_type", "event_time"])
    out = c.groupBy("emoji_type", utc_day("event_time").alias("day")).agg(F.count(F.lit(1)).alias("count"))
    return out.withColumn("scaled_count", scaled(F.col("count"), unit))


def user_minute_counts(spark: SparkSession, root: str) -> DataFrame:
    """Reactions per sender (exact text, NULL its own group) and minute."""
    c = counted_records(spark, root, ["user_id", "event_time"])
    return c.groupBy("user_id", floor_to("event_time", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def unique_reactors_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Reactions and distinct senders per emoji and minute."""
    c = counted_records(spark, root, ["emoji_type", "user_id", "event_time"])
    return c.groupBy("emoji_type", floor_to("event_time", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("reactions"), F.count_distinct("user_id").alias("users")
    )


def approx_unique_reactors_per_hour(spark: SparkSession, root: str, rsd: float = 0.02) -> DataFrame:
    """Exact reactions and HyperLogLog++ distinct senders per emoji and hour.

    With a relative standard deviation of 2%, each estimate stays within 10%
    of the exact count; state per group is a few kilobytes whatever the volume.
    """
    c = counted_records(spark, root, ["emoji_type", "user_id", "event_time"])
    return c.groupBy("emoji_type", floor_to("event_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("reactions"),
        F.approx_count_distinct("user_id", rsd).alias("users"),
    )


def sliding_emoji_counts(spark: SparkSession, root: str, size_minutes: int = 5) -> DataFrame:
    """Counts per emoji in ``size_minutes`` windows sliding every minute.

    Records are first counted per emoji and minute; each minute's count then
    feeds the windows that cover it, so only the per-minute table is copied.
    """
    c = counted_records(spark, root, ["emoji_type", "event_time"])
    per_minute = c.groupBy("emoji_type", floor_to("event_time", MINUTE).alias("m")).agg(
        F.count(F.lit(1)).alias("n")
    )
    shifted = per_minute.withColumn("k", F.explode(F.sequence(F.lit(0), F.lit(size_minutes - 1))))
    starts = F.timestamp_micros(F.unix_micros("m") - F.col("k") * F.lit(MINUTE * 1_000_000))
    out = shifted.groupBy("emoji_type", starts.alias("window_start")).agg(F.sum("n").alias("count"))
    return out.select(
        "emoji_type",
        "window_start",
        plus_seconds("window_start", size_minutes * MINUTE).alias("window_end"),
        F.col("count").cast("long").alias("count"),
    )


def top_emoji_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per minute, the emoji with most reactions (ties to the first text by
    code point), its count, the minute's total and its share."""
    c = counted_records(spark, root, ["emoji_type", "event_time"]).filter(F.col("emoji_type").isNotNull())
    per = c.groupBy(floor_to("event_time", MINUTE).alias("window_start"), "emoji_type").agg(
        F.count(F.lit(1)).alias("count")
    )
    out = per.groupBy("window_start").agg(
        F.min(F.struct((-F.col("count")).alias("neg"), F.col("emoji_type").alias("e"))).alias("best"),
        F.sum("count").alias("total"),
    )
    return out.select(
        "window_start",
        F.col("best.e").alias("emoji_type"),
        (-F.col("best.neg")).alias("count"),
        F.col("total").cast("long").alias("total"),
        ((-F.col("best.neg")) / F.col("total")).alias("share"),
    )


def emoji_daily_share(spark: SparkSession, root: str) -> DataFrame:
    """Each emoji's share of a day's reactions, flagged standard or not."""
    c = counted_records(spark, root, ["emoji_type", "event_time"])
    per = c.groupBy(utc_day("event_time").alias("day"), "emoji_type").agg(F.count(F.lit(1)).alias("count"))
    day_total = F.sum("count").over(Window.partitionBy("day"))
    return per.select(
        "day",
        "emoji_type",
        "count",
        (F.col("count") / day_total).alias("share"),
        is_standard(F.col("emoji_type")).alias("standard"),
    )


def _minute_totals(spark: SparkSession, root: str, by_emoji: bool) -> DataFrame:
    c = counted_records(spark, root, ["emoji_type", "event_time"])
    keys = ["emoji_type"] if by_emoji else []
    return c.groupBy(*keys, floor_to("event_time", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("count")
    )


def dense_minute_series(spark: SparkSession, root: str) -> DataFrame:
    """Every minute from the first to the last with a counted record, for each
    of the ten standard emoji, with zeros where nothing was sent.

    The minute range is generated by ``spark.range`` across the cluster; the
    ten emoji are a fixed list, not data.
    """
    per = materialize(_minute_totals(spark, root, by_emoji=True))
    bounds = per.agg(
        (F.min(F.unix_micros("window_start")) / F.lit(60_000_000)).cast("long").alias("lo"),
        (F.max(F.unix_micros("window_start")) / F.lit(60_000_000)).cast("long").alias("hi"),
    ).first()
    if bounds is None or bounds["lo"] is None:
        return per.select("emoji_type", "window_start", "count").limit(0)
    minutes = spark.range(bounds["lo"], bounds["hi"] + 1).select(
        F.timestamp_micros(F.col("id") * F.lit(60_000_000)).alias("window_start")
    )
    grid = minutes.withColumn("emoji_type", F.explode(F.array(*[F.lit(e) for e in STANDARD_EMOJI])))
    std = per.filter(F.col("emoji_type").isin(*STANDARD_EMOJI))
    out = grid.join(std, ["emoji_type", "window_start"], "left")
    return out.select("emoji_type", "window_start", F.coalesce("count", F.lit(0)).cast("long").alias("count"))


def reaction_spike_minutes(
    spark: SparkSession, root: str, lookback: int = 10, factor: float = 3.0, floor: int = 50
) -> DataFrame:
    """Minutes whose total is at least ``floor`` and ``factor`` times the mean
    of the ``lookback`` preceding minutes (empty minutes count as zero).

    Each minute's total is added to the baselines of the next ``lookback``
    minutes, so no ordered pass over the whole series is needed.
    """
    per = materialize(
        _minute_totals(spark, root, by_emoji=False).withColumn(
            "m", (F.unix_micros("window_start") / F.lit(60_000_000)).cast("long")
        )
    )
    first = per.agg(F.min("m").alias("first")).first()["first"]
    if first is None:
        return per.select("window_start", "count", F.lit(None).cast("double").alias("baseline")).limit(0)
    spread = per.select("m", F.col("count").alias("c"), F.explode(F.sequence(F.lit(1), F.lit(lookback))).alias("k"))
    spread = spread.select((F.col("m") + F.col("k")).alias("m"), "c")
    base = spread.groupBy("m").agg((F.sum("c") / F.lit(float(lookback))).alias("baseline"))
    out = per.filter(F.col("m") >= F.lit(first + lookback)).join(base, "m", "left")
    out = out.withColumn("baseline", F.coalesce("baseline", F.lit(0.0)))
    out = out.filter((F.col("count") >= F.lit(floor)) & (F.col("count") >= F.lit(factor) * F.col("baseline")))
    return out.select("window_start", "count", "baseline")


def emoji_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Counts by day, hour and emoji with subtotals per day and emoji, per day,
    and overall, labelled by level. Records are counted per (day, hour, emoji)
    first, so the roll-up expands only that small table."""
    c = counted_records(spark, root, ["emoji_type", "event_time"])
    base = c.groupBy(
        utc_day("event_time").alias("day"), utc_hour_of_day("event_time").alias("hour"), "emoji_type"
    ).agg(F.count(F.lit(1)).alias("n"))
    rolled = base.rollup("day", "emoji_type", "hour").agg(
        F.sum("n").cast("long").alias("count"), F.grouping_id().alias("gid")
    )
    level = (
        F.when(F.col("gid") == 0, F.lit("hour"))
        .when(F.col("gid") == 1, F.lit("day_emoji"))
        .when(F.col("gid") == 3, F.lit("day"))
        .otherwise(F.lit("all"))
    )
    return rolled.select(level.alias("level"), "day", "hour", "emoji_type", "count")


def encode_reactions(spark: SparkSession, root: str) -> DataFrame:
    """Counted reactions re-encoded as compact UTF-8 JSON wire records with
    the event time in UTC, six fraction digits and a ``Z``."""
    c = counted_records(spark, root, ["user_id", "emoji_type", "event_time"])
    return c.select("partition", "offset", wire_record(F.col("user_id"), F.col("emoji_type"), F.col("event_time")).alias("value"))


def emoji_census(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct emoji text with its records, distinct senders, length in
    code points and whether it is one of the ten standard reactions."""
    r = records(spark, root, ["emoji_type", "user_id"], not_malformed())
    out = r.groupBy("emoji_type").agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_id").alias("users")
    )
    return out.select(
        "emoji_type",
        "records",
        "users",
        F.char_length("emoji_type").cast("int").alias("code_points"),
        is_standard(F.col("emoji_type")).alias("standard"),
    )




def reaction_volume_forecast(spark: SparkSession, root: str, history_days: int = 7) -> DataFrame:
    """Next-hour reaction volume per emoji, to pre-scale fan-out clusters.

    For each emoji and hour h (every hour of the data and the hour after it),
    the seasonal level is the mean count at the same hour of day over up to
    ``history_days`` earlier days; the forecast scales it by how the previous
    hour ran against its own seasonal level (one reaction is added to both, so
    a silent hour lowers a forecast but never cancels it), and falls back to the
    previous hour's count when there is no history. Each hourly count is spread to the
    hours it informs, so no ordered pass over the series is needed. ``actual``
    is the observed count (NULL for the hour after the data).
    """
    c = counted_records(spark, root, ["emoji_type", "event_time"])
    # NULL is an emoji group of its own; joins use a null-safe key pair.
    hourly = c.groupBy(
        F.col("emoji_type").isNull().alias("_null"),
        F.coalesce("emoji_type", F.lit("")).alias("_e"),
        (F.unix_micros(floor_to("event_time", HOUR)) / F.lit(HOUR * 1_000_000)).cast("long").alias("h"),
    ).agg(F.count(F.lit(1)).alias("n"))
    hourly = materialize(hourly)
    span = hourly.agg(F.min("h").alias("h0"), F.max("h").alias("h1")).first()
    if span is None or span["h0"] is None:
        return spark.createDataFrame(
            [], "emoji_type string, hour_start timestamp, forecast double, actual bigint"
        )
    h0, h1 = int(span["h0"]), int(span["h1"])
    seasonal_parts = hourly.select(
        "_null", "_e", "n", F.explode(F.sequence(F.lit(1), F.lit(history_days))).alias("k"), "h"
    ).select("_null", "_e", (F.col("h") + F.col("k") * 24).alias("h"), "n")
    seasonal_sum = seasonal_parts.groupBy("_null", "_e", "h").agg(F.sum("n").alias("s"))
    days_back = F.least(F.lit(history_days), ((F.col("h") - F.lit(h0)) / F.lit(24)).cast("long"))
    targets = hourly.select("_null", "_e", (F.col("h") + 1).alias("h")).union(hourly.select("_null", "_e", "h"))
    # Every emoji has a forecast for the hour to come, also one silent in the last hour.
    targets = targets.union(hourly.select("_null", "_e", F.lit(h1 + 1).cast("long"))).distinct()
    t = targets.filter(F.col("h") > F.lit(h0))
    t = t.join(seasonal_sum, ["_null", "_e", "h"], "left").withColumn(
        "seasonal", F.when(days_back > 0, F.coalesce("s", F.lit(0)) / days_back)
    ).drop("s")
    prev_days = F.least(F.lit(history_days), ((F.col("h") - F.lit(1) - F.lit(h0)) / F.lit(24)).cast("long"))
    prev = seasonal_sum.select("_null", "_e", (F.col("h") + 1).alias("h"), F.col("s").alias("prev_s"))
    t = t.join(prev, ["_null", "_e", "h"], "left").withColumn(
        "prev_seasonal", F.when(prev_days > 0, F.coalesce("prev_s", F.lit(0)) / prev_days)
    ).drop("prev_s")
    t = t.join(hourly.select("_null", "_e", (F.col("h") + 1).alias("h"), F.col("n").alias("prev_n")), ["_null", "_e", "h"], "left")
    t = t.join(hourly.select("_null", "_e", "h", F.col("n").alias("actual")), ["_null", "_e", "h"], "left")
    prev_n = F.coalesce(F.col("prev_n"), F.lit(0)).cast("double")
    ratio = F.when(F.col("prev_seasonal").isNotNull(), (prev_n + 1) / (F.col("prev_seasonal") + 1)).otherwise(F.lit(1.0))
    forecast = F.when(F.col("seasonal").isNotNull(), F.col("seasonal") * ratio).otherwise(prev_n)
    actual = F.when(F.col("h") <= F.lit(h1), F.coalesce(F.col("actual"), F.lit(0)))
    return t.select(
        F.when(~F.col("_null"), F.col("_e")).alias("emoji_type"),
        F.timestamp_micros(F.col("h") * F.lit(HOUR * 1_000_000)).alias("hour_start"),
        forecast.alias("forecast"),
        actual.cast("long").alias("actual"),
    )
