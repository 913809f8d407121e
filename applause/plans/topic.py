"""Health of the topic: broken and resent records, arrival lag, lateness,
partition progress, payload shapes and sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.payload import MALFORMED, REQUIRED_KEYS, readable_text
from applause.functions.timebuckets import HOUR, MINUTE, floor_to, seconds_between
from applause.operators.counts import reaction_summary
from applause.operators.decode import decode_records
from applause.operators.quantiles import exact_quantiles
from applause.operators.sequences import prefix_max_before
from applause.plans.common import is_counted, not_malformed, counted_records, records
from applause.session import job_dir, materialize
from applause.sources.sinks import replace_table
from applause.sources.tables import read_table

MICROS = 1_000_000


def payload_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Records the reaction counts cannot use, with the reason (``malformed``,
    ``no_time`` or ``bad_time``) and the payload as readable text, written to
    their own table."""
    r = records(
        spark,
        root,
        ["create_time", "state", "timestamp_text", "event_time", "value"],
        ~is_counted(),
        extra=("value",),
    )
    reason = (
        F.when(F.col("state") == F.lit(MALFORMED), F.lit("malformed"))
        .when(F.col("timestamp_text").isNull(), F.lit("no_time"))
        .otherwise(F.lit("bad_time"))
    )
    out = r.select(
        "partition", "offset", "create_time", reason.alias("reason"), readable_text(F.col("value")).alias("value_text")
    )
    return replace_table(out, job_dir(spark, "payload_quarantine", root))


def partition_progress(spark: SparkSession, root: str) -> DataFrame:
    """Per topic partition: record count, offset range and gaps, last arrival,
    and the event-time watermark (latest event time minus one minute)."""
    r = records(spark, root, ["create_time", "state", "event_time"])
    out = r.groupBy("partition").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.max("create_time").alias("last_time"),
        F.max(F.when(F.col("state") != F.lit(MALFORMED), F.col("event_time"))).alias("max_event_time"),
    )
    return out.select(
        "partition",
        "records",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + F.lit(1) - F.col("records")).alias("missing"),
        "last_time",
        "max_event_time",
        (F.col("max_event_time") - F.expr("INTERVAL 1 MINUTE")).alias("watermark"),
    )


def publish_totals(spark: SparkSession, root: str) -> DataFrame:
    """Records published per minute of create time, with the running total.

    The running total orders only the per-minute table, whose size follows
    the time span, not the record volume.
    """
    topic = read_table(spark, root, "reaction_topic")
    r = topic.select("partition", "offset", F.col("timestamp").alias("create_time")).dropDuplicates(
        ["partition", "offset"]
    )
    per = r.groupBy(floor_to("create_time", MINUTE).alias("window_start")).agg(F.count(F.lit(1)).alias("records"))
    running = Window.orderBy("window_start").rowsBetween(Window.unboundedPreceding, 0)
    return per.select("window_start", "records", F.sum("records").over(running).cast("long").alias("running_total"))


def _distinct_raw(spark: SparkSession, root: str) -> DataFrame:
    """Raw records, one per (partition, offset); copies are identical, so a
    hash distinct over the four columns keeps exactly one."""
    topic = read_table(spark, root, "reaction_topic")
    return topic.select("partition", "offset", "timestamp", "value").repartition("partition", "offset").distinct()


def resent_batches(spark: SparkSession, root: str) -> DataFrame:
    """Payloads (exact bytes) that reached one partition at two or more offsets:
    first offset, number of copies, first and last arrival.

    Copies of a record are dropped first (spread by partition and offset);
    the group by payload then combines map-side, so a payload repeated across
    a large share of the topic never lands whole in one task.
    """
    out = _distinct_raw(spark, root).groupBy("partition", "value").agg(
        F.min("offset").alias("first_offset"),
        F.count(F.lit(1)).alias("copies"),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )
    return out.filter(F.col("copies") >= 2).select("partition", "first_offset", "copies", "first_time", "last_time")


def resend_flags(raw: DataFrame, window_seconds: int = 10, offset_block: int = 1 << 16) -> DataFrame:
    """Flag records that resend an earlier offset's exact payload.

    A record is a resend when a smaller offset of the same partition holds the
    same bytes with a timestamp at most ``window_seconds`` earlier (or any
    later one). The look-back runs per payload in offset blocks, so a payload
    repeated across a large share of the topic is still split over tasks.
    """
    flagged = prefix_max_before(
        raw,
        keys=["partition", "value"],
        order=[F.col("offset")],
        value="timestamp",
        block=(F.col("offset") / F.lit(offset_block)).cast("long"),
        out="_latest_before",
    )
    limit = F.timestamp_micros(F.unix_micros("timestamp") - F.lit(window_seconds * MICROS))
    return flagged.withColumn(
        "resend", F.coalesce(F.col("_latest_before") >= limit, F.lit(False))
    ).drop("_latest_before")


def _without_resends(spark: SparkSession, root: str) -> DataFrame:
    """Raw records, one per (partition, offset), without resends.

    Few payloads come twice. Those are found by a hash, and only their records are
    compared byte by byte, so the others are shuffled just to drop copies.
    """
    topic = read_table(spark, root, "reaction_topic").select("partition", "offset", "timestamp", "value")
    hashed = topic.withColumn("_hash", F.xxhash64("value"))
    key = ["partition", "_hash"]
    repeated = hashed.groupBy(*key).agg(F.min("offset").alias("first"), F.max("offset").alias("last"))
    repeated = materialize(repeated.filter(F.col("first") < F.col("last")).select(*key))
    candidates = hashed.join(repeated, key, "left_semi").drop("_hash").distinct()
    resends = materialize(resend_flags(candidates).filter("resend").select("partition", "offset"))
    return _distinct_raw(spark, root).join(resends, ["partition", "offset"], "left_anti")


def dedup_resent_records(spark: SparkSession, root: str) -> DataFrame:
    """The topic without resends of failed flushes, written as a table; genuine
    repeats further apart in time are kept."""
    out = _without_resends(spark, root)
    return replace_table(out, job_dir(spark, "dedup_resent_records", root))


def reaction_summary_deduplicated(spark: SparkSession, root: str) -> DataFrame:
    """Per emoji and minute, counts and scaled counts after resends are removed."""
    decoded = decode_records(_without_resends(spark, root)).filter(is_counted())
    out = reaction_summary(decoded.select("emoji_type", "event_time"), seconds=MINUTE)
    return out.select("emoji_type", "window_start", "count", "scaled_count")


# Shapes of time text, tried in this order; the first match wins.
_DT = r"\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}"
TIME_SHAPES = [
    ("naive_micro", rf"^{_DT}\.\d{{6}}\z"),
    ("naive_fraction", rf"^{_DT}\.\d+\z"),
    ("naive_whole", rf"^{_DT}\z"),
    ("utc_z", rf"^{_DT}(\.\d+)?Z\z"),
    ("offset", rf"^{_DT}(\.\d+)?[+-]\d{{2}}:\d{{2}}\z"),
]


def timestamp_shape_census(spark: SparkSession, root: str) -> DataFrame:
    """Counts of the shapes of time values producers send, and how many of
    each parse. The JSON type of the value tells text from numbers, booleans,
    objects and null."""
    topic = read_table(spark, root, "reaction_topic")
    typed = topic.select(
        "partition",
        "offset",
        "value",
        F.from_json(F.col("value").cast("string"), "struct<timestamp: variant>", {"allowSingleQuotes": "false"})
        .getField("timestamp")
        .alias("tv"),
    )
    decoded = typed.select(
        "partition",
        "offset",
        F.schema_of_variant(F.col("tv")).alias("vtype"),
        F.col("value"),
    )
    r = decode_records(decoded.withColumn("timestamp", F.lit(None).cast("timestamp")), ("keys", "vtype"))
    text = F.col("timestamp_text")
    shape = F.when(~F.array_contains("keys", F.lit("timestamp")), F.lit("absent")).when(
        F.col("vtype") == F.lit("VOID"), F.lit("null")
    ).when(F.col("vtype").isNull() | (F.col("vtype") != F.lit("STRING")), F.lit("not_text"))
    for name, pattern in TIME_SHAPES:
        shape = shape.when(text.rlike(pattern), F.lit(name))
    shape = shape.otherwise(F.lit("other"))
    # Only the shape is kept of a record, so that copies are found among short rows.
    parsed = F.col("event_time").isNotNull().alias("parsed")
    r = r.filter(not_malformed()).select("partition", "offset", shape.alias("shape"), parsed)
    r = r.repartition("partition", "offset").distinct()
    return r.groupBy("shape").agg(F.count(F.lit(1)).alias("records"), F.count_if("parsed").alias("parsed"))


def extra_key_census(spark: SparkSession, root: str) -> DataFrame:
    """Top-level keys producers add beyond user_id, emoji_type and timestamp:
    records holding each key and when it was first seen."""
    r = records(spark, root, ["create_time", "keys"], not_malformed(), extra=("keys",))
    keys = r.select("create_time", F.explode(F.array_distinct("keys")).alias("key_name"))
    keys = keys.filter(~F.col("key_name").isin(*REQUIRED_KEYS))
    return keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("records"), F.min("create_time").alias("first_time"))


def payload_size_profile(spark: SparkSession, root: str) -> DataFrame:
    """Payload size in bytes per decode state: count, extremes, mean, and the
    exact median and 99th percentile."""
    r = records(spark, root, ["state", "size"], extra=("size",))
    stats = r.groupBy("state").agg(
        F.count(F.lit(1)).alias("records"),
        F.min("size").alias("min_bytes"),
        F.max("size").alias("max_bytes"),
        F.avg("size").alias("mean_bytes"),
    )
    q = exact_quantiles(r, ["state"], "size", {"p50_bytes": 0.5, "p99_bytes": 0.99})
    out = stats.join(q, "state", "left")
    return out.select(
        "state",
        "records",
        F.col("min_bytes").cast("int"),
        F.col("max_bytes").cast("int"),
        "mean_bytes",
        F.col("p50_bytes").cast("int"),
        F.col("p99_bytes").cast("int"),
    )


def _lags(spark: SparkSession, root: str) -> DataFrame:
    r = records(spark, root, ["create_time", "event_time"], F.col("event_time").isNotNull())
    return r.withColumn("lag_s", seconds_between("create_time", "event_time"))


def ingest_lag_summary(spark: SparkSession, root: str, late_s: float = 60.0) -> DataFrame:
    """Per hour of arrival: how far records trail (or precede) their event time."""
    r = _lags(spark, root)
    return r.groupBy(floor_to("create_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("lag_s") > F.lit(late_s)).alias("late"),
        F.count_if(F.col("lag_s") < F.lit(0.0)).alias("early"),
        F.min("lag_s").alias("min_lag_s"),
        F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("mean_lag_s"),
    )


def ingest_lag_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per hour of arrival: approximate median, 95th and 99th percentile of
    lag, from mergeable sketches (rank error about 1 / ``accuracy``)."""
    r = _lags(spark, root)
    out = r.groupBy(floor_to("create_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("records"),
        F.percentile_approx("lag_s", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return out.select(
        "hour_start",
        "records",
        F.col("q")[0].alias("p50_s"),
        F.col("q")[1].alias("p95_s"),
        F.col("q")[2].alias("p99_s"),
    )


def watermark_before(counted_rows: DataFrame) -> DataFrame:
    """Add ``latest_before``: the largest event time among records that reached
    the topic earlier (by create time, then partition, then offset).

    Records are cut into one-second blocks of create time; only the block
    table (one row per second) is ordered globally.
    """
    return prefix_max_before(
        counted_rows,
        keys=[],
        order=[F.col("create_time"), F.col("partition"), F.col("offset")],
        value="event_time",
        block=F.unix_seconds("create_time"),
        out="latest_before",
    )


def late_record_audit(spark: SparkSession, root: str, delay_seconds: int = 60) -> DataFrame:
    """Per hour of arrival: records a watermark of ``delay_seconds`` would reject
    if records arrived in topic order, and how far behind the worst one was."""
    c = watermark_before(counted_records(spark, root, ["create_time", "event_time"]))
    wm = F.col("latest_before") - F.make_dt_interval(secs=F.lit(delay_seconds))
    late = F.col("event_time") <= wm
    behind = F.when(late, seconds_between(wm, F.col("event_time")))
    return c.groupBy(floor_to("create_time", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("counted"),
        F.count_if(F.coalesce(late, F.lit(False))).alias("too_late"),
        F.max(behind).alias("max_behind_s"),
    )


def lateness_sweep(spark: SparkSession, root: str, delays_minutes: tuple[int, ...] = (1, 5, 30, 120)) -> DataFrame:
    """For each candidate watermark delay: counted records and those it would
    reject as too late, in topic order."""
    c = watermark_before(counted_records(spark, root, ["create_time", "event_time"]))
    aggs = [F.count(F.lit(1)).alias("counted")]
    for d in delays_minutes:
        wm = F.col("latest_before") - F.make_dt_interval(mins=F.lit(d))
        aggs.append(F.count_if(F.coalesce(F.col("event_time") <= wm, F.lit(False))).alias(f"d{d}"))
    totals = c.agg(*aggs)
    stack = ", ".join(f"{d}, d{d}" for d in delays_minutes)
    out = totals.selectExpr("counted", f"stack({len(delays_minutes)}, {stack}) as (delay_minutes, too_late)")
    return out.select(F.col("delay_minutes").cast("int"), "counted", F.col("too_late").cast("long"))


def future_event_records(spark: SparkSession, root: str, ahead_limit_s: float = 60.0) -> DataFrame:
    """Records whose event time lies more than ``ahead_limit_s`` after arrival."""
    r = records(
        spark, root, ["create_time", "event_time", "user_id", "timestamp_text"], F.col("event_time").isNotNull()
    )
    r = r.withColumn("ahead_s", seconds_between("event_time", "create_time"))
    return r.filter(F.col("ahead_s") > F.lit(ahead_limit_s)).select(
        "partition", "offset", "create_time", "event_time", "ahead_s", "user_id", "timestamp_text"
    )


def producer_clock_skew(spark: SparkSession, root: str, min_records: int = 10) -> DataFrame:
    """Per sender with at least ``min_records`` counted records: how far event
    times run ahead of arrival (count over a minute, exact median, maximum)."""
    c = counted_records(spark, root, ["user_id", "create_time", "event_time"]).filter(F.col("user_id").isNotNull())
    # Read several times over, so records are decoded once.
    c = materialize(c.select("user_id", (F.unix_micros("event_time") - F.unix_micros("create_time")).alias("ahead_us")))
    stats = c.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("ahead_us") > F.lit(60 * MICROS)).alias("ahead_records"),
        F.max("ahead_us").alias("max_us"),
    ).filter(F.col("records") >= F.lit(min_records))
    med = exact_quantiles(c.join(stats.select("user_id"), "user_id", "left_semi"), ["user_id"], "ahead_us", {"med_us": 0.5})
    out = stats.join(med, "user_id")
    return out.select(
        "user_id",
        "records",
        "ahead_records",
        (F.col("med_us") / F.lit(float(MICROS))).alias("median_ahead_s"),
        (F.col("max_us") / F.lit(float(MICROS))).alias("max_ahead_s"),
    )


def forwardable(spark: SparkSession, root: str, topic: DataFrame | None = None) -> DataFrame:
    """Records the fan-out forwards: valid UTF-8 JSON objects with at least one key."""
    return records(
        spark,
        root,
        ["create_time", "user_id", "emoji_type"],
        not_malformed() & F.col("filled"),
        extra=("filled",),
        topic=topic,
    )


def forwardable_messages(spark: SparkSession, root: str) -> DataFrame:
    """Topic records the fan-out would forward, with their record timestamp."""
    return forwardable(spark, root).select("partition", "offset", "create_time")
