"""Fan-out: who is subscribed where and when, what each subscriber receives,
and the load it puts on the clusters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from applause.functions.text import KIND_ORDER, feed_line, kind_rank
from applause.functions.timebuckets import HOUR, MICROS, MINUTE, bucket_index, floor_to, plus_seconds, seconds_between
from applause.operators.audience import idle_sessions, joined_and_served, reached
from applause.operators.intervals import contained_in
from applause.operators.quantiles import exact_quantiles
from applause.operators.sequences import prefix_before
from applause.operators.subscriptions import (
    effective_subscriptions as cut_at_failures,
    failed_attempts,
    live_at,
    subscription_intervals as intervals_of,
    with_assigned_cluster,
    with_path_cluster,
)
from applause.plans.topic import forwardable
from applause.session import job_dir, materialize
from applause.sources.sinks import replace_table
from applause.sources.tables import read_table

# Width of the time buckets that interval joins match on.
BUCKET_SECONDS = 600


def connection_lines(spark: SparkSession, root: str) -> DataFrame:
    """The connection log, one row per seq (lines shipped twice count once)."""
    return read_table(spark, root, "connection_log").dropDuplicates(["seq"])


def clusters_of(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "clusters")


def attempts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "send_attempts").dropDuplicates(["attempt_id"])


def log_end(spark: SparkSession, root: str):
    """T: the latest ts in the connection log (a single value)."""
    return read_table(spark, root, "connection_log").agg(F.max("ts")).first()[0]


def resolve_connection_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each connect line with the cluster its request path names, or the default."""
    lines = connection_lines(spark, root).filter(F.col("action") == "connect")
    return with_path_cluster(lines, clusters_of(spark, root)).select("seq", "client_id", "user_id", "path", "cluster_id")


def assign_user_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Each connect line's cluster: the one asked for, or a stable hash spread."""
    lines = connection_lines(spark, root).filter(F.col("action") == "connect")
    return with_assigned_cluster(lines, clusters_of(spark, root)).select("seq", "user_id", "cluster_id", "named")


def subscription_intervals(spark: SparkSession, root: str) -> DataFrame:
    """One validity interval per subscriber connection, with its cluster."""
    return intervals_of(connection_lines(spark, root), clusters_of(spark, root))


def effective_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Subscriptions cut short at their first failed send."""
    out = cut_at_failures(subscription_intervals(spark, root), attempts(spark, root))
    return out.drop("seq")


def live_subscriptions(spark: SparkSession, root: str) -> DataFrame:
    """Effective subscriptions, materialised once: several branches of the
    fan-out queries read them (one row per connection, a small table)."""
    return materialize(cut_at_failures(subscription_intervals(spark, root), attempts(spark, root)))


def live_roster(spark: SparkSession, root: str) -> DataFrame:
    """Who is still subscribed, and where, at the end of the log, after failed
    subscribers are dropped; written as a table replaced on each run."""
    t_end = log_end(spark, root)
    s = live_subscriptions(spark, root)
    live = s.filter(live_at(F.col("start_ts"), F.col("effective_end"), F.lit(t_end)))
    out = live.select("client_id", "user_id", "cluster_id", "start_ts")
    return replace_table(out, job_dir(spark, "live_roster", root))


def orphan_disconnects(spark: SparkSession, root: str) -> DataFrame:
    """Disconnect lines that close nothing, written to a quarantine table:
    ``no_client_id``, or ``no_connect`` when no connect of that client_id came
    at or before it."""
    lines = connection_lines(spark, root)
    disc = lines.filter(F.col("action") == "disconnect")
    conn = lines.filter((F.col("action") == "connect") & F.col("client_id").isNotNull()).select(
        F.col("client_id").alias("c_client"), F.col("ts").alias("c_ts")
    )
    no_id = disc.filter(F.col("client_id").isNull()).withColumn("reason", F.lit("no_client_id"))
    with_id = disc.filter(F.col("client_id").isNotNull())
    unmatched = with_id.join(
        conn, (with_id["client_id"] == conn["c_client"]) & (conn["c_ts"] <= with_id["ts"]), "left_anti"
    ).withColumn("reason", F.lit("no_connect"))
    out = no_id.unionByName(unmatched).select("seq", "ts", "client_id", "user_id", "reason")
    return replace_table(out, job_dir(spark, "orphan_disconnects", root))


def reconnect_bursts(spark: SparkSession, root: str, at_least: int = 3) -> DataFrame:
    """Users opening ``at_least`` connections within one UTC minute."""
    lines = connection_lines(spark, root).filter(F.col("action") == "connect")
    out = lines.groupBy("user_id", floor_to("ts", MINUTE).alias("window_start")).agg(
        F.count(F.lit(1)).alias("connects"), F.count_distinct("client_id").alias("clients")
    )
    return out.filter(F.col("connects") >= at_least)


def presence(spark: SparkSession, root: str) -> DataFrame:
    lines = connection_lines(spark, root)
    joined = (
        lines.filter(F.col("action") == "connect")
        .groupBy("user_id")
        .agg(F.min(F.struct("ts", "seq")).alias("f"))
        .select(F.col("f.seq").alias("seq"), "user_id", F.lit("joined").alias("kind"), F.col("f.ts").alias("ts"))
    )
    left = lines.filter(F.col("action") == "disconnect").select("seq", "user_id", F.lit("left").alias("kind"), "ts")
    return joined.unionByName(left)


def presence_notices(spark: SparkSession, root: str) -> DataFrame:
    """A ``joined`` notice on each user's first-ever connection and a ``left``
    notice on every disconnection."""
    return presence(spark, root)


def cluster_copies(spark: SparkSession, root: str) -> DataFrame:
    """Every forwardable record once per cluster; each cluster gets the full stream.

    Each record is replicated in place with ``explode``; no join or shuffle
    is needed.
    """
    ids = clusters_of(spark, root).agg(F.collect_set("cluster_id")).scalar()
    f = forwardable(spark, root).select("partition", "offset", "create_time", ids.alias("ids"))
    return f.select("partition", "offset", F.explode("ids").alias("cluster_id"), "create_time")


def deliver(points: DataFrame, subs: DataFrame, time_col: str, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Pairs of point and subscription live at the point's time."""
    s = subs.select(
        F.col("client_id"),
        F.col("user_id").alias("recipient"),
        F.col("cluster_id"),
        F.col("start_ts").alias("_s"),
        F.col("effective_end").alias("_e"),
    )
    return contained_in(points, s, time_col, "_s", "_e", bucket_seconds).drop("_s", "_e")


def deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each forwarded record given to every subscriber live when it reached the
    topic, the sender included; nothing is replayed to later joiners."""
    sent = forwardable(spark, root).select("partition", "offset", F.col("create_time").alias("ts"))
    return deliver(sent, live_subscriptions(spark, root), "ts").select("partition", "offset", "client_id", "recipient", "cluster_id", "ts")


def delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Messages delivered per subscription, first and last delivery time,
    including subscriptions that received nothing.

    Computed without forming (record, subscriber) pairs: records and the
    subscriptions' start and end instants are merged into one time order.
    A forward pass gives, at each instant, the number of records before it
    and the latest record time; a backward pass gives the earliest record at
    or after it. Messages are records before the end minus records before
    the start. Work grows with records plus subscriptions, not their product.
    """
    subs = live_subscriptions(spark, root)
    # Read several times over, so records are decoded once.
    recs = materialize(forwardable(spark, root).groupBy(F.col("create_time").alias("t")).agg(F.count(F.lit(1)).alias("n")))
    rec_rows = recs.select(
        F.lit(None).cast("string").alias("client_id"), F.lit("r").alias("edge"), "t", F.lit(1).alias("is_rec"), "n"
    )
    edges = subs.select("client_id", F.lit("s").alias("edge"), F.col("start_ts").alias("t")).unionByName(
        subs.filter(F.col("effective_end").isNotNull()).select(
            "client_id", F.lit("e").alias("edge"), F.col("effective_end").alias("t")
        )
    ).withColumns({"is_rec": F.lit(0), "n": F.lit(0).cast("long")})
    rows = rec_rows.unionByName(edges).withColumn("rt", F.when(F.col("is_rec") == 1, F.col("t")))
    second = F.unix_seconds("t")
    # Forward: at equal times an edge comes before records ("strictly before" = t < edge).
    fwd = prefix_before(
        rows,
        [],
        [F.col("t"), F.col("is_rec"), F.col("client_id"), F.col("edge")],
        second,
        {"before": ("sum", "n"), "last_before": ("max", "rt")},
    )
    # Backward: at equal times records come first, so they count as "at or after".
    bwd = prefix_before(
        rows.withColumn("neg_us", -F.unix_micros("t")).withColumn("neg_rt", -F.unix_micros("rt")),
        [],
        [F.col("neg_us"), F.desc("is_rec"), F.col("client_id"), F.col("edge")],
        -second,
        {"next_neg": ("max", "neg_rt")},
    )
    at_edges = fwd.filter(F.col("is_rec") == 0).select("client_id", "edge", "before", "last_before").join(
        bwd.filter(F.col("is_rec") == 0).select("client_id", "edge", "next_neg"), ["client_id", "edge"]
    )
    starts = at_edges.filter(F.col("edge") == "s").select(
        "client_id", F.col("before").alias("b_start"), F.col("next_neg").alias("first_neg")
    )
    ends = at_edges.filter(F.col("edge") == "e").select(
        "client_id", F.col("before").alias("b_end"), F.col("last_before").alias("last_ts")
    )
    n_total = recs.agg(F.coalesce(F.sum("n"), F.lit(0))).scalar()
    out = subs.select("client_id", F.col("user_id").alias("recipient"), "cluster_id", "effective_end")
    out = out.join(starts, "client_id", "left").join(ends, "client_id", "left")
    before_end = F.when(F.col("effective_end").isNull(), n_total).otherwise(F.col("b_end"))
    messages = F.greatest(before_end - F.col("b_start"), F.lit(0)).cast("long")
    out = out.withColumn("messages", messages)
    # An open subscription's last delivery is the latest record overall.
    latest = recs.agg(F.max("t")).scalar()
    delivered = F.col("messages") > 0
    first_ts = F.when(delivered, F.timestamp_micros(-F.col("first_neg")))
    last_ts = F.when(delivered, F.when(F.col("effective_end").isNull(), latest).otherwise(F.col("last_ts")))
    return out.select("client_id", "recipient", "cluster_id", "messages", first_ts.alias("first_ts"), last_ts.alias("last_ts"))


def cluster_egress_per_minute(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster and minute: messages pushed, distinct records, distinct recipients.

    Everyone live receives the same records, so no record is paired with its recipients.
    """
    subs = live_subscriptions(spark, root)
    sent = materialize(forwardable(spark, root).select(F.col("create_time").alias("t")))
    key = ["cluster_id", "minute"]
    pushed = reached(sent, subs).groupBy("cluster_id", bucket_index("t", MINUTE).alias("minute")).agg(
        F.sum("live").alias("deliveries"),
        F.count(F.lit(1)).alias("records"),
        F.min(F.struct("t", "live")).alias("first"),
    )
    pushed = materialize(pushed)
    # Whoever is live at the minute's first record receives it. Others count if they join later and receive one.
    late = joined_and_served(subs, sent, MINUTE).withColumnRenamed("bucket", "minute")
    late = pushed.select(*key, "first.t").join(late, key).filter(F.col("start_ts") > F.col("t"))
    late = late.groupBy(*key).agg(F.count(F.lit(1)).alias("late"))
    start = F.timestamp_micros(F.col("minute") * (MINUTE * MICROS)).alias("window_start")
    recipients = (F.col("first.live") + F.coalesce("late", F.lit(0))).alias("recipients")
    return pushed.join(late, key, "left").select("cluster_id", start, "deliveries", "records", recipients)


def cluster_concurrency(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster and hour: subscriptions live at some instant of the hour, and
    the peak number live at one instant, counting instants before the log's end.

    A sweep over start (+1) and end (-1) events: per-hour sums give each
    hour's opening level, and only the events inside one hour are ordered
    together, so no window spans a whole cluster.
    """
    t_end = log_end(spark, root)
    s = live_subscriptions(spark, root)
    endp = F.least(F.coalesce(F.col("effective_end"), F.lit(t_end)), F.lit(t_end))
    subs = s.select("cluster_id", F.col("start_ts").alias("s"), endp.alias("e")).filter(F.col("s") < F.col("e"))
    events = subs.select("cluster_id", F.col("s").alias("t"), F.lit(1).alias("d")).unionByName(
        subs.select("cluster_id", F.col("e").alias("t"), F.lit(-1).alias("d"))
    )
    instants = events.groupBy("cluster_id", "t").agg(
        F.sum("d").alias("d"), F.count_if(F.col("d") > 0).alias("starts")
    ).withColumn("h", bucket_index("t", HOUR))
    hourly = instants.groupBy("cluster_id", "h").agg(F.sum("d").alias("hd"))
    span = subs.groupBy("cluster_id").agg(
        F.min(bucket_index("s", HOUR)).alias("h0"),
        F.max(bucket_index(F.timestamp_micros(F.unix_micros("e") - F.lit(1)), HOUR)).alias("h1"),
    )
    grid = span.select("cluster_id", F.explode(F.sequence("h0", "h1")).alias("h"))
    grid = grid.join(hourly, ["cluster_id", "h"], "left").withColumn("hd", F.coalesce("hd", F.lit(0)))
    before = Window.partitionBy("cluster_id").orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    grid = grid.withColumn("carry", F.coalesce(F.sum("hd").over(before), F.lit(0)))

    hstart_us = F.col("h") * F.lit(HOUR * 1_000_000)
    within = Window.partitionBy("cluster_id", "h").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    inst = instants.withColumn("run", F.sum("d").over(within))
    inst = inst.join(grid.select("cluster_id", "h", "carry"), ["cluster_id", "h"])
    inst = inst.withColumn("level", F.col("carry") + F.col("run"))
    at_start = F.unix_micros("t") == hstart_us
    per_hour = inst.groupBy("cluster_id", "h").agg(
        F.max(F.when(F.col("t") < F.lit(t_end), F.col("level"))).alias("inner_peak"),
        F.max(F.when(at_start, F.col("level"))).alias("level_at_start"),
        F.sum(F.when(~at_start, F.col("starts"))).alias("later_starts"),
    )
    g = grid.join(per_hour, ["cluster_id", "h"], "left")
    opening = F.coalesce(F.col("level_at_start"), F.col("carry"))
    active = opening + F.coalesce(F.col("later_starts"), F.lit(0))
    peak = F.greatest(F.col("inner_peak"), F.when(F.col("level_at_start").isNull(), F.col("carry")))
    out = g.select(
        "cluster_id",
        F.timestamp_micros(hstart_us).alias("hour_start"),
        active.cast("long").alias("active"),
        peak.cast("long").alias("peak"),
    )
    return out.filter((F.col("active") > 0) & (F.col("hour_start") < F.lit(t_end)))


def subscription_duration_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per cluster: open and closed subscriptions, evictions, and the mean,
    exact median and longest duration of closed ones."""
    s = live_subscriptions(spark, root).withColumn("dur", seconds_between("effective_end", "start_ts"))
    stats = s.groupBy("cluster_id").agg(
        F.count_if(F.col("effective_end").isNull()).alias("open"),
        F.count("effective_end").alias("closed"),
        F.count_if("evicted").alias("evicted"),
        F.avg("dur").alias("mean_s"),
        F.max("dur").alias("max_s"),
    )
    closed = s.filter(F.col("effective_end").isNotNull()).withColumn(
        "dur_us", F.unix_micros("effective_end") - F.unix_micros("start_ts")
    )
    med = exact_quantiles(closed, ["cluster_id"], "dur_us", {"p50_us": 0.5}).select(
        "cluster_id", (F.col("p50_us") / F.lit(1_000_000.0)).alias("p50_s")
    )
    base = clusters_of(spark, root).select("cluster_id")
    out = base.join(stats, "cluster_id", "left").join(med, "cluster_id", "left")
    return out.select(
        "cluster_id",
        F.coalesce("open", F.lit(0)).cast("long").alias("open"),
        F.coalesce("closed", F.lit(0)).cast("long").alias("closed"),
        F.coalesce("evicted", F.lit(0)).cast("long").alias("evicted"),
        "mean_s",
        "p50_s",
        "max_s",
    )


def user_watch_time(spark: SparkSession, root: str) -> DataFrame:
    """Per user: connections, total subscribed time with overlapping connections
    counted once, and the first start. Open subscriptions end at the log's end."""
    t_end = log_end(spark, root)
    s = live_subscriptions(spark, root)
    e = F.coalesce(F.col("effective_end"), F.lit(t_end))
    iv = s.select("user_id", "client_id", F.col("start_ts").alias("s"), e.alias("e"))
    stats = iv.groupBy("user_id").agg(F.count(F.lit(1)).alias("connections"), F.min("s").alias("first_start"))
    # Intervals ordered by start: each adds the part of it beyond the reach
    # (latest end) of the user's earlier intervals. The reach comes from a
    # blocked prefix pass, so a user with very many connections is spread out.
    ne = iv.filter(F.col("s") < F.col("e")).withColumn("e_us", F.unix_micros("e"))
    ne = prefix_before(
        ne,
        ["user_id"],
        [F.col("s"), F.col("e"), F.col("client_id")],
        bucket_index("s", HOUR),
        {"reach": ("max", "e_us")},
    )
    start_us = F.greatest(F.unix_micros("s"), F.coalesce(F.col("reach"), F.unix_micros("s")))
    gained = F.greatest(F.col("e_us") - start_us, F.lit(0))
    watch = ne.groupBy("user_id").agg((F.sum(gained) / F.lit(1_000_000.0)).alias("watch_s"))
    out = stats.join(watch, "user_id", "left")
    return out.select("user_id", "connections", F.coalesce("watch_s", F.lit(0.0)).alias("watch_s"), "first_start")


def _attempt_clusters(spark: SparkSession, root: str) -> DataFrame:
    subs = subscription_intervals(spark, root).select("client_id", "cluster_id")
    return attempts(spark, root).join(subs, "client_id", "left")


def send_failure_rates(spark: SparkSession, root: str, timeout_s: float = 5.0) -> DataFrame:
    """Per cluster and hour: sampled sends, closed sockets, slow sends, failures."""
    a = _attempt_clusters(spark, root)
    closed = F.coalesce(F.col("closed"), F.lit(False))
    slow = F.coalesce(F.col("latency_s") > F.lit(timeout_s), F.lit(False))
    out = a.groupBy("cluster_id", floor_to("ts", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(closed).alias("closed"),
        F.count_if(slow).alias("slow"),
        F.count_if(closed | slow).alias("failed"),
    )
    return out.withColumn("failure_rate", F.col("failed") / F.col("attempts"))


def send_latency_quantiles(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Per cluster and hour: measured sends and approximate latency percentiles."""
    a = _attempt_clusters(spark, root).filter(F.col("latency_s").isNotNull())
    out = a.groupBy("cluster_id", floor_to("ts", HOUR).alias("hour_start")).agg(
        F.count(F.lit(1)).alias("measured"),
        F.percentile_approx("latency_s", [0.5, 0.95, 0.99], accuracy).alias("q"),
    )
    return out.select(
        "cluster_id", "hour_start", "measured", F.col("q")[0].alias("p50_s"), F.col("q")[1].alias("p95_s"), F.col("q")[2].alias("p99_s")
    )


def notice_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Each presence notice given to every subscriber live at its time."""
    notices = presence(spark, root).select("seq", "kind", "ts")
    return deliver(notices, live_subscriptions(spark, root), "ts").select("seq", "client_id", "recipient", "kind", "ts")


def _feed_points(spark: SparkSession, root: str) -> DataFrame:
    """What every subscriber live at its ``ts`` receives: forwarded records and presence notices."""
    reactions = forwardable(spark, root).select(
        F.col("create_time").alias("ts"), F.lit("reaction").alias("kind"), "partition", F.col("offset").alias("seq"), F.col("user_id").alias("user"), F.col("emoji_type").alias("emoji")
    )
    notices = presence(spark, root).select("ts", "kind", "seq", F.col("user_id").alias("user"))
    return reactions.unionByName(notices, allowMissingColumns=True)


def feed_rows(spark: SparkSession, root: str) -> DataFrame:
    """All feed lines of all subscriptions, numbered from 1 by ``position``.

    Everyone live receives the same points in the same order. So points are numbered once,
    and a line's position follows from how many of them came before the subscription began.
    Lines, of which there are many more than points, are neither shuffled nor sorted for it.
    """
    subs = live_subscriptions(spark, root)
    starts = subs.select(F.col("start_ts").alias("ts")).distinct().withColumns({"rank": F.lit(-1), "n": F.lit(0)})
    points = _feed_points(spark, root).withColumns({"rank": kind_rank(F.col("kind")), "n": F.lit(1)})
    order = ["ts", "rank", F.col("partition").asc_nulls_first(), "seq"]
    merged = points.unionByName(starts, allowMissingColumns=True)
    seen = materialize(prefix_before(merged, [], order, bucket_index("ts", MINUTE), {"earlier": ("sum", "n")}).drop("n"))

    # Users who join at the instant of a subscription are announced before its own first line.
    first = seen.filter("rank = -1").select(F.col("ts").alias("start_ts"), F.col("earlier").alias("skipped"))
    joined = presence(spark, root).filter("kind = 'joined'").groupBy(F.col("ts").alias("start_ts")).agg(F.count(F.lit(1)).alias("announced"))
    lasting = F.col("effective_end").isNull() | (F.col("start_ts") < F.col("effective_end"))
    subs = materialize(
        subs.join(first, "start_ts").join(joined, "start_ts", "left").select(
            "client_id", "cluster_id", F.col("seq").alias("connect"), "start_ts", "effective_end", "skipped", F.when(lasting, F.col("announced")).alias("announced")
        )
    )
    subscribed = subs.select(
        "client_id",
        (F.coalesce("announced", F.lit(0)) + 1).cast("int").alias("position"),
        F.col("start_ts").alias("ts"),
        F.lit("subscribed").alias("kind"),
        F.col("connect").alias("seq"),
        F.lit(None).cast("string").alias("user"),
        F.lit(None).cast("string").alias("emoji"),
        "cluster_id",
    )
    after = (F.col("ts") > F.col("start_ts")) | (F.col("rank") > KIND_ORDER.index("subscribed"))
    position = F.col("earlier") - F.col("skipped") + F.when(after, 2).otherwise(1)
    received = contained_in(seen.filter("rank >= 0"), subs, "ts", "start_ts", "effective_end", BUCKET_SECONDS)
    return subscribed.unionByName(received.select("client_id", position.cast("int").alias("position"), "ts", "kind", "seq", "user", "emoji", "cluster_id"))


def user_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Each subscriber's ordered feed: its subscribed line, delivered reactions
    and presence notices, numbered and rendered, written as a table laid out
    by recipient and position."""
    # Lines are rendered last, so that the shuffle does not carry their text.
    laid_out = feed_rows(spark, root).repartitionByRange("client_id", "position").sortWithinPartitions("client_id", "position")
    line = feed_line(F.col("kind"), F.col("user"), F.col("emoji"), F.col("cluster_id")).alias("line")
    return replace_table(laid_out.select("client_id", "position", "ts", "kind", "seq", line), job_dir(spark, "user_feeds", root))


def feed_idle_sessions(spark: SparkSession, root: str, gap_seconds: float = 20.0) -> DataFrame:
    """Each subscriber's feed split where more than ``gap_seconds`` pass without a line."""
    records = forwardable(spark, root).select(F.col("create_time").alias("t"))
    points = records.unionAll(presence(spark, root).select("ts"))
    out = idle_sessions(live_subscriptions(spark, root), points, gap_seconds)
    return out.select("client_id", "session_start", plus_seconds("last", gap_seconds).alias("session_end"), "lines")
