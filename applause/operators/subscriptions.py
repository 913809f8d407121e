"""Subscriber routing and validity intervals, from the fan-out servers' logs."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applause.functions.routing import path_segment, user_hash_slot


def with_path_cluster(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``cluster_id``: the cluster that ``path`` names (exact, case-sensitive),
    else the default cluster, which has the lowest ordinal."""
    default = clusters.agg(F.min_by("cluster_id", F.struct("ordinal", "cluster_id"))).scalar()
    named = lines.join(clusters.select("cluster_id"), path_segment(F.col("path")) == F.col("cluster_id"), "left")
    return named.withColumn("cluster_id", F.coalesce("cluster_id", default))


def with_assigned_cluster(lines: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add ``cluster_id`` and ``named``: the cluster ``cluster_param`` asks for when
    it exists exactly, else the one whose ordinal is the user's hash slot."""
    asked = clusters.select(F.col("cluster_id").alias("_asked"))
    spread = clusters.select(F.col("cluster_id").alias("_spread"), F.col("ordinal").alias("_ordinal"))
    slotted = lines.withColumn("_slot", user_hash_slot(F.col("user_id"), clusters.agg(F.count(F.lit(1))).scalar()))
    found = slotted.join(asked, F.col("cluster_param") == F.col("_asked"), "left").join(
        spread, F.col("_slot") == F.col("_ordinal"), "left"
    )
    return found.withColumns(
        {"cluster_id": F.coalesce("_asked", "_spread"), "named": F.col("_asked").isNotNull()}
    ).drop("_asked", "_spread", "_ordinal", "_slot")


def subscription_intervals(log: DataFrame, clusters: DataFrame) -> DataFrame:
    """One validity interval per connection (client_id) from a log of distinct lines.

    The connection starts at its earliest connect line (by ts, then seq) and
    ends at the earliest disconnect of the same client_id at or after that;
    NULL while still open. Only ``ts`` orders lines, so lines that arrive
    late are honoured. Lines without client_id are ignored.
    """
    lines = log.filter(F.col("client_id").isNotNull())
    first = (
        lines.filter(F.col("action") == "connect")
        .groupBy("client_id")
        .agg(F.min(F.struct("ts", "seq", "user_id", "path")).alias("c"))
        .select(
            "client_id",
            F.col("c.user_id").alias("user_id"),
            F.col("c.seq").alias("seq"),
            F.col("c.ts").alias("start_ts"),
            F.col("c.path").alias("path"),
        )
    )
    disc = lines.filter(F.col("action") == "disconnect").select("client_id", F.col("ts").alias("d_ts"))
    joined = first.join(disc, "client_id", "left")
    ends = joined.groupBy("client_id").agg(
        F.min(F.when(F.col("d_ts") >= F.col("start_ts"), F.col("d_ts"))).alias("end_ts")
    )
    out = with_path_cluster(first.join(ends, "client_id"), clusters)
    return out.select(
        "client_id",
        "user_id",
        "cluster_id",
        "seq",
        "start_ts",
        "end_ts",
    )


def failed_attempts(attempts: DataFrame, timeout_s: float = 5.0) -> DataFrame:
    """Attempts that hit a closed socket or ran past ``timeout_s`` (exactly the
    timeout passes; unknown values are no failure)."""
    failed = F.coalesce(F.col("closed"), F.lit(False)) | F.coalesce(F.col("latency_s") > F.lit(timeout_s), F.lit(False))
    return attempts.filter(failed)


def effective_subscriptions(subs: DataFrame, attempts: DataFrame, timeout_s: float = 5.0) -> DataFrame:
    """Cut each subscription at its first failed send within its interval."""
    f = failed_attempts(attempts, timeout_s).select("client_id", F.col("ts").alias("f_ts"))
    hits = subs.select("client_id", "start_ts", "end_ts").join(f, "client_id")
    hits = hits.filter((F.col("f_ts") >= F.col("start_ts")) & (F.col("end_ts").isNull() | (F.col("f_ts") < F.col("end_ts"))))
    first = hits.groupBy("client_id").agg(F.min("f_ts").alias("evicted_at"))
    out = subs.join(first, "client_id", "left")
    return out.select(
        "client_id",
        "user_id",
        "cluster_id",
        "seq",
        "start_ts",
        "end_ts",
        "evicted_at",
        F.least("end_ts", "evicted_at").alias("effective_end"),
        F.col("evicted_at").isNotNull().alias("evicted"),
    )


def live_at(start: Column, end: Column, t: Column) -> Column:
    return (start <= t) & (end.isNull() | (t < end))
