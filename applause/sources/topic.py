"""Reading and publishing the reaction topic: a broker topic or a landed folder.

A source or sink named ``kafka://<servers>/<topic>`` is a broker topic, read
and written with Spark's Kafka connector (which must be on the classpath);
anything else is a folder of parquet files with the topic's record schema.
Either way the stream has the same columns, so every job downstream is the
same.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from applause.sources.tables import TOPIC, use_utc

PUBLISH_TRIGGER = "500 milliseconds"


@dataclass(frozen=True)
class BrokerTopic:
    servers: str
    topic: str


def parse_source(source: str) -> BrokerTopic | None:
    """The broker topic a ``kafka://servers/topic`` name points at, else None."""
    if not source.startswith("kafka://"):
        return None
    rest = source[len("kafka://") :]
    servers, _, topic = rest.partition("/")
    if not servers or not topic:
        raise ValueError(f"expected kafka://<servers>/<topic>, got {source!r}")
    return BrokerTopic(servers, topic)


def broker_read_options(topic: BrokerTopic, starting: str = "latest", max_per_trigger: int | None = None) -> dict[str, str]:
    opts = {"kafka.bootstrap.servers": topic.servers, "subscribe": topic.topic, "startingOffsets": starting}
    if max_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(max_per_trigger)
    return opts


def read_topic(
    spark: SparkSession,
    source: str,
    starting: str = "latest",
    max_per_trigger: int | None = None,
) -> DataFrame:
    """Unbounded scan of the topic: every reader sees every record.

    For a broker, ``starting`` is ``latest``, ``earliest`` or a JSON map of
    partition offsets, and ``max_per_trigger`` caps records per micro-batch.
    For a folder, ``max_per_trigger`` caps files per micro-batch and the
    whole folder is read from the start; :func:`from_stored_start` skips a part.
    """
    use_utc(spark)
    broker = parse_source(source)
    if broker is not None:
        reader = spark.readStream.format("kafka").options(**broker_read_options(broker, starting, max_per_trigger))
        return reader.load().select(
            "partition",
            "offset",
            "timestamp",
            F.col("timestampType").alias("timestamp_type"),
            "topic",
            "key",
            "value",
        )
    reader = spark.readStream.schema(TOPIC)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_per_trigger)
    return reader.parquet(source)


STARTS = "partition int, start bigint"


def start_offsets(records: DataFrame, since: str | None = None) -> DataFrame:
    """Where to begin in each partition of a topic, as ``partition`` and ``start``.

    That is the smallest offset whose record is not older than ``since``, or the one
    after the last where there is none, or where ``since`` is not given.
    """
    after = F.max("offset") + 1
    if since is None:
        return records.groupBy("partition").agg(after.alias("start"))
    late = F.col("timestamp") >= F.lit(since).cast("timestamp")
    return records.groupBy("partition").agg(F.coalesce(F.min(F.when(late, F.col("offset"))), after).alias("start"))


def from_stored_start(stream: DataFrame, records: DataFrame, path: str, since: str | None = None) -> DataFrame:
    """The part of a topic ``stream`` from a start that is resolved once and kept at ``path``.

    ``records`` is what the topic holds now. A restarted job finds the stored start and
    goes on from its checkpoint, not from the new end. Partitions that did not exist at
    the start are read whole.
    """
    start_offsets(records, since).write.mode("ignore").parquet(path)
    starts = stream.sparkSession.read.schema(STARTS).parquet(path)
    return stream.join(starts, "partition", "left").filter(F.col("offset") >= F.coalesce("start", F.lit(0))).drop("start")


def publish(df: DataFrame, sink: str, checkpoint: str, trigger: str = PUBLISH_TRIGGER) -> StreamingQuery:
    """Append records (a ``value`` column, optional ``key``) to the topic,
    unkeyed and unchanged, in small micro-batches."""
    cols = [c for c in ("key", "value") if c in df.columns]
    broker = parse_source(sink)
    if broker is not None:
        writer = (
            df.select(*cols)
            .writeStream.format("kafka")
            .option("kafka.bootstrap.servers", broker.servers)
            .option("topic", broker.topic)
        )
    else:
        writer = df.writeStream.format("parquet").option("path", sink)
    return writer.option("checkpointLocation", checkpoint).trigger(processingTime=trigger).start()
