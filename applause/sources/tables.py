"""Explicit schemas and readers for the service's tables.

Every table is read with a declared schema, never an inferred one, so a
stream and a batch job see the same columns and types. Tables are parquet,
stored as ``<root>/<name>.parquet`` (a file or a folder of files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from applause.session import use_utc

# The topic as landed: one row per record, with the broker's metadata.
TOPIC = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestamp_type", T.IntegerType()),
        T.StructField("topic", T.StringType()),
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
    ]
)

# The ingest endpoint's request log.
SUBMISSIONS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("origin", T.StringType()),
        T.StructField("content_type", T.StringType()),
        T.StructField("body", T.StringType()),
    ]
)

# The fan-out servers' connect and disconnect log.
CONNECTION_LOG = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("path", T.StringType()),
        T.StructField("cluster_param", T.StringType()),
    ]
)

# Sampled sends from a fan-out server to its subscribers.
SEND_ATTEMPTS = T.StructType(
    [
        T.StructField("attempt_id", T.LongType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("client_id", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("latency_s", T.DoubleType()),
        T.StructField("closed", T.BooleanType()),
    ]
)

# The subscriber clusters; a fixed dimension of a handful of rows.
CLUSTERS = T.StructType(
    [
        T.StructField("cluster_id", T.StringType()),
        T.StructField("ordinal", T.IntegerType()),
    ]
)

SCHEMAS = {
    "reaction_topic": TOPIC,
    "submissions": SUBMISSIONS,
    "connection_log": CONNECTION_LOG,
    "send_attempts": SEND_ATTEMPTS,
    "clusters": CLUSTERS,
}

# Columns that identify a row; rows equal in them are copies of one another.
ROW_KEYS = {
    "reaction_topic": ["partition", "offset"],
    "submissions": ["request_id"],
    "connection_log": ["seq"],
    "send_attempts": ["attempt_id"],
    "clusters": ["cluster_id"],
}


READ_PARTITIONS = "spark.applause.readPartitions"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one table with its declared schema.

    The table's file splits are kept. Where tables are single files of one row
    group, which Spark cannot split, set ``spark.applause.readPartitions`` to deal
    their rows out to so many tasks before decoding.
    """
    use_utc(spark)
    df = spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))
    partitions = spark.conf.get(READ_PARTITIONS, None)
    return df.repartition(int(partitions)) if partitions else df


def _is_dir(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.getFileStatus(hpath).isDirectory()


def stream_table(
    spark: SparkSession,
    root: str,
    name: str,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Read one table as a stream of new files, with its declared schema.

    A table stored as a folder is streamed file by file. A table stored as a
    single file is streamed from its parent folder, filtered to that file name.
    """
    use_utc(spark)
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_dir(spark, path):
        return reader.parquet(path)
    # A table kept as one file arrives as one split per micro-batch; spread
    # it over the cores before the per-record work.
    stream = reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return stream.repartition(spark.sparkContext.defaultParallelism)


def distinct_by(df: DataFrame, name: str) -> DataFrame:
    """Drop repeated copies of a table's rows by the table's row key.

    Copies are identical, so any one is kept. Apply it after projecting to
    the columns a query needs, so the shuffle moves only those.
    """
    return df.dropDuplicates(ROW_KEYS[name])
