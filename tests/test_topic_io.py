"""Topic reading and publishing: broker options and the folder path."""

from __future__ import annotations

import os

import pytest

from applause.sources.topic import BrokerTopic, broker_read_options, parse_source, publish, read_topic
from tests.helpers import assert_same_rows, table


def test_broker_names_and_options():
    t = parse_source("kafka://localhost:9092/emoji_topic")
    assert t == BrokerTopic("localhost:9092", "emoji_topic")
    assert broker_read_options(t, "earliest", 500) == {
        "kafka.bootstrap.servers": "localhost:9092",
        "subscribe": "emoji_topic",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }
    assert parse_source("/data/topic") is None
    with pytest.raises(ValueError):
        parse_source("kafka://localhost:9092")


def test_folder_round_trip(spark, odd, scratch_dir):
    src = os.path.join(scratch_dir, "in")
    spark.read.parquet(f"{odd}/reaction_topic.parquet").write.parquet(src)
    out = os.path.join(scratch_dir, "out")
    q = publish(read_topic(spark, src), out, os.path.join(scratch_dir, "ck"))
    q.processAllAvailable()
    q.stop()
    expected = table(odd, "reaction_topic")
    got = spark.read.parquet(out)
    assert_same_rows(got, expected, ["partition", "offset", "timestamp", "value"])
