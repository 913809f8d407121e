"""Payload decoding and event-time parsing against plain-Python rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from applause.functions.event_time import parse_event_time
from applause.functions.payload import decode_payload
from applause.operators.decode import decode_records
from applause.plans.reactions import typed_reactions
from tests import bruteforce as bf
from tests.helpers import assert_same_rows, typed

# Payloads made up for the test, covering each decode rule.
PAYLOADS = [
    b'{"user_id": "a", "emoji_type": "\\ud83d\\udc4d", "timestamp": "2025-05-05T10:00:00.123456"}',
    b'{"emoji_type":"\xe2\x9d\xa4\xef\xb8\x8f","user_id":"b","timestamp":"2025-05-05T10:00:00Z"}',
    b'{"user_id": 42, "emoji_type": {"code": "\\ud83d\\udd25", "n": [1, "\xc3\xa9"]}, "timestamp": 1746403200}',
    b'{"user_id": "a", "emoji_type": "x", "timestamp": "t", "emoji_type": "y"}',
    b'{"user_id": null, "emoji_type": true, "timestamp": "2025-05-05T15:30:00+05:30"}',
    b'{"user_id": "a", "timestamp": "2025-05-05T10:00:00"}',
    b'{"\\u0075ser_id": 1.50, "n": {"user_id": 2.0}, "emoji_type": [1, {"a": 2}], "timestamp": 3e5, "user_id": 7.10}',
    b"{}",
    b"null",
    b"42",
    b'"hello"',
    b'["user_id", "emoji_type", "timestamp"]',
    b'{"user_id": "a", "emo',
    b"{'user_id': 'a', 'emoji_type': 'b', 'timestamp': 'c'}",
    b'\xff\xfe{"user_id": "a", "emoji_type": "b", "timestamp": "c"}',
    b'  {"user_id": "", "emoji_type": " \\u2764 ", "timestamp": "2025-02-30T00:00:00"}  ',
    b'{"user_id": "a\\"b\\\\c\\n", "emoji_type": "x", "timestamp": "2025-05-05T10:00:00.1234567891"}',
    b'{"user_id": "x"} trailing',
]

# Made-up payloads whose decoding is written out by hand.
STRICT = [
    (b'{"user_id": "a", "emoji_type": "b", "timestamp": "c"}}', ("malformed", None, None, None)),
    (b'{"user_id": "a", "emoji_type": "b", "timestamp": "c"} {"x":1}', ("malformed", None, None, None)),
    (b'{"user_id": "a", "emoji_type": "b", "timestamp": "c"}, {"x":1}', ("malformed", None, None, None)),
    (b'{"user_id": "a", "emoji_type": "b", "timestamp": "c"}] [{"x":1}', ("malformed", None, None, None)),
    (b'{"user_id": "a", "emoji_type": "b", "timestamp": "c"} junk }', ("malformed", None, None, None)),
    (b'{"user_id": 1.50, "emoji_type": 1e3, "timestamp": -2.0E-1}', ("ok", "1.50", "1e3", "-2.0E-1")),
    (b'{"user_id": "1.50", "emoji_type": "[\\\\ud83d\\\\udc4d", "timestamp": [1, 2]}', ("ok", "1.50", "[\\ud83d\\udc4d", "[1,2]")),
    (b'{"user_id": "a", "emoji_type": "b", "timestamp": "c"},{"end":"end"}] junk', ("malformed", None, None, None)),
    (b'{"user_id": 1.50, "emoji_type": -0, "timestamp": 0, "x": {"user_id": 1.5, "timestamp": -0}}', ("ok", "1.50", "-0", "0")),
    (b'{"user\\u005fid": 1.50, "emoji_type": "1.5", "timestamp": "-0", "x": [{"emoji_type": 1.50}]}', ("ok", "1.50", "1.5", "-0")),
    (b'{"user_id": "[\\\\ud83d\\\\udc4d", "emoji_type": "{", "timestamp": 2e1, "x": {"user_id": [1], "y": "\\"timestamp\\":2E1"}}', ("ok", "[\\ud83d\\udc4d", "{", "2e1")),
    (b'{"user_id": 1.0, "emoji_type": 1, "timestamp": {"a": 1.5}, "user_id": 1.00}', ("ok", "1.00", "1", '{"a":1.5}')),
]


def test_decoding_is_strict_and_keeps_literals(spark):
    df = spark.createDataFrame([(i, p) for i, (p, _) in enumerate(STRICT)], "i int, value binary")
    got = df.select("i", decode_payload(F.col("value")).alias("d")).select("i", "d.state", "d.user_id", "d.emoji_type", "d.timestamp_text")
    assert [tuple(r)[1:] for r in sorted(got.collect())] == [want for _, want in STRICT]


def test_decode_matches_plain_rules(spark):
    df = spark.createDataFrame([(p,) for p in PAYLOADS], "value binary")
    got = df.select(decode_payload(F.col("value")).alias("d")).select("d.state", "d.user_id", "d.emoji_type", "d.timestamp_text")
    rows = [tuple(r) for r in got.collect()]
    assert rows == [bf.decode(p) for p in PAYLOADS]


@pytest.mark.parametrize(
    "text,expected",
    [
        ("2024-03-05T10:00:56.123456", dt.datetime(2024, 3, 5, 10, 0, 56, 123456)),
        ("2024-03-05T10:00:56", dt.datetime(2024, 3, 5, 10, 0, 56)),
        ("2024-03-05T10:00:56.789Z", dt.datetime(2024, 3, 5, 10, 0, 56, 789000)),
        ("2024-03-05T15:30:56.789+05:30", dt.datetime(2024, 3, 5, 10, 0, 56, 789000)),
        ("2024-03-05T10:00:56.123456789", dt.datetime(2024, 3, 5, 10, 0, 56, 123456)),
        ("2024-02-30T00:00:00", None),
        ("2024-03-05T10:00:56\n", None),
        ("2024", None),
        ("10:00:56", None),
        ("1700000000", None),
        ("", None),
        (None, None),
        ("2024-03-05 10:00:56", None),
        ("2024-03-05T24:00:00", None),
    ],
)
def test_event_time(spark, text, expected):
    got = spark.createDataFrame([(text,)], "t string").select(parse_event_time(F.col("t")).alias("e")).first()["e"]
    assert got == expected
    assert bf.event_time(text) == expected


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_typed_reactions_match_plain_rules(spark, data_dir, folder):
    root = f"{data_dir}/{folder}"
    expected = typed(root)
    cols = ["partition", "offset", "create_time", "state", "user_id", "emoji_type", "timestamp_text", "event_time"]
    assert_same_rows(typed_reactions(spark, root), expected, cols)


# Made-up payloads that look plain but hold numbers, repeated keys or more than one object.
NEARLY_PLAIN = [
    b'{"user_id": 2.0, "emoji_type": "2", "timestamp": "2.0"}',
    b'{"user_id": -0, "emoji_type": 7, "timestamp": true}',
    b'{"user_id": "[1", "emoji_type": "-0", "timestamp": [1]}',
    b'{"user_id": "a", "emoji_type": "b", "timestamp": "c", "user_id": null}',
    b'{"user_id": "a", "emoji_type": "b}", "timestamp": "c"}',
    b'{"user_id": "a", "emoji_type": "b", "timestamp": "c", "extra": 12345678901234567890123456789012345678901}',
    b'{"user_id": "a\tb", "emoji_type": "b", "timestamp": "c"}',
    b'{"user_id": "a", "emoji_type": "b", "timestamp": NaN}',
]


def test_the_quick_way_decodes_like_the_long_one(spark):
    payloads = PAYLOADS + [p for p, _ in STRICT] + NEARLY_PLAIN
    df = spark.createDataFrame([(0, i, p) for i, p in enumerate(payloads)], "partition int, offset bigint, value binary")
    decoded = decode_records(df.withColumn("timestamp", F.current_timestamp()), ("filled",))
    assert "variant" in decoded._jdf.queryExecution().executedPlan().toString().lower()
    got = {r["offset"]: tuple(r)[1:] for r in decoded.select("offset", "state", "user_id", "emoji_type", "timestamp_text").collect()}
    long = df.select("offset", decode_payload(F.col("value")).alias("d")).select("offset", "d.state", "d.user_id", "d.emoji_type", "d.timestamp_text")
    assert got == {r["offset"]: tuple(r)[1:] for r in long.collect()}
