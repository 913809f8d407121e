"""Typed reactions: every topic record decoded into user, emoji and event time.

Decoding takes far longer than reading, and files pack many records into few
bytes. Batch queries deal records out by (partition, offset) first, see
:func:`applause.plans.common.records`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from applause.functions.event_time import parse_event_time
from applause.functions.payload import (
    decoded_plain,
    fields_of,
    is_plain,
    parsed_object,
    payload_text,
    plain_document,
    plain_fields,
    valid_utf8,
)

TYPED_COLUMNS = [
    "partition",
    "offset",
    "create_time",
    "state",
    "user_id",
    "emoji_type",
    "timestamp_text",
    "event_time",
]


def _kept(df: DataFrame, carry: list[str], **computed: Column) -> DataFrame:
    """``carry`` and new columns that the optimizer does not compute again wherever they are used.

    A one-element explode keeps them in their own projection: they cannot be inlined
    into later filters and projections.
    """
    (name, column), = computed.items()
    return df.select(*carry, column.alias(name)).select(*carry, F.explode(F.array(name)).alias(name))


def decode_records(topic: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Decode topic records (no deduplication).

    ``extra`` may name ``filled`` (whether the object has any key), ``keys`` (its
    top-level key names, repeats included), ``value`` or ``size`` (the payload's length
    in bytes) to keep.

    Most payloads are flat objects that hold every required key, and take a quick way.
    The others, and all where the keys are wanted, are parsed into a map of their keys.
    """
    carry = [c for c in topic.columns if c in ("partition", "offset", "timestamp", "value", "keys", "vtype")]
    text, valid = payload_text(F.col("value")), valid_utf8(F.col("value"))
    if "keys" in extra:
        parsed = _kept(topic, carry, _m=parsed_object(text, valid))
        decoded = fields_of(F.col("_m"), text)
    else:
        quick = _kept(topic, carry, _doc=F.when(valid, plain_document(text)))
        quick = _kept(quick, [*carry, "_doc"], _plain=plain_fields(F.col("_doc")))
        # NULL where the quick way will do.
        rest = F.when(~is_plain(F.col("_doc"), F.col("_plain")), F.struct(parsed_object(text, valid).alias("m")))
        parsed = _kept(quick, [*carry, "_plain"], _rest=rest)
        decoded = F.when(F.col("_rest").isNull(), decoded_plain(F.col("_plain"))).otherwise(fields_of(F.col("_rest.m"), text))
    d = _kept(parsed, carry, d=decoded)
    cols = [
        F.col("partition"),
        F.col("offset"),
        F.col("timestamp").alias("create_time"),
        F.col("d.state").alias("state"),
        F.col("d.user_id").alias("user_id"),
        F.col("d.emoji_type").alias("emoji_type"),
        F.col("d.timestamp_text").alias("timestamp_text"),
        parse_event_time(F.col("d.timestamp_text")).alias("event_time"),
    ]
    for name in extra:
        if name in ("keys", "filled"):
            cols.append(F.col(f"d.{name}").alias(name))
        elif name == "size":
            cols.append(F.octet_length("value").alias("size"))
        else:
            cols.append(F.col(name))
    return d.select(*cols)


def distinct_records(df: DataFrame) -> DataFrame:
    """One row per (partition, offset).

    Copies of a record are identical in every column, so a hash ``distinct``
    over the projected columns keeps exactly one of each.
    """
    return df.distinct()
