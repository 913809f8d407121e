"""applause: reaction-event analytics on Apache Spark.

The package turns the raw records of a live-reaction service (a topic of
JSON reactions, an ingest request log, a fan-out server's connection log and
its sampled send attempts) into typed tables, per-emoji time series,
subscriber rosters and per-user feeds. Everything is expressed with the
DataFrame API so that Catalyst and Tungsten plan the work, and the same
operators serve batch tables and Structured Streaming.

Layout:

- ``functions``: column expressions (payload decoding, event-time parsing,
  UTC time buckets, text rendering, cluster routing).
- ``sources``: table readers with explicit schemas, batch and streaming.
- ``operators``: DataFrame -> DataFrame building blocks.
- ``plans``: named queries, each a function of ``(spark, root)`` where
  ``root`` is a folder holding the service's tables.
- ``streaming``: long-running jobs with checkpoints and idempotent sinks.
"""

__version__ = "0.4.0"
