"""Readers for the service's tables, batch and streaming."""

from applause.sources.tables import (
    SCHEMAS,
    read_table,
    stream_table,
    distinct_by,
)

__all__ = ["SCHEMAS", "read_table", "stream_table", "distinct_by"]
