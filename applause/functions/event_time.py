"""Parsing of ISO-8601 event-time text.

Accepted text is ``YYYY-MM-DDTHH:MM:SS`` with an optional fraction of 1 to 9
digits and an optional ``Z`` or ``+HH:MM``/``-HH:MM`` offset, naming a real
instant. Naive text is UTC. Digits beyond microseconds are dropped, never
rounded. Anything else, including impossible dates, gives NULL.

The text is first checked against the pattern below. Text without an offset then
gets one, so the result does not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date and time, optional fraction, optional zone designator. There is no year 0.
ISO_PATTERN = r"^(?!0000)\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,9})?(?:Z|[+-]\d{2}:\d{2})?\z"


def parse_event_time(text: Column) -> Column:
    """Event time of ISO-8601 text, NULL when the text is not one.

    In a matching text no sign can follow the date but that of an offset, which
    takes the last six characters.
    """
    zoned = F.endswith(text, F.lit("Z")) | F.substring(text, -6, 1).isin("+", "-")
    return F.when(text.rlike(ISO_PATTERN), F.when(zoned, text).otherwise(F.concat(text, F.lit("Z"))).try_cast("timestamp"))
