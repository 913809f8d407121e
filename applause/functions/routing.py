"""Routing rules of the fan-out servers, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def path_segment(path: Column) -> Column:
    """First segment of a request path: every leading and trailing ``/`` stripped,
    then the text before the next ``/``. NULL stays NULL."""
    return F.split_part(F.btrim(path, F.lit("/")), F.lit("/"), F.lit(1))


def user_hash_slot(user_id: Column, n: Column) -> Column:
    """Stable even spread of users over ``n`` slots.

    The slot is the first 8 hex digits of the MD5 digest of the user id's
    UTF-8 bytes, read as an unsigned number, modulo ``n``.
    """
    h = F.conv(F.substring(F.md5(user_id), 1, 8), 16, 10).cast("long")
    return F.pmod(h, n.cast("long")).cast("int")
