"""Plain-Python versions of the decoding rules, used as oracles in tests."""

from __future__ import annotations

import datetime as dt
import json
import re

REQUIRED = ("user_id", "emoji_type", "timestamp")
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,9}))?(Z|[+-]\d{2}:\d{2})?\Z")


class _Bad(Exception):
    pass


def _no_constants(name):
    raise _Bad(name)


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return str(v)
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(_plain(v), separators=(",", ":"), ensure_ascii=False)


def _plain(v):
    if isinstance(v, _Pairs):
        return {k: _plain(x) for k, x in v}
    if isinstance(v, list):
        return [_plain(x) for x in v]
    return v


class _Literal(str):
    """A number with a fraction or exponent, as written."""


class _Pairs(list):
    pass


def parse_object(text: str):
    """Key/value pairs of a JSON object in order, or None if text is not one."""
    try:
        v = json.loads(text, object_pairs_hook=_Pairs, parse_constant=_no_constants, parse_float=_Literal)
    except (ValueError, _Bad):
        return None
    return v if isinstance(v, _Pairs) else None


def decode(value: bytes):
    """(state, user_id, emoji_type, timestamp_text) of a payload."""
    try:
        text = value.decode("utf-8")
    except UnicodeDecodeError:
        return ("malformed", None, None, None)
    pairs = parse_object(text)
    if pairs is None:
        return ("malformed", None, None, None)
    last = {}
    for k, v in pairs:
        last[k] = v
    state = "ok" if all(k in last for k in REQUIRED) else "missing_fields"
    return (state, _text(last.get("user_id")), _text(last.get("emoji_type")), _text(last.get("timestamp")))


def event_time(text):
    """Event time as a naive UTC datetime, or None."""
    if text is None:
        return None
    m = ISO.match(text)
    if not m:
        return None
    y, mo, d, h, mi, s, frac, zone = m.groups()
    try:
        base = dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s))
    except ValueError:
        return None
    micros = int((frac or "")[:6].ljust(6, "0"))
    base = base.replace(microsecond=micros)
    if zone and zone != "Z":
        sign = 1 if zone[0] == "+" else -1
        zh, zm = int(zone[1:3]), int(zone[4:6])
        if zh > 18 or zm > 59:
            return None
        base = base - sign * dt.timedelta(hours=zh, minutes=zm)
    return base
