"""Decoding of JSON reaction payloads into typed fields.

A payload is accepted as a JSON object only when it is valid UTF-8 and one
object of strict JSON (no single quotes, no NaN) with nothing after it but white
space. The object is parsed once, into a map of key to text, which yields both
which keys are present and what they hold:

- a JSON string gives its unescaped text (escapes equal their raw character);
- a number or boolean gives its literal as written; null gives NULL;
- an object or array gives compact JSON text, key order kept.

A key given twice takes its last value, so values are looked up from the end
of the parsed key list.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three keys every reaction carries.
REQUIRED_KEYS = ("user_id", "emoji_type", "timestamp")

# White space that JSON allows around a value.
JSON_SPACE = " \t\r\n"

# Strict JSON: no single-quoted strings, no NaN or Infinity literals.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"
OK = "ok"


def json_object_map(text: Column) -> Column:
    """Parse text as a JSON object into ``map<string,string>``; NULL if it is not one.

    The parser stops at the end of a value and ignores what follows. So the text
    is parsed as the first of two array elements, and counts only if the second,
    a closing mark, comes right after it. The mark is the text's own digest, which
    no sender can write into the text. It is a value and not a key, because the
    parser stores each distinct key, which costs time and memory for every record.
    """
    shaped = F.startswith(F.btrim(text, F.lit(JSON_SPACE)), F.lit("{"))
    mark = F.md5(text)
    enclosed = F.concat(F.lit("["), text, F.lit(',{"":"'), mark, F.lit('"}]'))
    parsed = F.from_json(enclosed, "array<map<string,string>>", _STRICT)
    only = F.filter(F.array(parsed), lambda x: (F.size(x) == 2) & (F.get(F.map_values(F.get(x, F.lit(1))), F.lit(0)) == mark))
    return F.when(shaped, F.get(F.get(only, F.lit(0)), F.lit(0)))


# An escaped UTF-16 surrogate pair, as the JSON writer renders characters
# beyond the Basic Multilingual Plane inside nested objects.
_SURROGATE_PAIR = r"(?<!\\)\\u[dD][89abAB][0-9a-fA-F]{2}\\u[dD][c-fC-F][0-9a-fA-F]{2}"


def _pair_to_char(m: Column) -> Column:
    hi = F.conv(F.substring(m, 3, 4), 16, 10).cast("int")
    lo = F.conv(F.substring(m, 9, 4), 16, 10).cast("int")
    cp = F.lit(0x10000) + (hi - F.lit(0xD800)) * F.lit(1024) + (lo - F.lit(0xDC00))
    b0 = F.shiftright(cp, 18).bitwiseOR(F.lit(0xF0))
    b1 = F.shiftright(cp, 12).bitwiseAND(F.lit(63)).bitwiseOR(F.lit(128))
    b2 = F.shiftright(cp, 6).bitwiseAND(F.lit(63)).bitwiseOR(F.lit(128))
    b3 = cp.bitwiseAND(F.lit(63)).bitwiseOR(F.lit(128))
    return F.decode(F.unhex(F.concat(F.hex(b0), F.hex(b1), F.hex(b2), F.hex(b3))), "UTF-8")


def raw_non_bmp(text: Column) -> Column:
    """Replace escaped surrogate pairs in JSON text by the characters they encode.

    Only text holding such an escape takes the slower array path.
    """
    parts = F.split(text, _SURROGATE_PAIR, -1)
    pairs = F.regexp_extract_all(text, F.lit(_SURROGATE_PAIR), 0)
    chars = F.concat(F.transform(pairs, _pair_to_char), F.array(F.lit("")))
    joined = F.array_join(F.zip_with(parts, chars, lambda a, b: F.concat(a, b)), "")
    return F.when(text.rlike(_SURROGATE_PAIR), joined).otherwise(text)


# A string, a bracket, comma or colon, or a literal, in the text of a JSON value.
_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^\s{}\[\],:"]+'


def written_values(text: Column) -> Column:
    """The first token of each value of the outer object of ``text``, as written and in order.

    Tokens are read in order while counting brackets, so values of nested objects do not
    count. ``text`` must be a JSON object.
    """

    def state(depth: Column, after: Column, found: Column) -> Column:
        return F.struct(depth.alias("depth"), after.alias("after"), found.alias("found"))

    def read(s: Column, token: Column) -> Column:
        outer, value = s["depth"] == 1, s["after"]
        opens, closes = token.isin("{", "["), token.isin("}", "]")
        return state(
            s["depth"] + F.when(opens, 1).when(closes, -1).otherwise(0),
            F.when(outer & (token == ":"), True).when(outer & (token == ","), False).otherwise(value),
            F.when(outer & value & ~token.isin(",", "}"), F.concat(s["found"], F.array(token))).otherwise(s["found"]),
        )

    start = state(F.lit(0), F.lit(False), F.array().cast("array<string>"))
    return F.aggregate(F.regexp_extract_all(text, F.lit(_TOKEN), 0), start, read, lambda s: s["found"])


def last_value(keys: Column, values: Column, key: str, text: Column) -> Column:
    """The value of the last occurrence of ``key``; NULL when absent.

    Nested objects and arrays come back as compact JSON text with every
    non-ASCII character written raw. The parser writes some numbers anew, and a
    string may look like a number or an object, so such values are looked up in
    ``text``, the JSON they came from.
    """
    pos_from_end = F.array_position(F.reverse(keys), F.lit(key))
    position = (F.size(keys) - pos_from_end + 1).cast("int")
    v = F.element_at(values, position)
    unclear = v.rlike(r"^([\[{]|-?0$|-?[0-9]+(\.|[eE]))")

    def clear(written: Column) -> Column:
        return F.when(F.startswith(written, F.lit('"')), v).when(written.isin("{", "["), raw_non_bmp(v)).otherwise(written)

    # As the variable of a lambda, the token is looked up once however often it is used.
    value = F.get(F.transform(F.array(F.element_at(written_values(text), position)), clear), F.lit(0))
    return F.when(pos_from_end > 0, F.when(unclear, value).otherwise(v))


def parsed_object(text: Column, valid: Column | None = None) -> Column:
    """The payload's object map, NULL unless it is a JSON object (and, when
    ``valid`` is given, unless the bytes were valid UTF-8)."""
    m = json_object_map(text)
    return m if valid is None else F.when(valid, m)


def fields_of(m: Column, text: Column) -> Column:
    """``struct<state, keys, filled, user_id, emoji_type, timestamp_text>`` of the map parsed from ``text``.

    Pass the map as a column computed once per row (see
    :func:`applause.operators.decode.decode_records`): the parse sits under
    conditions, where common-subexpression elimination cannot share it.
    """
    keys = F.map_keys(m)
    values = F.map_values(m)
    has_all = F.lit(True)
    for k in REQUIRED_KEYS:
        has_all = has_all & F.array_contains(keys, F.lit(k))
    state = (
        F.when(m.isNull(), F.lit(MALFORMED))
        .when(has_all, F.lit(OK))
        .otherwise(F.lit(MISSING_FIELDS))
    )
    return F.struct(
        state.alias("state"),
        keys.alias("keys"),
        (F.size(keys) > 0).alias("filled"),
        last_value(keys, values, "user_id", text).alias("user_id"),
        last_value(keys, values, "emoji_type", text).alias("emoji_type"),
        last_value(keys, values, "timestamp", text).alias("timestamp_text"),
    )


def plain_document(text: Column) -> Column:
    """``text`` as a variant if it is a JSON object without objects inside, else NULL.

    Its only closing brace is its last character, so nothing can follow the object.
    A variant is parsed faster than a map, but writes numbers anew and refuses keys given twice.
    """
    alone = F.startswith(text, F.lit("{")) & (F.concat(F.substring_index(text, "}", 1), F.lit("}")) == text)
    return F.when(alone, F.try_parse_json(text))


def plain_fields(document: Column) -> Column:
    """The values of the required keys of a variant, as text."""
    return F.struct(*[F.try_variant_get(document, f"$.{k}", "string").alias(k) for k in REQUIRED_KEYS])


def is_plain(document: Column, fields: Column) -> Column:
    """Whether ``fields`` has every required key with its value as written.

    Text that reads like a number or an array is only as written if it was a string.
    """

    def as_written(key: str) -> Column:
        v = fields[key]
        unclear = ((v < ":") | F.startswith(v, F.lit("["))) & v.rlike(r"^(\[|-?[0-9]+(\.|[eE]|$))")
        kind = F.schema_of_variant(F.try_variant_get(document, f"$.{key}", "variant"))
        return v.isNotNull() & (~unclear | (kind == "STRING"))

    return F.coalesce(as_written("user_id") & as_written("emoji_type") & as_written("timestamp"), F.lit(False))


def decoded_plain(fields: Column) -> Column:
    """What :func:`fields_of` returns, without the keys, for fields that are plain."""
    return F.struct(
        F.lit(OK).alias("state"),
        F.lit(None).cast("array<string>").alias("keys"),
        F.lit(True).alias("filled"),
        fields["user_id"].alias("user_id"),
        fields["emoji_type"].alias("emoji_type"),
        fields["timestamp"].alias("timestamp_text"),
    )


def payload_text(value: Column) -> Column:
    """Binary payload read as UTF-8 text (no validation)."""
    return value.cast("string")


def valid_utf8(value: Column) -> Column:
    return F.is_valid_utf8(value.cast("string"))


def decode_json_object(text: Column, valid: Column | None = None) -> Column:
    """Parse and decode text in one expression; for small inputs and tests."""
    return fields_of(parsed_object(text, valid), text)


def decode_payload(value: Column) -> Column:
    """Decode binary payload bytes in one expression; see :func:`fields_of`."""
    return decode_json_object(payload_text(value), valid_utf8(value))


def readable_text(value: Column) -> Column:
    """Payload bytes as UTF-8 text with invalid bytes replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
