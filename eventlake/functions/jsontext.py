"""Strict JSON tests and event field extraction, on the JVM.

A record or raw line is accepted only when it is exactly one standard JSON
value. Spark has no strict validator, so the test is built from
``json_array_length``, which parses with Jackson:

* ``[t,0]`` must parse as an array of exactly two elements, and
* if the text holds a ``]``, ``[t]`` must parse as an array of exactly one.

Only with a ``]`` of its own can text close the array early and leave trailing
characters behind, as ``{},{}]`` does, so most text is parsed once. No single
probe rejects all such text. Spark's parser also
tolerates single-quoted strings and raw control characters inside strings,
which standard JSON forbids; both are rejected with a possessive (linear-time)
regular expression that only runs when the text holds a quote or a control
character at all.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Field names of an event payload, in their documented order.
EVENT_FIELDS = ["event_id", "event_type", "user_id", "timestamp", "device", "location", "amount"]

EVENT_TEXT_SCHEMA = T.StructType([T.StructField(name, T.StringType()) for name in EVENT_FIELDS])

_SUSPECT = r"['\x00-\x1f]"
# Skipping text outside strings and complete, control-free double-quoted
# strings, reach either a single quote outside any string or a string literal
# that still holds a raw control character.
_NON_STANDARD = (
    r"""^(?:[^"']++|"(?:[^"\\\x00-\x1f]++|\\.)*+")*+"""
    r"""(?:'|"(?:[^"\\\x00-\x1f]++|\\.)*+[\x00-\x1f])"""
)
_JSON_WS_THEN_BRACE = r"^[ \t\n\r]*\{"


def is_single_json_value(text: Column) -> Column:
    """True when ``text`` is exactly one standard JSON value (white space around it allowed)."""
    arr1 = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    arr2 = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]")))
    closes_once = F.when(text.contains("]"), arr1 == F.lit(1)).otherwise(F.lit(True))
    parses = F.coalesce((arr2 == F.lit(2)) & closes_once, F.lit(False))
    non_standard = F.when(text.rlike(_SUSPECT), text.rlike(_NON_STANDARD)).otherwise(F.lit(False))
    return parses & ~non_standard


def is_json_object(text: Column) -> Column:
    """For text already known to be one JSON value: is that value an object?"""
    return text.rlike(_JSON_WS_THEN_BRACE)


def json_reject_reason(text: Column) -> Column:
    """'invalid_json', 'not_object' or null (a JSON object), for non-null text."""
    return (
        F.when(~is_single_json_value(text), F.lit("invalid_json"))
        .when(~is_json_object(text), F.lit("not_object"))
        .otherwise(F.lit(None).cast("string"))
    )


def without_bom_and_cr(line: Column) -> Column:
    """Drop one leading U+FEFF and one trailing carriage return from a raw line."""
    return F.regexp_replace(F.regexp_replace(line, "^﻿", ""), "\r$", "")


# A field whose number Spark would write in another way: with an exponent, a closing zero, many digits or a negative zero.
_REWRITTEN_NUMBER = r":[ \t\n\r]*+(?:-0|-?\d++(?:\.\d*0(?!\d)|\.\d{15}|[\d.]*[eE]))"
# From the end of the number before: text outside strings and whole strings, up to the next number.
_NEXT_NUMBER = r'''\G((?:[^"\-0-9]++|"(?:[^"\\]++|\\.)*+")*+)(-?\d[\d.eE+\-]*+)'''


def with_quoted_numbers(text: Column) -> Column:
    """JSON text with its numbers as strings, so that they are read exactly as written."""
    return F.when(text.rlike(_REWRITTEN_NUMBER), F.regexp_replace(text, _NEXT_NUMBER, r'$1"$2"')).otherwise(text)


def event_fields(text: Column) -> Column:
    """Parse a JSON object into the seven event fields, all as text.

    Strings come back as their value, numbers and booleans as written, and
    JSON null or a missing field as null. Other fields are ignored. Callers
    apply this to text that passed :func:`is_json_object`.
    """
    return F.from_json(with_quoted_numbers(text), EVENT_TEXT_SCHEMA)


def field_types(text: Column) -> Column:
    """Names and JSON types of a JSON object's own fields: an array of (field, json_type), each name once.

    Names are compared after resolving escapes. If an object repeats a name, its first value counts.
    """
    fields = F.from_json(text, "map<string,variant>")

    def json_type(value: Column) -> Column:
        kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
        named = {"STRING": "string", "BOOLEAN": "boolean", "VOID": "null", "OBJECT": "object", "ARRAY": "array"}
        found = F.lit("number")
        for prefix, name in named.items():
            found = F.when(kind.startswith(prefix), F.lit(name)).otherwise(found)
        return found

    names = F.array_distinct(F.map_keys(fields))
    return F.transform(names, lambda name: F.struct(name.alias("field"), json_type(F.element_at(fields, name)).alias("json_type")))
