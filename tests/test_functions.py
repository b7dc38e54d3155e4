"""Column functions against plain-Python statements of the same rules."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from eventlake.functions.jsontext import is_json_object, is_single_json_value, json_reject_reason
from eventlake.functions.murmur2 import kafka_partition
from eventlake.functions.numbers import parse_amount
from eventlake.functions.text import STRIP_CHARS, is_blank, on_one_line, strip_ws
from eventlake.functions.timeparse import date_prefix_parts, parse_event_time

JSON_CASES = [
    "{}", '{"a":1}', ' {"a":1} ', '{"a":1}\n', '{"a":1} x', '{"a":1}]', "1],[2", "[1]", "42", "null", '"ok"',
    "{'a':1}", "NaN", '{"a":NaN}', "Infinity", "", "   ", '{"a":', "}{", '{"a":01}', '{"a":"x\ty"}',
    '{"a":1}{"b":2}', '{"a":1},', "[1]]", '{"a":1,}', "[1,]", "{a:1}", '{"a":"\\x"}', '{"a":"\x01"}',
    '{"a":1} // c', "<html>error</html>", '{"a":{"b":[1,2,{"c":"d"}]}}', '{"a":"q\\"}"}', '\t{"a":"b"}\r\n',
]


def python_reason(text):
    try:
        value = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except (ValueError, TypeError):
        return "invalid_json"
    return None if isinstance(value, dict) else "not_object"


def test_strict_json_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in JSON_CASES], "t string")
    got = dict(df.select("t", json_reject_reason(F.col("t")).alias("r")).collect())
    for text in JSON_CASES:
        assert got[text] == python_reason(text), text


def test_strip_matches_python_default_strip(spark):
    samples = [" a ", "\t\npurchase　", " x y ", "", "   ", None, "\u0085z ", "﻿q"]
    df = spark.createDataFrame([(s,) for s in samples], "s string")
    got = [r[0] for r in df.select(strip_ws(F.col("s"))).collect()]
    assert got == [None if s is None else s.strip() for s in samples]
    assert len(STRIP_CHARS) == 29
    assert all(c.isspace() for c in STRIP_CHARS)


TIME_CASES = {
    "2026-04-14T23:30:00-05:00": datetime(2026, 4, 14, 23, 30),
    "2025-05-14T10:15:00.123456": datetime(2025, 5, 14, 10, 15, 0, 123456),
    "2025-05-14T10:15:00.1": datetime(2025, 5, 14, 10, 15, 0, 100000),
    "2025-05-14T10:15": datetime(2025, 5, 14, 10, 15),
    "2025-05-14T10:15:07Z": datetime(2025, 5, 14, 10, 15, 7),
    "2025-05-14": datetime(2025, 5, 14),
    "2025-02-30T10:00:00": None,
    "20250514T101500": None,
    "1747217700": None,
    "not-a-time": None,
    "": None,
    "2025-05-14 10:15:00": None,
    "2025-05-14T24:00:00": None,
    "2025-05-14T10:15:00.1234567": None,
}


def test_parse_event_time(spark):
    df = spark.createDataFrame([(k,) for k in TIME_CASES], "s string")
    got = dict(df.select("s", parse_event_time(F.col("s"))).collect())
    assert got == TIME_CASES


def test_date_prefix_parts(spark):
    cases = {"2026-04-14T23:30:00-05:00": ("2026", "04", "14"), "2025-02-30T10:00:00": (None, None, None),
             "2025-05-14": ("2025", "05", "14"), "14/05/2025": (None, None, None), None: (None, None, None)}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    y, m, d = date_prefix_parts(F.col("s"))
    got = {r[0]: (r[1], r[2], r[3]) for r in df.select("s", y, m, d).collect()}
    assert got == cases


def test_parse_amount(spark):
    cases = {"12.5": 12.5, "-20": -20.0, "abc": None, "": None, "12,50": None, "NaN": None, "Infinity": None,
             "1e999": None, "0x1p3": None, "12.5d": None, "213.50": 213.5, None: None}
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = dict(df.select("s", parse_amount(F.col("s"))).collect())
    assert got == cases


def murmur2(data: bytes) -> int:
    """Plain statement of the keyed-producer murmur2 hash, as an unsigned 32-bit value."""
    m, mask = 0x5BD1E995, 0xFFFFFFFF
    h = (0x9747B28C ^ len(data)) & mask
    n4 = len(data) // 4
    for i in range(n4):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * m) & mask
        k ^= k >> 24
        k = (k * m) & mask
        h = ((h * m) & mask) ^ k
    tail = data[4 * n4:]
    if len(tail) >= 3:
        h ^= tail[2] << 16
    if len(tail) >= 2:
        h ^= tail[1] << 8
    if len(tail) >= 1:
        h ^= tail[0]
        h = (h * m) & mask
    h ^= h >> 13
    h = (h * m) & mask
    h ^= h >> 15
    return h


def test_murmur2_partition_matches_reference_algorithm(spark):
    keys = [b"", b"a", b"ab", b"abc", b"abcd", b"user_1", b"user_12345", "zoë-ü".encode(), bytes(range(200, 256)), None]
    df = spark.createDataFrame([(k,) for k in keys], "key binary")
    got = {(bytes(r.key) if r.key is not None else None): r.p for r in kafka_partition(df, "key", 12, "p").collect()}
    for k in keys:
        expected = None if k is None else (murmur2(k) & 0x7FFFFFFF) % 12
        assert got[k] == expected, k


@pytest.mark.parametrize("text", ['{"a":1}', "[1]"])
def test_object_test_only_for_objects(spark, text):
    row = spark.createDataFrame([(text,)], "t string").select(
        is_single_json_value(F.col("t")), is_json_object(F.col("t"))
    ).first()
    assert row[0] is True
    assert row[1] is (text.startswith("{"))


def test_no_python_in_cleaning_plan(spark, sf001):
    from eventlake.plans.common import Tables

    plan = Tables(spark, sf001).clean_events()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan


def test_text_that_closes_the_array_early_is_no_json_value(spark):
    texts = ["{},{}]", "1,2]", '{"a":1}]', "1],[2", "{}],0", '{"a":[1]}', '{"a":"]"}', "[1,2]", "{}", "1,2", "1,"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").where(is_single_json_value(F.col("t"))).collect()
    assert [r["t"] for r in got] == ['{"a":[1]}', '{"a":"]"}', "[1,2]", "{}"]


def test_line_breaks_become_one_space_each(spark):
    rows = spark.createDataFrame([("a\r\nb\n\rc",), ("a b",), (None,)], "t string")
    assert [r[0] for r in rows.select(on_one_line(F.col("t"))).collect()] == ["a b  c", "a b", None]


def test_blank_is_what_python_strips_to_nothing(spark):
    texts = ["", *STRIP_CHARS, STRIP_CHARS, "a", " a ", "​", "﻿", "\x00", "᠎", "\n\n]", "😀", "^", "\\"]
    got = spark.createDataFrame([(t,) for t in [*texts, None]], "t string").select("t", is_blank(F.col("t"))).collect()
    assert {t: b for t, b in got} == {t: not t.strip() for t in texts} | {None: None}
