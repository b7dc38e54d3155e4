"""Field inventory, end-to-end delivery, retention and number text against hand-written rows, made up for the tests."""

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from eventlake.functions.jsontext import event_fields
from eventlake.operators.load_test import end_to_end_delivery
from eventlake.operators.topic_audit import payload_field_inventory

T0 = datetime(2025, 5, 1, 12)


def at(ms):
    return T0 + timedelta(milliseconds=ms)


def test_numbers_are_read_as_written(spark):
    texts = {
        '{"amount": 213.50, "user_id": "a: 1.50,"}': ("213.50", "a: 1.50,"),
        '{"amount":1e3,"user_id":-0}': ("1e3", "-0"),
        '{"user_id": "q\\"1.0", "props": {"amount": 2.0, "x": [1.0, -2E+5]}, "amount": 0.1234567890123456789}': ("0.1234567890123456789", 'q"1.0'),
        '{"amount": "1.50", "user_id": true, "n": 5.0}': ("1.50", "true"),
        '{"amount": null, "user_id": 100}': (None, "100"),
        '{"device": "' + "x-1 " * 20000 + '", "amount": 7.0}': ("7.0", None),
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", event_fields(F.col("t")).alias("f")).collect()
    assert {r["t"]: (r["f"]["amount"], r["f"]["user_id"]) for r in rows} == texts


def test_inventory_names_fields_and_types(spark):
    values = ['{"event_id": "x", "n": 1.5, "n": "again", "": [], "Event_id": {}, "\\u0061mount": null}', '{"event_id": 7, "amount": true}', "[1]", "{}", None]
    rows = [("events", 0, i, v.encode() if v else None, at(i)) for i, v in enumerate(values)]
    found = payload_field_inventory(spark.createDataFrame(rows, "topic string, partition int, offset long, value binary, timestamp timestamp"))
    assert {tuple(r) for r in found.collect()} == {
        ("event_id", "string", True, 1, at(0), at(0)), ("event_id", "number", True, 1, at(1), at(1)), ("n", "number", False, 1, at(0), at(0)),
        ("", "array", False, 1, at(0), at(0)), ("Event_id", "object", False, 1, at(0), at(0)), ("amount", "null", True, 1, at(0), at(0)), ("amount", "boolean", True, 1, at(1), at(1)),
    }


def test_messages_are_followed_from_send_to_receipt(spark):
    samples = [
        ("producer", 0, "a", 5, True), ("producer", 0, "a", 0, True), ("consumer", 0, "a", 10, True), ("consumer", 0, "a", 10, True),
        ("producer", 0, "b", 0, True), ("consumer", 0, "b", 40, True), ("consumer", 1, "b", 40, False),
        ("producer", 0, "c", 0, True), ("producer", 0, "d", 0, False), ("consumer", 0, "d", 9, True), ("producer", 0, "e", 10, True), ("consumer", 2, "e", 8, True),
    ]
    rows = [(1, role, worker, event, at(ms), ok) for role, worker, event, ms, ok in samples]
    found = end_to_end_delivery(
        spark.createDataFrame(rows, "run_id int, role string, worker_id int, event_id string, ts timestamp, ok boolean"), spark.createDataFrame([(1,), (2,)], "run_id int")
    )
    by_run = {r["run_id"]: tuple(r)[1:] for r in found.collect()}
    assert by_run[1][:5] == (4, 3, 1, 1, 1) and by_run[1][5] == 10.0  # latencies -2, 10 and 40
    assert by_run[2] == (0, 0, 0, 0, 0, 0.0, 0.0, 0.0)
