"""Erasing users from all zones. All events here are made up."""

import json

from pyspark.sql import functions as F

from eventlake.sinks import erasure, writers

USERS = ("user_1", "1")
LINES = [
    ("data/raw/events/year=2025/month=05/day=01/events_a.jsonl", '{"user_id": "user_1", "amount": 1}'),
    ("data/raw/events/year=2025/month=05/day=01/events_a.jsonl", '﻿{"user_id": "\\u0075ser_1 "}\r'),
    ("data/raw/events/year=2025/month=05/day=01/events_a.jsonl", '{"user_id": "user_2"}'),
    ("data/raw/events/year=2025/month=05/day=01/events_a.jsonl", '{"user_id": "user_2"}'),
    ("data/raw/events/events.jsonl", '{"user_id": 1}'),  # nothing is left of this file
    ("staging/x.tmp", '{"user_id": "USER_1"}'),
    ("staging/x.tmp", '{"user_id": "user_1"'),
    ("staging/x.tmp", ""),
    ("staging/x.tmp", '{"props": {"user_id": "user_1"}}'),
]
LEFT = [LINES[i] for i in (2, 3, 5, 6, 7, 8)]


def test_erased_lines_are_gone_and_others_stay(spark, scratch):
    erasure.write_raw_zone(spark.createDataFrame(LINES, erasure.RAW_ZONE), f"{scratch}/raw")
    untouched = lambda: {r[0] for r in spark.read.text(f"{scratch}/raw/path=staging%2Fx.tmp", wholetext=True).select("_metadata.file_modification_time").collect()}
    before = untouched()
    found = erasure.erase_raw_lines(spark, f"{scratch}/raw", USERS, f"{scratch}/first")
    assert sorted(map(tuple, erasure.read_raw_zone(spark, f"{scratch}/raw").collect())) == sorted(LEFT)
    assert {tuple(r) for r in found.erased.collect()} == {(LINES[0][0], 2), (LINES[4][0], 1)}
    assert [r["line"] for r in found.unchecked.collect()] == ['{"user_id": "user_1"']
    again = erasure.erase_raw_lines(spark, f"{scratch}/raw", USERS, f"{scratch}/second")
    assert again.erased.count() == 0 and untouched() == before
    assert sorted(map(tuple, erasure.read_raw_zone(spark, f"{scratch}/raw").collect())) == sorted(LEFT)


def test_processed_days_lose_only_the_users_rows(spark, scratch):
    rows = [("e1", "user_1", "01"), ("e2", "user_2", "01"), ("e3", "1", "02"), ("e4", None, "03")]
    events = spark.createDataFrame(rows, "event_id string, user_id string, day string")
    columns = {f.name: F.lit(None).cast(f.dataType) for f in writers.PROCESSED_SCHEMA.fields if f.name not in events.columns}
    whole = events.withColumns(columns | {"year": F.lit("2025"), "month": F.lit("05")}).select(*writers.PROCESSED_SCHEMA.fieldNames())
    writers.write_processed(whole, f"{scratch}/processed")
    days = erasure.erase_processed(spark, f"{scratch}/processed", writers.PROCESSED_SCHEMA, USERS, f"{scratch}/staged")
    assert {(r["day"], r["erased"]) for r in days.collect()} == {("01", 1), ("02", 1)}
    left = erasure.read_partitions(spark, f"{scratch}/processed", writers.PROCESSED_SCHEMA, "event_id")
    assert {r["event_id"] for r in left.collect()} == {"e2", "e4"}
