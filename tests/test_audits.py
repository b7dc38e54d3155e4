"""Audits of the topic and the raw zone against plain Python over the same rows, and against rows made up for the tests."""

import json
from collections import Counter, defaultdict
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F

from eventlake.operators import lake_audit
from eventlake.operators.replays import file_contents, replayed_files
from eventlake.operators.clean import classify_raw_lines, convertible_lines
from eventlake.operators.validation import check_events
from eventlake.operators.offsets import retention_losses
from eventlake.operators.topic_audit import key_order_audit
from eventlake.plans import jobs
from eventlake.plans.common import Tables

T0 = datetime(2025, 5, 1)
DAY_DIR = "data/raw/events/year=2025/month=05/day=0"


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_losses_match_a_comparison_of_all_records_and_commits(spark, small):
    t = Tables(spark, small)
    records = [tuple(r) for r in t.topic_records.select("topic", "partition", "offset", "timestamp").collect()]
    # Commits made up to fall in the hours in which records expire, besides those of the table.
    made_up = [("slow", "events", p, o + step, ts + timedelta(days=7, minutes=step)) for i, (_, p, o, ts) in enumerate(records) if i % 5 == 0 for step in (-20, 9)]
    columns = ["group_id", "topic", "partition", "committed_offset", "committed_at"]
    log = t.offset_commits.select(*columns)
    log = log.unionByName(spark.createDataFrame(made_up, log.schema))
    marks = defaultdict(list)
    groups = set()
    for group, topic, partition, offset, at in log.collect():
        marks[group, topic, partition].append((at, offset))
        groups.add(group)
    now = max(r[3] for r in records)
    want = {}
    for group in groups:
        for place in {r[:2] for r in records}:
            gone = [(ts, o) for *p, o, ts in records if tuple(p) == place and ts + timedelta(days=7) <= now]
            lost = [ts for ts, o in gone if not any(at < ts + timedelta(days=7) and c > o for at, c in marks[group, *place])]
            want[group, *place] = (len(gone), len(lost), min(lost, default=None), max(lost, default=None))
    got = {tuple(r)[:3]: tuple(r)[3:] for r in retention_losses(t.topic_records, log).collect()}
    assert got == want
    assert any(0 < lost < gone for gone, lost, *_ in want.values())


def test_events_of_a_key_are_late_after_a_later_event_of_the_same_partition(spark):
    def record(key, partition, offset, second):
        stamp = (T0 + timedelta(seconds=second)).isoformat() if second is not None else "never"
        return key, json.dumps({"timestamp": stamp}).encode(), "events", partition, offset

    rows = [
        record(b"a", 0, 1, 5), record(b"a", 0, 2, 5), record(b"a", 0, 70_000, 3.5), record(b"a", 0, 200_000, 4), record(b"a", 1, 3, 0),
        record(b"b", 0, 3, 1), record(b"b", 0, 4, None), record(None, 0, 5, 0), record(b"\xff", 0, 6, 2),
    ]
    found = key_order_audit(spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long"))
    assert {bytes(r[0]): tuple(r)[1:] for r in found.collect()} == {b"a": (5, 2, 2, 1.5), b"b": (1, 1, 0, 0.0), b"\xff": (1, 1, 0, 0.0)}


def test_replays_lie_within_an_earlier_file(spark):
    def file(day, name, minute, *numbers, extra=()):
        return f"{DAY_DIR}{day}/events_{name}.jsonl", T0 + timedelta(minutes=minute), [*(json.dumps({"n": n}) for n in numbers), *extra]

    files = [
        file(1, "a", 1, 1, 2, 3, 3), file(1, "b", 2, 3, 1, extra=["", "{broken"]), file(1, "c", 3, 1, 2, 3), file(1, "d", 4, 1, 9), file(1, "e", 0, 1),
        file(1, "f", 5, 1), file(1, "g", 5, 2, 3), file(1, "h", 9, extra=["{broken"]), file(2, "i", 9, 1, 2), *[file(3, f"copy{i:02}", 7, 4, 5) for i in range(30)],
        file(4, "late_whole", 9, 1, 2), file(4, "early_part", 1, 1), file(4, "later_part", 10, 2, extra=[json.dumps({"n": 2}) + "\r"]),
    ]
    lines = spark.createDataFrame([(path, line) for path, _, held in files for line in held], "path string, line string")
    objects = spark.createDataFrame([(path, 1, at) for path, at, _ in files], "path string, size_bytes long, modified_at timestamp")
    found = {tuple(p.split("events_")[1].removesuffix(".jsonl") for p in r[:2]) + (r[2],) for r in map(tuple, replayed_files(file_contents(lines), objects).collect())}
    copies = {(f"copy{i:02}", "copy00", 2) for i in range(1, 30)}
    assert found == {("b", "a", 2), ("c", "a", 3), ("f", "e", 1), ("g", "a", 2), ("later_part", "late_whole", 1), *copies}


def test_replays_match_a_comparison_of_all_files(spark, small, scratch):
    t = Tables(spark, small)
    # Copies made up from the table: every third file lands again two days later, half of them with only some of their lines.
    again = F.regexp_replace("path", r"/([^/]+)$", "/events_again_$1l").alias("path")
    third, part = F.pmod(F.hash("path"), F.lit(3)) == 0, (F.pmod(F.hash("path"), F.lit(2)) == 0) | (F.pmod(F.hash("line"), F.lit(2)) == 0)
    lines = t.raw_lines.unionByName(t.raw_lines.filter(third & part).select(again, "line"))
    copies = t.lake_objects.filter(third).select(again, "size_bytes", (F.col("modified_at") + F.expr("INTERVAL 2 DAYS")).alias("modified_at"))
    lines, copies = (df.withColumn("path", F.regexp_replace("path", "(jsonl|txt)l$", "$1")) for df in (lines, copies))
    objects = t.lake_objects.unionByName(copies)
    held, by_day, want = defaultdict(set), defaultdict(list), set()
    for path, line in classify_raw_lines(convertible_lines(lines)).filter("NOT blank AND NOT corrupt").select("path", "line").collect():
        held[path].add(line.removeprefix("\ufeff").removesuffix("\r"))
    for path, _ in sorted(objects.select("path", "modified_at").collect(), key=lambda r: (r[1], r[0])):
        if path in held:
            by_day[tuple(path.split("/")[3:6])].append(path)
    for files in by_day.values():
        for i, path in enumerate(files):
            original = next((f for f in files[:i] if held[path] <= held[f]), None)
            if original:
                want.add((path, original, len(held[path])))
    file_contents(lines).write.parquet(f"{scratch}/contents")
    contents = spark.read.parquet(f"{scratch}/contents")
    found = {tuple(r) for r in replayed_files(contents, objects).collect()}
    assert found == want and want
    assert replayed_files(contents.filter(~F.col("path").isin([r[0] for r in found])), objects).count() == 0


def test_retired_files_leave_the_raw_zone(spark, small):
    assert jobs.retire_replayed_files(spark, small).columns == ["path", "original_path", "events"]


def test_violations_name_the_broken_fields(spark):
    good = {"event_id": "0A" * 4 + "-aaaa-bbbb-cccc-" + "0" * 12, "event_type": "purchase", "user_id": "user_1", "timestamp": "2025-05-01T10:00:00", "device": "mobile", "location": "UK", "amount": 1.5}
    cases = [
        ({}, []), ({"amount": 7}, []), ({"more": [1]}, []), ({"event_type": "click", "amount": None}, []), ({"event_type": "click"}, ["amount"]),
        ({"amount": "1.5"}, ["amount"]), ({"amount": None}, ["amount"]), ({"event_type": "Purchase"}, ["event_type", "amount"]), ({"user_id": 5, "location": 5}, ["user_id", "location"]),
        ({"location": "　"}, ["location"]), ({"location": None, "device": "mobile "}, ["device", "location"]), ({"timestamp": 20250501, "event_id": "x"}, ["event_id", "timestamp"]),
    ]
    lines = [(DAY_DIR + "1/events_a.jsonl", json.dumps(good | change)) for change, _ in cases] + [("p", "[1]"), ("p", " ")]
    found = {r["line"]: r["violations"] for r in check_events(spark.createDataFrame(lines, "path string, line string")).collect()}
    assert found == {line: broken for (_, line), (_, broken) in zip(lines, cases)}


def test_quarantine_and_valid_events_make_up_all_lines(spark, small):
    t = Tables(spark, small)
    quarantine = jobs.validate_events(spark, small)
    checked = check_events(t.raw_lines_convertible())
    assert Counter(map(str, quarantine.collect())) == Counter(map(str, checked.filter("size(violations) > 0").collect()))
    assert 0 < quarantine.count() < checked.count()


def test_every_topic_event_is_in_one_place_and_lost_ones_return(spark, small):
    t = Tables(spark, small)
    assert all(r["events"] == r["landed"] + r["dead_lettered"] + r["lost"] for r in jobs.topic_lake_audit(spark, small).collect())
    # Half of the raw files are left out, so that events are lost; landing them again must leave none.
    raw = t.raw_events().filter(F.pmod(F.hash("path"), F.lit(2)) == 0)
    landing = lake_audit.landing_events(t.topic_records)
    located = lake_audit.locate_events(landing, raw, t.dlq_records)
    lost = located.filter("place = 'lost'").select("event_id", F.lit(False).alias("corrupt"))
    assert lost.count() == lost.distinct().count() > 0
    restored = raw.select("event_id", "corrupt").unionByName(lost)
    assert lake_audit.locate_events(landing, restored, t.dlq_records).filter("place = 'lost'").count() == 0
