"""Operators against brute-force statements of their definitions, on small rows built here and on sf0.01."""

import json
import statistics
from datetime import datetime, timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlake.operators import batches, decode, load_test, offsets, topic_audit
from eventlake.operators.ordering import blocked_positions, blocked_previous
from eventlake.plans.common import Tables


def exclusive_quantiles(values):
    if not values:
        return [0.0, 0.0, 0.0]
    if len(values) == 1:
        return [values[0]] * 3
    out = []
    for i, q in ((1, 2), (19, 20), (99, 100)):
        out.append(statistics.quantiles(values, n=q, method="exclusive")[i - 1])
    return out


def test_exclusive_percentiles_small_groups(spark):
    rows = [(1, "producer", float(v)) for v in (10, 20, 30, 40, 50)]
    rows += [(2, "producer", 7.5)]
    rows += [(3, "consumer", float(v)) for v in (5, 5, 1, -2, 9, 9, 9, 3)]
    df = spark.createDataFrame(rows, "run_id int, role string, latency_ms double")
    got = {(r.run_id, r.role): (r.samples, [r.p50, r.p95, r.p99])
           for r in load_test.exact_percentiles(df, ["run_id", "role"], "latency_ms").collect()}
    assert got[(1, "producer")][1] == [30.0, 57.0, 59.4]
    assert got[(2, "producer")] == (1, [7.5, 7.5, 7.5])
    values = sorted([5, 5, 1, -2, 9, 9, 9, 3])
    assert got[(3, "consumer")][1] == exclusive_quantiles(values)


def test_exclusive_percentiles_large_group(spark):
    n = 60_000
    df = spark.range(n).select(
        F.lit(1).alias("run_id"), F.lit("producer").alias("role"),
        ((F.col("id") * 7919) % 100_003 / F.lit(7.0)).alias("latency_ms"),
    )
    values = sorted(r[0] for r in df.select("latency_ms").collect())
    got = load_test.exact_percentiles(df, ["run_id", "role"], "latency_ms").first()
    expected = exclusive_quantiles(values)
    assert [got.p50, got.p95, got.p99] == [pytest_approx(x) for x in expected]


def pytest_approx(x):
    import pytest

    return pytest.approx(x, rel=1e-12, abs=1e-9)


def test_latency_percentiles_sf(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.run_id, r.role): [r.p50, r.p95, r.p99] for r in load_test.latency_percentiles(t.load_samples, t.load_runs).collect()}
    samples = t.load_samples.distinct().filter("ok and latency_ms is not null").select("run_id", "role", "latency_ms").collect()
    groups = {}
    for r in samples:
        groups.setdefault((r.run_id, r.role), []).append(r.latency_ms)
    for key, vals in groups.items():
        assert got[key] == [pytest_approx(x) for x in exclusive_quantiles(sorted(vals))]


def test_blocked_positions_equal_row_number(spark):
    df = spark.range(5000).select(
        (F.col("id") % 3).alias("g"), ((F.col("id") * 37) % 5000 * 10 + F.col("id") % 7).alias("o")
    )
    got = blocked_positions(df, ["g"], F.floor(F.col("o") / 97), ["o"], "pos")
    want = df.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("o")) - 1)
    assert sorted(got.collect()) == sorted(want.collect())
    prev = blocked_previous(df, ["g"], F.floor(F.col("o") / 97), "o", "p")
    want_prev = df.withColumn("p", F.lag("o").over(Window.partitionBy("g").orderBy("o")))
    assert sorted(prev.collect()) == sorted(want_prev.collect())


def test_decode_matches_python(spark, sf001):
    records = Tables(spark, sf001).topic_records
    got = {(r.partition, r.offset): r.reject_reason for r in decode.decode_records(records).collect()}
    for r in records.select("partition", "offset", "value").collect():
        if r.value is None:
            want = "empty"
        else:
            try:
                text = bytes(r.value).decode("utf-8")
            except UnicodeDecodeError:
                want = "invalid_utf8"
            else:
                try:
                    v = json.loads(text, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
                    want = None if isinstance(v, dict) else "not_object"
                except ValueError:
                    want = "invalid_json"
        assert got[(r.partition, r.offset)] == want


def test_heavy_hitters_are_exact_heavy_keys(spark, sf001):
    records = Tables(spark, sf001).topic_records
    total = records.count()
    exact = {bytes(r.key).decode(): r["count"] for r in records.groupBy("key").count().collect() if r.key is not None}
    want = {k: n for k, n in exact.items() if n / total >= 0.01}
    got = {r.key: r.records for r in topic_audit.heavy_hitter_keys(records).collect()}
    assert got == want


def test_lag_at_commits_brute_force(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.group_id, r.partition, r.committed_at, r.committed_offset): r.backlog
           for r in offsets.lag_at_commits(t.topic_records, t.offset_commits, block=64).collect()}
    recs = t.topic_records.select("partition", "offset", "timestamp").collect()
    for key, backlog in got.items():
        _, p, at, off = key
        assert backlog == sum(1 for r in recs if r.partition == p and r.offset >= off and r.timestamp <= at)


def test_clean_edge_cases(spark):
    from eventlake.operators.clean import clean_events, read_raw_events

    # made-up raw lines for the test, one per cleaning rule
    lines = [
        '{"event_id":"  ","event_type":" purchase\\t","timestamp":"2026-04-14T23:30:00-05:00","amount":"12.5"}',
        '{"event_id":"b","event_type":"PURCHASE","timestamp":"2025-02-30T00:00:00","amount":12.5}',
        '{"event_id":"c","event_type":"click","timestamp":null}',
        '{"event_id":"d","event_type":"purchase","timestamp":"2025-05-01","amount":"abc"}',
        '{"event_id":"d","event_type":"purchase","timestamp":"2025-05-01","amount":"abc"}',
        "﻿{\"event_id\":\"e\",\"event_type\":\"login\",\"timestamp\":\"2025-05-01T10:00\"}\r",
        "null",
        "   ",
    ]
    df = spark.createDataFrame([("data/raw/events/year=2026/month=04/day=14/events_x.jsonl", l) for l in lines], "path string, line string")
    raw = read_raw_events(df)
    assert raw.filter("corrupt").count() == 1
    rows = {(r.event_id, r.event_type): r for r in clean_events(raw).collect()}
    assert len(clean_events(raw).collect()) == 5
    assert rows[("", "purchase")].amount == 12.5
    assert rows[("", "purchase")].event_timestamp == datetime(2026, 4, 14, 23, 30)
    assert rows[("b", "PURCHASE")].amount is None and rows[("b", "PURCHASE")].event_timestamp is None
    assert rows[("d", "purchase")].amount is None
    assert rows[("e", "login")].year == "2026"


def test_each_raw_line_is_parsed_once(spark, sf001):
    plan = Tables(spark, sf001).clean_events()._jdf.queryExecution().executedPlan().toString()
    assert plan.count("from_json") == 1 and "Join" not in plan


def test_routing_keeps_records_without_key_or_time(spark):
    start = datetime(2024, 1, 1)
    rows = [(i, None if i % 5 == 0 else bytearray(b"user%d" % (i % 7)), None if i % 11 == 0 else start + timedelta(minutes=37 * (i * 13 % 100))) for i in range(100)]
    records = spark.createDataFrame(rows, "id int, key binary, time timestamp")
    routed = batches.route_records(records, 4, "time", ["id"]).collect()
    assert sorted(r.id for r in routed) == list(range(100))
    for partition in range(4):
        own = sorted((r for r in routed if r.partition == partition), key=lambda r: r.offset)
        assert [r.offset for r in own] == list(range(len(own)))
        assert [r.id for r in own] == [r.id for r in sorted(own, key=lambda r: (r.time or datetime.min, r.id))]
    assert len({r.partition for r in routed if r.key is None}) > 1
    assert len({(bytes(r.key), r.partition) for r in routed if r.key}) == 7


def test_run_verdicts_and_heavy_ties(spark):
    runs = spark.createDataFrame([(1, "good", 10.0, 100), (2, "poor", 10.0, 100), (3, "idle", 10.0, 100)], "run_id int, label string, duration_s double, target_eps int")
    rows = [(1, "producer", 0, i, True, 5.0) for i in range(1000)] + [(1, "consumer", 0, i, True, 7.0) for i in range(990)]
    rows += [(2, "producer", 0, i, i % 50 > 0, 250.0 if i % 50 else None) for i in range(500)]
    samples = spark.createDataFrame(rows + rows[:100], "run_id int, role string, worker_id int, seq int, ok boolean, latency_ms double")
    report = {r.run_id: r for r in load_test.load_test_report(samples, runs).collect()}
    verdicts = lambda r: (r.throughput_verdict, r.latency_verdict, r.reliability_verdict)
    assert verdicts(report[1]) == ("met", "acceptable", "excellent") and (report[1].producer_p99, report[1].consumer_p50) == (5.0, 7.0)
    assert (report[1].producer_eps, report[1].consumer_eps, report[1].data_loss) == (100.0, 99.0, 10)
    assert verdicts(report[2]) == ("not met", "high", "poor") and report[2].data_loss == 490
    assert verdicts(report[3]) == ("not met", "acceptable", "poor") and report[3].producer_eps == 0
