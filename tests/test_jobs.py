"""Laws of the writing jobs and the streaming ingest."""

from pyspark.sql import functions as F

from eventlake.operators.decode import with_landing_decision
from eventlake.operators.lake import late_raw_files
from eventlake.plans.common import Tables
from eventlake.sinks import compaction, landing, writers
from eventlake.streaming import ingest


def test_compaction_second_run_writes_nothing(spark, sf001, scratch):
    t = Tables(spark, sf001)
    first = compaction.compact_raw_zone(spark, t.raw_lines, t.lake_objects, f"{scratch}/p", f"{scratch}/l")
    assert first.days > 0 and first.written.count() > 0
    second = compaction.compact_raw_zone(spark, t.raw_lines, t.lake_objects, f"{scratch}/p", f"{scratch}/l")
    assert second.days == 0 and second.files == 0 and second.written.count() == 0


def test_refresh_includes_late_days(spark, sf001, scratch):
    t = Tables(spark, sf001)
    skip = compaction.days_to_write(t.lake_objects, None, compaction.SKIP_EXISTING).select("year", "month", "day").distinct()
    refresh = compaction.days_to_write(t.lake_objects, None, compaction.REFRESH).select("year", "month", "day").distinct()
    late = late_raw_files(t.lake_objects)
    assert set(refresh.collect()) == set(skip.collect()) | set(late.select("year", "month", "day").collect())


def test_refresh_picks_up_a_file_that_the_first_run_did_not_list(spark, sf001, scratch):
    t = Tables(spark, sf001)
    pending = compaction.days_to_write(t.lake_objects, None, compaction.SKIP_EXISTING)
    day = pending.groupBy(*compaction.DAY).count().where("count > 1").orderBy(*compaction.DAY).first()
    same_day = " and ".join(f"{c} = '{day[c]}'" for c in compaction.DAY)
    missed = pending.where(same_day).orderBy("path").first().path
    run = lambda objects: compaction.compact_raw_zone(spark, t.raw_lines, objects, f"{scratch}/p", f"{scratch}/l", compaction.REFRESH)
    run(t.lake_objects.where(F.col("path") != missed))
    second = run(t.lake_objects)
    assert second.days == 1 and second.written.where(same_day).count() == second.written.count() > 0
    assert second.written.columns == compaction.PROCESSED_SCHEMA.fieldNames()
    assert run(t.lake_objects).days == 0


def test_refresh_converts_a_changed_file_again(spark, scratch):
    path = "data/raw/events/year=2025/month=05/day=01/events_a.jsonl"
    event = '{"event_id": "%s", "event_type": "click", "timestamp": "2025-05-01"}'  # made up for the test

    def run(ids, changed):
        lines = spark.createDataFrame([(path, event % i) for i in ids], "path string, line string")
        objects = spark.sql(f"select '{path}' as path, 1L as size_bytes, timestamp'{changed}' as modified_at")
        return compaction.compact_raw_zone(spark, lines, objects, f"{scratch}/p", f"{scratch}/l", compaction.REFRESH)

    assert run("a", "2025-05-02").days == 1
    assert run("a", "2025-05-02").days == 0
    assert {r["event_id"] for r in run("ab", "2025-05-03").written.collect()} == {"a", "b"}
    assert run("ab", "2025-05-03").days == 0


def test_landing_twice_equals_once(spark, sf001, scratch):
    records = Tables(spark, sf001).topic_records
    landed = with_landing_decision(records).filter("reason is null").withColumn("batch_id", F.lit("b1"))
    landing.land_payloads(landed, f"{scratch}/once")
    landing.land_payloads(landed, f"{scratch}/twice")
    landing.land_payloads(landed, f"{scratch}/twice")
    once = landing.read_landed(spark, f"{scratch}/once")
    twice = landing.read_landed(spark, f"{scratch}/twice")
    assert sorted(once.collect()) == sorted(twice.collect())
    assert once.count() == landed.count()


def test_write_jsonl_appends_and_skips_empty(spark, sf001, scratch):
    events = Tables(spark, sf001).clean_events().drop("path")
    assert writers.write_jsonl(events.limit(0), f"{scratch}/empty") is False
    writers.write_jsonl(events, f"{scratch}/j")
    writers.write_jsonl(events, f"{scratch}/j")
    back = writers.read_jsonl(spark, f"{scratch}/j")
    assert back.count() == 2 * events.count()
    line = spark.read.text(f"{scratch}/j").first().value
    assert '"amount":null' in line or '"user_id":null' in line or "null" in line


def test_landed_folders_are_listed_by_one_job(spark, scratch):
    days, batches = 5, 33
    landed = spark.range(days * batches).selectExpr(
        "cast(id as string) as payload", "'2025' as year", "'05' as month", f"concat('0', id % {days} + 1) as day", f"concat('b', id div {days}) as batch_id"
    )
    landing.land_payloads(landed, f"{scratch}/zone")
    context = spark.sparkContext
    context.setJobGroup("listing", "listing")
    try:
        zone = landing.read_landed(spark, f"{scratch}/zone")
        jobs = context.statusTracker().getJobIdsForGroup("listing")
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    assert len(jobs) == 1
    assert sorted(zone.select(*landed.columns).collect()) == sorted(landed.collect())
