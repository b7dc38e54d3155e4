"""Query plans that write: compaction, landing, merging, re-driving, mirrored and topic writes.

Each job writes under a fresh folder of the session's shared root and
returns what it wrote, read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import on_one_line
from eventlake.operators import batches, dead_letters, decode, lake_audit, replays, validation
from eventlake.operators.lake import convertible_files
from eventlake.plans.common import Tables
from eventlake.session import new_work_dir
from eventlake.sinks import compaction, erasure, landing, merge, producer, redrive, writers
from eventlake.sources.topic import TOPIC_COLUMNS, TOPIC_SCHEMA, publish_records
from eventlake.streaming.retry import producer_policy


def _compact(spark: SparkSession, tables_dir: str, mode: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, f"compact-{mode}")
    run = compaction.compact_raw_zone(
        spark, t.raw_lines, t.lake_objects, f"{work}/data/processed/events", f"{work}/_ledger", mode
    )
    return run.written


def compact_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compact(spark, tables_dir, compaction.SKIP_EXISTING)


def refresh_raw_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _compact(spark, tables_dir, compaction.REFRESH)


def write_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = Tables(spark, tables_dir).clean_events().drop("path")
    out = new_work_dir(spark, "processed")
    writers.write_processed(events, out)
    return writers.read_processed(spark, out)


def write_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    events = Tables(spark, tables_dir).clean_events().drop("path")
    out = new_work_dir(spark, "jsonl")
    writers.write_jsonl(events, out)
    return writers.read_jsonl(spark, out)


def write_mirrored(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Local mode: a primary copy and a best-effort mirror; one status row per destination with rows read back."""
    events = Tables(spark, tables_dir).clean_events().drop("path")
    work = new_work_dir(spark, "mirrored")
    statuses = writers.write_mirrored(
        events, lambda df, path: df.write.mode("overwrite").parquet(path), f"{work}/primary", f"{work}/mirror"
    )
    rows = []
    for s in statuses:
        count = spark.read.parquet(s.destination).count() if s.ok else 0
        rows.append((s.role, s.destination.rsplit("/", 1)[-1], s.ok, s.error, count))
    return spark.createDataFrame(rows, "role string, destination string, ok boolean, error string, rows bigint")


def merge_events_by_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert every convertible raw file, in modification order, into a table keyed by event id."""
    t = Tables(spark, tables_dir)
    files = convertible_files(t.lake_objects).select(F.col("path"), "modified_at")
    events = t.clean_events().join(files, "path").withColumnRenamed("path", "source_path")
    table = new_work_dir(spark, "events-by-id")
    merge.merge_by_id(events).write.mode("overwrite").parquet(table)
    return spark.read.parquet(table).drop("modified_at")


def _landed_batches(records: DataFrame) -> DataFrame:
    batched = batches.assign_batches(records, batches.CONSUMER_BATCH, keep_payload=True)
    dated = decode.with_date_partitions(batched).filter(F.col("year").isNotNull())
    return dated.select(
        on_one_line(F.col("payload")).alias("payload"),
        "year",
        "month",
        "day",
        batches.stable_uuid(F.col("topic"), F.col("partition"), F.col("batch_no")).alias("batch_id"),
    )


def land_raw(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land decodable, dated records in batches of 1,000 by day and batch; write receipts; read back."""
    landed = _landed_batches(Tables(spark, tables_dir).topic_records)
    root = new_work_dir(spark, "landed")
    landing.land_payloads(landed, f"{root}/data/raw/events")
    written = landing.read_landed(spark, f"{root}/data/raw/events")
    landing.batch_receipts_for(written).write.mode("overwrite").parquet(f"{root}/_receipts")
    return written


def idempotent_landing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every batch twice under the same batch ids; the zone equals a single landing."""
    work = new_work_dir(spark, "landed-twice")
    _landed_batches(Tables(spark, tables_dir).topic_records).write.parquet(f"{work}/batches")
    landed = spark.read.parquet(f"{work}/batches")
    root = f"{work}/data/raw/events"
    landing.land_payloads(landed, root)
    landing.land_payloads(landed, root)
    return landing.read_landed(spark, root)


def redrive_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "redrive")
    run = redrive.redrive_dead_letters(
        spark, t.dlq_records, t.raw_events(), f"{work}/data/raw/events", f"{work}/_handled", run_id=work.rsplit("-", 1)[-1]
    )
    return run.candidates


def write_topic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish all records to a 12-partition topic (file transport), routed by key in order of time, and read it back."""
    records = Tables(spark, tables_dir).topic_records
    out = new_work_dir(spark, "topic")
    publish_records(batches.route_records(records, 12, "timestamp", ["topic", "partition", "offset"]), out)
    return spark.read.parquet(out).select(*TOPIC_COLUMNS)


def produce_events(spark: SparkSession, tables_dir: str, message_limit: int = dead_letters.MESSAGE_LIMIT) -> DataFrame:
    """Encode cleaned raw-zone events keyed by user, route them in order of event time, and send them in batches of 100.

    Each batch is tried three times. One that still fails goes to the dead letters alone. The outcomes of all batches lie
    beside the topic. Returns the published records.
    """
    events = Tables(spark, tables_dir).clean_events()
    wire = batches.encode_records(events, keep=["event_timestamp"])
    order = ["event_id", "value"]
    work = new_work_dir(spark, "produce")
    batches.choose_partitions(wire, 12, order).write.parquet(f"{work}/routed")  # numbering reads it twice
    numbered = batches.number_records(spark.read.parquet(f"{work}/routed"), "event_timestamp", order)
    numbered.select(
        "key",
        "value",
        F.lit("events").alias("topic"),
        "partition",
        "offset",
        F.current_timestamp().alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
        F.floor(F.col("offset") / batches.PRODUCER_BATCH).alias("batch_no"),
    ).write.parquet(f"{work}/outbox")
    records = spark.read.parquet(f"{work}/outbox")
    sender = producer.SegmentSender(f"{work}/topic", message_limit)
    producer.send_batches(records, sender, producer_policy()).write.parquet(f"{work}/outcomes")
    outcomes = spark.read.parquet(f"{work}/outcomes")
    unsent = records.join(outcomes.filter(~F.col("ok")), producer.BATCH, "left_semi").withColumn("payload", F.col("value").cast("string"))
    dead_letters.envelope_messages(dead_letters.producer_dead_letters(unsent), "failed_events").write.parquet(f"{work}/dead_letters")
    sent = spark.read.schema(TOPIC_SCHEMA).parquet(f"{work}/topic")
    return sent.withColumn("batch_no", F.floor(F.col("offset") / batches.PRODUCER_BATCH))


def erase_user_events(spark: SparkSession, tables_dir: str, users: tuple[str, ...] = ("user_1", "1")) -> DataFrame:
    """Erase one user (known by text and by a bare number) from all three zones; returns the raw zone as it is afterwards.

    The reports lie beside the zones: lines erased by file and by day, and lines that could not be checked.
    """
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "erasure")
    erasure.write_raw_zone(t.raw_lines, f"{work}/raw")
    writers.write_processed(t.clean_events().drop("path"), f"{work}/processed")
    found = erasure.erase_raw_lines(spark, f"{work}/raw", users, f"{work}/_raw")
    found.unchecked.write.parquet(f"{work}/unchecked_lines")
    erasure.erase_processed(spark, f"{work}/processed", writers.PROCESSED_SCHEMA, users, f"{work}/_processed")
    erasure.erase_dead_letters(t.dlq_records, users).write.parquet(f"{work}/dead_letters")
    return erasure.read_raw_zone(spark, f"{work}/raw")


def validate_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split raw events into valid ones and a quarantine of those that break the event format; returns the quarantine.

    Both lie under one folder, with the number of violations per field beside them.
    """
    checked = validation.check_events(Tables(spark, tables_dir).raw_lines_convertible())
    work = new_work_dir(spark, "validated")
    checked.withColumn("valid", F.size("violations") == 0).write.partitionBy("valid").parquet(f"{work}/events")
    written = spark.read.schema("path string, line string, violations array<string>, valid boolean").parquet(f"{work}/events")
    quarantine = written.filter(~F.col("valid")).drop("valid")
    validation.violations_per_field(quarantine).write.parquet(f"{work}/violations_per_field")
    return quarantine


def retire_replayed_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Move files that only repeat an earlier file out of the raw zone; returns them with the file that they repeat."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "replays")
    replays.file_contents(t.raw_lines).write.parquet(f"{work}/contents")
    replays.replayed_files(spark.read.parquet(f"{work}/contents"), t.lake_objects).write.parquet(f"{work}/report")
    found = spark.read.parquet(f"{work}/report")
    erasure.write_raw_zone(t.raw_lines.join(found, "path", "left_semi"), f"{work}/retired")
    erasure.write_raw_zone(t.raw_lines.join(found, "path", "left_anti"), f"{work}/raw")
    return found


def topic_lake_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the topic's events by day and place, land the lost ones, and report records without an event id."""
    t = Tables(spark, tables_dir)
    work = new_work_dir(spark, "lake-audit")
    lake_audit.landing_events(t.topic_records).write.parquet(f"{work}/landing")
    landing_events = spark.read.parquet(f"{work}/landing")
    lake_audit.locate_events(landing_events, t.raw_events(), t.dlq_records).write.parquet(f"{work}/located")
    located = spark.read.parquet(f"{work}/located")
    lost = located.filter(F.col("place") == "lost").withColumn("batch_id", F.lit("restored"))
    landing.land_payloads(lost, f"{work}/data/raw/events")
    landing_events.filter(F.col("event_id").isNull()).select(*decode.RECORD_ID).write.parquet(f"{work}/without_event_id")
    return lake_audit.events_per_place(located)
