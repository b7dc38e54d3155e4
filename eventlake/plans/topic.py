"""Query plans over the event topic, its dead-letter topic and the offset log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.operators import anomalies, batches, dead_letters, decode, offsets, topic_audit
from eventlake.plans.common import Tables
from eventlake.session import new_work_dir


def decode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.decode_records(Tables(spark, tables_dir).topic_records)


def split_undecodable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejects written to their own table and read back."""
    _, rejects = decode.split_undecodable(Tables(spark, tables_dir).topic_records)
    out = new_work_dir(spark, "rejects")
    rejects.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return decode.reject_summary(Tables(spark, tables_dir).topic_records)


def with_date_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    accepted, _ = decode.split_undecodable(Tables(spark, tables_dir).topic_records)
    return decode.with_date_partitions(accepted).select("topic", "partition", "offset", "year", "month", "day")


def assign_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.assign_batches(Tables(spark, tables_dir).topic_records, batches.CONSUMER_BATCH)


def with_raw_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.with_raw_key(Tables(spark, tables_dir).topic_records)


def partition_by_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.partition_by_key(Tables(spark, tables_dir).topic_records, 12)


def duplicate_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.duplicate_deliveries(Tables(spark, tables_dir).topic_records)


def event_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.event_lateness(Tables(spark, tables_dir).topic_records)


def offset_gap_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.offset_gap_audit(Tables(spark, tables_dir).topic_records)


def partition_skew(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.partition_skew(Tables(spark, tables_dir).topic_records)


def heavy_hitter_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.heavy_hitter_keys(Tables(spark, tables_dir).topic_records, 0.01)


def consumer_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return offsets.consumer_lag(t.topic_records, t.offset_commits)


def lag_at_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return offsets.lag_at_commits(t.topic_records, t.offset_commits)


def commit_regressions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return offsets.commit_regressions(Tables(spark, tables_dir).offset_commits)


def event_rate_anomalies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the topic's events by type and hour once, then score the stored counts."""
    counts = f"{new_work_dir(spark, 'event-rates')}/hourly_counts"
    anomalies.hourly_type_counts(Tables(spark, tables_dir).topic_records).write.parquet(counts)
    return anomalies.event_rate_anomalies(spark.read.parquet(counts))


def unpack_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dead_letters.unpack_dead_letters(Tables(spark, tables_dir).dlq_records)


def dlq_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return dead_letters.dlq_reconciliation(t.delivery_attempts, t.dlq_records)


def _write_envelopes(spark: SparkSession, envelopes: DataFrame, events: str, name: str) -> DataFrame:
    """Pack once, publish the envelopes to a file-backed dead-letter topic, and return them."""
    work = new_work_dir(spark, name)
    envelopes.write.parquet(f"{work}/packed")
    packed = spark.read.parquet(f"{work}/packed")
    dead_letters.envelope_messages(packed, events).write.parquet(f"{work}/topic")
    return packed


def consumer_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes for the consumer batches (N = 1,000) that hold a record with no usable date."""
    failed = dead_letters.failed_batches_with_bad_dates(Tables(spark, tables_dir).topic_records, batches.CONSUMER_BATCH)
    envelopes = dead_letters.consumer_dead_letters(failed, "Batch holds an event without a valid date", "lake-ingest")
    return _write_envelopes(spark, envelopes, "events", "consumer-dlq")


def producer_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Envelopes for the producer batches (N = 100) that hold a record with no usable date."""
    failed = dead_letters.failed_batches_with_bad_dates(Tables(spark, tables_dir).topic_records, batches.PRODUCER_BATCH)
    return _write_envelopes(spark, dead_letters.producer_dead_letters(failed), "failed_events", "producer-dlq")


def retention_losses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records that expired after seven days before a consumer group had read them."""
    t = Tables(spark, tables_dir)
    return offsets.retention_losses(t.topic_records, t.offset_commits)


def key_order_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.key_order_audit(Tables(spark, tables_dir).topic_records)


def payload_field_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    return topic_audit.payload_field_inventory(Tables(spark, tables_dir).topic_records)
