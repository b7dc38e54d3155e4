"""Query plans over the lake listing and the raw zone, and analytics over cleaned events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.text import strip_ws
from eventlake.operators import analytics, batches, clean, lake, raw_audit
from eventlake.plans.common import Tables
from eventlake.session import new_work_dir

_TEXT_COLUMNS = ["path", "year", "month", "day", "event_id", "event_type", "user_id", "timestamp", "device", "location", "amount"]


def list_lake_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.list_lake_files(Tables(spark, tables_dir).lake_objects)


def with_processed_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.with_processed_key(Tables(spark, tables_dir).lake_objects)


def select_convertible(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.select_convertible(Tables(spark, tables_dir).lake_objects)


def pending_partitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.pending_partitions(Tables(spark, tables_dir).lake_objects)


def late_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.late_raw_files(Tables(spark, tables_dir).lake_objects)


def small_file_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lake.small_file_report(Tables(spark, tables_dir).lake_objects)


def read_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).raw_events()


def cast_event_types(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.cast_event_types(Tables(spark, tables_dir).raw_events()).select(*_TEXT_COLUMNS)


def drop_incomplete(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.drop_incomplete(Tables(spark, tables_dir).raw_events()).select(*_TEXT_COLUMNS)


def strip_strings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.strip_strings(Tables(spark, tables_dir).raw_events()).select(*_TEXT_COLUMNS)


def parse_event_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean.parse_event_time(Tables(spark, tables_dir).raw_events())


def mask_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amount cast and masked on the stripped type; the other text fields stay as read."""
    staged = clean.cast_event_types(Tables(spark, tables_dir).raw_events())
    staged = staged.withColumn("event_type", strip_ws(F.col("event_type")))
    return clean.mask_amount(staged).select(*_TEXT_COLUMNS)


def clean_raw_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return Tables(spark, tables_dir).clean_events().drop("path")


def quarantine_corrupt_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Corrupt lines written to their own table and read back."""
    corrupt = raw_audit.quarantine_corrupt_lines(Tables(spark, tables_dir).raw_lines_convertible())
    out = new_work_dir(spark, "quarantine")
    corrupt.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


def partition_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_audit.partition_counts(Tables(spark, tables_dir).raw_events())


def raw_zone_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return raw_audit.raw_zone_reconciliation(Tables(spark, tables_dir).raw_lines_convertible())


def dedupe_processed_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.dedupe_processed_events(Tables(spark, tables_dir).clean_events().drop("path"))


def event_type_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.event_type_vocabulary(Tables(spark, tables_dir).clean_events())


def daily_type_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.daily_type_summary(Tables(spark, tables_dir).clean_events())


def revenue_by_location_device(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.revenue_by_location_device(Tables(spark, tables_dir).clean_events())


def user_daily_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_daily_activity(Tables(spark, tables_dir).clean_events())


def top_users_by_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_users_by_revenue(Tables(spark, tables_dir).clean_events(), 10)


def purchase_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.purchase_funnel(Tables(spark, tables_dir).clean_events())


def user_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_sessions(Tables(spark, tables_dir).clean_events())


def approx_distinct_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.approx_distinct_users(Tables(spark, tables_dir).clean_events())


def encode_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batches.encode_records(Tables(spark, tables_dir).clean_events())


def daily_type_summary_entry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship slice: events and purchase revenue per raw-zone day and type, ordered."""
    return daily_type_summary(spark, tables_dir).orderBy("year", "month", "day", F.col("event_type").asc_nulls_first())


def user_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_retention(Tables(spark, tables_dir).clean_events())


def cross_device_purchases(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.cross_device_purchases(Tables(spark, tables_dir).clean_events())
