"""Query plans over delivery attempts and load-test samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators import delivery, load_test
from eventlake.plans.common import Tables


def consumer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.consumer_metrics(Tables(spark, tables_dir).delivery_attempts)


def producer_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.producer_metrics(Tables(spark, tables_dir).delivery_attempts)


def retry_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.retry_outcomes(Tables(spark, tables_dir).delivery_attempts)


def batch_failure_rate_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.batch_failure_rate_by_hour(Tables(spark, tables_dir).delivery_attempts)


def interval_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    return delivery.interval_throughput(Tables(spark, tables_dir).delivery_attempts)


def batch_receipts(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivery.batch_receipts(t.delivery_attempts, t.raw_lines)


def raw_batch_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return delivery.raw_batch_reconciliation(t.delivery_attempts, t.raw_lines, t.lake_objects)


def worker_throughput(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_test.worker_throughput(t.load_samples, t.load_runs)


def latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_test.latency_percentiles(t.load_samples, t.load_runs)


def approx_latency_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_test.approx_latency_percentiles(Tables(spark, tables_dir).load_samples)


def latency_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_test.latency_histogram(Tables(spark, tables_dir).load_samples)


def delivery_health(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_test.delivery_health(t.load_samples, t.load_runs)


def assess_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_test.assess_run(t.load_samples, t.load_runs)


def load_test_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_test.load_test_report(t.load_samples, t.load_runs)


def end_to_end_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = Tables(spark, tables_dir)
    return load_test.end_to_end_delivery(t.load_samples, t.load_runs)
