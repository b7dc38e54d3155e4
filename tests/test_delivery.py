"""Delivery under failures that the tests cause: ingest writes, producer batches, and what the reports then say."""

import json

import pytest
from pyspark.sql import functions as F
from eventlake.sinks.merge import merge_by_id
from eventlake.sinks.producer import SegmentSender, send_batches
from eventlake.streaming import ingest


def made_up_records(spark, n):
    """Topic records with made-up events of one partition."""
    return spark.range(n).select(
        F.lit(b"user_1").alias("key"), F.format_string('{"event_id": "%d", "timestamp": "2025-05-01T10:00:00"}', "id").cast("binary").alias("value"),
        F.lit("events").alias("topic"), F.lit(0).alias("partition"), F.col("id").alias("offset"), F.lit("2025-05-01").cast("timestamp").alias("timestamp"),
        F.lit(0).alias("timestamp_type"),
    )


def test_later_files_replace_rows_and_reruns_change_nothing(spark):
    rows = "event_id string, amount double, modified_at int, source_path string"
    first = spark.createDataFrame([("a", 1.0, 1, "x"), ("b", 1.0, 1, "x"), ("a", 2.0, 1, "y")], rows)
    later = spark.createDataFrame([("b", None, 2, "z"), ("c", 3.0, 2, "z"), ("a", 9.0, 0, "old")], rows)
    table = merge_by_id(later, merge_by_id(first))
    assert {tuple(r) for r in table.collect()} == {("a", 2.0, 1, "y"), ("b", None, 2, "z"), ("c", 3.0, 2, "z")}
    assert set(merge_by_id(first, merge_by_id(later, table)).collect()) == set(table.collect())
