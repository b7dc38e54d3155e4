"""Operators over the lake's object listing: zones, day keys, convertible files, finished days.

The listing has one row per object, far fewer rows than the events those
objects hold. A day is *finished* once the processed zone holds a ``.parquet``
object under ``data/processed/events/year=Y/month=M/day=D/``; days are
compared as the text written in the paths.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.paths import (
    PROCESSED_PREFIX,
    RAW_PREFIX,
    content_type,
    day_segments,
    is_event_file_name,
    processed_day,
    processed_key,
)

DAY = ["year", "month", "day"]
SMALL_FILE_BYTES = 1024 * 1024


def list_lake_files(objects: DataFrame) -> DataFrame:
    """Objects as a table with zone, key and content type; folder markers dropped."""
    path = F.col("path")
    zone = (
        F.when(path.startswith("data/raw/"), F.lit("raw"))
        .when(path.startswith("data/processed/"), F.lit("processed"))
        .otherwise(F.lit("other"))
    )
    return objects.filter(~path.endswith("/")).select(
        path.alias("key"), zone.alias("zone"), content_type(path).alias("content_type"), "size_bytes", "modified_at"
    )


def with_processed_key(objects: DataFrame) -> DataFrame:
    """Raw ``.jsonl``/``.txt`` keys mapped to their day's processed Parquet key."""
    path = F.col("path")
    raw = objects.filter(path.startswith(RAW_PREFIX) & (path.endswith(".jsonl") | path.endswith(".txt")))
    y, m, d = day_segments(path)
    return raw.select(
        "path", y.alias("year"), m.alias("month"), d.alias("day"), processed_key(y, m, d).alias("processed_key")
    )


def is_convertible(path: Column) -> Column:
    """Is this the path of a raw event file filed under a day?"""
    return path.startswith(RAW_PREFIX) & is_event_file_name(path) & day_segments(path)[0].isNotNull()


def select_convertible(objects: DataFrame) -> DataFrame:
    """Every listed path with ``convertible`` and, when skipped, a ``skip_reason``."""
    path = F.col("path")
    event_file = path.startswith(RAW_PREFIX) & is_event_file_name(path)
    y, m, d = day_segments(path)
    has_day = y.isNotNull()
    convertible = event_file & has_day
    reason = F.when(~event_file, F.lit("not_event_file")).when(~has_day, F.lit("no_partition"))
    return objects.select(
        "path",
        convertible.alias("convertible"),
        reason.alias("skip_reason"),
        F.when(convertible, y).alias("year"),
        F.when(convertible, m).alias("month"),
        F.when(convertible, d).alias("day"),
    )


def convertible_files(objects: DataFrame) -> DataFrame:
    """Convertible raw files with their day, size and modification time."""
    flags = select_convertible(objects).filter("convertible").select("path", *DAY)
    return flags.join(objects.select("path", "size_bytes", "modified_at"), "path")


def finished_days(objects: DataFrame) -> DataFrame:
    """Days with processed Parquet output, and ``processed_at``, its latest modification time."""
    y, m, d = processed_day(F.col("path"))
    return (
        objects.select(y.alias("year"), m.alias("month"), d.alias("day"), "modified_at")
        .filter(F.col("year").isNotNull())
        .groupBy(*DAY)
        .agg(F.max("modified_at").alias("processed_at"))
    )


def pending_partitions(objects: DataFrame, done: DataFrame | None = None) -> DataFrame:
    """Raw days with no processed output yet: their convertible file count and bytes.

    ``done`` adds days finished by earlier runs (a ledger) to those the
    listing shows. Finished days are one row per calendar day, so the anti
    join broadcasts them.
    """
    finished = finished_days(objects).select(*DAY)
    if done is not None:
        finished = finished.unionByName(done.select(*DAY)).distinct()
    return (
        convertible_files(objects)
        .join(F.broadcast(finished), DAY, "left_anti")
        .groupBy(*DAY)
        .agg(F.count(F.lit(1)).alias("files"), F.sum("size_bytes").alias("bytes"))
    )


def late_raw_files(objects: DataFrame) -> DataFrame:
    """Convertible files of finished days modified after that day's output was written."""
    return (
        convertible_files(objects)
        .join(F.broadcast(finished_days(objects)), DAY)
        .filter(F.col("modified_at") > F.col("processed_at"))
        .select("path", *DAY, "modified_at", "processed_at")
    )


def small_file_report(objects: DataFrame, small_bytes: int = SMALL_FILE_BYTES) -> DataFrame:
    """Files, bytes and small files per zone and day folder, to find days needing compaction."""
    path = F.col("path")
    zone = F.when(path.startswith(RAW_PREFIX), F.lit("raw")).when(path.startswith(PROCESSED_PREFIX), F.lit("processed"))
    y, m, d = day_segments(path)
    return (
        objects.filter(F.col("size_bytes") > 0)
        .select(zone.alias("zone"), y.alias("year"), m.alias("month"), d.alias("day"), "size_bytes")
        .filter(F.col("zone").isNotNull() & F.col("year").isNotNull())
        .groupBy("zone", *DAY)
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.sum("size_bytes").alias("total_bytes"),
            F.count(F.when(F.col("size_bytes") < small_bytes, 1)).alias("small_files"),
        )
        .withColumn("avg_bytes", F.col("total_bytes") / F.col("files"))
    )
