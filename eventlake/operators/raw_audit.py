"""Audits of the raw zone: corrupt lines, per-batch counts, and a per-day line account."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.jsontext import is_single_json_value, without_bom_and_cr
from eventlake.functions.paths import batch_id_from_path
from eventlake.functions.timeparse import parse_event_time
from eventlake.operators.clean import classify_raw_lines

DAY = ["year", "month", "day"]


def quarantine_corrupt_lines(lines: DataFrame) -> DataFrame:
    """Non-blank lines that are not JSON objects: path, the line as stored, and the reason."""
    corrupt = classify_raw_lines(lines).filter(F.col("corrupt"))
    text = without_bom_and_cr(F.col("line"))
    reason = F.when(is_single_json_value(text), F.lit("not_object")).otherwise(F.lit("invalid_json"))
    return corrupt.select("path", "line", reason.alias("reason"))


def partition_counts(raw_events: DataFrame) -> DataFrame:
    """Landed events per write batch and destination day, for files that name their batch."""
    named = raw_events.filter(~F.col("corrupt")).withColumn("batch_id", batch_id_from_path(F.col("path")))
    return named.filter(F.col("batch_id").isNotNull()).groupBy("batch_id", *DAY).agg(
        F.count(F.lit(1)).alias("events")
    )


def raw_zone_reconciliation(lines: DataFrame) -> DataFrame:
    """Every raw line per day: blank, corrupt, dropped as incomplete, or kept; kept rows with no usable time.

    One pass with conditional counts; ``lines = blank + corrupt + incomplete + kept``.
    """
    c = classify_raw_lines(lines)
    good = ~F.col("blank") & ~F.col("corrupt")
    complete = F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & F.col("timestamp").isNotNull()
    kept = good & complete
    return c.groupBy(*DAY).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("blank")).alias("blank"),
        F.count_if(F.col("corrupt")).alias("corrupt"),
        F.count_if(good & ~complete).alias("incomplete"),
        F.count_if(kept).alias("kept"),
        F.count_if(kept & parse_event_time(F.col("timestamp")).isNull()).alias("no_time"),
    )
