"""Decoding topic records into event payloads, and deciding what lands.

All tests run as JVM expressions in one narrow projection: no shuffle and no
Python. A record is rejected, in this order, as ``empty`` (null value),
``invalid_utf8``, ``invalid_json`` (not exactly one standard JSON value) or
``not_object``. A decoded record lands in the raw zone when its payload's
``timestamp`` text starts with a valid ``yyyy-MM-dd``; otherwise it is
rejected as ``bad_timestamp``, and the rest of its batch still lands.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.jsontext import event_fields, json_reject_reason
from eventlake.functions.text import on_one_line, strip_ws
from eventlake.functions.timeparse import date_parts, date_prefix, parse_event_time

RECORD_ID = ["topic", "partition", "offset"]


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that are computed once for each row, however many filters and columns use them later.

    The optimizer copies an expression into every place that uses it, but never out of a generator. It also moves no filter on
    such a column below a repartitioning, where few tasks might have to do the work.
    """
    return df.select("*", F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))


def with_decoded(records: DataFrame) -> DataFrame:
    """Add ``payload`` (decoded text, or null) and ``reject_reason`` to topic records."""
    text = F.col("value").cast("string")
    reason = (
        F.when(F.col("value").isNull(), F.lit("empty"))
        .when(~F.is_valid_utf8(text), F.lit("invalid_utf8"))
        .otherwise(json_reject_reason(text))
    )
    return computed_once(records, reject_reason=reason).withColumn(
        "payload", F.when(F.col("reject_reason").isNull(), text)
    )


def decode_records(records: DataFrame) -> DataFrame:
    """One row per record: ``topic, partition, offset, payload, reject_reason``."""
    return with_decoded(records).select(*RECORD_ID, "payload", "reject_reason")


def split_undecodable(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records with payload, rejects with topic, partition, offset and reason)."""
    decoded = with_decoded(records)
    accepted = decoded.filter(F.col("reject_reason").isNull())
    rejects = decoded.filter(F.col("reject_reason").isNotNull()).select(*RECORD_ID, "reject_reason")
    return accepted, rejects


def with_date_partitions(decoded: DataFrame, payload: str = "payload") -> DataFrame:
    """Add zero-padded ``year``, ``month``, ``day`` from the payload's own timestamp text.

    No zone conversion: ``2026-04-14T23:30:00-05:00`` stays on the 14th.
    """
    # A number is never a date, so numbers need not be kept as written here.
    timed = computed_once(decoded, __time=F.from_json(F.col(payload), "timestamp string").getField("timestamp"))
    dated = computed_once(timed, __date=date_prefix(F.col("__time")))
    year, month, day = date_parts(F.col("__date"))
    return dated.withColumns({"year": year, "month": month, "day": day}).drop("__time", "__date")


def timed_events(records: DataFrame) -> DataFrame:
    """Decodable records with a usable event time, with ``event_time`` and the payload's stripped ``event_type`` added."""
    decoded = with_decoded(records).filter(F.col("reject_reason").isNull())
    parsed = computed_once(decoded, __event=event_fields(F.col("payload")))
    timed = computed_once(
        parsed,
        event_time=parse_event_time(F.col("__event.timestamp")),
        event_type=strip_ws(F.col("__event.event_type")),
    )
    return timed.drop("__event").filter(F.col("event_time").isNotNull())


def with_landing_decision(records: DataFrame) -> DataFrame:
    """Decode, date and classify: ``reason`` is null for records that land.

    Landed payloads have raw line breaks replaced by spaces, so one event is
    one line in the raw zone.
    """
    decoded = with_date_partitions(with_decoded(records))
    reason = F.coalesce(
        F.col("reject_reason"), F.when(F.col("year").isNull(), F.lit("bad_timestamp"))
    )
    return decoded.withColumn("reason", reason).withColumn(
        "payload",
        F.when(F.col("reason").isNull(), on_one_line(F.col("payload"))),
    )


def reject_summary(records: DataFrame) -> DataFrame:
    """Rejected records per broker day (UTC) and reason, decode failures and bad dates alike."""
    return (
        with_landing_decision(records)
        .filter(F.col("reason").isNotNull())
        .groupBy(F.to_date("timestamp").alias("broker_date"), "reason")
        .agg(F.count(F.lit(1)).alias("records"))
    )
