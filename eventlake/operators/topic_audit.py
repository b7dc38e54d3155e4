"""Audits of the event topic: duplicates, lateness, offset gaps, skew, heavy keys."""

from __future__ import annotations


from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.functions.jsontext import EVENT_FIELDS, event_fields, field_types
from eventlake.operators.batches import OFFSET_BLOCK
from eventlake.operators.decode import RECORD_ID, timed_events, with_decoded
from eventlake.operators.ordering import blocked_previous, blocked_running_max

MINUTE_US = 60_000_000
HOUR_US = 60 * MINUTE_US
DAY_US = 24 * HOUR_US


def duplicate_deliveries(records: DataFrame) -> DataFrame:
    """Events (by payload ``event_id`` text) delivered in more than one record.

    Distinct payloads are counted through a two-level aggregation on an md5 of
    the payload, so each level combines map-side and only one short digest per
    (event, payload) crosses the shuffle.
    """
    decoded = with_decoded(records).filter(F.col("reject_reason").isNull())
    ids = decoded.select(
        event_fields(F.col("payload")).getField("event_id").alias("event_id"),
        F.md5(F.col("payload")).alias("digest"),
        "timestamp",
    ).filter(F.col("event_id").isNotNull())
    per_payload = ids.groupBy("event_id", "digest").agg(
        F.count(F.lit(1)).alias("n"), F.min("timestamp").alias("lo"), F.max("timestamp").alias("hi")
    )
    return (
        per_payload.groupBy("event_id")
        .agg(
            F.sum("n").alias("copies"),
            F.count(F.lit(1)).alias("distinct_payloads"),
            F.min("lo").alias("first_seen"),
            F.max("hi").alias("last_seen"),
        )
        .filter(F.col("copies") > 1)
        .select(
            "event_id",
            F.col("copies").cast("bigint"),
            F.col("distinct_payloads").cast("bigint"),
            "first_seen",
            "last_seen",
        )
    )


def event_lateness(records: DataFrame) -> DataFrame:
    """Records per event date and delay bucket (broker time minus event time, UTC)."""
    timed = timed_events(records)
    delay = F.unix_micros(F.col("timestamp")) - F.unix_micros(F.col("event_time").cast("timestamp"))
    bucket = (
        F.when(delay < 0, F.lit("ahead"))
        .when(delay < MINUTE_US, F.lit("under_1m"))
        .when(delay < HOUR_US, F.lit("under_1h"))
        .when(delay < DAY_US, F.lit("under_1d"))
        .otherwise(F.lit("late_1d_plus"))
    )
    return timed.groupBy(F.to_date("event_time").alias("event_date"), bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("records")
    )


def offset_gap_audit(records: DataFrame) -> DataFrame:
    """Per topic partition: record count, offset range, missing positions and the largest gap."""
    offsets = records.select("topic", "partition", "offset")
    with_prev = blocked_previous(
        offsets, ["topic", "partition"], F.floor(F.col("offset") / OFFSET_BLOCK), "offset", "prev_offset"
    )
    return (
        with_prev.groupBy("topic", "partition")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.max(F.col("offset") - F.col("prev_offset") - 1).alias("gap"),
        )
        .select(
            "topic",
            "partition",
            "records",
            "first_offset",
            "last_offset",
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("records")).alias("missing"),
            F.coalesce(F.col("gap"), F.lit(0)).cast("bigint").alias("largest_gap"),
        )
    )


def partition_skew(records: DataFrame) -> DataFrame:
    """Records, share, distinct keys and the dominant key of each topic partition.

    Ties for the dominant key go to the smallest key bytes, found with a
    map-side-combinable ``min`` over (-count, key).
    """
    per_key = records.groupBy("partition", "key").agg(F.count(F.lit(1)).alias("n"))
    per_part = per_key.groupBy("partition").agg(
        F.sum("n").alias("records"),
        F.count("key").alias("distinct_keys"),
        F.min(F.when(F.col("key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("key")))).alias("top"),
    )
    # One row per topic partition: the grand total is a window over a tiny table.
    everything = Window.partitionBy()
    return per_part.select(
        "partition",
        F.col("records").cast("bigint"),
        (F.col("records") / F.sum("records").over(everything)).alias("share"),
        F.col("distinct_keys").cast("bigint"),
        F.col("top.key").cast("string").alias("top_key"),
        F.coalesce(-F.col("top.neg"), F.lit(0)).cast("bigint").alias("top_key_records"),
    )


def heavy_hitter_keys(records: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys carrying at least ``share`` of all records, with exact counts. Null keys count toward the total only.

    Each task counts its own keys before the shuffle, so a heavy key costs one row a task.
    """
    total = records.agg(F.count(F.lit(1))).scalar()
    counts = records.filter(F.col("key").isNotNull()).groupBy("key").agg(F.count(F.lit(1)).alias("records"))
    shares = counts.select(F.col("key").cast("string").alias("key"), "records", (F.col("records") / total).alias("share"))
    return shares.filter(F.col("share") >= share)


def payload_field_inventory(records: DataFrame) -> DataFrame:
    """Fields that decodable payloads carry, by JSON type, with how many payloads have them and when they were first and last seen."""
    decoded = with_decoded(records).where(F.col("reject_reason").isNull())
    fields = decoded.select("timestamp", F.explode(field_types(F.col("payload"))).alias("f")).select("timestamp", "f.*")
    return fields.groupBy("field", "json_type").agg(
        F.count("*").alias("records"), F.min("timestamp").alias("first_seen"), F.max("timestamp").alias("last_seen")
    ).select("field", "json_type", F.col("field").isin(*EVENT_FIELDS).alias("documented"), "records", "first_seen", "last_seen")


def key_order_audit(records: DataFrame) -> DataFrame:
    """Per record key: how many partitions its events lie in, and how many arrive after a later event of the same partition.

    Only decodable records with a key and a usable event time count. ``max_step_back_s`` is the longest step back in time.
    """
    events = timed_events(records.filter(F.col("key").isNotNull()))
    timed = events.select("key", *RECORD_ID, F.unix_micros(F.col("event_time").cast("timestamp")).alias("micros"))
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    placed = blocked_running_max(timed, ["key", "topic", "partition"], block, "offset", "micros", "latest")
    back = F.when(F.col("latest") > F.col("micros"), F.col("latest") - F.col("micros"))
    per_partition = placed.groupBy("key", "topic", "partition").agg(
        F.count(F.lit(1)).alias("n"), F.count(back).alias("late"), F.max(back).alias("back")
    )
    return per_partition.groupBy("key").agg(
        F.sum("n").alias("records"),
        F.count(F.lit(1)).alias("partitions"),
        F.sum("late").alias("out_of_order"),
        (F.coalesce(F.max("back"), F.lit(0)) / 1_000_000).alias("max_step_back_s"),
    )
