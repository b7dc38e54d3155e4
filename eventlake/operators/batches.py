"""Batching, keyed partitioning and wire encoding of events.

* :func:`assign_batches` cuts each topic partition, in offset order, into
  consumer batches of N decodable records.
* :func:`partition_by_key` routes keyed records the way a keyed producer does
  and numbers them within each target partition.
* :func:`encode_records` turns cleaned events into keyed wire records.

Ranks within a topic partition use :mod:`eventlake.operators.ordering`, so a
partition that holds a large share of the topic is still ranked by many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.murmur2 import kafka_partition
from eventlake.functions.paths import raw_key
from eventlake.operators.decode import RECORD_ID, with_date_partitions, with_decoded
from eventlake.operators.ordering import blocked_positions

CONSUMER_BATCH = 1000
PRODUCER_BATCH = 100
OFFSET_BLOCK = 1 << 16
HOUR_MICROS = 3_600_000_000
EVENT_TIME_TEXT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def stable_uuid(*parts: Column) -> Column:
    """A UUID-shaped id from an md5 of the parts: the same inputs give the same id on every run."""
    h = F.md5(F.concat_ws(":", *[p.cast("string") for p in parts]))
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.substring(h, 13, 4),
        F.substring(h, 17, 4),
        F.substring(h, 21, 12),
    )


def assign_batches(records: DataFrame, size: int = CONSUMER_BATCH, keep_payload: bool = False) -> DataFrame:
    """``topic, partition, offset, batch_no`` for decodable records, batches of ``size`` in offset order."""
    decoded = with_decoded(records).filter(F.col("reject_reason").isNull())
    cols = [*RECORD_ID, "payload"] if keep_payload else list(RECORD_ID)
    ranked = blocked_positions(
        decoded.select(*cols),
        ["topic", "partition"],
        F.floor(F.col("offset") / OFFSET_BLOCK),
        ["offset"],
        out="rank",
    )
    return ranked.withColumn("batch_no", F.floor(F.col("rank") / size).cast("bigint")).drop("rank")


def with_raw_key(records: DataFrame, size: int = CONSUMER_BATCH) -> DataFrame:
    """Logical raw-zone key of each landed record, from its day and write batch."""
    batched = assign_batches(records, size, keep_payload=True)
    dated = with_date_partitions(batched).filter(F.col("year").isNotNull())
    with_id = dated.withColumn("batch_id", stable_uuid(F.col("topic"), F.col("partition"), F.col("batch_no")))
    return with_id.select(
        *RECORD_ID,
        "year",
        "month",
        "day",
        "batch_id",
        raw_key(F.col("year"), F.col("month"), F.col("day"), F.col("batch_id")).alias("raw_key"),
    )


def partition_by_key(records: DataFrame, partitions: int = 12) -> DataFrame:
    """``new_partition`` by keyed-producer murmur2 and ``new_offset`` in (timestamp, partition, offset) order.

    Records with a null key get null for both.
    """
    routed = kafka_partition(records.select(*RECORD_ID, "key", "timestamp"), "key", partitions, "new_partition")
    keyed = routed.filter(F.col("key").isNotNull())
    numbered = blocked_positions(
        keyed,
        ["new_partition"],
        F.floor(F.unix_micros(F.col("timestamp")) / HOUR_MICROS),
        ["timestamp", "partition", "offset"],
        out="new_offset",
    )
    unkeyed = routed.filter(F.col("key").isNull()).withColumn("new_offset", F.lit(None).cast("bigint"))
    cols = [*RECORD_ID, "new_partition", "new_offset"]
    return numbered.select(*cols).unionByName(unkeyed.select(*cols))


def choose_partitions(records: DataFrame, partitions: int, order: Sequence[str]) -> DataFrame:
    """Add ``new_partition``, the one a keyed producer picks among ``partitions``.

    Records without a key are spread over all partitions by a hash of ``order``, so that reruns agree.
    """
    spread = F.pmod(F.xxhash64(*order), F.lit(partitions)).cast("int")
    routed = kafka_partition(records, "key", partitions, "new_partition")
    return routed.withColumn("new_partition", F.coalesce("new_partition", spread))


def number_records(routed: DataFrame, time: str, order: Sequence[str]) -> DataFrame:
    """Give records of :func:`choose_partitions` their ``partition`` and their ``offset`` there, by ``time`` and then ``order``.

    Those without a time come first. ``routed`` is read twice, so pass a stored table if it is costly.
    """
    hour = F.floor(F.unix_micros(F.col(time).cast("timestamp")) / HOUR_MICROS)
    numbered = blocked_positions(routed, ["new_partition"], F.coalesce(hour, F.lit(-(1 << 62))), [time, *order], "new_offset")
    return numbered.drop("partition", "offset").withColumnsRenamed({"new_partition": "partition", "new_offset": "offset"})


def route_records(records: DataFrame, partitions: int, time: str, order: Sequence[str]) -> DataFrame:
    """Every record with the ``partition`` a keyed producer picks and its ``offset`` there, by ``time`` and then ``order``."""
    return number_records(choose_partitions(records, partitions, order), time, order)


def encode_records(events: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Keyed wire records: key = user id bytes, value = the seven fields as JSON with explicit nulls. ``keep`` names further columns."""
    body = F.struct(
        F.col("event_id"),
        F.col("event_type"),
        F.col("user_id"),
        F.date_format(F.col("event_timestamp"), EVENT_TIME_TEXT).alias("timestamp"),
        F.col("device"),
        F.col("location"),
        F.col("amount"),
    )
    return events.select(
        "event_id",
        F.col("user_id").cast("binary").alias("key"),
        F.to_json(body, {"ignoreNullFields": "false"}).cast("binary").alias("value"),
        *keep,
    )
