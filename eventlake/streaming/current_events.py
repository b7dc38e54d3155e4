"""A processed event table that follows the topic: every event once, from its latest record, however late a repeat comes.

Spark's state store keeps, for each event id, its latest record so far and all days that its records name. A micro-batch
returns the ids it changed, and only the days of those ids are rewritten. The latest record is a maximum over (timestamp,
topic, partition, offset), so the table doesn't depend on how the stream was cut into micro-batches, and reading records
again changes nothing. State grows with the number of different events, so large topics should use the RocksDB state store
(``spark.sql.streaming.stateStore.providerClass``).

Records that can't become an event are set aside by a second stream with the reason, ``incomplete`` ones included.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.jsontext import EVENT_FIELDS, event_fields
from eventlake.operators.clean import DAY, REQUIRED, clean_events
from eventlake.operators.decode import RECORD_ID, with_landing_decision
from eventlake.session import settings, state_settings
from eventlake.sinks.partitions import read_partitions, replace_partitions
from eventlake.sinks.writers import PROCESSED_SCHEMA

ORDER = ["timestamp", *RECORD_ID]

#: Partitions of the state, which has a row for each event: enough for the cores of a cluster.
STATE_PARTITIONS = 48


def _with_fields(records: DataFrame) -> DataFrame:
    """Landing decision, day, record order and the payload's fields as text; incomplete events get a reason too."""
    decided = with_landing_decision(records)
    order = [F.col(c).alias(f"record_{c}") for c in ORDER]
    # in a generator, so that each payload is parsed once and not for every column
    parsed = F.inline(F.array(F.struct(event_fields(F.col("payload")).alias("event"))))
    fields = decided.select(*order, *DAY, "reason", parsed).select(
        *[f"record_{c}" for c in ORDER], *DAY, "reason", *[F.col("event").getField(c).alias(c) for c in EVENT_FIELDS]
    )
    missing = F.greatest(*[F.col(c).isNull() for c in REQUIRED])
    return fields.withColumn("reason", F.coalesce("reason", F.when(missing, F.lit("incomplete"))))


def latest_events(records: DataFrame) -> DataFrame:
    """Streaming: per event_id its cleaned row from the latest record, and ``days``, all days its records were filed under."""
    cleaned = clean_events(_with_fields(records).where(F.col("reason").isNull()).drop("reason"))
    rest = [c for c in PROCESSED_SCHEMA.fieldNames() if c != "event_id"]
    latest = F.max(F.struct(*[f"record_{c}" for c in ORDER], *rest)).alias("latest")
    grouped = cleaned.groupBy("event_id").agg(latest, F.collect_set(F.struct(*DAY)).alias("days"))
    return grouped.select("event_id", *[F.col(f"latest.{c}").alias(c) for c in rest], "days")


def rejected_records(records: DataFrame) -> DataFrame:
    """Records that give no event: topic, partition, offset and reject_reason."""
    rejects = _with_fields(records).where(F.col("reason").isNotNull())
    return rejects.select(*[F.col(f"record_{c}").alias(c) for c in RECORD_ID], F.col("reason").alias("reject_reason"))


def merge_updates(updates: DataFrame, epoch: int, root: str) -> None:
    """Put one micro-batch's events in place of their earlier versions, rewriting only the days that hold either."""
    # Written down, as each use would run the state store again. That also computes all changes, without which it keeps none.
    written = f"{root}/_staged/updates"
    updates.write.mode("overwrite").parquet(written)
    updates = updates.sparkSession.read.schema(updates.schema).parquet(written)
    touched = updates.select(F.explode("days").alias("day_")).select("day_.*").distinct()
    before = read_events(updates.sparkSession, root).join(F.broadcast(touched), DAY, "left_semi")  # at most one row for each calendar day
    rows = before.join(updates.select("event_id"), "event_id", "left_anti").unionByName(updates.drop("days"))
    replace_partitions(rows.select(*PROCESSED_SCHEMA.fieldNames()), touched, DAY, f"{root}/events", f"{root}/_staged", epoch)


def read_events(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, f"{root}/events", PROCESSED_SCHEMA, "event_id")


def read_rejected(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema("topic string, partition int, offset bigint, reject_reason string").parquet(f"{root}/rejected")


def follow_topic(source: Callable[[], DataFrame], root: str, on_merged: Callable[[int], None] | None = None) -> None:
    """Bring the table under ``root`` up to date with all records there are, going on from its checkpoints.

    ``on_merged`` is called with each epoch after its rows are written and before its progress is committed.
    """
    def merge(updates: DataFrame, epoch: int) -> None:
        # Streams switch adaptive execution off, and without it every task would write a file for each day.
        with settings(updates.sparkSession, {"spark.sql.adaptive.enabled": "true"}):
            merge_updates(updates, epoch, root)
        if on_merged:
            on_merged(epoch)

    records = source()
    events = latest_events(records).writeStream.outputMode("update").foreachBatch(merge)
    rejects = rejected_records(source()).writeStream.format("parquet").option("path", f"{root}/rejected")
    running = []
    try:
        with settings(records.sparkSession, state_settings(records.sparkSession, STATE_PARTITIONS)):
            for name, writer in (("events", events), ("rejected", rejects)):
                running.append(writer.option("checkpointLocation", f"{root}/_checkpoints/{name}").trigger(availableNow=True).start())
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()
