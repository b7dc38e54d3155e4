"""Other streaming jobs over the topic: a plain checkpointed read and hourly event-time counts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlake.operators.decode import timed_events
from eventlake.session import settings, state_settings

#: Partitions of the hourly counts' state, which has a row for each hour and type, however long the topic.
STATE_PARTITIONS = 8


def hourly_counts(source: DataFrame) -> DataFrame:
    """Streaming count of decodable events per one-hour event-time window and stripped event type.

    There is no watermark: a late record updates its own window, however old.
    State holds one row per (hour, type), which grows with the calendar, not
    with the data.
    """
    events = timed_events(source).filter(F.col("event_type").isNotNull())
    return events.groupBy(F.window("event_time", "1 hour").getField("start").alias("window_start"), "event_type").agg(
        F.count(F.lit(1)).alias("records")
    )


def run_hourly_counts(source: DataFrame, out_dir: str, checkpoint: str) -> None:
    """Write the updated windows of every micro-batch, tagged with the epoch (update mode)."""

    def body(batch: DataFrame, epoch: int) -> None:
        (
            batch.withColumn("epoch", F.lit(epoch).cast("bigint"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("epoch")
            .parquet(out_dir)
        )

    writer = hourly_counts(source).writeStream.outputMode("update").foreachBatch(body)
    with settings(source.sparkSession, state_settings(source.sparkSession, STATE_PARTITIONS)):
        query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def latest_hourly_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current count per window and type: the row from the latest epoch that updated it."""
    updates = spark.read.schema(
        "window_start timestamp_ntz, event_type string, records bigint, epoch bigint"
    ).parquet(out_dir)
    return updates.groupBy("window_start", "event_type").agg(
        F.max_by("records", "epoch").cast("bigint").alias("records")
    )
