"""Topic ingest as a Structured Streaming job.

Each micro-batch is decoded and classified on the executors, then written by
``foreachBatch``:

* landed payloads as JSON lines under ``year/month/day/batch_id`` in the raw
  zone, plus a landing index (topic, partition, offset, day, batch) in Parquet;
* rejects, with topic, partition, offset and reason, in their own table;
* one metrics row per micro-batch: its time, duration and counters, whether it was
  saved or failed. A failed batch that is replayed later has a row for each outcome.

The batch id is ``<stream tag>-<epoch>``; the tag is the id that Spark keeps in the
checkpoint, so a replayed epoch after a restart gets the same id and
its dynamic-partition overwrite replaces its own earlier output instead of
appending. The checkpoint commits an epoch only after ``foreachBatch``
returns, so a stop at any point neither loses nor repeats records. Failed
writes are retried three times and then dead-lettered (:mod:`retry`).
"""

from __future__ import annotations

import json
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators.dead_letters import envelope_messages, pack_batches
from eventlake.operators.decode import RECORD_ID, with_landing_decision
from eventlake.sinks.landing import land_payloads
from eventlake.streaming.retry import BatchWriteFailed, RetryPolicy, consumer_policy, write_or_dead_letter

METRICS_SCHEMA = T.StructType(
    [
        T.StructField("batch_id", T.StringType()),
        T.StructField("epoch", T.LongType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("seconds", T.DoubleType()),
        T.StructField("input_records", T.LongType()),
        T.StructField("landed", T.LongType()),
        T.StructField("rejected", T.LongType()),
        T.StructField("bad_timestamp", T.LongType()),
        T.StructField("undecodable", T.LongType()),
        T.StructField("saved", T.BooleanType()),
    ]
)


class StopIngest(RuntimeError):
    """Raised on purpose after a batch's files are written and before its progress is committed."""


@dataclass
class IngestLayout:
    """Folders of one ingest deployment (all under shared storage)."""

    root: str

    @property
    def raw(self) -> str:
        return f"{self.root}/raw"

    @property
    def index(self) -> str:
        return f"{self.root}/landed_index"

    @property
    def rejects(self) -> str:
        return f"{self.root}/rejects"

    @property
    def metrics(self) -> str:
        return f"{self.root}/metrics"

    @property
    def attempts(self) -> str:
        return f"{self.root}/attempts"

    @property
    def dead_letters(self) -> str:
        return f"{self.root}/dead_letters"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/_checkpoint"


def stream_tag(spark: SparkSession, checkpoint: str) -> str:
    """The id that Spark gave the stream and keeps in its checkpoint: the same after a restart, another for a new checkpoint.

    A new checkpoint at an old path starts again at epoch 0, and must not replace what the stream before it landed.
    """
    metadata = spark.read.text(f"{checkpoint}/metadata").first()[0]
    return json.loads(metadata)["id"].replace("-", "")


def _overwrite_batch(df: DataFrame, path: str, *keys: str) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id", *keys).parquet(path)


def ingest_batch(
    spark: SparkSession,
    batch: DataFrame,
    epoch: int,
    layout: IngestLayout,
    policy: RetryPolicy,
    consumer_group: str = "lake-ingest",
) -> None:
    """Decode, classify and write one micro-batch (the body of ``foreachBatch``)."""
    started = datetime.now(timezone.utc)
    batch_id = f"{stream_tag(spark, layout.checkpoint)}-{epoch:010d}"
    # Only what is written: the raw value would take as much memory again as the payload.
    decided = with_landing_decision(batch).select(*RECORD_ID, "year", "month", "day", "payload", "reason", F.lit(batch_id).alias("batch_id")).persist()
    try:
        counts = {r["reason"]: r["n"] for r in decided.groupBy("reason").agg(F.count(F.lit(1)).alias("n")).collect()}
        landed = decided.filter(F.col("reason").isNull())
        rejects = decided.filter(F.col("reason").isNotNull()).select(
            *RECORD_ID, F.col("reason").alias("reject_reason"), "batch_id"
        )
        n_landed = int(counts.get(None, 0))

        def write(attempt: int) -> None:
            land_payloads(landed, layout.raw)
            _overwrite_batch(landed.select(*RECORD_ID, "year", "month", "day", "payload", "batch_id"), layout.index)
            _overwrite_batch(rejects, layout.rejects)

        def dead_letter(error: str) -> None:
            packed = pack_batches(landed, ["batch_id", "topic", "partition"]).select(
                "batch_id",
                "events",
                F.lit(error).alias("error"),
                F.col("topic").alias("original_topic"),
                F.lit(consumer_group).alias("consumer_group"),
            )
            messages = envelope_messages(packed, "events")
            _overwrite_batch(messages.withColumn("batch_id", F.lit(batch_id)), layout.dead_letters)

        def log_metrics(saved: bool) -> None:
            rejected = sum(v for k, v in counts.items() if k is not None)
            bad_times = counts.get("bad_timestamp", 0)
            seconds = (datetime.now(timezone.utc) - started).total_seconds()
            row = (batch_id, epoch, started, seconds, sum(counts.values()), n_landed if saved else 0, rejected, bad_times, rejected - bad_times, saved)
            _overwrite_batch(spark.createDataFrame([row], METRICS_SCHEMA).coalesce(1), layout.metrics, "saved")

        try:
            saved = write_or_dead_letter(spark, write, dead_letter, batch_id, n_landed, policy, layout.attempts)
        except BatchWriteFailed:
            log_metrics(False)
            raise
        log_metrics(saved)
    finally:
        decided.unpersist()


def start_ingest(
    source: DataFrame,
    layout: IngestLayout,
    policy: RetryPolicy | None = None,
    stop_after_epoch: int | None = None,
    available_now: bool = True,
):
    """Start the ingest query on a streaming topic DataFrame; returns the ``StreamingQuery``.

    ``stop_after_epoch`` stops the job right after that epoch's files are
    written and before its progress commit, the worst place for a crash.
    """
    spark = source.sparkSession
    policy = policy or consumer_policy()

    def body(batch: DataFrame, epoch: int) -> None:
        ingest_batch(spark, batch, epoch, layout, policy)
        if stop_after_epoch is not None and epoch == stop_after_epoch:
            raise StopIngest(f"stopped after writing epoch {epoch}")

    writer = source.writeStream.foreachBatch(body).option("checkpointLocation", layout.checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 second")
    return writer.start()


def run_ingest(source_factory: Callable[[], DataFrame], layout: IngestLayout, **kwargs) -> bool:
    """Run the ingest until the source is drained. Returns False when it stopped early on purpose."""
    query = start_ingest(source_factory(), layout, **kwargs)
    try:
        query.awaitTermination()
    except Exception as exc:
        if "StopIngest" in str(exc):
            return False
        raise
    return True


def read_landed_index(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    schema = "topic string, partition int, offset bigint, year string, month string, day string, payload string, batch_id string"
    return spark.read.schema(schema).parquet(layout.index)


def read_rejects(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    schema = "topic string, partition int, offset bigint, reject_reason string, batch_id string"
    return spark.read.schema(schema).parquet(layout.rejects)


def read_metrics(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(METRICS_SCHEMA).parquet(layout.metrics).select(*METRICS_SCHEMA.fieldNames())


def metrics_report(metrics: DataFrame, topic: DataFrame) -> DataFrame:
    """The metrics of one stream with rate and lag, and a last row (null ``batch_id``) with the totals of what was saved.

    ``lag`` counts the records of ``topic``, as it is now, that were not yet saved after the micro-batch. In the last row,
    ``saved`` tells whether every micro-batch was saved in the end.
    """
    published = topic.agg(F.count(F.lit(1))).scalar()
    counters = ["input_records", "landed", "rejected", "bad_timestamp", "undecodable"]
    done = F.when(F.col("saved"), F.col("input_records")).otherwise(0)
    # One row per micro-batch: a short table.
    so_far = Window.partitionBy(F.substring_index("batch_id", "-", 1)).orderBy("epoch", "saved")
    batches = metrics.withColumn("lag", published - F.sum(done).over(so_far))
    total = metrics.agg(
        F.lit(None).cast("string").alias("batch_id"),
        F.lit(None).cast("bigint").alias("epoch"),
        F.min("started_at").alias("started_at"),
        F.sum("seconds").alias("seconds"),
        *[F.coalesce(F.sum(F.when(F.col("saved"), F.col(c))), F.lit(0)).alias(c) for c in counters],
        (F.count_distinct("epoch") == F.count_if("saved")).alias("saved"),
    ).withColumn("lag", published - F.col("input_records"))
    rate = F.try_divide("input_records", "seconds")
    return batches.unionByName(total).withColumn("records_per_second", rate)
