"""Landing decoded events in the raw zone as JSON lines, by day and write batch.

Each batch is written under ``year=Y/month=M/day=D/batch_id=B/`` with dynamic
partition overwrite, so writing a batch again replaces exactly its own
folders and nothing else: replays are idempotent as long as the batch id is
stable. A batch spanning several days lands under each of them. One receipt
row per batch records what was written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.paths import raw_key
from eventlake.session import settings

LANDED = ["year", "month", "day", "batch_id"]
_LANDED_PATH = r"/year=([^/]+)/month=([^/]+)/day=([^/]+)/batch_id=([^/]+)/[^/]+$"


def land_payloads(landed: DataFrame, root: str) -> None:
    """Write ``payload`` text under year/month/day/batch_id folders, replacing only those folders.

    Rows are rebalanced by folder, so a large folder gets several writers and
    small ones share a task.
    """
    (
        landed.select("payload", *LANDED)
        .hint("rebalance", *[F.col(c) for c in LANDED])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*LANDED)
        .text(root)
    )


def read_landed(spark: SparkSession, root: str) -> DataFrame:
    """Read a landed zone back: ``year, month, day, batch_id, payload`` from the folder names."""
    # There is a folder for each day and batch. Whole days are listed by tasks, not each folder by a task of its own.
    with settings(spark, {"spark.sql.sources.parallelPartitionDiscovery.threshold": "4"}):
        text = spark.read.option("recursiveFileLookup", "true").text(root)
    path = F.col("_metadata.file_path")
    return text.select(
        *[F.regexp_extract(path, _LANDED_PATH, i + 1).alias(c) for i, c in enumerate(LANDED)],
        F.col("value").alias("payload"),
    )


def batch_receipts_for(landed: DataFrame) -> DataFrame:
    """One receipt per written batch: status, event count, first logical key and message."""
    keyed = landed.withColumn("raw_key", raw_key(F.col("year"), F.col("month"), F.col("day"), F.col("batch_id")))
    return keyed.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("event_count"),
        F.min("raw_key").alias("path"),
    ).select(
        F.lit("saved").alias("status"),
        "event_count",
        "path",
        "batch_id",
        F.concat(F.col("event_count").cast("string"), F.lit(" events saved successfully")).alias("message"),
    )
