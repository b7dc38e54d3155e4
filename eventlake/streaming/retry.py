"""Retrying a batch write, then dead-lettering it.

The write is tried up to three times. Consumers wait a fixed 2 s between
tries and raise after dead-lettering, so the stream stops without committing
the batch and replays it on restart. Producers wait 1 s and then 2 s and carry
on after dead-lettering. Every attempt is appended to an attempt log with the
columns of ``delivery_attempts``.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

ATTEMPT_SCHEMA = T.StructType(
    [
        T.StructField("side", T.StringType()),
        T.StructField("worker_id", T.IntegerType()),
        T.StructField("batch_id", T.StringType()),
        T.StructField("attempt", T.IntegerType()),
        T.StructField("ts", T.TimestampType()),
        T.StructField("event_count", T.LongType()),
        T.StructField("ok", T.BooleanType()),
        T.StructField("dead_lettered", T.BooleanType()),
        T.StructField("error", T.StringType()),
    ]
)


class BatchWriteFailed(RuntimeError):
    """A batch failed every attempt and was dead-lettered."""


@dataclass
class RetryPolicy:
    side: str
    waits: tuple[float, ...]
    on_failure: str
    attempts: int = 3
    sleep: Callable[[float], None] = field(default=time.sleep)


def consumer_policy(**overrides) -> RetryPolicy:
    return RetryPolicy(**{"side": "consumer", "waits": (2.0, 2.0), "on_failure": "raise", **overrides})


def producer_policy(**overrides) -> RetryPolicy:
    return RetryPolicy(**{"side": "producer", "waits": (1.0, 2.0), "on_failure": "continue", **overrides})


def read_attempts(spark: SparkSession, attempts_dir: str) -> DataFrame:
    return spark.read.schema(ATTEMPT_SCHEMA).parquet(attempts_dir).select(*ATTEMPT_SCHEMA.fieldNames())


def _attempts_before(spark: SparkSession, attempts_dir: str, batch_id: str) -> int:
    """How often the batch was tried by earlier runs."""
    try:
        return spark.read.schema(ATTEMPT_SCHEMA).parquet(f"{attempts_dir}/batch_id={batch_id}").count()
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":
            return 0
        raise


def write_or_dead_letter(
    spark: SparkSession,
    write: Callable[[int], None],
    dead_letter: Callable[[str], None],
    batch_id: str,
    event_count: int,
    policy: RetryPolicy,
    attempts_dir: str,
    worker_id: int = 0,
) -> bool:
    """Run ``write(attempt)`` with retries; dead-letter on the last failure. Returns whether it succeeded.

    The log numbers the attempts of a replayed batch on from those of earlier runs.
    """
    log = []
    before = _attempts_before(spark, attempts_dir, batch_id)
    ok = False
    error = None
    for attempt in range(1, policy.attempts + 1):
        try:
            write(attempt)
            ok = True
        except Exception as exc:  # each failed attempt is logged and retried
            error = str(exc).strip() or type(exc).__name__
        last = attempt == policy.attempts
        log.append(
            (policy.side, worker_id, batch_id, before + attempt, datetime.now(timezone.utc), int(event_count), ok,
             (not ok) and last, None if ok else error)
        )
        if ok:
            break
        if not last:
            policy.sleep(policy.waits[min(attempt - 1, len(policy.waits) - 1)])
    if not ok:
        dead_letter(error or "write failed")
    spark.createDataFrame(log, ATTEMPT_SCHEMA).coalesce(1).write.mode("append").partitionBy("batch_id").parquet(attempts_dir)
    if not ok and policy.on_failure == "raise":
        raise BatchWriteFailed(f"batch {batch_id} failed {policy.attempts} attempts: {error}")
    return ok
