"""Re-landing dead-lettered events that never reached the raw zone.

Candidates are events inside dead-letter envelopes whose ``event_id`` no raw
event carries. Each id is re-landed once, from its first occurrence by
(partition, offset, position), under its own event date. Envelopes handled by
a run are recorded in a ledger, so a rerun finds nothing new to land. Events
without a valid date are reported and not landed.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlake.functions.jsontext import event_fields
from eventlake.functions.timeparse import date_prefix_parts
from eventlake.operators.dead_letters import unpack_dead_letters
from eventlake.sinks.landing import land_payloads


@dataclass
class RedriveRun:
    candidates: DataFrame
    undated: DataFrame


def _handled(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    try:
        return spark.read.parquet(ledger_dir)
    except AnalysisException as exc:
        if exc.getCondition() == "PATH_NOT_FOUND":  # no ledger yet: no envelope handled
            return None
        raise


def redrive_dead_letters(
    spark: SparkSession,
    dlq: DataFrame,
    raw_events: DataFrame,
    landing_root: str,
    ledger_dir: str,
    run_id: str,
) -> RedriveRun:
    """Land dead-lettered events missing from the raw zone, once each, and record the envelopes."""
    envelopes = dlq.select("partition", "offset")
    handled = _handled(spark, ledger_dir)
    if handled is not None:
        envelopes = envelopes.join(handled, ["partition", "offset"], "left_anti")
        dlq = dlq.join(handled, ["partition", "offset"], "left_anti")
    items = unpack_dead_letters(dlq).filter(F.col("event_id").isNotNull())
    known = raw_events.filter(~F.col("corrupt")).select("event_id").filter(F.col("event_id").isNotNull())
    missing = items.join(known, "event_id", "left_anti")
    first = missing.groupBy("event_id").agg(F.min(F.struct("partition", "offset", "position", "event")).alias("f"))
    y, m, d = date_prefix_parts(event_fields(F.col("f.event")).getField("timestamp"))
    candidates = first.select(
        "event_id",
        y.alias("year"),
        m.alias("month"),
        d.alias("day"),
        F.col("f.event").alias("payload"),
        F.col("f.partition").alias("source_partition"),
        F.col("f.offset").alias("source_offset"),
    ).persist()
    dated = candidates.filter(F.col("year").isNotNull()).withColumn("batch_id", F.lit(f"redrive-{run_id}"))
    land_payloads(dated, landing_root)
    envelopes.write.mode("append").parquet(ledger_dir)
    return RedriveRun(candidates, candidates.filter(F.col("year").isNull()))
