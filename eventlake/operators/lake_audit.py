"""Accounting for every event on the topic: landed in the raw zone, held in the dead letters, or lost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.jsontext import event_fields
from eventlake.operators.clean import DAY
from eventlake.operators.dead_letters import unpack_dead_letters
from eventlake.operators.decode import RECORD_ID, with_landing_decision


def landing_events(records: DataFrame) -> DataFrame:
    """Records that the ingest lands, with their day, payload and ``event_id`` as text."""
    landed = with_landing_decision(records).filter(F.col("reason").isNull())
    event_id = event_fields(F.col("payload")).getField("event_id")
    return landed.select(*RECORD_ID, "timestamp", *DAY, "payload", event_id.alias("event_id"))


def locate_events(landing: DataFrame, raw_events: DataFrame, dead_letters: DataFrame) -> DataFrame:
    """One row per event id of ``landing``, from its first record, with ``place``: landed, dead_lettered or lost."""
    first = F.min(F.struct("timestamp", *RECORD_ID, *DAY, "payload")).alias("first")
    events = landing.filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(first)
    raw_ids = raw_events.filter(~F.col("corrupt")).select("event_id", F.lit(0).alias("found"))
    dead_ids = unpack_dead_letters(dead_letters).select("event_id", F.lit(1).alias("found"))
    found = raw_ids.unionByName(dead_ids).filter(F.col("event_id").isNotNull()).groupBy("event_id").agg(F.min("found").alias("found"))
    place = F.when(F.col("found") == 0, "landed").when(F.col("found") == 1, "dead_lettered").otherwise("lost")
    return events.join(found, "event_id", "left").select("event_id", *[F.col(f"first.{c}").alias(c) for c in (*DAY, "payload")], place.alias("place"))


def events_per_place(located: DataFrame) -> DataFrame:
    places = [F.count_if(F.col("place") == name).alias(name) for name in ("landed", "dead_lettered", "lost")]
    return located.groupBy(*DAY).agg(F.count(F.lit(1)).alias("events"), *places)
