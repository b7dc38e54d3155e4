"""Hourly event-rate anomalies per event type.

The normal rate of each type is learned from its own hourly counts as a
robust baseline: the median and the median absolute deviation (MAD). An hour
is flagged when its modified z-score, ``0.6745 * (count - median) / MAD``,
exceeds 3.5 in either direction. Medians come from ``percentile_approx``, a
bounded sketch per type, so the baseline costs one small aggregation over the
hourly counts. Hours with no events of a type are counted as zero, so drops to
silence are caught as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.operators.decode import timed_events

Z_LIMIT = 3.5
Z_SCALE = 0.6745


def hourly_type_counts(records: DataFrame) -> DataFrame:
    events = timed_events(records).filter(F.col("event_type").isNotNull())
    return events.groupBy("event_type", F.date_trunc("hour", "event_time").alias("hour")).agg(F.count(F.lit(1)).alias("records"))


def event_rate_anomalies(counts: DataFrame) -> DataFrame:
    """``event_type, hour, records, baseline, mad, z_score, anomaly`` for every hour of each type's span.

    ``counts`` are those of :func:`hourly_type_counts`. They are used several times, so write them down first.
    """
    span = counts.groupBy("event_type").agg(F.min("hour").alias("lo"), F.max("hour").alias("hi"))
    hours = span.select(
        "event_type", F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour")
    )
    filled = hours.join(counts, ["event_type", "hour"], "left").withColumn(
        "records", F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    )
    median = filled.groupBy("event_type").agg(F.percentile_approx("records", 0.5, 10_000).alias("baseline"))
    with_base = filled.join(median, "event_type")
    mad = with_base.groupBy("event_type").agg(
        F.percentile_approx(F.abs(F.col("records") - F.col("baseline")), 0.5, 10_000).alias("mad")
    )
    scored = with_base.join(mad, "event_type").withColumn(
        "z_score",
        F.when(F.col("mad") > 0, F.lit(Z_SCALE) * (F.col("records") - F.col("baseline")) / F.col("mad")).otherwise(
            F.when(F.col("records") == F.col("baseline"), F.lit(0.0)).otherwise(F.lit(None).cast("double"))
        ),
    )
    return scored.select(
        "event_type",
        "hour",
        "records",
        F.col("baseline").cast("double"),
        F.col("mad").cast("double"),
        "z_score",
        F.coalesce(F.abs(F.col("z_score")) > Z_LIMIT, F.col("records") != F.col("baseline")).alias("anomaly"),
    )
