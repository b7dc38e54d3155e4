"""Consumer-group offsets: lag, backlog at each commit, and rewinds."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

OFFSET_BLOCK = 1 << 16
HOUR_MICROS = 3_600_000_000


def _latest_commits(commits: DataFrame) -> DataFrame:
    """The latest commit per (group, partition): greatest time, then greatest offset."""
    return commits.groupBy("group_id", "partition").agg(
        F.max(F.struct("committed_at", "committed_offset")).getField("committed_offset").alias("committed_offset")
    )


def consumer_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """End offset minus the latest committed offset, per group and topic partition.

    A partition a group never committed counts as lag 0. The (group,
    partition) grid is built from the distinct groups and the topic's
    partitions; the partition list has one row per topic partition, a size
    fixed by the topic's configuration, so it is broadcast.
    """
    ends = records.groupBy("partition").agg((F.max("offset") + 1).alias("end_offset"))
    groups = commits.select("group_id").distinct()
    grid = groups.crossJoin(F.broadcast(ends))
    return grid.join(_latest_commits(commits), ["group_id", "partition"], "left").select(
        "group_id",
        "partition",
        F.col("end_offset").cast("bigint"),
        F.col("committed_offset").cast("bigint"),
        F.coalesce(F.col("end_offset") - F.col("committed_offset"), F.lit(0)).cast("bigint").alias("lag"),
    )


def lag_at_commits(records: DataFrame, commits: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Per distinct commit: records of its partition at or past the committed offset, already appended.

    Records are summarised in offset blocks (count, offset range, time range).
    A commit pairs only with blocks that can hold matches (ending at or past
    its offset and starting no later than its time); blocks wholly inside the
    condition add their count, and only the few boundary blocks are matched
    record by record.
    """
    keys = ["group_id", "partition", "committed_at", "committed_offset"]
    commit_rows = commits.select(*keys).distinct()
    recs = records.select("partition", "offset", "timestamp").withColumn("blk", F.floor(F.col("offset") / block))
    blocks = recs.groupBy("partition", "blk").agg(
        F.count(F.lit(1)).alias("n"),
        F.min("offset").alias("lo"),
        F.max("offset").alias("hi"),
        F.min("timestamp").alias("tmin"),
        F.max("timestamp").alias("tmax"),
    )
    pairs = commit_rows.join(blocks, "partition").filter(
        (F.col("hi") >= F.col("committed_offset")) & (F.col("tmin") <= F.col("committed_at"))
    )
    whole = (F.col("lo") >= F.col("committed_offset")) & (F.col("tmax") <= F.col("committed_at"))
    full = pairs.filter(whole).groupBy(*keys).agg(F.sum("n").alias("full_n"))
    edge = (
        pairs.filter(~whole)
        .select(*keys, "blk")
        .join(recs, ["partition", "blk"])
        .filter((F.col("offset") >= F.col("committed_offset")) & (F.col("timestamp") <= F.col("committed_at")))
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("edge_n"))
    )
    return (
        commit_rows.join(full, keys, "left")
        .join(edge, keys, "left")
        .select(*keys, (F.coalesce("full_n", F.lit(0)) + F.coalesce("edge_n", F.lit(0))).cast("bigint").alias("backlog"))
    )


def commit_regressions(commits: DataFrame) -> DataFrame:
    """Commits whose offset is lower than the group's previous commit on that partition.

    The commit log holds one row per commit, which is small next to the
    topic, so a window per (group, partition) over it is cheap.
    """
    distinct = commits.select("group_id", "partition", "committed_offset", "committed_at").distinct()
    order = Window.partitionBy("group_id", "partition").orderBy("committed_at", "committed_offset")
    return (
        distinct.withColumn("previous_offset", F.lag("committed_offset").over(order))
        .filter(F.col("committed_offset") < F.col("previous_offset"))
        .select(
            "group_id",
            "partition",
            "committed_at",
            "previous_offset",
            "committed_offset",
            (F.col("previous_offset") - F.col("committed_offset")).alias("rewind"),
        )
    )


def retention_losses(records: DataFrame, commits: DataFrame, days: int = 7) -> DataFrame:
    """Records that expired ``days`` after their arrival before a consumer group had committed an offset beyond them.

    Returns ``group_id, topic, partition, expired, lost, first_lost, last_lost`` for every group and topic partition.
    Records are summed up by the hour of their expiry. A group's highest commit before and after that hour tells for most
    hours that all or none of their records were lost; only the records of the other hours are compared one by one.
    """
    at = ["group_id", "topic", "partition"]
    place = ["topic", "partition", "hour"]
    now = records.agg(F.max("timestamp")).scalar()
    expiry = F.col("timestamp") + F.expr(f"INTERVAL {days} DAYS")
    aged = records.select("topic", "partition", "offset", "timestamp", F.unix_micros(expiry).alias("micros"), (expiry <= now).alias("gone"))
    aged = aged.withColumn("hour", F.floor(F.col("micros") / HOUR_MICROS))
    marks = commits.select(*at, "committed_offset", F.unix_micros("committed_at").alias("micros"))
    marks = marks.withColumn("hour", F.floor(F.col("micros") / HOUR_MICROS))

    # One row for each partition and hour, and a consumer group is a matter of configuration: both sides are small.
    hours = aged.groupBy(*place).agg(
        F.count_if("gone").alias("n"),
        F.min(F.when(F.col("gone"), F.col("offset"))).alias("low"),
        F.max(F.when(F.col("gone"), F.col("offset"))).alias("high"),
        F.min(F.when(F.col("gone"), F.col("timestamp"))).alias("first"),
        F.max(F.when(F.col("gone"), F.col("timestamp"))).alias("last"),
    )
    asked = hours.crossJoin(commits.select("group_id").distinct())
    timeline = asked.join(marks.groupBy(*at, "hour").agg(F.max("committed_offset").alias("top")), [*at, "hour"], "full")
    earlier = Window.partitionBy(*at).orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    timeline = timeline.withColumn("before", F.max("top").over(earlier)).filter(F.col("n").isNotNull())
    none_lost = F.coalesce(F.col("before") > F.col("high"), F.col("n") == 0)
    all_lost = F.coalesce(F.greatest("before", "top") <= F.col("low"), F.lit(True))
    judged = timeline.withColumn("lost", F.when(none_lost, 0).when(all_lost, F.col("n")))

    open_hours = judged.filter(F.col("lost").isNull()).select(*at, "hour", "before")
    single = aged.filter("gone").join(open_hours, place).select(*at, "hour", "micros", "before", "offset", "timestamp", F.lit(None).cast("bigint").alias("committed_offset"))
    inside = marks.join(open_hours.drop("before"), [*at, "hour"], "left_semi")
    sweep = Window.partitionBy(*at, "hour").orderBy("micros").rangeBetween(Window.unboundedPreceding, -1)
    swept = single.unionByName(inside, allowMissingColumns=True).withColumn("mark", F.greatest("before", F.max("committed_offset").over(sweep)))
    missed = swept.filter(F.col("offset").isNotNull() & ~F.coalesce(F.col("mark") > F.col("offset"), F.lit(False)))

    whole = judged.select(*at, "n", F.coalesce("lost", F.lit(0)).alias("lost"), *[F.when(F.col("lost") > 0, F.col(c)).alias(c) for c in ("first", "last")])
    parts = missed.select(*at, F.lit(0).alias("n"), F.lit(1).alias("lost"), F.col("timestamp").alias("first"), F.col("timestamp").alias("last"))
    return whole.unionByName(parts).groupBy(*at).agg(
        F.sum("n").cast("bigint").alias("expired"),
        F.sum("lost").cast("bigint").alias("lost"),
        F.min("first").alias("first_lost"),
        F.max("last").alias("last_lost"),
    )
