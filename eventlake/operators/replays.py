"""Finding raw files that only repeat what an earlier file of the same day landed.

A writer that stops between saving a batch and committing its offsets reads the
batch again and lands it under another name. What a file holds is the set of
its distinct event lines. Files that hold the same are one group, so thousands
of copies cost no more than one. A group's rarest line then leads to the few
groups that could hold all of it, and these are compared line by line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.jsontext import without_bom_and_cr
from eventlake.operators.clean import DAY, classify_raw_lines, convertible_lines
from eventlake.operators.lake import convertible_files


def file_contents(lines: DataFrame) -> DataFrame:
    """The distinct event lines of every convertible file: ``path`` and a 128-bit ``digest`` of the line."""
    events = classify_raw_lines(convertible_lines(lines)).filter(~F.col("blank") & ~F.col("corrupt"))
    return events.select("path", F.md5(without_bom_and_cr(F.col("line"))).alias("digest")).distinct()


def replayed_files(held: DataFrame, objects: DataFrame) -> DataFrame:
    """``path, original_path, events`` for each file whose lines all lie in one earlier file of its day.

    The original is the earliest such file, by modification time and path. ``held`` comes from :func:`file_contents`; it is
    read several times, so write it down first.
    """
    contents = held.groupBy("path").agg(
        F.count(F.lit(1)).alias("events"),
        F.hex(F.bit_xor(F.xxhash64("digest"))).alias("a"),
        F.hex(F.bit_xor(F.xxhash64("digest", F.lit(1)))).alias("b"),
    )
    files = convertible_files(objects).join(contents, "path").select(
        "path", *DAY, "events", F.concat_ws(":", "events", "a", "b").alias("content"), F.struct("modified_at", "path").alias("file")
    )
    groups = files.groupBy(*DAY, "content").agg(F.min("file").alias("first"), F.first("events").alias("events"))

    # The lines of each group, read from its first file.
    kept = held.join(groups.select(F.col("first.path").alias("path"), *DAY, "content", "events", "first"), "path").drop("path")
    spread = kept.groupBy(*DAY, "digest").agg(F.count(F.lit(1)).alias("groups"))
    rarest = kept.join(spread.filter("groups > 1"), [*DAY, "digest"]).groupBy(*DAY, "content").agg(
        F.min(F.struct("groups", "digest")).alias("rare"), F.count(F.lit(1)).alias("shared"), F.first("events").alias("events"), F.first("first").alias("first")
    )
    # A group with a line of its own lies in no other.
    asked = rarest.filter("shared = events").select(*DAY, "content", F.col("rare.digest").alias("digest"), "events", "first")
    larger = kept.select(*DAY, "digest", F.col("content").alias("holder"), F.col("events").alias("holder_events"), F.col("first").alias("holder_first"))
    pairs = asked.join(larger, [*DAY, "digest"]).filter("holder_events > events AND holder_first < first")
    pairs = pairs.select(*DAY, "content", "events", "holder", "holder_first")
    common = pairs.join(kept.select(*DAY, "content", "digest"), [*DAY, "content"]).join(
        larger.select(*DAY, "digest", "holder"), [*DAY, "digest", "holder"]
    )
    whole = common.groupBy(*DAY, "content", "events", "holder", "holder_first").count().filter("count = events")
    holders = whole.groupBy(*DAY, "content").agg(F.min("holder_first").alias("holder_first"))

    original = F.least("first", "holder_first").getField("path")
    origins = groups.join(holders, [*DAY, "content"], "left").select(*DAY, "content", original.alias("original_path"))
    return files.join(origins, [*DAY, "content"]).filter("path <> original_path").select("path", "original_path", "events")
