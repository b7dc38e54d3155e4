"""Erasing all events of given users from the raw zone, the processed events and the dead letters.

The raw zone is a Parquet dataset with one partition for each raw file (columns path, line). A first pass finds the files
that hold such events, and only those are rewritten. Lines that are no JSON object name no user: they stay, and are
reported for a look by hand. Running an erasure again finds nothing and writes nothing.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.functions.jsontext import event_fields, is_json_object, is_single_json_value, without_bom_and_cr
from eventlake.functions.text import is_blank, strip_ws
from eventlake.sinks.partitions import read_partitions, replace_partitions

RAW_ZONE = T.StructType([T.StructField("path", T.StringType()), T.StructField("line", T.StringType())])


@dataclass
class Erasure:
    #: path and erased (lines) of every file rewritten
    erased: DataFrame
    #: path and line of lines that are neither blank nor a JSON object
    unchecked: DataFrame


def _is_object(text: Column) -> Column:
    return is_single_json_value(text) & is_json_object(text)


def of_users(text: Column, users: Iterable[str]) -> Column:
    """Is ``text`` a JSON object whose user_id, as text and stripped, is one of ``users``? Never null."""
    # most lines hold none of the ids as text, unless escaped, and need no parsing
    user = strip_ws(event_fields(text).getField("user_id"))
    return F.coalesce(F.when(_is_object(text), user.isin(*users)), F.lit(False))


def write_raw_zone(lines: DataFrame, root: str) -> None:
    """Store raw lines (path, line) with one partition for each file."""
    lines.select("path", "line").hint("rebalance", F.col("path")).write.partitionBy("path").parquet(root)


def read_raw_zone(spark: SparkSession, root: str) -> DataFrame:
    return read_partitions(spark, root, RAW_ZONE, "line")


def erase_raw_lines(spark: SparkSession, root: str, users: Iterable[str], staging: str) -> Erasure:
    """Erase the users' lines from the raw zone at ``root``. ``staging`` must be a new folder for each erasure."""
    zone = read_raw_zone(spark, root)
    text = without_bom_and_cr(F.col("line"))
    erased = zone.where(of_users(text, users)).groupBy("path").agg(F.count("*").alias("erased"))
    erased.write.parquet(f"{staging}/erased")  # the report outlives the lines it counts
    erased = spark.read.schema(erased.schema).parquet(f"{staging}/erased")
    if not erased.isEmpty():
        left = zone.join(erased, "path", "left_semi").where(~of_users(text, users))
        replace_partitions(left, erased, ["path"], root, staging)
    return Erasure(erased, read_raw_zone(spark, root).where(~is_blank(text) & ~_is_object(text)))


def erase_processed(spark: SparkSession, root: str, schema: T.StructType, users: Iterable[str], staging: str) -> DataFrame:
    """Erase the users' rows from processed events partitioned by day; returns the days rewritten and their erased rows."""
    days = ["year", "month", "day"]
    events = read_partitions(spark, root, schema, "event_id")
    theirs = F.coalesce(F.col("user_id").isin(*users), F.lit(False))
    erased = events.where(theirs).groupBy(*days).agg(F.count("*").alias("erased"))
    erased.write.parquet(f"{staging}/erased")
    erased = spark.read.schema(erased.schema).parquet(f"{staging}/erased")
    if not erased.isEmpty():
        left = events.join(erased, days, "left_semi").where(~theirs).select(*schema.fieldNames())
        replace_partitions(left, erased, days, root, staging)
    return erased


def erase_dead_letters(dlq: DataFrame, users: Iterable[str]) -> DataFrame:
    """The dead-letter records with the users' events taken out of both kinds of envelope; all else keeps its JSON value.

    Records without such an event keep their bytes. An envelope of which nothing is left stays, with an empty list.
    """
    text = F.col("value").cast("string")
    readable = F.coalesce(F.is_valid_utf8(text) & _is_object(text), F.lit(False))
    fields = F.when(readable, F.from_json(text, "map<string,variant>"))

    def event_text(event: Column) -> Column:
        """An event is an object, or the text of one."""
        return F.coalesce(F.when(F.schema_of_variant(event) == "STRING", F.try_variant_get(event, "$", "string")), F.to_json(event))

    def without(name: str) -> Column:
        events = F.try_variant_get(F.element_at("fields", name), "$", "array<variant>")
        return F.filter(events, lambda event: ~of_users(event_text(event), users))

    lists = ["events", "failed_events"]
    staged = dlq.withColumn("fields", fields)
    for name in lists:
        before = F.size(F.try_variant_get(F.element_at("fields", name), "$", "array<variant>"))
        kept = without(name)
        changed = F.coalesce(F.size(kept) < before, F.lit(False))
        replaced = F.transform_values("fields", lambda key, value: F.when(key == name, F.to_variant_object(kept)).otherwise(value))
        staged = staged.withColumn("value", F.when(changed, F.to_json(replaced).cast("binary")).otherwise(F.col("value")))
        staged = staged.withColumn("fields", F.when(changed, replaced).otherwise(F.col("fields")))
    return staged.drop("fields")
