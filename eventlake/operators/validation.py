"""Checking raw events against the documented event format.

The checks look at what producers wrote, before any cleaning: types count and
text is compared exactly. Further fields are allowed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlake.functions.jsontext import EVENT_FIELDS, without_bom_and_cr
from eventlake.functions.text import is_blank
from eventlake.functions.timeparse import parse_event_time
from eventlake.operators.analytics import KNOWN_TYPES
from eventlake.operators.clean import classify_raw_lines

DEVICES = ["mobile", "desktop", "tablet"]
_UUID = r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}\z"
_USER = r"^user_[0-9]+\z"


def _kind(name: str) -> Column:
    """'text', 'number' or 'other' for a field's JSON value; null if it is null or missing."""
    kind = F.schema_of_variant(F.col(f"__typed.{name}"))
    number = kind.rlike("^(BIGINT|DECIMAL|DOUBLE|FLOAT)")
    return F.when(kind == "STRING", "text").when(number, "number").when(kind != "VOID", "other")


def check_events(lines: DataFrame) -> DataFrame:
    """``path, line, violations`` for every line that holds a JSON object: the broken fields, in their documented order."""
    events = classify_raw_lines(lines).filter(~F.col("blank") & ~F.col("corrupt"))
    typed = events.withColumn("__typed", F.from_json(without_bom_and_cr(F.col("line")), "location variant, amount variant"))
    location, amount = _kind("location"), _kind("amount")
    sound = {
        "event_id": F.col("event_id").rlike(_UUID),
        "event_type": F.col("event_type").isin(KNOWN_TYPES),
        "user_id": F.col("user_id").rlike(_USER),
        "timestamp": parse_event_time(F.col("timestamp")).isNotNull(),
        "device": F.col("device").isin(DEVICES),
        "location": (location == "text") & ~is_blank(F.col("location")),
        "amount": F.when(F.col("event_type") == "purchase", amount == "number").otherwise(amount.isNull()),
    }
    broken = [F.when(~F.coalesce(sound[name], F.lit(False)), F.lit(name)) for name in EVENT_FIELDS]
    return typed.select("path", "line", F.array_compact(F.array(*broken)).alias("violations"))


def violations_per_field(checked: DataFrame) -> DataFrame:
    return checked.select(F.explode("violations").alias("field")).groupBy("field").agg(F.count(F.lit(1)).alias("events"))
