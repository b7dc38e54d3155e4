"""Reading raw JSON lines and cleaning them into typed events.

Every step is a narrow projection or filter of built-in expressions, so the
whole chain from raw line to cleaned event runs inside one whole-stage-codegen
stage, with no shuffle and no Python, in batch and in streaming alike.

Cleaning order: drop incomplete rows, strip text, parse event time, cast the
amount, mask it unless the type is exactly ``purchase``, project the fixed
output columns. So an id of only white space survives as empty text, an
unparseable time survives as a null ``event_timestamp``, ``" purchase\\t"``
keeps its amount and ``"PURCHASE"`` loses it, and duplicates all pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.functions.jsontext import (
    EVENT_FIELDS,
    event_fields,
    is_json_object,
    is_single_json_value,
    without_bom_and_cr,
)
from eventlake.functions.numbers import parse_amount
from eventlake.functions.paths import day_segments
from eventlake.functions.text import is_blank, strip_ws
from eventlake.functions.timeparse import parse_event_time as parse_time_text
from eventlake.operators.lake import is_convertible

DAY = ["year", "month", "day"]
STRIPPED = ["event_id", "event_type", "user_id", "device", "location"]
REQUIRED = ["event_id", "event_type", "timestamp"]
CLEAN_COLUMNS = ["event_id", "event_type", "user_id", "event_timestamp", "device", "location", "amount"]
RAW_COLUMNS = ["path", *DAY, *EVENT_FIELDS]


def convertible_lines(lines: DataFrame) -> DataFrame:
    """Raw lines of convertible files. Their path alone tells, so the lake's listing is not read."""
    return lines.filter(is_convertible(F.col("path")))


def classify_raw_lines(lines: DataFrame) -> DataFrame:
    """Each (path, line) with its day, ``blank`` and ``corrupt`` flags and the seven fields as text.

    A leading U+FEFF and a trailing carriage return are ignored. A line that
    is one JSON object gives its fields; any other non-blank line is corrupt
    and has all seven fields null.
    """
    text = without_bom_and_cr(F.col("line"))
    y, m, d = day_segments(F.col("path"))
    staged = lines.select("path", "line", text.alias("__text"), y.alias("year"), m.alias("month"), d.alias("day"))
    blank = is_blank(F.col("__text"))
    valid = ~blank & is_single_json_value(F.col("__text")) & is_json_object(F.col("__text"))
    # The optimizer copies the parse into every filter on a parsed field, but moves no filter below a generator
    # that makes the field. So the parse sits in one that gives a single row, and each line is parsed once.
    flagged = staged.select("path", "line", *DAY, "__text", blank.alias("blank"), valid.alias("__valid"))
    fields = F.when(F.col("__valid"), event_fields(F.col("__text")))
    parsed = flagged.select(
        "path", "line", *DAY, "blank", F.inline(F.array(F.struct(F.col("__valid").alias("__valid"), fields.alias("__f"))))
    )
    return parsed.select(
        "path",
        "line",
        *DAY,
        "blank",
        (~F.col("blank") & ~F.col("__valid")).alias("corrupt"),
        *[F.col("__f").getField(name).alias(name) for name in EVENT_FIELDS],
    )


def read_raw_events(lines: DataFrame) -> DataFrame:
    """Non-blank raw lines as all-text events, with ``corrupt`` marking lines that are not JSON objects."""
    return classify_raw_lines(lines).filter(~F.col("blank")).select(*RAW_COLUMNS, "corrupt")


def _good(raw: DataFrame) -> DataFrame:
    if "corrupt" in raw.columns:
        return raw.filter(~F.col("corrupt")).drop("corrupt")
    return raw


def cast_event_types(raw: DataFrame) -> DataFrame:
    """Identifiers and labels stay text; ``amount`` becomes a finite double or null. No row is dropped."""
    return _good(raw).withColumn("amount", parse_amount(F.col("amount")))


def drop_incomplete(raw: DataFrame) -> DataFrame:
    """Rows with ``event_id``, ``event_type`` and ``timestamp`` all present; blank text counts as present."""
    good = _good(raw)
    return good.filter(F.col("event_id").isNotNull() & F.col("event_type").isNotNull() & F.col("timestamp").isNotNull())


def strip_strings(raw: DataFrame) -> DataFrame:
    """Strip the 29 white-space code points from both ends of the five text fields."""
    good = _good(raw)
    return good.select(*[strip_ws(F.col(c)).alias(c) if c in STRIPPED else F.col(c) for c in good.columns])


def parse_event_time(raw: DataFrame) -> DataFrame:
    """Replace ``timestamp`` text with ``event_timestamp`` (zone-less), null when unparseable."""
    good = _good(raw)
    return good.select(
        *[parse_time_text(F.col(c)).alias("event_timestamp") if c == "timestamp" else F.col(c) for c in good.columns]
    )


def mask_amount(events: DataFrame) -> DataFrame:
    """Null the amount unless ``event_type`` is exactly ``purchase``."""
    return events.withColumn("amount", F.when(F.col("event_type") == F.lit("purchase"), F.col("amount")))


def clean_events(raw: DataFrame) -> DataFrame:
    """Drop incomplete, strip, parse time, cast and mask the amount, project the fixed columns.

    Extra columns such as ``year``, ``month``, ``day`` and ``path`` pass
    through after the seven event columns, so rows with no usable time keep
    the day they were filed under.
    """
    staged = cast_event_types(strip_strings(drop_incomplete(raw)))
    staged = mask_amount(parse_event_time(staged))
    extra = [c for c in staged.columns if c not in CLEAN_COLUMNS]
    return staged.select(*CLEAN_COLUMNS, *extra)
