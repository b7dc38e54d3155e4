"""Event-time parsing with no zone conversion.

The accepted grammar is ``yyyy-MM-dd``, optionally followed by ``T`` and
``HH:mm``, then ``:ss``, then 1 to 6 fraction digits, then an optional ``Z`` or
``+hh:mm``/``-hh:mm`` offset that is ignored: the wall clock as written is
kept. Calendar validity (no 30 February, no hour 24) comes from ``try_cast``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_EVENT_TIME = r"^(\d{4}-\d{2}-\d{2})(?:T(\d{2}:\d{2})(:\d{2}(?:\.\d{1,6})?)?)?(?:Z|[+-]\d{2}:\d{2})?\z"
# What nearly all events have: nothing is missing and nothing to be ignored.
_WHOLE_TIME = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?\z"
_DATE_PREFIX = r"^(\d{4})-(\d{2})-(\d{2})"


def parse_event_time(text: Column) -> Column:
    """Timestamp text to ``timestamp_ntz``, or null when it does not parse."""
    date_part = F.regexp_extract(text, _EVENT_TIME, 1)
    hm = F.regexp_extract(text, _EVENT_TIME, 2)
    sec = F.regexp_extract(text, _EVENT_TIME, 3)
    normalized = F.concat(
        date_part,
        F.lit("T"),
        F.when(hm == "", F.lit("00:00")).otherwise(hm),
        F.when(sec == "", F.lit(":00")).otherwise(sec),
    )
    whole = F.when(text.rlike(_WHOLE_TIME), text.try_cast("timestamp_ntz"))
    return whole.when(text.rlike(_EVENT_TIME), normalized.try_cast("timestamp_ntz"))


def date_prefix(text: Column) -> Column:
    """The first ten characters when they are a valid ``yyyy-MM-dd``, else null."""
    date = F.substring(text, 1, 10)
    return F.when(text.rlike(_DATE_PREFIX) & date.try_cast("date").isNotNull(), date)


def date_parts(date: Column) -> tuple[Column, Column, Column]:
    """Zero-padded (year, month, day) text of a ``yyyy-MM-dd``."""
    return F.substring(date, 1, 4), F.substring(date, 6, 2), F.substring(date, 9, 2)


def date_prefix_parts(text: Column) -> tuple[Column, Column, Column]:
    """Zero-padded (year, month, day) text from a leading valid ``yyyy-MM-dd``.

    All three are null when the first ten characters are not a valid date.
    """
    return date_parts(date_prefix(text))
