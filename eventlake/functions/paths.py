"""Lake object keys: day segments, event-file names, content types, batch ids.

Keys are relative to the lake root, for example
``data/raw/events/year=2025/month=05/day=14/events_<batch_id>.jsonl``.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

RAW_PREFIX = "data/raw/events/"
PROCESSED_PREFIX = "data/processed/events/"

_FILE_NAME = r"([^/]*)$"
_RAW_EVENT_FILE = r"^events.*\.jsonl$"
_SPARK_TEXT_PART = r"^part-.*\.txt$"
_PROCESSED_DAY = r"^data/processed/events/year=([^/]+)/month=([^/]+)/day=([^/]+)/.*\.parquet$"
_UUID = r"[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}"


def day_segments(path: Column) -> tuple[Column, Column, Column]:
    """Text after the first ``/year=``, ``/month=`` and ``/day=``, up to the next ``/``.

    Taken as written (``month=5`` gives ``5``). All three are null when any is
    missing or empty.
    """
    y = F.regexp_extract(path, r"/year=([^/]*)", 1)
    m = F.regexp_extract(path, r"/month=([^/]*)", 1)
    d = F.regexp_extract(path, r"/day=([^/]*)", 1)
    complete = (y != "") & (m != "") & (d != "")
    return F.when(complete, y), F.when(complete, m), F.when(complete, d)


def processed_key(year: Column, month: Column, day: Column) -> Column:
    """The Parquet key of a day in the processed zone."""
    return F.concat(
        F.lit(PROCESSED_PREFIX + "year="), year, F.lit("/month="), month, F.lit("/day="), day,
        F.lit("/events.parquet"),
    )


def raw_key(year: Column, month: Column, day: Column, batch_id: Column) -> Column:
    """The logical raw-zone key of a day and write batch; ``events.jsonl`` without a batch."""
    name = F.when(batch_id.isNull(), F.lit("events.jsonl")).otherwise(
        F.concat(F.lit("events_"), batch_id, F.lit(".jsonl"))
    )
    return F.concat(
        F.lit(RAW_PREFIX + "year="), year, F.lit("/month="), month, F.lit("/day="), day, F.lit("/"), name
    )


def file_name(path: Column) -> Column:
    return F.regexp_extract(path, _FILE_NAME, 1)


def is_event_file_name(path: Column) -> Column:
    """``events*.jsonl`` as written by the landing job, or Spark's ``part-*.txt``."""
    name = file_name(path)
    return name.rlike(_RAW_EVENT_FILE) | name.rlike(_SPARK_TEXT_PART)


def processed_day(path: Column) -> tuple[Column, Column, Column]:
    """(year, month, day) of a ``.parquet`` object in the processed zone, else nulls."""
    return (
        F.when(path.rlike(_PROCESSED_DAY), F.regexp_extract(path, _PROCESSED_DAY, 1)),
        F.when(path.rlike(_PROCESSED_DAY), F.regexp_extract(path, _PROCESSED_DAY, 2)),
        F.when(path.rlike(_PROCESSED_DAY), F.regexp_extract(path, _PROCESSED_DAY, 3)),
    )


def content_type(key: Column) -> Column:
    """Content type by suffix, as an object store upload would set it."""
    return (
        F.when(key.endswith(".jsonl"), F.lit("application/json"))
        .when(key.endswith(".parquet"), F.lit("application/octet-stream"))
        .when(key.endswith(".json"), F.lit("application/json"))
        .when(key.endswith(".txt"), F.lit("text/plain"))
    )


def batch_id_from_path(path: Column) -> Column:
    """Batch id named by a raw file: a ``batch_id=<id>`` folder or ``events_<id>.jsonl``."""
    folder = F.regexp_extract(path, r"/batch_id=([^/]+)/", 1)
    named = F.regexp_extract(path, r"/events_([^/]+)\.jsonl$", 1)
    return F.when(folder != "", folder).when(named != "", named)


def uuids_in(path: Column) -> Column:
    """Every UUID-shaped token in a key, as an array."""
    return F.regexp_extract_all(path, F.lit(f"({_UUID})"), 1)
