"""Column expressions shared by the operators: all built-in Spark functions."""

from eventlake.functions.jsontext import (
    EVENT_FIELDS,
    event_fields,
    is_json_object,
    is_single_json_value,
    json_reject_reason,
    without_bom_and_cr,
)
from eventlake.functions.text import STRIP_CHARS, is_blank, strip_ws
from eventlake.functions.timeparse import date_prefix_parts, parse_event_time
from eventlake.functions.numbers import parse_amount, money
from eventlake.functions.paths import (
    batch_id_from_path,
    content_type,
    day_segments,
    is_event_file_name,
)
from eventlake.functions.murmur2 import kafka_partition

__all__ = [
    "EVENT_FIELDS",
    "STRIP_CHARS",
    "batch_id_from_path",
    "content_type",
    "date_prefix_parts",
    "day_segments",
    "event_fields",
    "is_blank",
    "is_event_file_name",
    "is_json_object",
    "is_single_json_value",
    "json_reject_reason",
    "kafka_partition",
    "money",
    "parse_amount",
    "parse_event_time",
    "strip_ws",
    "without_bom_and_cr",
]
