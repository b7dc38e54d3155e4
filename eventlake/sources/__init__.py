"""Where events come from: tables, the raw zone, the lake listing and the topic."""

from eventlake.sources.tables import load_table
from eventlake.sources.raw_zone import read_raw_lines
from eventlake.sources.listing import list_objects

__all__ = [
    "list_objects",
    "load_table",
    "read_raw_lines",
]
