"""Upserting events into a table keyed by event id.

Per event id the row from the last file applied stays (greatest ``modified_at``,
then ``source_path``, then the greatest row, so that reruns agree). The choice is
a ``max`` over a struct, which combines map-side: an id with many copies never
gathers in one task. Applying the same files again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ORDER = ["modified_at", "source_path"]


def merge_by_id(updates: DataFrame, current: DataFrame | None = None, key: str = "event_id") -> DataFrame:
    """``current`` with the rows of ``updates`` inserted, or put in place of older rows with the same key.

    Both have ``modified_at`` and ``source_path``. Write the result to another place than ``current`` is read from.
    """
    rows = updates if current is None else current.unionByName(updates)
    rest = [c for c in rows.columns if c not in (key, *_ORDER)]
    latest = rows.groupBy(key).agg(F.max(F.struct(*_ORDER, *rest)).alias("row"))
    return latest.select(key, *[F.col(f"row.{c}").alias(c) for c in (*rest, *_ORDER)])
