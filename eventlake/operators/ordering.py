"""Positions and predecessors within very large ordered groups.

A window partitioned by a topic partition (or a user) sends the whole group
to one task; one key may hold a third of all rows. These helpers split every
group into blocks of a monotone block expression (an offset range, a time
slice), run the window only inside a block, and stitch blocks together with a
small per-block summary. The summary has one row per block, so it is tiny
next to the data and is joined back with a broadcast when the optimizer finds
it small enough.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BLK = "__block"


def blocked_positions(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    order: Sequence[Column | str],
    out: str = "position",
) -> DataFrame:
    """Add ``out``: the 0-based position of each row within ``keys`` in ``order``.

    ``block`` must never decrease along ``order`` within a group (for example
    ``floor(offset / 65536)`` for order ``offset``).
    """
    keyed = df.withColumn(_BLK, block)
    sizes = keyed.groupBy(*keys, _BLK).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(*keys, _BLK, F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start"))
    inner = Window.partitionBy(*keys, _BLK).orderBy(*order)
    return (
        keyed.withColumn("__rn", F.row_number().over(inner))
        .join(starts, [*keys, _BLK], "inner")
        .withColumn(out, (F.col("__start") + F.col("__rn") - 1).cast("bigint"))
        .drop(_BLK, "__rn", "__start")
    )


def blocked_previous(
    df: DataFrame,
    keys: Sequence[str],
    block: Column,
    value: str,
    out: str = "previous",
) -> DataFrame:
    """Add ``out``: the previous ``value`` within ``keys`` when rows are ordered by ``value``.

    ``block`` must never decrease as ``value`` grows. The first row of a group
    gets null.
    """
    keyed = df.withColumn(_BLK, block)
    bounds = keyed.groupBy(*keys, _BLK).agg(F.max(value).alias("__bmax"))
    prior = Window.partitionBy(*keys).orderBy(_BLK)
    prev_block = bounds.select(*keys, _BLK, F.lag("__bmax").over(prior).alias("__prev_bmax"))
    inner = Window.partitionBy(*keys, _BLK).orderBy(value)
    return (
        keyed.withColumn("__lag", F.lag(value).over(inner))
        .join(prev_block, [*keys, _BLK], "inner")
        .withColumn(out, F.coalesce(F.col("__lag"), F.col("__prev_bmax")))
        .drop(_BLK, "__lag", "__prev_bmax")
    )


def blocked_running_max(
    df: DataFrame, keys: Sequence[str], block: Column, order: str, value: str, out: str, inclusive: bool = False
) -> DataFrame:
    """Add ``out``: the greatest non-null ``value`` among rows of ``keys`` with a lower ``order`` (or, if ``inclusive``, an equal one).

    ``order`` is a bigint column and ``block`` must never decrease along it. Keys must not be null.
    """
    keyed = df.withColumn(_BLK, block)
    tops = keyed.groupBy(*keys, _BLK).agg(F.max(value).alias("__top"))
    earlier = Window.partitionBy(*keys).orderBy(_BLK).rowsBetween(Window.unboundedPreceding, -1)
    tops = tops.select(*keys, _BLK, F.max("__top").over(earlier).alias("__before"))
    inner = Window.partitionBy(*keys, _BLK).orderBy(order).rangeBetween(Window.unboundedPreceding, 0 if inclusive else -1)
    return (
        keyed.withColumn("__inner", F.max(value).over(inner))
        .join(tops, [*keys, _BLK])
        .withColumn(out, F.greatest("__inner", "__before"))
        .drop(_BLK, "__inner", "__before")
    )
