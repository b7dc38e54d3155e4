"""Helpers shared by the corpus operators: written intermediate tables, ranks inside skewed groups, components."""

from __future__ import annotations

import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlake.session import shared_root

#: Words are runs of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once under the shared folder and read it back.

    Cuts the lineage: later steps reread files instead of repeating the work, also after an executor is lost.
    """
    path = f"{shared_root(df.sparkSession)}/{name}-{uuid.uuid4().hex[:12]}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_row(df: DataFrame) -> Column:
    """All columns of ``df`` as one struct, whatever characters their names have."""
    return F.struct(*[df[f"`{c.replace('`', '``')}`"] for c in df.columns])


def same(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` in which null equals null."""
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def rank_in_group(df: DataFrame, group: Sequence[str], order: Sequence[str], name: str, salts: int = 256) -> DataFrame:
    """Number the rows of each group from 0 in column ``name``, without gaps and without gathering a group in one task.

    Rows are numbered inside hash-salted parts of the group, and each part starts where the part before it ends.
    ``df`` is read twice, so pass a stored table if it is costly. Rows equal in ``order`` are interchangeable.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(*order), F.lit(salts)).cast("int"))
    part = [*group, "_salt"]
    before = Window.partitionBy(*group).orderBy("_salt").rowsBetween(Window.unboundedPreceding, -1)
    starts = salted.groupBy(*part).agg(F.count("*").alias("_n")).withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    ranked = salted.withColumn("_rank", F.row_number().over(Window.partitionBy(*part).orderBy(*order)) - 1)
    starts = starts.select(*[F.col(k).alias(f"_g{i}") for i, k in enumerate(part)], "_start")
    on = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"_g{i}")) for i, k in enumerate(part)])
    return ranked.join(starts, on).select(*df.columns, (F.col("_start") + F.col("_rank")).alias(name))


def connected_components(edges: DataFrame, name: str = "components") -> DataFrame:
    """Smallest node reachable from each node of the undirected ``edges`` (columns a, b): columns node, component.

    Alternates two star contractions until the edges stop changing, which takes a number of rounds that grows with
    the logarithm of a component's diameter. Each round's edges are stored. Nodes without an edge are not returned.
    """
    def state(e: DataFrame) -> tuple:
        return tuple(e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    edges = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), name)
    now = state(edges)
    while now[0]:
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select("b", "m").union(lowest.select("a", "m")).where("b <> m").distinct().toDF("a", "b")
        edges = stored(small, name)
        before, now = now, state(edges)
        if before == now:
            break
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/documents.parquet")


def bounded_sample(df: DataFrame, key: str, bound: int) -> DataFrame:
    """About ``bound`` rows of ``df`` (never over twice as many), chosen by a hash of column ``key`` so that reruns agree."""
    share = min(1.0, bound / max(1, df.count()))
    return df.where(F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1 << 30)) < int(share * (1 << 30))).limit(2 * bound)
