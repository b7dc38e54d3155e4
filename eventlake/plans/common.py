"""Shared inputs of the query plans: named tables and the cleaned raw zone."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlake.operators.clean import clean_events, convertible_lines, read_raw_events
from eventlake.session import use_utc
from eventlake.sources.tables import load_table


# Event-level tables whose per-row work (JSON parsing, regular expressions) dominates.
SPREAD_TABLES = {"topic_records", "raw_lines", "dlq_records", "load_samples"}


def spread_if_undersplit(df: DataFrame) -> DataFrame:
    """Round-robin an input that comes in fewer files than the session has cores.

    Spark splits files by size, but one task reads a whole row group, however large. So a big file may have many splits
    and still give all its rows to one of them, which would parse them alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) < cores:
        return df.repartition(max(cores, df.rdd.getNumPartitions()))
    return df


class Tables:
    """Loads the lake's tables from one folder, with the session pinned to UTC."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        use_utc(spark)
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        df = load_table(self.spark, self.dir, name)
        if name in SPREAD_TABLES:
            df = spread_if_undersplit(df)
        return df

    def raw_lines_convertible(self) -> DataFrame:
        return convertible_lines(self.raw_lines)

    def raw_events(self) -> DataFrame:
        return read_raw_events(self.raw_lines_convertible())

    def clean_events(self) -> DataFrame:
        return clean_events(self.raw_events())
