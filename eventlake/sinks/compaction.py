"""Incremental conversion of the raw zone into cleaned Parquet, day by day.

One run:

1. lists raw and processed objects and reports skipped paths with their reason;
2. picks the days to write: days with no processed output (``skip_existing``),
   plus, in ``refresh`` mode, finished days that received a raw file after
   their output was written;
3. reads all convertible files of those days, cleans them and writes Parquet
   partitioned by day, replacing only those days;
4. appends the days and their input files to a ledger, last, so a crash
   before the ledger leaves the days pending and the next run redoes them.

Finished days come from the listing and from the ledger, so a second run
with no new raw files writes nothing. The corrupt-line count is gathered
during the write itself with an observation, without a second pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from eventlake.operators.clean import clean_events, read_raw_events
from eventlake.operators.lake import convertible_files, finished_days, select_convertible
from eventlake.sinks.writers import PROCESSED_SCHEMA, read_processed, write_processed

DAY = ["year", "month", "day"]
SKIP_EXISTING = "skip_existing"
REFRESH = "refresh"


@dataclass
class CompactionRun:
    written: DataFrame
    skipped: DataFrame
    days: int
    files: int
    corrupt_lines: int
    lines: int


def ledger_files(spark: SparkSession, ledger_dir: str) -> DataFrame | None:
    """Files converted by earlier runs, one row each, with their day."""
    return spark.read.parquet(ledger_dir) if _exists(spark, ledger_dir) else None


def days_to_write(objects: DataFrame, ledger: DataFrame | None, mode: str) -> DataFrame:
    """Days to (re)write, with their convertible files.

    On a day in the ledger, a file is late if the ledger lacks it or has it as it was before a later change. Other finished days are known
    from the listing only, so there a file is late if it changed after the output was written.
    """
    files = convertible_files(objects)
    listed = finished_days(objects)
    finished = listed
    if ledger is not None:
        converted_days = ledger.select(*DAY).distinct()
        listed = listed.join(converted_days, DAY, "left_anti")
        finished = listed.select(*DAY).unionByName(converted_days)
    fresh = files.join(F.broadcast(finished.select(*DAY)), DAY, "left_anti").select(*DAY).distinct()
    if mode == SKIP_EXISTING:
        chosen = fresh
    elif mode == REFRESH:
        late = files.join(F.broadcast(listed), DAY).filter(F.col("modified_at") > F.col("processed_at")).select(*DAY)
        if ledger is not None:
            missed = files.join(F.broadcast(converted_days), DAY, "left_semi").join(ledger.select("path", "modified_at"), ["path", "modified_at"], "left_anti")
            late = late.unionByName(missed.select(*DAY))
        chosen = fresh.unionByName(late).distinct()
    else:
        raise ValueError(f"unknown mode {mode!r}")
    return files.join(F.broadcast(chosen), DAY, "left_semi")


def compact_raw_zone(
    spark: SparkSession,
    lines: DataFrame,
    objects: DataFrame,
    processed_root: str,
    ledger_dir: str,
    mode: str = SKIP_EXISTING,
) -> CompactionRun:
    """Convert pending (and in refresh mode, late) raw days into cleaned Parquet."""
    skipped = select_convertible(objects).filter(~F.col("convertible")).select("path", "skip_reason")
    todo = days_to_write(objects, ledger_files(spark, ledger_dir), mode).persist()
    try:
        plan = todo.agg(F.count(F.lit(1)).alias("files"), F.countDistinct(*DAY).alias("days")).first()
        n_files, n_days = int(plan["files"]), int(plan["days"])
        if n_files == 0:
            empty = read_processed(spark, processed_root) if _exists(spark, processed_root) else None
            written = empty.limit(0) if empty is not None else spark.createDataFrame([], PROCESSED_SCHEMA)
            return CompactionRun(written, skipped, 0, 0, 0, 0)
        # One row per calendar day, held here: the ledger that todo is derived from changes below.
        days = spark.createDataFrame(todo.select(*DAY).distinct().collect(), todo.select(*DAY).schema)
        obs = Observation("compaction")
        todo_lines = lines.join(todo.select("path"), "path", "left_semi")
        raw = read_raw_events(todo_lines).observe(
            obs, F.count(F.lit(1)).alias("lines"), F.count_if(F.col("corrupt")).alias("corrupt")
        )
        write_processed(clean_events(raw).select(*PROCESSED_SCHEMA.fieldNames()), processed_root)
        metrics = obs.get
        ledger = todo.select(*DAY, "path", "modified_at", F.current_timestamp().alias("processed_at"))
        ledger.write.mode("append").parquet(ledger_dir)
        processed = read_processed(spark, processed_root)
        written = processed.join(F.broadcast(days), DAY, "left_semi").select(*processed.columns)
        return CompactionRun(
            written, skipped, n_days, n_files, int(metrics.get("corrupt", 0)), int(metrics.get("lines", 0))
        )
    finally:
        todo.unpersist()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(hpath))
