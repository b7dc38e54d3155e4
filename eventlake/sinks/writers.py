"""Writers for the raw and processed zones.

* :func:`write_jsonl` appends events as JSON lines to one folder, nulls written.
* :func:`write_processed` writes Parquet partitioned by day, replacing only the
  days present in the input (dynamic partition overwrite).
* :func:`write_mirrored` writes a primary copy and a best-effort mirror, or
  only the object store in production mode, and reports a status per target.

Spark rebalances rows by day before writing: a large day is split over as many
tasks as its size asks for, small days share one, and ``maxRecordsPerFile``
bounds file size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.operators.batches import EVENT_TIME_TEXT

DAY = ["year", "month", "day"]
PROCESSED_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.StringType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("user_id", T.StringType()),
        T.StructField("event_timestamp", T.TimestampNTZType()),
        T.StructField("device", T.StringType()),
        T.StructField("location", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("year", T.StringType()),
        T.StructField("month", T.StringType()),
        T.StructField("day", T.StringType()),
    ]
)
JSONL_SCHEMA = T.StructType(
    [
        T.StructField(f.name, T.StringType() if f.name == "event_timestamp" else f.dataType)
        for f in PROCESSED_SCHEMA.fields
    ]
)


def write_jsonl(events: DataFrame, path: str) -> bool:
    """Append events as JSON lines with explicit nulls. Empty input writes nothing; returns whether it wrote."""
    if events.isEmpty():
        return False
    (
        events.write.mode("append")
        .option("ignoreNullFields", "false")
        .option("timestampNTZFormat", EVENT_TIME_TEXT)
        .json(path)
    )
    return True


def read_jsonl(spark: SparkSession, path: str, schema: T.StructType = JSONL_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)


def write_processed(
    events: DataFrame,
    root: str,
    max_records_per_file: int = 1_000_000,
) -> None:
    """Write cleaned events as Parquet by day, replacing only the days present in ``events``."""
    (
        events.hint("rebalance", *[F.col(c) for c in DAY])
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("maxRecordsPerFile", max_records_per_file)
        .partitionBy(*DAY)
        .parquet(root)
    )


def read_processed(spark: SparkSession, root: str) -> DataFrame:
    """Read the processed zone with the day columns as text, as written in the paths."""
    return spark.read.schema(PROCESSED_SCHEMA).parquet(root)


@dataclass
class MirrorStatus:
    destination: str
    role: str
    ok: bool
    error: str | None


def write_mirrored(
    df: DataFrame,
    write: Callable[[DataFrame, str], object],
    primary: str | None,
    mirror: str | None,
    production: bool = False,
) -> list[MirrorStatus]:
    """Write to the primary and then, best effort, to the mirror; or only the object store in production.

    In local mode a failed mirror is reported and the call still succeeds. In
    production mode the object store (``mirror``) is the only destination and
    a missing or failing store raises. The input is persisted so both writes
    read it once.
    """
    statuses: list[MirrorStatus] = []
    cached = df.persist()
    try:
        if production:
            if not mirror:
                raise RuntimeError("production mode needs an object-store destination")
            write(cached, mirror)
            statuses.append(MirrorStatus(mirror, "object_store", True, None))
            return statuses
        if primary is None:
            raise RuntimeError("local mode needs a primary destination")
        write(cached, primary)
        statuses.append(MirrorStatus(primary, "primary", True, None))
        if mirror:
            try:
                write(cached, mirror)
                statuses.append(MirrorStatus(mirror, "mirror", True, None))
            except Exception as exc:  # a mirror failure is reported, not raised
                statuses.append(MirrorStatus(mirror, "mirror", False, str(exc).strip() or type(exc).__name__))
        return statuses
    finally:
        cached.unpersist()
