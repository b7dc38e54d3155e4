"""Named Parquet tables of the lake's logs and zones.

Each table is one Parquet dataset ``<tables_dir>/<name>.parquet``:

* ``topic_records`` and ``dlq_records``: the event topic and its dead-letter
  topic, with the columns a stream source returns (key, value, topic,
  partition, offset, timestamp, timestamp_type).
* ``raw_lines``: the raw zone, one row per text line (path, line).
* ``lake_objects``: the object listing (path, size_bytes, modified_at).
* ``delivery_attempts``: one row per batch write attempt.
* ``load_runs`` and ``load_samples``: load-test runs and per-message samples.
* ``offset_commits``: the consumer-group offset commit log.
"""

from pyspark.sql import DataFrame, SparkSession


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
