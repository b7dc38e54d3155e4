"""Reading the raw zone's JSON-lines files as (path, line) rows.

Files are read as plain text, never with schema inference, so malformed lines
survive to be classified and quarantined. The path is made relative to the
lake root, which is how the rest of the library names objects. Reference-style
``events_<batch_id>.jsonl`` files and Spark's ``batch_id=<id>/part-*.txt``
folders can share a root, because partition discovery is switched off and the
day comes from the path text instead.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_raw_lines(spark: SparkSession, lake_root: str, zone: str = "data/raw/events") -> DataFrame:
    root = lake_root.rstrip("/")
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("lineSep", "\n")
        .text(f"{root}/{zone}")
        .select(F.col("_metadata.file_path").alias("abs_path"), F.col("value").alias("line"))
    )
    marker = F.lit(zone.rstrip("/") + "/")
    return lines.select(
        F.concat(marker, F.substring_index(F.col("abs_path"), zone.rstrip("/") + "/", -1)).alias("path"),
        "line",
    )
