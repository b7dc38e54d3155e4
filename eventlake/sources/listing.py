"""Listing a lake as a table of objects, without reading their contents."""

import re
from urllib.parse import urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def list_objects(spark: SparkSession, lake_root: str) -> DataFrame:
    """(path relative to the root, size_bytes, modified_at) for every file under ``lake_root``.

    Uses the ``binaryFile`` source and selects only metadata columns, so file
    contents are never loaded.
    """
    root_path = urlparse(lake_root).path.rstrip("/")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(lake_root)
    relative = F.regexp_extract(F.col("path"), "^.*?" + re.escape(root_path) + "/(.*)$", 1)
    return files.select(
        relative.alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
