"""Session settings and shared scratch space.

Jobs that write (landing, compaction, streaming checkpoints) need a folder all
executors can reach. It is taken from the session's ``spark.checkpoint.dir``
(or the SparkContext checkpoint directory). Only a local-mode session without
one falls back to a fresh temporary folder; a cluster session must name one.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC: hours and dates are UTC, as the data is."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Session settings for the length of a block. A stream keeps those that it was started with."""
    before = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def state_settings(spark: SparkSession, most: int) -> dict[str, str]:
    """Settings to start a stream that keeps state in at most ``most`` partitions.

    Each partition of the state reads and writes files of its own in every micro-batch, however few rows it holds.
    """
    name = "spark.sql.shuffle.partitions"
    return {name: str(min(most, int(spark.conf.get(name))))}


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, set here only in local mode."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="eventlake-")
    spark.sparkContext.setCheckpointDir(root)
    spark.conf.set("spark.checkpoint.dir", root)
    return root


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A fresh, uniquely named folder under the shared root for one job run."""
    path = f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
    if "://" not in path or path.startswith("file:"):
        os.makedirs(path.removeprefix("file:"), exist_ok=True)
    return path
