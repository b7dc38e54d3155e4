"""Sending records in small batches, each with its own retries, outcome and dead letter.

A Spark job that writes to a topic succeeds or fails as a whole. Here every task
sends its batches so that one that is refused is tried again and given up alone,
while all others go through. ``send`` gets consecutive batches as pandas frames and
returns an error, or None, for each; if it raises, none of them was sent. A task that
is run again sends its batches again, so ``send`` should replace what an earlier try
left, as :class:`SegmentSender` does.
"""

from __future__ import annotations

import posixpath
import time
from collections.abc import Callable
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.sources.topic import TOPIC_COLUMNS
from eventlake.streaming.retry import RetryPolicy

BATCH = ["partition", "batch_no"]
#: Batches handed to the sender at once. A file for each batch would make a long topic slow to write and to list.
BATCHES_PER_SEGMENT = 100
OUTCOME = "partition int, batch_no bigint, event_count bigint, attempts int, ok boolean, error string"


class MessageTooLarge(ValueError):
    """A record is larger than the topic takes."""


def _message(exc: Exception) -> str:
    return str(exc) or type(exc).__name__


@dataclass
class SegmentSender:
    """Writes batches as one segment of a file-backed topic, in any store that Arrow can reach.

    Like a broker, it takes no batch with a record over ``message_limit`` bytes. The segment holds all others.
    """

    topic_dir: str
    message_limit: int = 10 * 1024 * 1024

    def __call__(self, batches: list[pd.DataFrame]) -> list[str | None]:
        taken, errors = [], []
        for batch in batches:
            try:
                taken.append((batch, self._rows(batch)))
                errors.append(None)
            except Exception as exc:  # only this batch is refused
                errors.append(_message(exc))
        if taken:
            first = taken[0][0].iloc[0]
            self._write(pa.concat_tables([rows for _, rows in taken]), f"segment-{first['partition']:05}-{first['batch_no']:012}.parquet")
        return errors

    def _rows(self, batch: pd.DataFrame) -> pa.Table:
        largest = max(len(v) for v in batch["value"])
        if largest > self.message_limit:
            raise MessageTooLarge(f"a record has {largest} bytes, over the limit of {self.message_limit}")
        schema = pa.schema(
            [("key", pa.binary()), ("value", pa.binary()), ("topic", pa.string()), ("partition", pa.int32()), ("offset", pa.int64()),
             ("timestamp", pa.timestamp("us", "UTC")), ("timestamp_type", pa.int32())]
        )
        stamped = batch.assign(timestamp=pd.to_datetime(batch["timestamp"]).dt.tz_localize("UTC"))
        return pa.Table.from_pandas(stamped[TOPIC_COLUMNS], schema, preserve_index=False)

    def _write(self, rows: pa.Table, name: str) -> None:
        store, root = fs.FileSystem.from_uri(self.topic_dir)
        store.create_dir(root)
        # Readers skip names that start with an underscore, so they see a segment only when it is whole.
        pq.write_table(rows, posixpath.join(root, "_" + name), filesystem=store)
        store.move(posixpath.join(root, "_" + name), posixpath.join(root, name))


def send_batches(records: DataFrame, send: Callable[[list[pd.DataFrame]], list[str | None]], policy: RetryPolicy) -> DataFrame:
    """Send topic records by ``partition`` and ``batch_no``; one row per batch tells how it went.

    Batches are sent whenever the result is computed, so write it down once and read it from there.
    """
    attempts, waits = policy.attempts, policy.waits

    def deliver(segment: pd.DataFrame) -> pd.DataFrame:
        waiting = [batch for _, batch in segment.sort_values("offset").groupby("batch_no")]
        outcomes = []
        for attempt in range(1, attempts + 1):
            try:
                errors = send(waiting)
            except Exception as exc:  # the batches are tried again, and the last error reported
                errors = [_message(exc)] * len(waiting)
            failed = []
            for batch, error in zip(waiting, errors, strict=True):
                if error is None or attempt == attempts:
                    outcomes.append((batch["partition"].iloc[0], batch["batch_no"].iloc[0], len(batch), attempt, error is None, error))
                else:
                    failed.append(batch)
            waiting = failed
            if not waiting:
                break
            time.sleep(waits[min(attempt, len(waits)) - 1])
        return pd.DataFrame(outcomes, columns=["partition", "batch_no", "event_count", "attempts", "ok", "error"])

    segment = F.floor(F.col("batch_no") / BATCHES_PER_SEGMENT).alias("segment")
    return records.select(*TOPIC_COLUMNS, "batch_no").groupBy("partition", segment).applyInPandas(deliver, OUTCOME)
