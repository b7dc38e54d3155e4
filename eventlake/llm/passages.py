"""Removal of passages that an earlier document already has, by distributed prefix doubling.

A byte goes if a string of 50 bytes that covers it also starts in a document with a smaller doc_id. A suffix array of all
texts would show this but needs many times their size, so positions are ranked in rounds of growing length, and only
those that are still shared by several documents stay in the next round:

1. 24 bytes, at sampled positions. Among the 27 places where a string of 24 bytes starts in a window of 50, the one with
   the smallest hash is the window's anchor. Equal windows have equal anchors, so a window whose anchor's 24 bytes occur
   in one document only is unique.
2. 50 to 76 bytes: a run of neighbouring windows with one anchor. If an earlier document has the same run, all its windows
   are covered.
3. 50 bytes at every position of the runs left, where passages begin and end.

In each round Spark deals the ranks by value, tasks sort them, and the answers go back to the texts. Documents are dealt
into chunks of bounded size, and a chunk asks about each rank once, so a passage shared by any number of documents adds
one entry for each chunk. Ranks are 64-bit hashes of the bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from eventlake.llm.common import whole_row

LENGTH = 50
SAMPLE = 24
#: Text in a chunk, and text whose ranks meet in a bucket. A chunk sends one row to each bucket that it has ranks for.
CHUNK_BYTES = 2 << 20
BUCKET_BYTES = 12 << 20
SLICE = 1 << 17
#: Ranks that a bucket sorts at once; more are taken in parts.
SORTED_RANKS = 1 << 20

_U = np.uint64
_BASE = 0x9E3779B97F4A7C15
_BYTE = (np.arange(1, 257, dtype=_U) * _U(0xD6E8FEB86659FD93)) ^ (np.arange(1, 257, dtype=_U) * _U(0xFF51AFD7ED558CCD) >> _U(29))
_PLACE = _U((1 << 20) - 1)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> _U(32)) * _U(0xBF58476D1CE4E5B9)
    return (x ^ x >> _U(29)) * _U(0x94D049BB133111EB) ^ x >> _U(32)


def _join(left: np.ndarray, right: np.ndarray, a: int, b: int) -> np.ndarray:
    """Hashes of the strings of ``a + b`` bytes at each place, from those of their first ``a`` and last ``b`` bytes."""
    n = len(right) - a
    return left[:n] * _U(pow(_BASE, b, 1 << 64)) + right[a:]


class Chunk:
    """The texts of some documents as one run of bytes, ranked as far as the ``answers`` of earlier rounds go."""

    def __init__(self, table: pa.Table) -> None:
        order = pc.sort_indices(table.select(["doc_id", "text"]), [("doc_id", "ascending"), ("text", "ascending")])
        self.table = table = table.take(order)
        self.ids = table["doc_id"].to_numpy()
        texts = [t.as_py() or b"" for t in table["text"]]
        self.starts = np.cumsum([0, *map(len, texts)])
        self.data = np.frombuffer(b"".join(texts), np.uint8)

    def slices(self) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
        """First window, window hashes, and for each window its anchor's place (-1 if it leaves its text) and all sampled hashes."""
        for start in range(0, len(self.data) - LENGTH + 1, SLICE):
            h1 = _BYTE[self.data[start : start + SLICE + LENGTH - 1]]
            h2 = _join(h1, h1, 1, 1)
            h4 = _join(h2, h2, 2, 2)
            h8 = _join(h4, h4, 4, 4)
            h16 = _join(h8, h8, 8, 8)
            windows = _join(_join(h16, h16, 16, 16), _join(h16, h2, 16, 2), 32, 18)
            sampled = _mix(_join(h16, h8, 16, 8))
            low = sampled & ~_PLACE | np.arange(len(sampled), dtype=_U)
            for step in (1, 2, 4, 8, LENGTH - SAMPLE + 1 - 16):
                low = np.minimum(low[:-step], low[step:])
            anchors = (low & _PLACE).astype(np.int64)
            ends = self.starts[np.searchsorted(self.starts, start, "right") : np.searchsorted(self.starts, start + SLICE + LENGTH)]
            crossing = (np.unique(ends)[:, None] - np.arange(1, LENGTH) - start).ravel()
            anchors[crossing[(crossing >= 0) & (crossing < len(anchors))]] = -1
            yield start, windows, anchors, sampled

    def rank_runs(self) -> None:
        found = []
        for start, windows, anchors, sampled in self.slices():
            first = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
            last = np.append(first[1:], len(anchors)) - 1
            first, last = first[anchors[first] >= 0], last[anchors[first] >= 0]
            run = _mix(windows[first] * _U(3) + _mix(windows[last] + (last - first).astype(_U)))
            found.append((first + start, last + start, sampled[anchors[first]], run))
        self.first, self.last, self.anchor, self.run = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 2 + (np.zeros(0, _U),) * 2
        self.doc = self.ids[np.searchsorted(self.starts, self.first, "right") - 1] if found else np.zeros(0, np.int64)

    def keep(self, wanted: np.ndarray) -> None:
        self.first, self.last, self.anchor, self.run, self.doc = (x[wanted] for x in (self.first, self.last, self.anchor, self.run, self.doc))

    def window_ranks(self) -> tuple[np.ndarray, np.ndarray]:
        """Places and hashes of all windows of the runs kept."""
        places, ranks = [np.zeros(0, np.int32)], [np.zeros(0, _U)]
        for start, windows, _, _ in self.slices():
            a, b = np.searchsorted(self.first, [start, start + SLICE])
            change = np.zeros(len(windows) + 1, np.int8)
            change[self.first[a:b] - start] += 1
            change[self.last[a:b] + 1 - start] -= 1
            own = np.flatnonzero(np.cumsum(change[:-1]))
            places.append((own + start).astype(np.int32))
            ranks.append(_mix(windows[own]))
        return np.concatenate(places), np.concatenate(ranks)

    def documents_at(self, places: np.ndarray) -> np.ndarray:
        return self.ids[np.searchsorted(self.starts, places, "right") - 1] if len(places) else places


class Question:
    """Distinct ranks of a chunk, each with the lowest value it has there, and what other chunks know about them."""

    def __init__(self, ranks: np.ndarray, values: np.ndarray) -> None:
        order = np.lexsort((values, ranks)).astype(np.int32)
        ranks = ranks[order]
        new = np.concatenate([[True], ranks[1:] != ranks[:-1]])[: len(ranks)]
        begins = np.flatnonzero(new)
        ends = np.append(begins[1:], len(ranks))[: len(begins)] - 1
        self.ranks, self.lowest = ranks[begins], values[order[begins]]
        self.several = self.lowest != values[order[ends]]
        self.group = np.empty(len(ranks), np.int32)
        self.group[order] = np.cumsum(new, dtype=np.int32) - 1

    def rows(self, chunk: int, step: int, buckets: int, keys: type, values: type | None) -> list[tuple]:
        """The question, cut by the bucket that each rank belongs to. ``keys`` of 32 bits do where a false match only costs time."""
        bucket = ((self.ranks >> _U(40)) * _U(buckets) >> _U(24)).astype(np.int64)
        cuts = np.searchsorted(bucket, np.arange(buckets + 1))
        value = self.lowest.astype(values) if values else None
        return [(chunk, step, b, self.ranks[i:j].astype(keys).tobytes(), value[i:j].tobytes() if values else b"") for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]


#: Rounds: sampled bytes, runs of an anchor, the first owner of a run, the first owner of a window.
SEEN, RUNS, RUN_OWNER, WINDOW_OWNER = range(4)
FORMATS = {SEEN: (np.uint32, None), RUNS: (np.uint32, _U), RUN_OWNER: (_U, np.int64), WINDOW_OWNER: (_U, np.int64)}
ASKED = "chunk int, step int, bucket int, ranks binary, values binary"
ANSWERED = "chunk int, step int, bucket int, bits binary, n int"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}
    fields = [c.split() for c in schema.split(", ")]
    columns = list(zip(*rows)) or [()] * len(fields)
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, columns)})


def answer(asked: pa.Table) -> pa.Table:
    """For each rank asked about in a bucket: does any chunk have a lower value (owners), or another value (else)?

    Ranks are sorted in parts of bounded size, chosen by their lowest bits, so the work space doesn't grow with the bucket.
    """
    out = []
    steps = asked["step"].to_numpy()
    for step in np.unique(steps).tolist():
        rows = np.flatnonzero(steps == step).tolist()
        keys, kind = FORMATS[step]
        ranks = [np.frombuffer(asked["ranks"][i].as_buffer(), keys) for i in rows]
        values = [np.frombuffer(asked["values"][i].as_buffer(), kind) if kind else None for i in rows]
        chunks = [asked["chunk"][i].as_py() for i in rows]
        yes = [np.zeros(len(r), bool) for r in ranks]
        parts = 1 << (sum(map(len, ranks)) // SORTED_RANKS).bit_length()
        for part in range(parts):
            own = [np.flatnonzero(r & keys(parts - 1) == part) for r in ranks]
            found = np.concatenate([v[o] if kind else np.full(len(o), c) for v, o, c in zip(values, own, chunks)])
            bits = _others(np.concatenate([r[o] for r, o in zip(ranks, own)]), found, step in (RUN_OWNER, WINDOW_OWNER))
            for y, o, b in zip(yes, own, np.split(bits, np.cumsum([len(o) for o in own])[:-1])):
                y[o] = b
        buckets = [asked["bucket"][i].as_py() for i in rows]
        out += [(c, step, b, np.packbits(y).tobytes(), len(y)) for c, b, y in zip(chunks, buckets, yes)]
    return _table(out, ANSWERED)


def _others(ranks: np.ndarray, values: np.ndarray, lower: bool) -> np.ndarray:
    """For each place: does an equal rank have a lower value, or (``lower`` false) any other value?"""
    if not len(ranks):
        return np.zeros(0, bool)
    order = np.argsort(ranks, kind="stable")
    ranks, values = ranks[order], values[order]
    begins = np.flatnonzero(np.concatenate([[True], ranks[1:] != ranks[:-1]]))
    spread = lambda x: np.repeat(x, np.diff(begins, append=len(ranks)))
    lowest = np.minimum.reduceat(values, begins)
    yes = np.empty(len(ranks), bool)
    yes[order] = spread(lowest) < values if lower else spread(lowest != np.maximum.reduceat(values, begins))
    return yes


def ranked(texts: pa.Table, answers: pa.Table | None, buckets: int) -> tuple[list[tuple], Chunk, np.ndarray]:
    """The next question of a chunk, given the answers to those before, or, after the last, its covered windows."""
    number = texts["chunk"][0].as_py()
    known: dict[int, list] = {}
    for r in sorted(answers.to_pylist() if answers else [], key=lambda r: (r["step"], r["bucket"])):
        known.setdefault(r["step"], []).append(np.unpackbits(np.frombuffer(r["bits"], np.uint8), count=r["n"]).astype(bool))
    bits = {step: np.concatenate(parts) for step, parts in known.items()}
    nothing = np.zeros(0, bool)
    last = answers is not None and "done" in answers.schema.names
    chunk = Chunk(texts)
    chunk.rank_runs()
    seen = Question(chunk.anchor, chunk.doc)
    if answers is None:
        return seen.rows(number, SEEN, buckets, *FORMATS[SEEN]), chunk, nothing
    chunk.keep((seen.several | bits.get(SEEN, nothing))[seen.group])
    runs, owner = Question(chunk.anchor, chunk.run), Question(chunk.run, chunk.doc)
    # the last bit tells chunks with one run of an anchor that this one has more, even if the lowest is the same
    runs.lowest = runs.lowest & ~_U(1) | runs.several.astype(_U)
    if RUN_OWNER not in bits and not last:
        rows = runs.rows(number, RUNS, buckets, *FORMATS[RUNS]) + owner.rows(number, RUN_OWNER, buckets, *FORMATS[RUN_OWNER])
        return rows, chunk, nothing
    covered = bits.get(RUN_OWNER, nothing)[owner.group] | (chunk.doc > owner.lowest[owner.group])
    whole = np.stack([chunk.first[covered], chunk.last[covered]])
    chunk.keep(~covered & (runs.several | bits.get(RUNS, nothing))[runs.group])
    places, ranks = chunk.window_ranks()
    docs = chunk.documents_at(places)
    windows = Question(ranks, docs)
    if not last:
        return windows.rows(number, WINDOW_OWNER, buckets, *FORMATS[WINDOW_OWNER]), chunk, nothing
    single = places[bits.get(WINDOW_OWNER, nothing)[windows.group] | (docs > windows.lowest[windows.group])]
    return [], chunk, np.concatenate([whole, np.stack([single, single])], 1)


KEPT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def remaining(chunk: Chunk, covered: np.ndarray) -> Iterator[tuple[int, bytes, int, int]]:
    """Each document's doc_id, remaining bytes, removed bytes and removed runs. ``covered``: first and last windows of runs."""
    change = np.zeros(len(chunk.data) + 1, np.int32)
    np.add.at(change, covered[0], 1)
    np.add.at(change, covered[1] + LENGTH, -1)
    gone = np.cumsum(change[:-1]) > 0
    for doc_id, start, stop in zip(chunk.ids.tolist(), chunk.starts, chunk.starts[1:]):
        own = gone[start:stop]
        removed = int(own.sum())
        spans = int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()) if removed else 0
        yield doc_id, chunk.data[start:stop][~own].tobytes() if removed else chunk.data[start:stop].tobytes(), removed, spans


def _without_repeats(docs: DataFrame, write: Callable[[Chunk, np.ndarray], pa.Table], schema: str | T.StructType, chunk_bytes: int, bucket_bytes: int) -> DataFrame:
    """Run all rounds over ``docs`` (doc_id, text) and ``write`` each chunk of documents with its covered windows."""
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    chunks, buckets = total // chunk_bytes + 1, total // bucket_bytes + 1
    number = F.pmod(F.xxhash64(F.lit("chunk"), "doc_id"), F.lit(chunks)).cast("int")
    last_id = F.lit((1 << 63) - 1)  # documents without an id count as the latest
    texts = docs.select(number.alias("chunk"), F.coalesce(F.col("doc_id").cast("long"), last_id).alias("doc_id"), F.col("text").cast("string").cast("binary").alias("text"), *[c for c in docs.columns if c not in ("doc_id", "text")])
    by_chunk = texts.groupBy("chunk")

    def first(own: pa.Table) -> pa.Table:
        return _table(ranked(own, None, buckets)[0], ASKED)

    def next_(own: pa.Table, answers: pa.Table) -> pa.Table:
        return _table(ranked(own, answers, buckets)[0] if own.num_rows else [], ASKED)

    def finish(own: pa.Table, answers: pa.Table) -> pa.Table:
        answers = answers.append_column("done", pa.array([True] * answers.num_rows, pa.bool_()))
        _, chunk, covered = ranked(own, answers, buckets)
        return write(chunk, covered)

    solve = lambda asked: asked.groupBy("bucket").applyInArrow(answer, ANSWERED)
    known = solve(by_chunk.applyInArrow(first, ASKED))
    for _ in range(2):
        known = known.union(solve(by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(next_, ASKED)))
    return by_chunk.cogroup(known.groupBy("chunk")).applyInArrow(finish, schema)


def repeated_passages(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """What is left of every row of ``docs`` (doc_id, text): doc_id, n_bytes, n_removed, n_spans and kept_sha256.

    Texts are UTF-8 bytes; null counts as empty. Matches never cross documents, overlaps count, and strings are judged on the
    input, not on what is left. Rows with equal doc_ids don't cover each other; rows without one come last.
    """
    def digest(chunk: Chunk, covered: np.ndarray) -> pa.Table:
        rows = [(i if i < (1 << 63) - 1 else None, len(kept) + removed, removed, spans, hashlib.sha256(kept).hexdigest()) for i, kept, removed, spans in remaining(chunk, covered)]
        return _table(rows, KEPT)

    return _without_repeats(docs.select("doc_id", "text"), digest, KEPT, chunk_bytes, bucket_bytes)


def replace_texts(docs: DataFrame, chunk_bytes: int = CHUNK_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """The rows of ``docs`` with repeated passages cut out of their texts, and n_chars, if there is one, counted anew.

    Bytes of a character cut in half go too. Rows of which a cut leaves only white space are dropped; all columns stay.
    A document is handled by one task, so the longest one must fit its memory about 50 times.
    """
    rows = docs.select("doc_id", "text", whole_row(docs.drop("text")).alias("row"))

    def rest(chunk: Chunk, covered: np.ndarray) -> pa.Table:
        texts = [kept.decode("utf-8", "ignore") if removed else None for _, kept, removed, _ in remaining(chunk, covered)]
        cut = pa.array([text is not None for text in texts], pa.bool_())
        texts = pc.if_else(cut, pa.array(texts, pa.string()), chunk.table["text"].combine_chunks().cast(pa.string()))
        return pa.table({"row": chunk.table["row"], "text": texts, "cut": cut})

    schema = T.StructType([rows.schema["row"], T.StructField("text", T.StringType()), T.StructField("cut", T.BooleanType())])
    left = _without_repeats(rows, rest, schema, chunk_bytes, bucket_bytes).where(~F.col("cut") | F.col("text").rlike(r"\S"))
    columns = {c: F.col("row").getField(c) for c in docs.columns if c != "text"} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("cut"), F.length("text")).otherwise(columns["n_chars"]).cast(docs.schema["n_chars"].dataType)
    return left.select(*[columns[c].alias(c) for c in docs.columns])
