"""Near-duplicate documents by SimHash fingerprints and a Manhattan-distance grid join.

A document's fingerprint has 64 bits: each bit is set if it is set in over half of the XXH64 hashes of the document's
word shingles. Two fingerprints link if few bits differ, and linked documents form groups.

To find the links, a fingerprint is embedded as its bit counts in 32 segments of 2 bits. The Manhattan distance of two
embeddings never exceeds the number of differing bits. If it is at most 3 over all segments, it is at most 1 over
one half of them, so an equi-join on grid cells of half an embedding, one side probing its own cell and the cells one
step above, finds every link. The bit distance of each pair found is then checked exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import connected_components, stored, whole_row

LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))
MAX_GRID_BITS = 3


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """SimHash of the lower-cased text's word shingles, repeats included, as a signed 64-bit integer; 0 without a word."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(LOWER).split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, 42) for s in shingles), np.uint64)
    return int(np.packbits(_set_bits(hashes) * 2 > len(hashes)).view(">i8")[0])


def _set_bits(hashes: np.ndarray, block: int = 1 << 16) -> np.ndarray:
    """How many hashes have each bit set, highest bit first, in blocks so that a very long text needs little memory."""
    counts = np.zeros(64, np.int64)
    for i in range(0, len(hashes), block):
        counts += np.unpackbits(hashes[i : i + block].astype(">u8").view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
    return counts


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Columns doc_id, text_hash and fingerprint (all long) for every row of ``docs``."""
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = pa.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), prints], ["doc_id", "text_hash", "fingerprint"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), F.col("text").cast("string"))
    return rows.mapInArrow(hashed, "doc_id long, text_hash long, fingerprint long")


def links(prints: DataFrame, max_bits: int = MAX_GRID_BITS) -> DataFrame:
    """Every pair a, b of different values in column fingerprint that differ in at most ``max_bits`` (0 to 3) bits."""
    if not 0 <= max_bits <= MAX_GRID_BITS:
        raise ValueError(f"max_bits must be 0 to {MAX_GRID_BITS}")
    distinct = prints.select("fingerprint").distinct()
    halves = F.explode(F.array(F.col("fingerprint").bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftrightunsigned("fingerprint", 32) + F.lit(1 << 32)))
    # 16 fields of 2 bits, each holding the bit count (0 to 2) of its segment; bit 32 tells the halves apart
    counts = F.col("half") - F.shiftright("half", 1).bitwiseAND(F.lit(0x55555555))
    cells = distinct.select("fingerprint", halves.alias("half")).select("fingerprint", counts.alias("cell"))
    above = [F.when(F.shiftright("cell", 2 * i).bitwiseAND(F.lit(3)) < 2, F.col("cell") + F.lit(1 << (2 * i))) for i in range(16)]
    probes = cells.select(F.col("fingerprint").alias("a"), F.explode(F.array_compact(F.array("cell", *above))).alias("cell"))
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))).between(1, max_bits)
    found = probes.join(cells.withColumnRenamed("fingerprint", "b"), "cell").where(near)
    return found.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_GRID_BITS) -> DataFrame:
    """Columns doc_id, fingerprint (long) and component_id: the smallest doc_id that links lead to, itself included.

    Reads columns doc_id and text of ``docs`` and ignores all others. A null, empty or white-space text has fingerprint
    0 and links like any other. Repeated rows are all returned. Rows with a null doc_id are grouped too; a group of only
    such rows has a null component_id. An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = _with_group(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), links(prints, max_bits))
    smallest = first.groupBy("group").agg(F.min("first_id").alias("component_id"))
    groups = first.join(smallest, "group").select("fingerprint", "component_id")
    return prints.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")


def _with_group(distinct: DataFrame, linked: DataFrame) -> DataFrame:
    """``distinct`` (one row for each fingerprint) with column group: a fingerprint that stands for all those linked."""
    found = connected_components(linked, "fingerprint-links")
    return distinct.join(found, distinct.fingerprint == found.node, "left").select(distinct["*"], F.coalesce("component", "fingerprint").alias("group"))


def keep_first_of_group(docs: DataFrame, shingle_words: int = 3, max_bits: int = MAX_GRID_BITS) -> DataFrame:
    """One row of ``docs`` for each near-duplicate group, with all its columns.

    The smallest doc_id stays, rows without one come last, and ties go to the text with the smallest hash. So every group
    keeps a row, whatever its doc_ids are, and different texts that share a doc_id are all judged by their own group.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    order = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")
    first = _with_group(prints.groupBy("fingerprint").agg(F.min(order).alias("first")), links(prints, max_bits))
    kept = first.groupBy("group").agg(F.min("first").alias("_first")).select("_first")
    rows = docs.select(whole_row(docs).alias("document"), F.col("doc_id").cast("long").alias("_id"), F.xxhash64("text").alias("_hash"))
    chosen = rows.join(kept, rows["_id"].eqNullSafe(kept["_first.doc_id"]) & (rows["_hash"] == kept["_first.text_hash"]), "left_semi")
    return chosen.dropDuplicates(["_id", "_hash"]).select("document.*")
