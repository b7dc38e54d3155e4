"""Collocations: phrases that occur far more often than their parts would by chance, from an FM-index of each block of text.

Texts are taken in blocks, and each block becomes one sequence of word numbers with a mark wherever a phrase must end. The
block's FM-index is the Burrows-Wheeler transform of that sequence: all places where a phrase occurs form one interval of
it, and the words inside the interval are those that precede the phrase, so each splits off the interval of a phrase one
word longer. That interval also lies inside the one of the longer phrase's own beginning, which looks the phrase up from
its other side.

Phrases grow by one word in each round. A block sends its counts as packed arrays, dealt into buckets by phrase; Spark
brings each bucket together, which sums the counts over all blocks and tells every block which of its phrases are frequent.
Only those grow on, as no longer phrase is more frequent than the phrases inside it. All counts are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import rank_in_group, stored

BLOCK_BYTES = 4 << 20
#: Words of the corpus for each bucket, in which at most as many phrases of one length meet.
BUCKET_WORDS = 1 << 21
LONGEST = 5
LEAST = 100
#: A-Z in lower case, tabs as spaces, and everything that ends a phrase as a line break.
FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t.,;:!?\x0b\x0c\r", bytes(range(97, 123)) + b" " + b"\n" * 9)
SEQUENCES = "block long, sequence binary, lang array<string>, word array<string>, n array<int>"
INDEX = "block long, before binary, ids binary"


def word_sequence(texts: dict[str, list[bytes]]) -> tuple[np.ndarray, list[tuple[str, pa.Array]]]:
    """Word numbers from 1 of all texts, with 0 where a phrase must end, and the different words of each language in that order."""
    parts, words, known = [np.zeros(1, np.int32)], [], 0
    for lang, own in texts.items():
        data = b"\n".join(own).translate(FOLD).replace(b"\n", b" \n ")
        whole = pa.LargeStringArray.from_buffers(1, pa.py_buffer(np.array([0, len(data)])), pa.py_buffer(data))
        coded = pc.split_pattern(whole, " ").flatten().dictionary_encode()
        real = ~pc.is_in(coded.dictionary, pa.array(["", "\n"], pa.large_string())).to_numpy(zero_copy_only=False)
        number = np.where(real, np.cumsum(real) + known, np.where(pc.equal(coded.dictionary, "\n").to_numpy(zero_copy_only=False), 0, -1)).astype(np.int32)
        sequence = number[coded.indices.to_numpy()]
        parts += [sequence[sequence >= 0], np.zeros(1, np.int32)]
        words.append((lang, coded.dictionary.filter(pa.array(real))))
        known += int(real.sum())
    return np.concatenate(parts), words


def transform(sequence: np.ndarray) -> np.ndarray:
    """Burrows-Wheeler transform of ``sequence``, which ends with 0: the words before its suffixes, sorted by their first eight words."""
    rank = sequence.astype(np.int64)
    for step in (1, 2, 4):
        after = np.concatenate([rank[step:], np.zeros(min(step, len(rank)), np.int64)])
        rank = np.unique(rank * (rank.max() + 1) + after, return_inverse=True)[1]
    return sequence[np.argsort(rank, kind="stable") - 1]


def extend(before: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, ...]:
    """All ways to put one word before phrases, given the intervals [``low``, ``high``) of phrases of one length, sorted.

    Returns for each longer phrase the place of the old one, the word, and the new interval's start and size. Phrases
    whose beginning has none of the given intervals are left out.
    """
    sizes = high - low
    old = np.repeat(np.arange(len(low)), sizes)
    places = np.arange(len(old)) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    old, places = old[before[places] > 0], places[before[places] > 0]
    words = int(before.max(initial=0)) + 1
    longer, first, count = np.unique(old * words + before[places], return_index=True, return_counts=True)
    sorted_place = np.empty(len(before), np.int64)
    sorted_place[np.argsort(before, kind="stable")] = np.arange(len(before))
    start = sorted_place[places[first]]
    outer = np.searchsorted(low, start, "right") - 1
    known = (outer >= 0) & (start < high[outer])
    return tuple(x[known] for x in (longer // words, longer % words, start, count))


def packed(values: np.ndarray, kind: str) -> bytes:
    """Numbers byte by byte, all first bytes first, so that small ones compress well."""
    return np.ascontiguousarray(values.astype(kind)).view(np.uint8).reshape(-1, np.dtype(kind).itemsize).T.tobytes()


def unpacked(data: bytes, kind: str) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(data, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


#: Phrases of one block in one bucket: sorted keys as differences, how often and where in the block's index they occur.
COUNTED = "block long, bucket int, keys binary, counts binary, starts binary"
#: What a bucket tells each block about its frequent phrases; in the row of block -1, all frequent phrases and their sums.
TOLD = "block long, ids binary, counts binary, starts binary, keys binary"


def _table(rows: list[tuple], schema: str) -> pa.Table:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary()}
    fields = [c.split() for c in schema.split(", ")]
    return pa.table({name: pa.array(c, kinds[kind]) for (name, kind), c in zip(fields, list(zip(*rows)) or [()] * len(fields))})


def _longer(block: int, before: np.ndarray, ids: np.ndarray, low: np.ndarray, high: np.ndarray, phrases: np.ndarray, buckets: int) -> pa.Table:
    """The phrases that one more word makes of ``phrases`` (their ids), dealt into buckets. A key is the word's id and the old phrase's."""
    old, word, start, count = extend(before, low, high)
    keys = ids[word].astype(np.int64) << 31 | phrases[old]
    bucket = ((keys * 0x2545F4914F6CDD1D >> 33) % buckets).astype(np.int32)
    order = np.lexsort((keys, bucket))
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    parts = [(b, order[i:j]) for b, (i, j) in enumerate(zip(cuts, cuts[1:])) if i < j]
    return _table([(block, b, packed(np.diff(keys[o], prepend=0), "<i8"), packed(count[o], "<i4"), packed(start[o], "<i4")) for b, o in parts], COUNTED)


def sum_counts(counted: pa.Table, least: int, buckets: int) -> pa.Table:
    """Sum a bucket's counts by phrase, and number the phrases that reach ``least``."""
    rows = counted.to_pylist()
    keys = [np.cumsum(unpacked(r["keys"], "<i8")) for r in rows]
    counts = [unpacked(r["counts"], "<i4") for r in rows]
    phrases, place = np.unique(np.concatenate(keys), return_inverse=True)
    sums = np.bincount(place, np.concatenate(counts), len(phrases)).astype(np.int64)  # exact below 2^53
    number = np.where(sums >= least, np.cumsum(sums >= least) - 1, -1)
    number[number >= 0] = number[number >= 0] * buckets + rows[0]["bucket"]
    own = np.split(number[place], np.cumsum([len(k) for k in keys])[:-1])
    told = [(r["block"], packed(n[n >= 0], "<i4"), packed(c[n >= 0], "<i4"), packed(unpacked(r["starts"], "<i4")[n >= 0], "<i4"), None) for r, n, c in zip(rows, own, counts) if (n >= 0).any()]
    frequent = number >= 0
    return _table([*told, (-1, packed(number[frequent], "<i4"), packed(sums[frequent], "<i8"), None, packed(phrases[frequent], "<i8"))], TOLD)


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Phrases that occur at least ``least`` times in a language: (ids, a); the words behind the ids: (id, lang, word); words by language: (lang, n)."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            sizes = np.cumsum(pc.binary_length(batch.column(1)).to_numpy())
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + block_bytes, "right")))
                texts: dict[str, list[bytes]] = {}
                for lang, text in zip(batch.column(0).slice(start, stop - start).to_pylist(), batch.column(1).slice(start, stop - start).to_pylist()):
                    texts.setdefault(lang, []).append(text)
                sequence, words = word_sequence(texts)
                langs = [lang for lang, own in words for _ in range(len(own))]
                columns = [[block], [packed(sequence, "<i4")], [langs], [[w for _, own in words for w in own.to_pylist()]], [np.bincount(sequence)[1:]]]
                kinds = [pa.int64(), pa.binary(), pa.list_(pa.string()), pa.list_(pa.string()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], ["block", "sequence", "lang", "word", "n"])
                start, block = stop, block + 1

    def build(own: pa.Table, told: pa.Table) -> pa.Table:
        sequence = unpacked(own["sequence"][0].as_py(), "<i4")
        ids = np.sort(told["id"].to_numpy())
        number = np.zeros(sequence.max(initial=0) + 1, np.int32)  # rare words end a phrase too
        number[told["place"].to_numpy() + 1] = np.searchsorted(ids, told["id"].to_numpy()) + 1
        before = transform(number[sequence])
        return pa.table({"block": own["block"], "before": pa.array([packed(before, "<i4")]), "ids": pa.array([packed(np.concatenate([[0], ids]), "<i4")])})

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for i in range(batch.num_rows) for r in batch.slice(i, 1).to_pylist()):
            before, ids = unpacked(row["before"], "<i4"), unpacked(row["ids"], "<i4")
            ends = np.cumsum(np.bincount(before, minlength=len(ids)))
            yield from _longer(row["block"], before, ids, ends[:-1], ends[1:], ids[1:], buckets).to_batches()

    def grow(own: pa.Table, told: pa.Table) -> pa.Table:
        start, count, phrases = (np.concatenate([np.zeros(0, np.int32), *(unpacked(x.as_py(), "<i4") for x in told[name])]) for name in ("starts", "counts", "ids"))
        if not own.num_rows or not len(start):
            return _table([], COUNTED)
        order = np.argsort(start)
        low = start[order].astype(np.int64)
        before, ids = (unpacked(own[name][0].as_py(), "<i4") for name in ("before", "ids"))
        return _longer(own["block"][0].as_py(), before, ids, low, low + count[order], phrases[order], buckets)

    def phrase_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for batch in batches for r in batch.to_pylist()):
            keys = unpacked(row["keys"], "<i8")
            yield from pa.table({"id": unpacked(row["ids"], "<i4"), "word": keys >> 31, "old": keys & (1 << 31) - 1, "a": unpacked(row["counts"], "<i8")}).to_batches()

    rows = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text"))
    blocks = stored(rows.mapInArrow(read, SEQUENCES), "word-sequences")
    words = blocks.select("block", F.posexplode(F.arrays_zip("lang", "word", "n")).alias("place", "w")).select(F.col("block").alias("of"), "place", "w.*")
    frequent = stored(words.groupBy("lang", "word").agg(F.sum("n").alias("a")).where(F.col("a") >= least), "frequent-words")
    frequent = stored(rank_in_group(frequent, [], ["lang", "word"], "id").withColumn("id", F.col("id").cast("int")), "numbered-words")
    told = words.join(frequent, ["lang", "word"]).select("of", "place", "id")
    sizes = stored(words.groupBy("lang").agg(F.sum("n").alias("n")), "words-by-language")
    buckets = (sizes.agg(F.sum("n")).first()[0] or 0) // BUCKET_WORDS + 1
    index = stored(blocks.select("block", "sequence").groupBy("block").cogroup(told.groupBy("of")).applyInArrow(build, INDEX), "block-indexes")
    last = frequent.select("id", F.array("id").alias("ids"), "a")
    found = last
    counted = index.mapInArrow(pairs, COUNTED)
    for length in range(2, longest + 1):
        told = stored(counted.groupBy("bucket").applyInArrow(lambda bucket: sum_counts(bucket, least, buckets), TOLD), "frequent-phrases")
        longer = told.where("block < 0").mapInArrow(phrase_rows, "id int, word long, old long, a long")
        longer = longer.join(last.select(F.col("id").alias("of"), "ids"), F.col("old") == F.col("of"))
        last = stored(longer.select("id", F.concat(F.array(F.col("word").cast("int")), "ids").alias("ids"), "a"), "phrases")
        found = found.union(last)
        if length < longest:
            counted = index.groupBy("block").cogroup(told.where("block >= 0").withColumnRenamed("block", "of").groupBy("of")).applyInArrow(grow, COUNTED)
    return found.select("ids", "a"), frequent.select("id", "lang", "word"), sizes


def association(a: str, n: str, l: str, r: str) -> Column:
    """1000 * a * n / (l * r) of four columns, rounded down; exact for counts below 10^15."""
    return F.expr(f"cast(1000 as decimal(4,0)) * cast({a} as decimal(15,0)) * cast({n} as decimal(15,0)) div (cast({l} as decimal(18,0)) * cast({r} as decimal(18,0)))")


def collocations(docs: DataFrame, top: int = 2000, least: int = LEAST, longest: int = LONGEST, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """The ``top`` phrases of each language by score: lang, rank (from 1), phrase, a, l, r, n and score.

    Reads lang and text of ``docs``; a null lang is ``und`` and a null text empty. Words are runs of anything but spaces and tabs, A-Z in
    lower case, and no phrase goes past one of ``.,;:!?`` or a line break. ``a`` is how often a phrase of 2 to ``longest`` words occurs (``least``
    times or more), ``n`` the words of its language, ``l`` and ``r`` how often the two parts occur into which it falls most
    easily, and the score 1000 * a * n / (l * r), rounded down. A phrase that only occurs inside one longer phrase is left out. Repeated rows
    all count; no rows give no rows. A document is handled by one task, which needs about 50 times its size as memory.
    """
    found, words, sizes = frequent_phrases(docs, least, longest, block_bytes)
    found = stored(found, "phrases")
    part = lambda name, count: found.select(F.col("ids").alias(name), F.col("a").alias(count))
    phrases = found.where(F.size("ids") > 1)
    shorter = phrases.where(F.size("ids") > 2).select("a", F.explode(F.array(F.expr("slice(ids, 1, size(ids) - 1)"), F.expr("slice(ids, 2, size(ids) - 1)"))).alias("ids"))
    whole = phrases.join(shorter, ["ids", "a"], "left_anti")
    named = whole.select("ids", F.posexplode("ids").alias("place", "id")).join(words, "id").groupBy("ids").agg(F.first("lang").alias("lang"), F.array_sort(F.collect_list(F.struct("place", "word"))).alias("words"))
    named = named.select(F.col("ids").alias("of"), "lang", F.array_join(F.transform("words", lambda w: w["word"]), " ").alias("phrase"))
    cuts = whole.select("ids", "a", F.explode(F.expr("sequence(1, size(ids) - 1)")).alias("k")).select("ids", "a", "k", F.expr("slice(ids, 1, k)").alias("first"), F.expr("slice(ids, k + 1, size(ids) - k)").alias("rest"))
    cuts = cuts.join(part("first", "l"), "first").join(part("rest", "r"), "rest")
    cuts = cuts.join(named, F.col("ids") == F.col("of")).join(F.broadcast(sizes), "lang")  # one row for each language
    score = association("a", "n", "l", "r")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    ranked = best.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return ranked.withColumn("rank", rank).where(F.col("rank") <= top).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
