"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are cut. What is left is bin packing, which depends on nothing but how many pieces
there are of each length. That histogram has at most one row for each token count, so it is solved in one place at any
corpus size: bin completion fills a sequence around the longest piece left, tries undominated fillings in order of waste,
prunes where the waste so far rules out an improvement, and starts from the best-fit solution as incumbent. Each filling
is used as often as the histogram allows. Spark then numbers the pieces of each length and looks up their places.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import rank_in_group, stored

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0


class CachedTokenizer:
    """Token ids of whole texts from a byte-level BPE file of the ``tokenizers`` library, as little-endian 32-bit bytes.

    Such a tokenizer never merges across a single space between two visible characters, so a text is cut there and each
    distinct piece is encoded once and remembered. The ids equal those of encoding the text in one go.
    """

    MOST_PIECES = 1_000_000
    _open: dict[str, CachedTokenizer] = {}

    def __init__(self, path: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.pieces: dict[str, bytes] = {}
        self.tails: dict[str, bytes] = {}
        # Byte-level BPE writes every byte as one character: visible ones as themselves, the others from 256 on.
        visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
        hidden = [b for b in range(256) if b not in visible]
        self.letters = {b: chr(b) for b in visible} | {b: chr(256 + i) for i, b in enumerate(hidden)}

    @classmethod
    def shared(cls, path: str) -> CachedTokenizer:
        """One tokenizer for each Python worker and file."""
        if path not in cls._open:
            cls._open[path] = cls(path)
        return cls._open[path]

    def _whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a space and ``piece``. Letters after a space are one unit of the tokenizer; what follows starts another."""
        word = WORD_START.match(piece)
        if not word or not word[0].isalpha():
            return self._whole(" " + piece)
        if word.end() < len(piece):
            tail = piece[word.end() :]
            if tail not in self.tails:
                self.tails[tail] = self._whole(tail)
            return self._remembered(word[0]) + self.tails[tail]
        units = (" " + piece).encode().decode("latin1").translate(self.letters)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(units)]).tobytes()

    def _remembered(self, piece: str) -> bytes:
        ids = self.pieces.get(piece)
        if ids is None:
            ids = self.pieces[piece] = self._piece(piece)
        return ids

    def encode(self, texts: list[str]) -> Iterator[bytes]:
        for memory in (self.pieces, self.tails):
            if len(memory) > self.MOST_PIECES:
                memory.clear()
        cut = [text.split(" ") for text in texts]
        for piece in set(chain.from_iterable(cut)).difference(self.pieces):
            if piece and not piece[0].isspace() and not piece[-1].isspace():
                self._remembered(piece)
        known = self.pieces.__getitem__
        for text, (first, *rest) in zip(texts, cut):
            try:
                if rest and (not first or first[-1].isspace()):
                    raise KeyError(first)
                yield self._whole(first) + b"".join(map(known, rest))
            except KeyError:  # a run of white space: cut only at spaces between visible characters
                first, *rest = BETWEEN_VISIBLE.split(text)
                yield self._whole(first) + b"".join(map(self._remembered, rest))


WORD_START = re.compile(r"[^\W\d_]+")
BETWEEN_VISIBLE = re.compile(r"(?<=\S) (?=\S)")
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def token_pieces(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Every document's tokens and the end-of-document id, cut only if longer than a sequence; the first piece takes the rest.

    ``with_ids`` adds the token ids themselves as little-endian unsigned 32-bit integers.
    """
    schema = PIECES + (", ids binary" if with_ids else "")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = CachedTokenizer.shared(tokenizer_path), np.array([END_OF_DOCUMENT], "<u4").tobytes()
        for batch in (whole.slice(i, 500) for whole in batches for i in range(0, whole.num_rows, 500)):
            rows: list[tuple] = []
            texts = [text or "" for text in batch.column(1).to_pylist()]
            for doc_id, ids in zip(batch.column(0).to_pylist(), tokenizer.encode(texts)):
                ids += end
                n = len(ids) // 4
                stops = range(n % sequence_tokens or sequence_tokens, n + 1, sequence_tokens)
                start = 0
                for piece, stop in enumerate(stops):
                    part = ids[4 * start : 4 * stop]
                    rows.append((doc_id, piece, start, stop - start, zlib.crc32(part), *([part] if with_ids else [])))
                    start = stop
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
            if columns:
                yield pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in schema.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


Filling = tuple[int, ...]


def best_fit(counts: dict[int, int], room: int) -> list[tuple[Filling, int]]:
    """Best-fit decreasing over a histogram of lengths: fillings and how many sequences have each."""
    open_: dict[int, dict[Filling, int]] = {}
    spaces: list[int] = []

    def put(space: int, filling: Filling, n: int) -> None:
        if space not in open_:
            open_[space] = {}
            insort(spaces, space)
        open_[space][filling] = open_[space].get(filling, 0) + n

    for length in sorted(counts, reverse=True):
        left = counts[length]
        while left and (i := bisect_left(spaces, length)) < len(spaces):
            space = spaces[i]
            filling, n = open_[space].popitem()
            if not open_[space]:
                del open_[space], spaces[i]
            used = min(n, left)
            if n > used:
                put(space, filling, n - used)
            put(space - length, (*filling, length), used)
            left -= used
        each = room // length
        for n, times in ((each, left // each), (left % each, 1)):
            if n and times:
                put(room - n * length, (length,) * n, times)
    return [(filling, n) for fillings in open_.values() for filling, n in fillings.items()]


def fillings(room: int, lengths: list[int], counts: dict[int, int], tries: int = 200, most: int = 6) -> list[tuple[int, Filling]]:
    """Undominated ways to fill ``room`` from ``lengths`` (ascending, with ``counts``), least waste first, as (waste, filling).

    A filling is dominated if a longer piece that is left would fit in the place of one of its pieces.
    """
    if counts.get(room):
        return [(0, (room,))]
    found: set[tuple[int, Filling]] = set()
    left = tries

    def extend(space: int, top: int, filling: Filling) -> None:
        nonlocal left
        fits = bisect_right(lengths, space, 0, top)
        if not fits:
            bisect = [bisect_right(lengths, x + space) - 1 for x in set(filling)]
            if all(lengths[i] in filling and filling.count(lengths[i]) >= counts[lengths[i]] or lengths[i] == x for i, x in zip(bisect, set(filling))):
                found.add((space, filling))
            return
        for i in range(fits - 1, -1, -1):
            if left <= 0 or found and min(found)[0] == 0:
                return
            left -= 1
            length = lengths[i]
            if counts[length] > filling.count(length):
                extend(space - length, i + 1, (*filling, length))
        if not found:
            found.add((space, filling))

    extend(room, len(lengths), ())
    return sorted(found)[:most] or [(room, ())]


def complete_bins(counts: dict[int, int], room: int, steps: int = 20_000) -> list[tuple[Filling, int]]:
    """Fill as few sequences of ``room`` tokens as found within ``steps`` branchings: fillings and their numbers.

    Stops early when no packing can be better. The best-fit packing is the first incumbent, so none is ever worse.
    """
    counts = {k: n for k, n in counts.items() if n}
    total = sum(k * n for k, n in counts.items())
    best, lengths = best_fit(counts, room), sorted(counts)
    size = lambda packing: sum(n for _, n in packing)
    fewest, least = size(best), -(-total // room)
    path: list[tuple[Filling, int, int]] = []  # filling, times, waste
    options: list[list[tuple[int, Filling]]] = []
    waste = 0

    def change(filling: Filling, times: int) -> None:
        for length in filling:
            before = counts[length]
            counts[length] = before + times
            if not counts[length]:
                del lengths[bisect_left(lengths, length)]
            elif not before:
                insort(lengths, length)

    while fewest > least and steps > 0:
        steps -= 1
        if len(options) == len(path):
            if not lengths:
                best = [(filling, times) for filling, times, _ in path]
                fewest = size(best)
            else:
                longest = lengths[-1]
                change((longest,), -1)
                rest = fillings(room - longest, lengths, counts)
                change((longest,), 1)
                options.append([(w, (longest, *f)) for w, f in reversed(rest)])
                continue
        elif options[-1]:
            lost, filling = options[-1].pop()
            times = min(counts[x] // filling.count(x) for x in set(filling))
            if waste + lost * times <= (fewest - 1) * room - total or len(lengths) == 1 and lost * times < room:
                change(filling, -times)
                path.append((filling, times, lost * times))
                waste += lost * times
            continue
        else:
            options.pop()
        if not path:
            break
        filling, times, lost = path.pop()
        change(filling, times)
        waste -= lost
    return best


def pack(docs: DataFrame, tokenizer_path: str, sequence_tokens: int = SEQUENCE_TOKENS, with_ids: bool = False) -> DataFrame:
    """Place the tokens of every row of ``docs`` in sequences: the columns of ``token_pieces``, sequence_id and offset.

    Reads columns doc_id and text. A null or empty text is one end-of-document token. Repeated rows are packed each on
    their own. Sequences are filled from offset 0 without gaps; no rows give no rows.
    """
    pieces = stored(token_pieces(docs, tokenizer_path, sequence_tokens, with_ids), "token-pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # one row for each length
    places, taken, sequence = [], dict.fromkeys(counts, 0), 0
    for filling, times in complete_bins(counts, sequence_tokens):
        offset = 0
        for length in filling:
            places.append((length << 40 | taken[length], sequence, offset))
            taken[length] += times
            offset += length
        sequence += times
    first, sequences, offsets = np.array(sorted(places), np.int64).reshape(-1, 3).T
    plan = docs.sparkSession.sparkContext.broadcast((first.copy(), sequences.copy(), offsets.copy()))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, sequences, offsets = plan.value
        for batch in batches:
            key = np.asarray(batch.column("length")) << 40 | np.asarray(batch.column("nth"))
            i = np.searchsorted(first, key, "right") - 1
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequences[i] + key - first[i]), pa.array(offsets[i])], [*batch.schema.names[:-1], "sequence_id", "offset"])

    ranked = rank_in_group(pieces, ["length"], ["doc_id", "piece", "ids_crc32"], "nth")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in pieces.schema)
    return ranked.mapInArrow(placed, f"{schema}, sequence_id long, offset long")


def training_sequences(packed: DataFrame) -> DataFrame:
    """One row for each sequence of a packing made ``with_ids``: sequence_id and its token ids as 32-bit bytes."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda all_, part: F.concat(all_, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))
