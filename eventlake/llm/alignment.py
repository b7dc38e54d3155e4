"""Alignment of two tokenizers' tokens, as counts of linked token ids over a whole corpus.

Both tokenizers cut the same bytes, so where a token of each ends at one byte, the text can be cut for both. The tokens
between two such places form a group, and each token of the one is linked with each of the other in its group.

Texts are taken in blocks, and a block is handled in Arrow: token lists are flattened, running sums of token lengths give
the place where each token ends, a hash join on these places finds the common ends, and grouped tables count the linked
pairs. Spark merges the blocks' counts by pair and brings them back to the blocks for the figures of each document.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import stored

BLOCK_BYTES = 1 << 20
_BETWEEN_VISIBLE = re.compile(r"(?<=\S) (?=\S)")


def cut(texts: list[str]) -> tuple[np.ndarray, pa.Array, list[str]]:
    """Where each text's pieces begin, all pieces in a row as places in a list, and that list of different pieces.

    Texts are cut at single spaces between visible characters.
    """
    pieces = pc.split_pattern(pa.array(texts, pa.large_string()), " ")
    coded = pieces.flatten().dictionary_encode()
    different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    loose = np.array([not p or p[0].isspace() or p[-1].isspace() for p in different], bool)
    if loose.any():  # a space beside other white space: these texts are cut with more care
        places = np.unique(pc.list_parent_indices(pieces).to_numpy()[loose[coded.indices.to_numpy()]])
        again = pa.array([_BETWEEN_VISIBLE.split(texts[i]) if texts[i] else [] for i in places], pieces.type)
        order = np.arange(len(texts))
        order[places] = len(texts) + np.arange(len(places))
        pieces = pa.concat_arrays([pieces, again]).take(pa.array(order))
        coded = pieces.flatten().dictionary_encode()
        different = coded.dictionary.to_numpy(zero_copy_only=False).tolist()
    return np.concatenate([[0], np.cumsum(pc.list_value_length(pieces).to_numpy())]).astype(np.int64), coded.indices, different


class Vocabulary(dict):
    """Ids (little-endian 32-bit integers) of a space and a piece of text, remembered, and the bytes of every id.

    Neither kind of tokenizer used here merges a visible character with a space after it. So the ids of a text's pieces
    in a row are those of the whole text.
    """

    MOST_PIECES = 500_000
    _open: dict[str, Vocabulary] = {}

    def __init__(self, encode: Callable[[str], list[int]], tokens: list[bytes]) -> None:
        super().__init__()
        self.encode = encode
        self.tokens = pa.array(tokens, pa.large_binary())
        self.lengths = pc.binary_length(self.tokens)

    def __missing__(self, piece: str) -> bytes:
        ids = np.asarray(self.encode(piece), "<i4").tobytes()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def lists(self, starts: np.ndarray, pieces: pa.Array, different: list[str]) -> pa.LargeListArray:
        """Token ids of a space and each text, from what :func:`cut` returns; none for an empty text."""
        if len(self) > self.MOST_PIECES:
            self.clear()
        ids = [self[piece] for piece in different]
        offsets = pa.array(np.cumsum([0, *map(len, ids)]) // 4, pa.int64())
        tokens = pa.LargeListArray.from_arrays(offsets, pa.array(np.frombuffer(b"".join(ids), "<i4"))).take(pieces)
        return pa.LargeListArray.from_arrays(tokens.offsets.take(pa.array(starts)), tokens.values)

    @classmethod
    def byte_level(cls, path: str) -> Vocabulary:
        """A byte-level BPE file of the ``tokenizers`` library; special tokens in a text are plain text."""
        if path not in cls._open:
            from tokenizers import Tokenizer

            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            tokenizer = Tokenizer.from_file(path)
            tokenizer.encode_special_tokens = True
            # Byte-level BPE writes every byte as one character: visible ones as themselves, the others from 256 on.
            visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
            letters = {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(visible)))}
            names = [tokenizer.id_to_token(i) or "" for i in range(tokenizer.get_vocab_size())]
            tokens = [bytes(map(letters.get, name)) if letters.keys() >= set(name) else name.encode() for name in names]
            cls._open[path] = cls(lambda piece: tokenizer.encode(" " + piece, add_special_tokens=False).ids, tokens)
        return cls._open[path]

    @classmethod
    def sentence_pieces(cls, path: str) -> Vocabulary:
        """A BPE model of the ``sentencepiece`` library, which puts a space before each text by itself."""
        if path not in cls._open:
            from sentencepiece import SentencePieceProcessor

            model = SentencePieceProcessor(model_file=path)
            names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
            tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
            cls._open[path] = cls(model.encode, tokens)
        return cls._open[path]


def _spelled(vocabulary: Vocabulary, lists: pa.ListArray, texts: list[bytes]) -> np.ndarray:
    """Do the tokens of each text, joined, give its bytes?"""
    joined = pc.take(vocabulary.tokens, pc.list_flatten(lists))
    ends = np.frombuffer(joined.buffers()[1], np.int64)
    data = memoryview(joined.buffers()[2] or b"")
    places = lists.offsets.to_numpy()
    return np.array([data[ends[i] : ends[j]].tobytes() == text for i, j, text in zip(places, places[1:], texts)], bool)


def _numbered(name: str, vocabulary: Vocabulary, lists: pa.ListArray) -> pa.Table:
    """Tokens in a row with the document each belongs to and the byte where it ends, all documents laid end to end."""
    ids = pc.list_flatten(lists)
    ends = pc.cumulative_sum(pc.take(vocabulary.lengths, ids).cast(pa.int64()))
    return pa.table({"end": ends, name: ids, f"at_{name}": pa.array(np.arange(len(ids)))})


def _write_groups(lists: tuple[pa.ListArray, ...], groups: tuple[np.ndarray, ...], spellings: pa.Array, sizes: int) -> Iterator[str]:
    """Checksum of each document's groups, written as ids: those of a group joined by commas, the two sides by a bar."""
    firsts = [np.concatenate([[0], np.cumsum(np.bincount(g))]) for g in groups]
    a, b = (pc.list_flatten(side).to_numpy() for side in lists)
    last_a, last_b = (np.append(g[1:] != g[:-1], True) for g in groups)
    order = np.empty(len(a) + len(b), np.int64)
    order[np.arange(len(a)) + firsts[1][groups[0]]] = a + last_a * sizes
    order[np.arange(len(b)) + firsts[0][groups[1] + 1]] = b + last_b * (2 * sizes)
    written = pc.take(spellings, pa.array(order))
    ends, data = np.frombuffer(written.buffers()[1], np.int64), memoryview(written.buffers()[2])
    places = lists[0].offsets.to_numpy() + lists[1].offsets.to_numpy()
    for i, j in zip(places, places[1:]):
        yield hashlib.sha256(data[ends[i] : ends[j] - 1]).hexdigest() if j > i else ""


BLOCK = (
    "block string, doc_id array<long>, n_a array<long>, n_b array<long>, n_groups array<long>, n_links array<long>, groups_sha256 array<string>, "
    "pairs array<int>, pair binary, times binary, a array<int>, b array<int>, documents array<int>"
)


def align_block(doc_ids: list[int | None], texts: list[str], first: Vocabulary, second: Vocabulary, spellings: pa.Array) -> dict[str, object]:
    """Figures of each document, its linked pairs (as places in the block's list of pairs) and how many documents hold each pair."""
    plain = [(" " + t).encode("utf-8", "surrogatepass") if t else b"" for t in texts]
    pieces = cut(texts)
    a, b = first.lists(*pieces), second.lists(*pieces)
    good = _spelled(first, a, plain) & _spelled(second, b, plain)
    if not good.all():
        pieces = cut([t if g else "" for t, g in zip(texts, good)])
        a, b = first.lists(*pieces), second.lists(*pieces)
    n = len(texts)
    count = lambda parents: np.bincount(parents, minlength=n)
    tokens_a, tokens_b = _numbered("a", first, a), _numbered("b", second, b)
    common = tokens_a.select(["end", "at_a"]).join(tokens_b.select(["end", "at_b"]), "end", join_type="inner", use_threads=False)
    groups = []
    for tokens, name in ((tokens_a, "at_a"), (tokens_b, "at_b")):
        closes = np.zeros(tokens.num_rows, np.int64)
        closes[common[name].to_numpy()] = 1
        groups.append(np.cumsum(closes) - closes)
    parents = pc.list_parent_indices(a).to_numpy()
    document = np.zeros(common.num_rows, np.int64)  # of each group
    document[groups[0]] = parents
    hashes = list(_write_groups((a, b), tuple(groups), spellings, len(spellings) // 3)) if len(parents) else [""] * n
    side = lambda name, tokens, group: pa.table({"group": group, name: tokens[name]}).group_by(["group", name], use_threads=False).aggregate([([], "count_all")]).rename_columns(["group", name, f"n_{name}"])
    linked = side("a", tokens_a, groups[0]).join(side("b", tokens_b, groups[1]), "group", join_type="inner", use_threads=False)
    linked = pa.table({"document": document[linked["group"].to_numpy()], "a": linked["a"], "b": linked["b"], "times": pc.multiply(linked["n_a"], linked["n_b"])})
    own = linked.group_by(["document", "a", "b"], use_threads=False).aggregate([("times", "sum")]).sort_by("document")
    # one number for each pair of ids
    key = own["a"].to_numpy().astype(np.int64) << 32 | own["b"].to_numpy()
    pairs, place = np.unique(key, return_inverse=True)
    links = np.zeros(n, np.int64)
    np.add.at(links, own["document"].to_numpy(), own["times_sum"].to_numpy())
    return {
        "doc_id": doc_ids, "n_a": count(parents), "n_b": count(pc.list_parent_indices(b).to_numpy()), "n_groups": count(document),
        "n_links": links, "groups_sha256": hashes, "pairs": count(own["document"].to_numpy()), "pair": place.astype("<i4").tobytes(),
        "times": own["times_sum"].to_numpy().astype("<i8").tobytes(), "a": pairs >> 32, "b": pairs & 0xFFFFFFFF, "documents": np.bincount(place, minlength=len(pairs)),
    }


def _row(block: str, found: dict[str, object]) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
    kind = lambda name: pa.list_(kinds[name[6:-1]]) if name.startswith("array") else kinds[name]
    columns = [c.split() for c in BLOCK.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array([({"block": block} | found)[name]], kind(k)) for name, k in columns], [name for name, _ in columns])


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"


def align(docs: DataFrame, byte_level_path: str, sentence_piece_path: str, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """How the tokens of two tokenizers correspond in every row of ``docs`` (doc_id, text).

    Returns doc_id, n_a and n_b (tokens of each), n_groups, n_links, n_best (links to the partner that the token has in most
    documents, ties included), count_sum (over all links, the number of documents that hold the pair) and groups_sha256. A text that is
    null, empty, or not given back by the tokens has no tokens: zeros and ''. Repeated rows count as documents of their own, and no rows
    give no rows. A document is handled by one task, which needs about 100 times its size as memory.
    """
    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first, second = Vocabulary.byte_level(byte_level_path), Vocabulary.sentence_pieces(sentence_piece_path)
        most = max(len(first.tokens), len(second.tokens))
        spellings = pa.array([f"{i}{end}" for end in ",|;" for i in range(most)], pa.large_string())
        part, number = TaskContext.get().partitionId(), 0
        for batch in batches:
            sizes = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                stop = max(start + 1, int(np.searchsorted(sizes, (sizes[start - 1] if start else 0) + block_bytes, "right")))
                own = batch.slice(start, stop - start)
                yield _row(f"{part}-{number}", align_block(own.column(0).to_pylist(), [t or "" for t in own.column(1).to_pylist()], first, second, spellings))
                start, number = stop, number + 1

    def figures(block: pa.Table, told: pa.Table) -> pa.Table:
        told = told.sort_by("place")
        counts, best = told["count"].to_numpy(), told["best"].to_numpy().astype(np.int64)
        row = {name: block[name][0].as_py() for name in ("pair", "times", "pairs")}
        pair, times = np.frombuffer(row["pair"], "<i4"), np.frombuffer(row["times"], "<i8")
        ends = np.concatenate([[0], np.cumsum(row["pairs"])]).astype(np.int64)
        by_document = lambda x: np.diff(np.concatenate([[0], np.cumsum(x)])[ends])
        columns = {name: block[name].combine_chunks().flatten() for name in ("doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256")}
        columns |= {"n_best": pa.array(by_document(times * best[pair])), "count_sum": pa.array(by_document(times * counts[pair]))}
        return pa.table(columns).select([c.split()[0] for c in ALIGNED.split(", ")])

    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    aligned = stored(rows.mapInArrow(blocks, BLOCK), "aligned-blocks")
    pairs = aligned.select("block", F.posexplode(F.arrays_zip("a", "b", "documents")).alias("place", "pair")).select("block", "place", "pair.*")
    counts = pairs.groupBy("a", "b").agg(F.sum("documents").alias("count"))
    highest = counts.groupBy(F.col("a").alias("of")).agg(F.max("count").alias("highest"))
    counts = counts.join(highest, F.col("a") == F.col("of")).select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best"))
    told = pairs.join(counts, ["a", "b"]).select(F.col("block").alias("of_block"), "place", "count", "best")
    return aligned.drop("a", "b", "documents").groupBy("block").cogroup(told.groupBy("of_block")).applyInArrow(figures, ALIGNED)
