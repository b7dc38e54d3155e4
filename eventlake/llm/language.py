"""Language identification with error-correcting output codes.

Each language has a codeword of bits, far from every other. One linear classifier for each bit reads the letter
trigrams of a text and predicts that bit. The language whose codeword costs least under the classifiers' logistic
loss is chosen, so single wrong bits are corrected, and a text whose two nearest codewords cost almost the same is
flagged as ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import bounded_sample, whole_row

UNDETERMINED = "und"
BUCKET_BITS = 12
BUCKETS = 1 << BUCKET_BITS
SAMPLE_PER_LANGUAGE = 600
#: Two codewords closer in loss than this are ambiguous: the better one is less than twice as likely.
AMBIGUOUS_MARGIN = float(np.log(2))

#: Lower case for A-Z; every other ASCII byte that is no letter becomes a space.
_FOLD = np.array([b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256)], np.uint32)


@dataclass
class LanguageModel:
    """``weights`` has a row for each trigram bucket and an empty last one, and a column for each bit of ``codes`` (-1, 1)."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bias: np.ndarray


def codewords(n: int, seed: int = 7) -> np.ndarray:
    """One row of -1 and 1 for each of ``n`` classes: all distinct splits of up to 7 classes, well-spread random ones beyond."""
    if n <= 7:
        splits = np.arange(1, max(1, 1 << max(0, n - 1)))
        return np.where(splits[None, :] >> np.arange(n)[:, None] & 1, 1, -1)
    tries = np.where(np.random.default_rng(seed).random((200, n, 63)) < 0.5, -1, 1)
    agree = np.einsum("tib,tjb->tij", tries, tries) - 63 * np.eye(n, dtype=int)
    return tries[agree.max(axis=(1, 2)).argmin()]


def trigram_blocks(texts: pa.Array, block: int = 1 << 19) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Trigram buckets of whole texts, in blocks: buckets, the text numbers in the block, and where each begins in it.

    Trigrams of spaces only, or that reach past the end of their text, have bucket ``BUCKETS``.
    """
    texts = texts.cast(pa.large_binary())
    if not len(texts):
        return
    ends = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    for start in range(int(ends[0]), int(ends[-1]), block):
        stop = min(start + block, int(ends[-1]))
        letters = _FOLD[data[start : min(stop + 2, int(ends[-1]))]]
        letters = np.concatenate([letters, np.full(stop + 2 - start - len(letters), 32, np.uint32)])
        code = letters[:-2] << 16 | letters[1:-1] << 8 | letters[2:]
        buckets = (code * np.uint32(2654435761) >> np.uint32(32 - BUCKET_BITS)).astype(np.intp)
        buckets[code == 0x202020] = BUCKETS
        first, last = np.searchsorted(ends, start, "right") - 1, np.searchsorted(ends, stop, "left")
        inside = np.arange(first, last)
        for tail in (1, 2):
            crossing = ends[first + 1 : last + 1] - tail - start
            buckets[crossing[(crossing >= 0) & (crossing < len(buckets))]] = BUCKETS
        begins = np.maximum(ends[first:last] - start, 0)
        full = ends[first + 1 : last + 1] > np.maximum(ends[first:last], start)
        yield buckets, inside[full], begins[full]


def _features(labelled: DataFrame) -> list:
    """Relative trigram frequencies of each row of ``labelled`` (lang, text), as 16-bit floats."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((batch.num_rows, BUCKETS + 1), np.float32)
            for buckets, texts, begins in trigram_blocks(batch.column(1)):
                for text, start, stop in zip(texts, begins, [*begins[1:], len(buckets)]):
                    rows[text] += np.bincount(buckets[start:stop], minlength=BUCKETS + 1)
            rows = rows[:, :-1] / np.maximum(1, rows[:, :-1].sum(1, keepdims=True)) * 1000
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([r.tobytes() for r in rows.astype(np.float16)], pa.binary())], ["lang", "features"])

    return labelled.select("lang", "text").mapInArrow(count, "lang string, features binary").collect()


def learn_languages(labelled: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE, steps: int = 200) -> LanguageModel:
    """Fit the bit classifiers on about ``per_language`` rows of each language of ``labelled`` (doc_id, text, lang).

    Rows with a null text or lang are left out. There must be as few languages as a driver can list.
    """
    labelled = labelled.where("text is not null and lang is not null")
    names = sorted(r["lang"] for r in labelled.select("lang").distinct().collect())
    rows = [r for name in names for r in _features(bounded_sample(labelled.where(F.col("lang") == name), "doc_id", per_language))]
    names = sorted({r["lang"] for r in rows})
    codes = codewords(len(names))
    if len(names) < 2:
        return LanguageModel(names, codes, np.zeros((BUCKETS + 1, codes.shape[1] if names else 0), np.float32), np.zeros(codes.shape[1] if names else 0))
    x = np.stack([np.frombuffer(r["features"], np.float16) for r in rows]).astype(np.float32)
    spread = x.std(0) + 0.05
    x /= spread
    target = codes[[names.index(r["lang"]) for r in rows]].astype(np.float32)
    share = np.array([sum(r["lang"] == n for r in rows) for n in names])
    importance = (1 / share)[[names.index(r["lang"]) for r in rows], None] / len(names)
    w, b = np.zeros((BUCKETS, codes.shape[1]), np.float32), np.zeros(codes.shape[1], np.float32)
    momentum, size = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):  # Adam on the logistic loss
        wrong = -target * importance / (1 + np.exp(np.clip(target * (x @ w + b), -30, 30)))
        slope = (x.T @ wrong + 1e-4 * w).astype(np.float32)
        momentum, size = 0.9 * momentum + 0.1 * slope, 0.999 * size + 0.001 * slope**2
        w -= 0.01 * (momentum / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.999**step)) + 1e-8)
        b -= wrong.sum(0)
    return LanguageModel(names, codes, np.vstack([w / spread[:, None] * 1000, np.zeros((1, w.shape[1]))]).astype(np.float32), b)


def decode(model: LanguageModel, texts: pa.Array, has_letter: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score from 0 to 1 and the ambiguity flag of each text."""
    if not model.languages:
        return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.zeros(len(texts), bool)
    sums, n = np.zeros((len(texts), model.codes.shape[1])), np.zeros(len(texts))
    for buckets, inside, begins in trigram_blocks(texts):
        if len(inside):
            sums[inside] += np.add.reduceat(model.weights[buckets], begins)
            n[inside] += np.add.reduceat((buckets < BUCKETS).astype(np.int32), begins)
    bits = sums / np.maximum(n, 1)[:, None] + model.bias
    loss = np.logaddexp(0, -bits[:, None, :] * model.codes[None]).sum(2)
    nearest = np.argsort(loss, axis=1, kind="stable")
    order = np.take_along_axis(loss, nearest, 1)
    score = 1 / np.exp(order[:, :1] - order).sum(1)
    unclear = order[:, 1] - order[:, 0] < AMBIGUOUS_MARGIN if order.shape[1] > 1 else np.zeros(len(texts), bool)
    names = [model.languages[i] if known else UNDETERMINED for i, known in zip(nearest[:, 0], has_letter)]
    return names, np.where(has_letter, score, 0.0), unclear & has_letter


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Columns doc_id, lang_pred, score and ambiguous for every row of ``docs`` (doc_id, text), from the whole text.

    A text that is null or has no letter is ``und`` with score 0. Repeated rows are all returned.
    """
    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, score, unclear = decode(model, batch.column(1), np.asarray(batch.column(2).to_pylist(), bool))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, pa.string()), pa.array(score), pa.array(unclear)], ["doc_id", "lang_pred", "score", "ambiguous"])

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    schema = "doc_id long, lang_pred string, score double, ambiguous boolean"
    return docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"), letter).mapInArrow(predict, schema)


def keep_identified(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """The rows of ``docs`` whose language is determined and not ambiguous, with all their columns."""
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known = np.asarray(batch.column(0).to_pylist(), bool)
            _, _, unclear = decode(model, batch.column(1), known)
            yield pa.RecordBatch.from_struct_array(batch.column(2).filter(pa.array(known & ~unclear)))

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter")
    return docs.select(letter, F.coalesce("text", F.lit("")).alias("text"), whole_row(docs).alias("document")).mapInArrow(keep, docs.schema)
