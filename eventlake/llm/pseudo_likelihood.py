"""Document scores by masked pseudo-likelihood.

A small network predicts each UTF-8 byte of the lower-cased text from the four before and the four after it. The sum of the
log-probabilities it gives to all bytes of a text scores the text: fluent text scores higher per byte than noise, in any
script. Each byte value that the corpus has is a symbol of its own, so the network is only as large as the corpus needs.

All documents take part in training. In each round every task starts from the same weights, trains on masked bytes of
its own documents, and Spark averages the weights that the tasks arrive at.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HIDDEN = 32
REACH = 4
#: One byte in so many is masked in each round; each round masks others.
MASK_EVERY = 16
ROUNDS = 2
BATCH = 1024
#: Bytes scored at once; their scores fit a core's cache.
BLOCK = 1 << 11
OFFSETS = (*range(-REACH, 0), *range(1, REACH + 1))


@dataclass
class Network:
    """``inputs`` has a row for each offset and symbol (and padding); ``outputs`` one for each hidden unit and a last one as bias."""

    inputs: np.ndarray
    outputs: np.ndarray

    @classmethod
    def new(cls, symbols: int, seed: int = 3) -> Network:
        random = np.random.default_rng(seed)
        shapes = ((len(OFFSETS), symbols + 1, HIDDEN), (HIDDEN + 1, symbols))
        return cls(*[(random.standard_normal(s) * 0.1).astype(np.float32) for s in shapes])

    def flat(self) -> np.ndarray:
        return np.concatenate([self.inputs.ravel(), self.outputs.ravel()])

    @classmethod
    def of(cls, flat: np.ndarray, symbols: int) -> Network:
        new = cls.new(symbols)
        n = new.inputs.size
        return cls(flat[:n].reshape(new.inputs.shape).astype(np.float32), flat[n:].reshape(new.outputs.shape).astype(np.float32))

    def train(self, symbols: np.ndarray, places: np.ndarray, speed: list[np.ndarray], rate: float = 0.1) -> None:
        """One step of gradient ascent; ``speed`` keeps the running mean squares that scale the steps."""
        rows = np.arange(len(places))
        around = symbols[places[:, None] + np.array(OFFSETS)] + np.arange(len(OFFSETS)) * self.inputs.shape[1]
        table = self.inputs.reshape(-1, HIDDEN)
        hidden = table.take(around[:, 0], axis=0)
        for column in around.T[1:]:
            hidden += table.take(column, axis=0)
        np.tanh(hidden, out=hidden)
        wrong = hidden @ self.outputs[:-1] + self.outputs[-1]
        wrong -= wrong.max(1, keepdims=True)
        np.exp(wrong, out=wrong)
        wrong /= -wrong.sum(1, keepdims=True)
        wrong[rows, symbols[places]] += 1
        wrong /= len(places)
        back = wrong @ self.outputs[:-1].T * (1 - hidden**2)
        inputs, present = np.zeros_like(table), np.zeros((len(table), 128), np.float32)
        for i in range(0, len(places), 128):  # a small table of which symbols are present stays in a core's cache
            some = around[i : i + 128]
            present[some, rows[: len(some), None]] = 1
            inputs += present[:, : len(some)] @ back[i : i + 128]
            present[some, rows[: len(some), None]] = 0
        slopes = inputs.reshape(self.inputs.shape), np.vstack([hidden.T @ wrong, wrong.sum(0)])
        for weights, slope, square in zip((self.inputs, self.outputs), slopes, speed):
            square *= 0.99
            square += 0.01 * slope**2
            weights += rate * 0.1 * slope / (np.sqrt(square) + 1e-4)


class Scorer:
    """Log-probabilities under a trained network. The inputs of neighbouring places are summed beforehand for each pair of symbols."""

    def __init__(self, network: Network) -> None:
        first, second = network.inputs[::2, :, None], network.inputs[1::2, None]
        self.pairs = (first + second).reshape(len(OFFSETS) // 2, -1, HIDDEN)
        self.weights, self.bias = network.outputs[:-1], network.outputs[-1]

    def log_probabilities(self, symbols: np.ndarray, places: np.ndarray) -> np.ndarray:
        """Of the symbol at each of ``places``, given those around it."""
        pair = symbols[:-1].astype(np.intp) * (len(self.bias) + 1) + symbols[1:]
        found = np.empty(len(places), np.float32)
        ones = np.ones(len(self.bias), np.float32)
        for i in range(0, len(places), BLOCK):
            block = places[i : i + BLOCK]
            hidden = self.pairs[0].take(pair[block + OFFSETS[0]], axis=0)
            for table, offset in zip(self.pairs[1:], OFFSETS[2::2]):
                hidden += table.take(pair[block + offset], axis=0)
            scores = np.tanh(hidden, out=hidden) @ self.weights
            scores += self.bias
            own = scores[np.arange(len(block)), symbols[block]]
            found[i : i + BLOCK] = own - np.log(np.exp(scores, out=scores) @ ones)
        return found


def octets(text: str | None) -> np.ndarray:
    return np.frombuffer((text or "").lower().encode("utf-8", "surrogatepass"), np.uint8)


def bytes_present(docs: DataFrame) -> np.ndarray:
    """The byte values that occur in any text, in order."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        present = np.zeros(256, bool)
        for batch in batches:
            for text in batch.column(0):
                present[octets(text.as_py())] = True
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(present), pa.int32())], ["value"])

    found = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(find, "value int").distinct().collect()
    return np.array(sorted(r["value"] for r in found), np.int64)


def _encoded(batches: Iterator[pa.RecordBatch], values: np.ndarray, column: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, np.ndarray]]:
    """Small batches with the symbols of their texts in one row, the places of bytes, and where each text's places start."""
    padding = len(values) + 1  # the symbol before it is for values that training had not seen; UTF-8 leaves 13 unused, so all fit a byte
    table = np.full(256, len(values), np.uint8)
    table[values] = np.arange(len(values))
    gap = np.full(REACH, padding, np.uint8)
    for whole in batches:
        for i in range(0, whole.num_rows, 200):
            batch = whole.slice(i, 200)
            texts = [table[octets(t.as_py())] for t in batch.column(column)]
            symbols = np.concatenate([gap, *[part for t in texts for part in (t, gap)]])
            yield batch, symbols, np.flatnonzero(symbols != padding), np.cumsum([0, *map(len, texts)])


def train_network(docs: DataFrame, values: np.ndarray, rounds: int = ROUNDS, mask_every: int = MASK_EVERY) -> Network:
    """Train on masked bytes of all of ``docs``, averaging the tasks' weights after each round by the number of steps."""
    network = Network.new(len(values) + 1)
    for turn in range(rounds):
        start = network.flat()

        def train(batches: Iterator[pa.RecordBatch], start: np.ndarray = start, turn: int = turn) -> Iterator[pa.RecordBatch]:
            own, steps, left = Network.of(start, len(values) + 1), 0, 0
            speed = [np.full_like(own.inputs, 1e-4), np.full_like(own.outputs, 1e-4)]
            for _, symbols, places, _ in _encoded(batches, values, 0):
                masked = np.random.default_rng(turn).permutation(places[turn * 7 % mask_every :: mask_every])
                for i in range(0, len(masked), BATCH):
                    own.train(symbols, masked[i : i + BATCH], speed, 0.3 / (1 + steps / 300))
                    steps += 1
            if steps:
                flat = own.flat()
                yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat.astype(np.float64) * steps), pa.array(np.full(len(flat), steps), pa.int64())], ["place", "value", "steps"])

        trained = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(train, "place int, value double, steps long")
        means = trained.groupBy("place").agg((F.sum("value") / F.sum("steps")).alias("value")).orderBy("place").collect()
        if means:
            network = Network.of(np.array([r["value"] for r in means]), len(values) + 1)
    return network


def score_documents(docs: DataFrame, network: Network, values: np.ndarray) -> DataFrame:
    """Columns doc_id, n_tokens (bytes), log_likelihood (their sum) and mean_log_likelihood for every row of ``docs``.

    Whole texts are scored. A null or empty text has no tokens, a sum of 0 and a null mean.
    """
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = Scorer(network)
        for batch, symbols, places, starts in _encoded(batches, values, 1):
            running = np.concatenate([[0.0], np.cumsum(scorer.log_probabilities(symbols, places), dtype=np.float64)])
            sums, n = np.diff(running[starts]), np.diff(starts)
            mean = pa.array(sums / np.maximum(n, 1), mask=n == 0)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(n, pa.int64()), pa.array(sums), mean], ["doc_id", "n_tokens", "log_likelihood", "mean_log_likelihood"])

    schema = "doc_id long, n_tokens long, log_likelihood double, mean_log_likelihood double"
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(score, schema)


def score_corpus(docs: DataFrame) -> DataFrame:
    """Train on ``docs`` (doc_id, text) and score each of its rows."""
    values = bytes_present(docs)
    return score_documents(docs, train_network(docs, values), values)
