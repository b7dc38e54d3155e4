"""Quality rules: word and repetition counts, and a line labeller that tells content from boilerplate.

The labeller is a linear-chain conditional random field over the lines of a text. Viterbi decoding finds the most likely
sequence of labels, so a doubtful line takes the label of its surroundings. A text is kept if enough of its words stand
in content lines.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlake.llm.common import bounded_sample

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_CONTENT_SHARE = 0.5
SAMPLE_DOCUMENTS = 2000
SEGMENT_LINES = 32

_SPACE = b" \t\n\x0b\x0c\r"
_CONTINUATION = bytes(range(128, 192))
_SYMBOLS = b"#*$%&|<>"
_UPPER = bytes(range(65, 91))
_DIGITS = b"0123456789"
N_FEATURES = 9


@dataclass
class LineModel:
    """Scores of boilerplate over content for a line's features, and of each label (content, boilerplate) after each."""

    weights: np.ndarray
    steps: np.ndarray


def repeated_words(words: list[bytes]) -> int:
    """How many words stand in a window of 8 words that occurs twice or more, its first occurrence included."""
    if len(words) <= WINDOW_WORDS:
        return 0
    windows = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    for step in (1, 2, 4):  # a window's hash from those of its halves
        windows = (windows[:-step] ^ windows[:-step] >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + windows[step:]
    ordered = np.sort(windows)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    change = np.zeros(len(words) + 1, np.int64)
    starts = np.flatnonzero(np.isin(windows, twice))
    np.add.at(change, starts, 1)
    np.add.at(change, starts + WINDOW_WORDS, -1)
    return int((np.cumsum(change) > 0).sum())


def line_features(line: bytes, n_words: int, repeated: bool) -> list[float]:
    n = len(line) or 1
    share = lambda characters: (len(line) - len(line.translate(None, characters))) / n
    ends = line.rstrip()[-1:]
    return [1.0, min(n_words, 40) / 40, n_words < 4, share(_SYMBOLS), share(_UPPER), share(_DIGITS), ends in (b".", b"?", b":", b";"), ends == b"!", repeated]


def measure(text: str | None) -> tuple[dict[str, int], list[list[float]], list[int]]:
    """The counts of a whole text, and the features and word number of each line that has a word."""
    data = (text or "").encode("utf-8", "surrogatepass")
    seen: set[bytes] = set()
    words: list[bytes] = []
    features, sizes = [], []
    duplicates = 0
    for line in data.split(b"\n"):
        own = line.split()
        if own:
            repeated = line in seen
            duplicates += repeated
            seen.add(line)
            words += own
            features.append(line_features(line, len(own), repeated))
            sizes.append(len(own))
    counts = {
        "n_words": len(words),
        "word_chars": len(data.translate(None, _SPACE + _CONTINUATION)),
        "n_symbols": len(data) - len(data.translate(None, _SYMBOLS)),
        "n_dup_lines": duplicates,
        "n_repeat_words": repeated_words(words),
    }
    return counts, features, sizes


def viterbi(model: LineModel, features: np.ndarray) -> list[bool]:
    """The most likely labels of a sequence of lines, True for boilerplate."""
    (stay0, to1), (to0, stay1) = model.steps.tolist()
    content = boilerplate = 0.0
    back: list[tuple[bool, bool]] = []
    for score in (features @ model.weights).tolist():
        from0, from1 = boilerplate + to0 > content + stay0, boilerplate + stay1 > content + to1
        content, boilerplate = (boilerplate + to0 if from0 else content + stay0), (boilerplate + stay1 if from1 else content + to1) + score
        back.append((from0, from1))
    labels = [boilerplate > content]
    for origin in reversed(back[1:]):
        labels.append(origin[labels[-1]])
    return labels[::-1]


def fit_lines(sequences: list[np.ndarray], labels: list[bool], steps: int = 150) -> LineModel:
    """Maximise the likelihood of ``labels``, one for all lines of a sequence, by gradient ascent with forward-backward sums."""
    parts = [(s[i : i + SEGMENT_LINES], label) for s, label in zip(sequences, labels) for i in range(0, len(s), SEGMENT_LINES)]
    model = LineModel(np.zeros(N_FEATURES), np.zeros((2, 2)))
    if not parts:
        return model
    x = np.zeros((len(parts), SEGMENT_LINES, N_FEATURES))
    here = np.zeros((len(parts), SEGMENT_LINES, 1))
    for i, (part, _) in enumerate(parts):
        x[i, : len(part)], here[i, : len(part)] = part, 1
    truth = np.array([label for _, label in parts], int)
    weight = np.where(truth == 1, 0.5 / max(1, (truth == 1).sum()), 0.5 / max(1, (truth == 0).sum()))[:, None, None]
    one = np.eye(2)[truth][:, None, :] * here
    pairs = here[:, 1:, 0] * weight[:, :, 0]
    speed_w, speed_t = np.zeros_like(model.weights), np.zeros_like(model.steps)
    for _ in range(steps):
        score = np.stack([np.zeros(x.shape[:2]), x @ model.weights], 2) * here
        jump = np.exp(model.steps)
        local = np.exp(np.clip(score, -30, 30))
        forward, backward = np.ones_like(local), np.ones_like(local)
        forward[:, 0] = local[:, 0]
        for t in range(1, SEGMENT_LINES):
            now = np.where(here[:, t] > 0, forward[:, t - 1] @ jump * local[:, t], forward[:, t - 1])
            forward[:, t] = now / now.sum(1, keepdims=True)
        for t in range(SEGMENT_LINES - 2, -1, -1):
            now = np.where(here[:, t + 1] > 0, (backward[:, t + 1] * local[:, t + 1]) @ jump.T, backward[:, t + 1])
            backward[:, t] = now / now.sum(1, keepdims=True)
        single = forward * backward
        single = single / single.sum(2, keepdims=True) * here
        double = forward[:, :-1, :, None] * jump * (local * backward)[:, 1:, None, :]
        double = double / double.sum((2, 3), keepdims=True)
        slope_w = (weight * (one - single))[:, :, 1].ravel() @ x.reshape(-1, N_FEATURES)
        slope_t = ((one[:, :-1, :, None] * one[:, 1:, None, :] - double) * pairs[:, :, None, None]).sum((0, 1))
        speed_w, speed_t = 0.9 * speed_w + slope_w - 1e-4 * model.weights, 0.9 * speed_t + slope_t - 1e-3 * model.steps
        model.weights += 0.3 * speed_w
        model.steps += 0.05 * speed_t
    return model


def learn_line_labels(labelled: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> LineModel:
    """Fit the labeller on about ``sample`` rows of ``labelled`` (doc_id, text, quality): lines of texts of quality 0 count as boilerplate."""
    def lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.array(measure(text.as_py())[1], np.float32).tobytes() for text in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary()), batch.column(1)], ["features", "bad"])

    rows = bounded_sample(labelled.where("text is not null and quality is not null").select("doc_id", "text", "quality"), "doc_id", sample)
    rows = rows.select("text", F.col("quality") == 0).mapInArrow(lines, "features binary, bad boolean").collect()
    rows = [r for r in rows if r["features"]]
    return fit_lines([np.frombuffer(r["features"], np.float32).reshape(-1, N_FEATURES) for r in rows], [r["bad"] for r in rows])


VERDICT = "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, content_share double"


def judge(docs: DataFrame, model: LineModel, min_content: float = MIN_CONTENT_SHARE) -> DataFrame:
    """Counts and verdict of every row of ``docs`` (doc_id, text), from the whole text; a null text has no words and fails.

    A text fails the base rules with under 20 words or over 30 % of them in repeated 8-word windows. Any other is kept if
    content lines hold at least ``min_content`` of its words.
    """
    def verdicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts, features, sizes = measure(text.as_py())
                n = counts["n_words"]
                failed = n < MIN_WORDS or 100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * n
                share = sum(size for size, bad in zip(sizes, viterbi(model, np.array(features))) if not bad) / n if n else 0.0
                rows.append((doc_id, n, *list(counts.values())[1:], failed, not failed and share >= min_content, share))
            types = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.float64()]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], [c.split()[0] for c in VERDICT.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(verdicts, VERDICT)
