"""Collocations against counts of every phrase in plain Python."""

import random
import re
from collections import Counter

import numpy as np

from eventlake.llm import collocations

WORDS = "the red fox and a dog ran to New York City by the Sea in San José co-op x²   I".split(" ")
LOWER = {i: i + 32 for i in range(65, 91)}


def plain_collocations(rows, top, least):
    counts, sizes = {}, Counter()
    for lang, text in rows:
        own = counts.setdefault(lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or "und"] += len(words)
            own.update(tuple(words[i : i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    out = []
    for lang, own in counts.items():
        candidates = {p: a for p, a in own.items() if len(p) > 1 and a >= least}
        inside = {p[i:j] for p, a in candidates.items() for i in range(len(p)) for j in range(i + 2, len(p) + 1) if j - i < len(p) and own[p[i:j]] <= a}
        rows = []
        for p, a in candidates.items():
            if p not in inside:
                score, k = min((1000 * a * sizes[lang] // (own[p[:k]] * own[p[k:]]), k) for k in range(1, len(p)))
                rows.append((-score, -a, " ".join(p).encode(), own[p[:k]], own[p[k:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(rows)[:top], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    rng = random.Random(7)
    common = "to be or not to be"
    rows = []
    for i in range(300):
        words = [rng.choice(WORDS) for _ in range(rng.randrange(1, 40))]
        text = "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\n", " ! "]) for w in words)
        rows.append(((None, "en", "de")[i % 3], text + (common if i % 4 == 0 else "")))
    rows += [("en", None), ("en", ""), ("fr", " \n"), ("fr", "a a a a a a a a a a a a a a a"), ("en", " ".join(["very long"] * 3000))]
    docs = spark.createDataFrame([(lang, text, 1) for lang, text in rows], "lang string, text string, block int").repartition(3)
    for least, top in ((6, 60), (3, 5000)):
        found = collocations.collocations(docs, top=top, least=least, block_bytes=2500)
        assert sorted(map(tuple, found.collect())) == plain_collocations(rows, top, least)
    assert collocations.collocations(docs.where("lang = 'no'")).count() == 0


def test_scores_are_exact_beyond_64_bits(spark):
    rows = [(10**14 - 1, 9 * 10**14 + 7, 10**14 + 3, 10**14 + 9), (123456789, 987654321987, 123456790, 123456799), (100, 10**14, 100, 101)]
    found = spark.createDataFrame(rows, "a long, n long, l long, r long").select("*", collocations.association("a", "n", "l", "r")).collect()
    assert all(score == 1000 * a * n // (l * r) for a, n, l, r, score in found)


def test_index_of_a_small_sequence():
    sequence = np.array([0, 1, 2, 1, 2, 0, 2, 1, 2, 0], np.int32)
    before = collocations.transform(sequence)
    ends = np.cumsum(np.bincount(before, minlength=3))
    old, word, start, count = collocations.extend(before, ends[:-1], ends[1:])
    assert {(int(w), int(o) + 1): int(c) for o, w, c in zip(old, word, count)} == {(1, 2): 3, (2, 1): 2}
