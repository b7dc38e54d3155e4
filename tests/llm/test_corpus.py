"""Corpus operators against brute force, exact round trips or held-out accuracy. All texts here are made up for the tests."""

import hashlib
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventlake.llm import language, licenses, mixing, packing, pages, passages, pseudo_likelihood, quality, queries, simhash, vectors
from eventlake.llm.common import connected_components

WORDS = [a + b for a in ("ka", "lo", "mi", "ren", "tu", "sha") for b in ("dor", "vel", "na", "pix", "gor", "sum")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(5)
    shared = sentence(rng, 30)
    rows = {i: sentence(rng, rng.randrange(1, 90)) for i in range(1, 60)}
    for i in range(10, 30):
        rows[i] = f"{sentence(rng, 9)} {shared} {sentence(rng, 9)}"
    rows |= {60: rows[7], 61: rows[7], 62: None, 63: "", 64: " \n\t", 65: "a" * 300, 66: "é" * 200, 67: "a" * 120, 68: "é" * 60 + "x"}
    return rows


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 9 == 0 else f"s{i % 4}", i) for i, t in texts.items()]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, size int").repartition(5)


def without_repeats(texts):
    first, out = {}, {}
    data = {i: (t or "").encode() for i, t in sorted(texts.items())}
    for i, b in data.items():
        for s in range(len(b) - 49):
            first.setdefault(b[s : s + 50], i)
    for i, b in data.items():
        gone = bytearray(len(b))
        for s in range(len(b) - 49):
            if first[b[s : s + 50]] < i:
                gone[s : s + 50] = b"\1" * 50
        spans = sum(1 for k in range(len(b)) if gone[k] and not (k and gone[k - 1]))
        out[i] = (len(b), sum(gone), spans, hashlib.sha256(bytes(x for x, y in zip(b, gone) if not y)).hexdigest())
    return out


@pytest.mark.parametrize("size", [900, 1 << 20])
def test_repeated_passages_match_brute_force(docs, texts, size):
    rows = passages.repeated_passages(docs, chunk_bytes=size, bucket_bytes=size * 2).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == without_repeats(texts)


def test_passages_shared_with_a_text_copied_in_every_chunk(spark):
    rng = random.Random(6)
    copied = sentence(rng, 300)
    rows = dict.fromkeys(range(1, 41), copied)
    rows |= {100 + i: f"{sentence(rng, 9)} {copied[i * 90 : i * 90 + 50 + i]} {sentence(rng, 9)}" for i in range(15)}
    size = sum(map(len, rows.values())) // 3
    found = passages.repeated_passages(spark.createDataFrame(list(rows.items()), "doc_id long, text string"), chunk_bytes=size, bucket_bytes=size)
    assert {r[0]: tuple(r)[1:] for r in found.collect()} == without_repeats(rows)


def test_replaced_texts_keep_columns_and_first_copies(docs, texts):
    left = passages.replace_texts(docs)
    assert left.columns == docs.columns
    rows = {r["doc_id"]: r for r in left.collect()}
    assert rows[7]["text"] == texts[7] and rows[7]["source"] == "s3"
    assert rows[62]["text"] is None and (60 in rows) == (len(texts[7]) < 50)


def test_near_duplicate_groups_match_all_pairs(spark):
    rng = random.Random(2)
    base = [sentence(rng, 40) for _ in range(12)]
    rows = {i: base[i % 12] + (" " + rng.choice(WORDS)) * (i // 12) for i in range(60)} | {90: None, 91: "", 92: "one", 93: "ONE"}
    prints = {i: simhash.fingerprint(t) & (1 << 64) - 1 for i, t in rows.items()}
    group = {i: i for i in rows}
    for _ in rows:
        for a in rows:
            group[a] = min(group[b] for b in rows if (prints[a] ^ prints[b]).bit_count() <= 3)
    found = simhash.near_duplicate_groups(spark.createDataFrame(list(rows.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in found} == group
    assert prints[90] == 0 and prints[92] == prints[93] and group[91] == 90


def test_links_find_every_close_pair(spark):
    rng = random.Random(9)
    prints = {rng.getrandbits(64) for _ in range(40)}
    prints |= {p ^ sum(1 << b for b in rng.sample(range(64), n)) for p in list(prints) for n in (1, 2, 3, 4)}
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    expected = {(a, b) for a in signed for b in signed if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 3}
    assert {tuple(r) for r in simhash.links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()} == expected


def test_components_of_a_long_chain(spark):
    edges = spark.range(1, 40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
    assert {r["component"] for r in connected_components(edges).collect()} == {1}
    assert connected_components(edges.where("a < 0")).count() == 0


def test_mix_meets_targets_and_is_repeatable(docs):
    drawn = mixing.draws(docs).collect()
    assert sorted(drawn) == sorted(mixing.draws(docs.repartition(3)).collect())
    total = sum(r["size"] for r in drawn)
    by_source = defaultdict(list)
    for r in drawn:
        by_source[r["source"]].append(r)
        assert 0 <= r["copies"] <= 2
    assert sum(rows[0]["target"] for rows in by_source.values()) == pytest.approx(1.5 * total)
    for rows in by_source.values():
        assert rows[0]["target"] <= 2 * rows[0]["source_size"]
        assert abs(sum(r["copies"] * r["size"] for r in rows) - rows[0]["target"]) <= 2 * max(r["size"] for r in rows)
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in drawn)


def test_packing_round_trip(docs, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer = packing.CachedTokenizer(path).tokenizer
    odd = {200: "  a b", 201: " x  y\n z's don't ² ½x <|endoftext|> b", 202: "\t q \n\n r ", 203: "á éx ok\x1c b  c"}
    more = docs.select("doc_id", "text").union(docs.sparkSession.createDataFrame(list(odd.items()), "doc_id long, text string"))
    packed = packing.pack(more, path, sequence_tokens=64, with_ids=True)
    sequences = defaultdict(list)
    whole = defaultdict(list)
    for r in packed.collect():
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
        whole[r["doc_id"]].append((r["start"], bytes(r["ids"])))
    for places in sequences.values():
        ends = np.cumsum([n for _, n in sorted(places)])
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 64
    for i, text in (texts | odd).items():
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        assert np.frombuffer(b"".join(p for _, p in sorted(whole[i])), "<u4").tolist() == ids
    assert packing.training_sequences(packed).count() == len(sequences)


def test_bin_completion_is_never_worse_than_best_fit():
    rng = random.Random(4)
    for _ in range(20):
        counts = Counter(rng.randrange(1, 101) for _ in range(60))
        packing_ = packing.complete_bins(counts, 100, steps=500)
        used = Counter()
        for filling, n in packing_:
            assert sum(filling) <= 100
            used.update({k: v * n for k, v in Counter(filling).items()})
        assert used == counts
        assert sum(n for _, n in packing_) <= sum(n for _, n in packing.best_fit(counts, 100))


def test_nearest_vectors_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(int(i), [float(x) for x in v]) for i, v in enumerate(rng.normal(size=(300, 8)))]
    rows += [(i, rows[5][1]) for i in range(300, 320)] + [(400, None), (401, [float("nan")] * 8), (402, [None] * 8), (403, [float("inf")] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = vectors.nearest(vectors.whole_vectors(table), F.col("vec_id") % 20 == 0, k=7, shard_vectors=50, block_queries=6).collect()
    usable = {i: np.floor(np.array(v) * 1024).astype(int) for i, v in rows[:320]}
    expected = []
    for q in (i for i in usable if i % 20 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:7]
        expected += [(q, n + 1, i, -s) for n, (s, i) in enumerate(best)]
    assert sorted(map(tuple, found)) == sorted(expected)


def test_main_text_without_templates_and_boilerplate(spark):
    html = "<body><nav><a>Home</a></nav><section>Our promise {host}</section><article><h1>T {i}</h1><p>A &amp; b<br>c<p>Same <b>bold<p>end {i}<div class='share-box'>x</div></article><footer>f</footer>"
    bare = "<div>Shared site motto</div><div>Own text {i}</div><script>var t='</div>'</script>"
    rows = [(i, f"https://a.example/{i}", html.format(i=i, host="a")) for i in range(8)] + [(i, f"https://b.example/{i}", bare.format(i=i)) for i in range(10, 18)]
    rows += [(30, None, None), (31, "https://c.example", ""), (32, "x", "plain &lt; text <p")]
    text = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text[3] == "T 3\nA & b c\nSame bold\nend 3"
    assert text[12] == "Own text 12"
    assert (text[30], text[31], text[32]) == ("", "", "plain < text")


def test_equal_parts_of_articles_and_of_few_pages_stay(spark):
    html = "<article><p>T {i}</p><ul><li>Yes</li></ul><div>Copied part</div></article>"
    rows = [(i, "https://a.example", html.format(i=i)) for i in range(8)] + [(i, "https://b.example", f"<div>Own {i}</div><p>{'Quoted' if i < 16 else i}</p>") for i in range(10, 40)]
    text = {r["page_id"]: r["text"] for r in pages.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert text[3] == "T 3\nYes\nCopied part" and text[12] == "Own 12\nQuoted"


def test_language_accuracy_on_held_out_documents(spark, sf001):
    truth = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "lang")
    rows = queries.document_languages(spark, sf001).where("held_out").join(truth, "doc_id").collect()
    assert np.mean([r["lang"] == r["lang_pred"] for r in rows]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !")], "doc_id long, text string")
    model = language.LanguageModel([], language.codewords(0), np.zeros((4097, 0), np.float32), np.zeros(0))
    assert {r["lang_pred"] for r in language.identify_languages(odd, model).collect()} == {"und"}


def test_codewords_are_distinct():
    for n in (2, 4, 7, 12):
        codes = language.codewords(n)
        assert len({tuple(c) for c in codes}) == n


def test_quality_counts_and_viterbi():
    text = "one two three four five six seven eight nine\n\none two three four five six seven eight x\nA # b\nA # b"
    counts, features, _ = quality.measure(text)
    assert counts == {"n_words": 24, "word_chars": sum(map(len, text.split())), "n_symbols": 2, "n_dup_lines": 1, "n_repeat_words": 16}
    model = quality.LineModel(np.linspace(-2, 3, quality.N_FEATURES), np.array([[0.5, -1.0], [-0.3, 0.8]]))
    scores = np.array(features) @ model.weights
    paths = [[n >> i & 1 for i in range(len(scores))] for n in range(1 << len(scores))]
    value = lambda p: sum(s for s, on in zip(scores, p) if on) + sum(model.steps[a][b] for a, b in zip(p, p[1:]))
    assert [int(x) for x in quality.viterbi(model, np.array(features))] == max(paths, key=value)


def test_licenses_are_found_and_inherited(spark):
    rows = [("a/LICENSE", "Copyright 2020\nReleased under the MIT License."), ("a/b/c/x.py", "print(1)"), ("a/b/y.py", "# Licensed under CC BY-NC 4.0.\n"), ("z.py", "the license of a poet"), (None, None)]
    found = {r["path"]: (r["license"], r["inherited_from"]) for r in licenses.scan_licenses(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"a/LICENSE": ("MIT", None), "a/b/c/x.py": ("MIT", "a"), "a/b/y.py": ("CC-BY-NC-4.0", None), "z.py": (None, None), None: (None, None)}


def test_licenses_need_their_version_or_clause():
    gnu = " * This program is free software; you can redistribute it and/or modify\n * it under the terms of the GNU {} as published by\n * the Free Software Foundation; either version {} of the License, or\n * (at your option) any later version.\n *\n * More text\n"
    bsd = "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n\n2. Redistributions in binary form must reproduce the above copyright notice"
    texts = {
        gnu.format("General Public License", 2): "GPL-2.0", gnu.format("General Public License", 3): "GPL-3.0", gnu.format("Lesser General Public License", 2.1): "LGPL-2.1",
        bsd: "BSD-2-Clause", f"{bsd}\n\n3. Neither the name of the holder may be used to endorse or promote products": "BSD-3-Clause",
        "This is free and unencumbered software released into the public domain.": "Unlicense", "Boost Software License - Version 1.0 - August 17th, 2003": "BSL-1.0",
        "Eclipse Public License - v 2.0": "EPL-2.0", "SIL OPEN FONT LICENSE\n\nVersion 1.1 - 26 February 2007": "OFL-1.1", "// SPDX-License-Identifier: GPL-2.0-or-later\nint x;": "GPL-2.0",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages\narising from the use of this software.\n\n2. Altered source versions must be plainly marked as such": "Zlib",
        "Licensed under the GNU General Public License.": None,
    }
    matcher = licenses.Matcher({}, 100, licenses.MIN_COSINE)
    assert {text: matcher.license(text)[0] for text in texts} == texts


def test_fluent_text_scores_above_shuffled_text(spark):
    rng = random.Random(8)
    rows = [(i, sentence(rng, 80)) for i in range(150)] + [(1000 + i, "".join(rng.sample(sentence(rng, 80), 400))) for i in range(5)] + [(2000, None), (2001, "")]
    scores = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_corpus(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert min(scores[i] for i in range(150)) > max(scores[1000 + i] for i in range(5))
    assert scores[2000] is None and scores[2001] is None


def test_rare_scripts_are_scored_by_their_own_characters(spark):
    rng = random.Random(3)
    letters = [chr(0x430 + i) for i in range(32)]
    words = ["".join(rng.sample(letters, 5)) for _ in range(8)]
    latin = [chr(0x61 + i) for i in range(26)] + [chr(0xE0 + i) for i in range(23)] + [chr(0x101 + 2 * i) for i in range(20)]
    rows = [(i, "".join(rng.choices(latin, k=600))) for i in range(300)]
    for i in range(60):
        text = " ".join(rng.choices(words, k=60))
        # made up for the test: the same layout with other letters
        noise = "".join(c if c == " " else rng.choice(letters) for c in text)
        rows += [(1000 + i, text)] + ([(2000 + i, noise)] if i < 5 else [])
    docs = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    values = pseudo_likelihood.bytes_present(docs)
    network = pseudo_likelihood.train_network(docs, values, rounds=4, mask_every=1)
    scores = {r["doc_id"]: r["mean_log_likelihood"] for r in pseudo_likelihood.score_documents(docs, network, values).collect()}
    assert min(scores[1000 + i] for i in range(60)) > max(scores[2000 + i] for i in range(5)) + 0.1


def test_empty_tables_give_empty_results(spark):
    none = spark.createDataFrame([], "doc_id long, text string, source string")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    results = [simhash.near_duplicate_groups(none), mixing.draws(none), packing.pack(none, path), passages.repeated_passages(none), pseudo_likelihood.score_corpus(none)]
    results.append(vectors.nearest(spark.createDataFrame([], "vec_id long, values array<long>"), F.col("vec_id") == 0))
    results.append(language.identify_languages(none, language.learn_languages(none.withColumn("lang", F.col("source")))))
    results.append(pages.main_texts(spark.createDataFrame([], "page_id long, url string, html string")))
    results.append(licenses.scan_licenses(none.select(F.col("source").alias("path"), "text")))
    assert [r.count() for r in results] == [0] * len(results)


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(7, "a b c d e", "x", 1)] * 1000 + [(i, "f g h i j", "y", i) for i in range(500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, `n.o` int")
    drawn = mixing.draws(docs)
    for r in drawn.groupBy("source", "target").agg(F.sum(F.col("copies") * F.col("size")).alias("taken")).collect():
        assert abs(r["taken"] - r["target"]) <= 10
    mixed = mixing.mix(docs)
    assert mixed.columns == docs.columns and mixed.count() == drawn.agg(F.sum("copies")).first()[0]


def test_every_near_duplicate_group_keeps_a_row_whatever_its_ids(spark):
    rng = random.Random(3)
    a, b, c, d = (sentence(rng, 60) for _ in range(4))
    rows = [(1, a, 1), (1, b, 2), (None, c, 3), (None, d, 4), (2, a, 5), (None, a, 6), (3, d, 7), (1, b, 2)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `n.o` int")
    kept = simhash.keep_first_of_group(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=lambda r: r[2]) == [(1, a, 1), (1, b, 2), (None, c, 3), (3, d, 7)]
