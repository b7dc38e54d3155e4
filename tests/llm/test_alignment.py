"""Token alignment against a plain version that works on one text at a time."""

import hashlib
import os
import random
from collections import Counter, defaultdict

from eventlake.llm import alignment

WORDS = "the Quick brown fox don't 3.14 naïve größer 日本 ``x'' résumé aaaaaaaaaaaa https://a.b/c?d=e unbelievable".split()
ODD = [
    None, "", " ", "  a b", "x \n y", "a\n\nb  c ", "<|endoftext|> <s> <0x41> </s>", "▁ low line", "ﬁ ligature ①", "a　b \x00", "é" * 80, "ab" * 300, "\t",
]


def byte_tokens(name, letters):
    return bytes(letters[c] for c in name)


def plain_alignment(rows, folder):
    """Figures of each row by doc_id, from whole texts encoded in one go."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    first = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    seen = [*range(33, 127), *range(161, 173), *range(174, 256)]
    letters = {chr(b): b for b in seen} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in seen)}
    found, documents = {}, Counter()
    for doc_id, text in rows:
        a = first.encode(" " + text, add_special_tokens=False).ids if text else []
        b = second.encode(text) if text else []
        bytes_a = [byte_tokens(first.id_to_token(i), letters) for i in a]
        bytes_b = [bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(bytes_a) != (" " + text).encode() or b"".join(bytes_b) != (" " + text).encode():
            a, b = [], []
        groups, i, j, at_a, at_b = [], 0, 0, 0, 0
        while i < len(a):
            group = ([], [])
            while not group[0] or at_a != at_b:
                if at_a <= at_b:
                    group[0].append(a[i])
                    at_a, i = at_a + len(bytes_a[i]), i + 1
                else:
                    group[1].append(b[j])
                    at_b, j = at_b + len(bytes_b[j]), j + 1
            groups.append(group)
        links = [(x, y) for own, other in groups for x in own for y in other]
        documents.update(set(links))
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        found[doc_id] = [len(a), len(b), len(groups), links, hashlib.sha256(written.encode()).hexdigest() if written else ""]
    highest = defaultdict(int)
    for (x, _), n in documents.items():
        highest[x] = max(highest[x], n)
    return {
        i: (n_a, n_b, n_groups, len(links), sum(documents[l] == highest[l[0]] for l in links), sum(documents[l] for l in links), digest)
        for i, (n_a, n_b, n_groups, links, digest) in found.items()
    }


def test_alignment_matches_a_plain_version(spark):
    rng = random.Random(12)
    rows = [(i, " ".join(rng.choice(WORDS) for _ in range(rng.randrange(1, 60)))) for i in range(80)]
    rows += [(100 + i, text) for i, text in enumerate(ODD)] + [(200, rows[3][1]), (201, " ".join(WORDS * 400))]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, block int").repartition(4)
    folder = os.environ["TOKENIZER_DIR"]
    aligned = alignment.align(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"), block_bytes=1500)
    assert {r[0]: tuple(r)[1:] for r in aligned.collect()} == plain_alignment(rows, folder)
    assert alignment.align(docs.where("doc_id < 0"), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model")).count() == 0
