"""Licences of the files of a source tree.

The notices in a file (its lines, paragraphs and whole text) are compared with licence templates by the cosine of their
sparse TF-IDF vectors, with term frequencies counted over all files. As licences share much of their wording, one is only
assigned if its version number or the clause that sets it apart is there too. A file without a notice of its own takes the licence of the nearest directory above it that
has a licence file, found by joining directories with their ancestors.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import log, sqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlake.llm.common import stored

MIN_COSINE = 0.6

#: Creative Commons licences by their short and long names, and a pattern for the rest of the long one.
CREATIVE_COMMONS = (
    ("BY", "Attribution", ""),
    ("BY-SA", "Attribution-ShareAlike", " share ?alike"),
    ("BY-ND", "Attribution-NoDerivatives", " no ?deriv(?:ative)?s"),
    ("BY-NC", "Attribution-NonCommercial", " non ?commercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", " non ?commercial share ?alike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", " non ?commercial no ?deriv(?:ative)?s"),
)


def versioned(title: str, versions: str) -> str:
    """A pattern for ``title`` with one of ``versions``, its group, after it or before it as in "version 2 of the ..."."""
    return rf"\b({versions}) of the {title}\b|\b{title}\b.{{0,150}}? ({versions})(?= |$)"


#: Licences by SPDX identifier, a title, and the pattern that a notice must match to name them. {} is the version found there.
TITLES = (
    ("MIT", "MIT License", r"\bmit\b"),
    ("Apache-{}", "Apache License, Version 2.0", versioned("apache(?: software)?(?: license)?", r"2|1\.1|1")),
    ("BSD-2-Clause", "BSD 2-Clause License", r"\b(?:2|two) clause bsd\b|\bbsd (?:2|two) clause\b|\bsimplified bsd\b"),
    ("BSD-3-Clause", "BSD 3-Clause License", r"\b(?:3|three) clause bsd\b|\bbsd (?:3|three) clause\b|\b(?:new|modified|revised) bsd\b"),
    ("ISC", "ISC License", r"\bisc\b"),
    ("Zlib", "zlib License", r"\bzlib\b"),
    ("BSL-{}", "Boost Software License, Version 1.0", versioned("boost software license", "1")),
    ("GPL-{}", "GNU General Public License, version 2", versioned("gnu (?:general public license|gpl)", "[123]")),
    ("LGPL-{}", "GNU Lesser General Public License, version 3", versioned("gnu (?:(?:lesser|library) general public license|lgpl)", r"2\.1|[23]")),
    ("AGPL-{}", "GNU Affero General Public License, version 3", versioned("gnu (?:affero general public license|agpl)", "3")),
    ("MPL-{}", "Mozilla Public License, version 2.0", versioned("mozilla public license", r"2|1\.1|1")),
    ("EPL-{}", "Eclipse Public License, version 2.0", versioned("eclipse public license", "[12]")),
    ("CDDL-{}", "Common Development and Distribution License, version 1.0", versioned("common development and distribution license", r"1\.1|1")),
    ("EUPL-{}", "European Union Public Licence, version 1.2", versioned("european union public licen[cs]e", r"1\.[12]|1")),
    ("Artistic-{}", "Artistic License 2.0", versioned("artistic license", "[12]")),
    ("GFDL-{}", "GNU Free Documentation License, version 1.3", versioned("gnu (?:free documentation license|fdl)", r"1\.[123]")),
    ("OFL-{}", "SIL Open Font License, Version 1.1", versioned("open font license", r"1\.1|1")),
    ("CC0-1.0", "CC0 1.0 Universal", r"\bcc0\b"),
    *[(f"CC-{short}-{{}}", title.format(short=short, long=long), rf"\b(?:{short.lower().replace('-', ' ')}|attribution{words}) ([1-4]|2\.5)(?= |$)")
      for short, long, words in CREATIVE_COMMONS for title in ("CC {short} 4.0", "Creative Commons {long} 4.0 International License")],
)
GNU_HEADER = "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."
PATTERN = {name: pattern for name, _, pattern in TITLES}
#: Notices, each with the licences that use it and the pattern that tells them apart. The first match counts.
NOTICES = (
    *[(form.format(title), {name: pattern}) for name, title, pattern in TITLES for form in ("{}", "This work is licensed under the {}.")],
    ("Released under the MIT License.", {"MIT": PATTERN["MIT"]}),
    ("Licensed under the MIT license. See LICENSE file in the project root for full license information.", {"MIT": PATTERN["MIT"]}),
    ("Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at", {"Apache-{}": PATTERN["Apache-{}"]}),
    ("Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.", {"BSD-3-Clause": r"\bbsd\b"}),
    (GNU_HEADER.format("General Public License"), {"GPL-{}": PATTERN["GPL-{}"]}),
    (GNU_HEADER.format("Lesser General Public License"), {"LGPL-{}": PATTERN["LGPL-{}"]}),
    (GNU_HEADER.format("Affero General Public License"), {"AGPL-{}": PATTERN["AGPL-{}"]}),
    ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", {"MPL-{}": PATTERN["MPL-{}"]}),
    ("The contents of this file are subject to the Mozilla Public License Version 1.1 (the License); you may not use this file except in compliance with the License.", {"MPL-{}": PATTERN["MPL-{}"]}),
    ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0 which is available at", {"EPL-{}": PATTERN["EPL-{}"]}),
    ("Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt or copy at", {"BSL-{}": PATTERN["BSL-{}"]}),
    ("To the extent possible under law, the author has dedicated all copyright and related rights to the public domain, CC0 1.0.", {"CC0-1.0": PATTERN["CC0-1.0"]}),
    ("This is free and unencumbered software released into the public domain.", {"Unlicense": "unencumbered"}),
    ("Do What The Fuck You Want To Public License", {"WTFPL": "what the fuck you want"}),
)
#: Opening sentences that several licences share, and the clauses by which the rest of the text tells them apart. The first match counts.
OPENINGS = (
    ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction",
     {"Unicode-3.0": "data files", "JSON": "used for good not evil", "NCSA": "redistributions of source code must retain", "X11": "except as contained in this notice", "MIT": "this permission notice", "MIT-0": "the software is provided as is"}),
    ("Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and accompanying documentation covered by this license", {"BSL-1.0": "machine executable object code"}),
    ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
     {"Apache-1.1": "end user documentation included with the redistribution", "BSD-4-Clause": "all advertising materials mentioning", "BSD-3-Clause": "endorse or promote products", "BSD-2-Clause": "binary form must reproduce"}),
    ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
     {"PostgreSQL": "without a written agreement", "HPND": "supporting documentation", "ISC": "provided that the above copyright notice", "0BSD": "the software is provided as is"}),
    ("The Artistic License", {"Artistic-1.0": "artistic license preamble"}),
    ("This software is provided as-is, without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.", {"Zlib": "altered source versions must be plainly marked"}),
)
TEMPLATES = tuple((text, names, False) for text, names in NOTICES) + tuple((text, names, True) for text, names in OPENINGS)
#: The machine-readable notice, which names any licence by its SPDX identifier.
TAG = re.compile(r"SPDX-License-Identifier:[\s(]*([\w.+-]*\w)", re.I)
#: Names of files that license the directory they lie in.
LICENSE_FILE = r"(?i)(^|/)(licen[cs]e|copying|unlicense)[^/]*$"
TERM = re.compile(r"[^\W_]+(?:\.\d+)*")
EDGE = ".,;:!?()[]{}<>\"'*#/"
#: A line without a word, as between the paragraphs of a comment.
BREAK = re.compile(r"\n[^\w\n]*(?=\n)")


def plain(text: str) -> str:
    """The words of a lower-cased text with one space between them, and versions as bare numbers without a final zero."""
    words = re.sub(r"\bv(?:er|ersion)? ?(?=\d)", "", " ".join(TERM.findall(text)))
    return re.sub(r"(?<![\d.])(\d+)\.0(?![\d.])", r"\1", words)


def named(part: str, text: str, template: int) -> str | None:
    """The licence that a notice like a template names, if its version or clause is in the notice, or in the ``text`` after an opening."""
    _, names, opening = TEMPLATES[template]
    words = plain(text if opening else part)
    for name, pattern in names.items():
        if found := re.search(pattern, words):
            version = next(filter(None, found.groups()), "")
            return name.format(version if "." in version else f"{version}.0")
    return None


def terms(text: str) -> Counter[str]:
    """Words, with version numbers whole, and pairs of neighbouring words, which tell CC BY from CC BY-NC."""
    words = TERM.findall(text.lower())
    return Counter(words) + Counter(f"{a} {b}" for a, b in zip(words, words[1:]))


class Matcher:
    """Cosines of texts to all templates, given how many of ``n_files`` hold each template word."""

    def __init__(self, files_with: dict[str, int], n_files: int, min_cosine: float) -> None:
        self.files_with, self.n, self.min_cosine = files_with, n_files, min_cosine
        self.templates = [self.vector(text) for text, _, _ in TEMPLATES]
        self.vocabulary = {word for vector in self.templates for term in vector for word in term.split()}
        self.squares = [[(term.split(), w * w) for term, w in vector.items()] for vector in self.templates]
        self.known: dict[frozenset[str], bool] = {}

    def possible(self, words: frozenset[str]) -> bool:
        """Can a text with just these template words be like enough? Its cosine is at most the length of what a template shares with it."""
        return any(sum(w for term, w in squares if words.issuperset(term)) >= self.min_cosine**2 * 0.999 for squares in self.squares)

    def worth_a_look(self, text: str) -> bool:
        words = frozenset(self.vocabulary.intersection(TERM.findall(text)))
        if words not in self.known:
            if len(self.known) > 100_000:
                self.known.clear()
            self.known[words] = self.possible(words)
        return self.known[words]

    def weight(self, term: str) -> float:
        return sum(log((self.n + 1) / (self.files_with.get(word, 0) + 1)) + 0.1 for word in term.split()) / (1 + term.count(" "))

    def vector(self, text: str) -> dict[str, float]:
        weights = {term: n * self.weight(term) for term, n in terms(text).items()}
        norm = sqrt(sum(w * w for w in weights.values())) or 1.0
        return {term: w / norm for term, w in weights.items()}

    def best(self, part: str, text: str) -> tuple[float, str]:
        """The licence that ``part`` of a ``text`` names by the nearest template, and its cosine; no name if none is like enough."""
        own = self.vector(part)
        near = sorted(((sum(w * own.get(term, 0.0) for term, w in vector.items()), i) for i, vector in enumerate(self.templates)), reverse=True)
        for score, i in near:
            if score < self.min_cosine:
                break
            if name := named(part, text, i):
                return score, name
        return near[0][0], ""

    def license(self, text: str | None) -> tuple[str | None, float]:
        """The licence that a tag names, or that a line, a paragraph or the whole of ``text`` names most like a template.

        Without a licence, the score is the highest cosine to any template.
        """
        if tag := TAG.search(text or ""):
            return re.sub(r"-(?:only|or-later)$|\+$", "", tag[1]), 1.0
        lowered = (text or "").lower()
        if not self.worth_a_look(lowered):
            return None, 0.0
        lowered = re.sub(r"(?<=\w)\W+(?=version \d)", " ", lowered)  # versions often stand in a line of their own below the title
        parts = {part for part in (*lowered.split("\n"), *BREAK.split(lowered), lowered) if self.worth_a_look(part)}
        found = [self.best(part, lowered) for part in parts]
        score, name = max((f for f in found if f[1]), default=max(found, default=(0.0, "")))
        return name or None, min(score, 1.0)


def own_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """Columns path, license (null if none) and score for every row of ``files`` (path, text), from the whole text."""
    vocabulary = {word for text, _, _ in TEMPLATES for word in TERM.findall(text.lower())}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[str] = Counter({"": batch.num_rows})
            for text in batch.column(0):
                words = set((text.as_py() or "").lower().split())
                seen.update({w.strip(EDGE) for w in words if w in vocabulary or w.strip(EDGE) in vocabulary} - {""})
            yield pa.RecordBatch.from_arrays([pa.array(list(seen), pa.string()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])

    texts = files.select(F.col("text").cast("string").alias("text"))
    counts = {r["word"]: r["n"] for r in texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    matcher = Matcher(counts, counts.get("", 0), min_cosine)

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [matcher.license(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f[0] for f in found], pa.string()), pa.array([f[1] for f in found], pa.float64())], ["path", "license", "score"])

    return files.select(F.col("path").cast("string").alias("path"), F.col("text").cast("string").alias("text")).mapInArrow(match, "path string, license string, score double")


def scan_licenses(files: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The licence of every row of ``files`` (path, text): path, license, score, inherited_from.

    A file's own notice counts first. Otherwise it takes the licence of the nearest directory at or above it with a licence file, and ``inherited_from``
    names that directory (empty for the root). If a directory has several, the best match counts, then the first by name. A file with neither, or
    with a null path and no notice, has a null licence. Repeated rows are all returned.
    """
    own = stored(own_licenses(files, min_cosine), "own-licenses").withColumn("directory", F.regexp_replace("path", r"/?[^/]*$", ""))
    best = Window.partitionBy("ancestor").orderBy(F.desc("granted_score"), "granted")
    granting = own.where(F.col("license").isNotNull() & F.col("path").rlike(LICENSE_FILE)).select(F.col("directory").alias("ancestor"), F.col("license").alias("granted"), F.col("score").alias("granted_score"))
    granting = granting.distinct().withColumn("nth", F.row_number().over(best)).where("nth = 1").drop("nth")
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))
    pairs = own.select("directory").where("directory is not null").distinct().select("directory", F.explode(F.array_distinct(above)).alias("ancestor"))
    nearest = pairs.join(granting, "ancestor").groupBy("directory").agg(F.max_by(F.struct("ancestor", "granted", "granted_score"), F.length("ancestor")).alias("from"))
    found = own.join(nearest, "directory", "left")
    taken = F.col("license").isNull()
    return found.select(
        "path", F.coalesce("license", "from.granted").alias("license"), F.when(taken & F.col("from").isNotNull(), F.col("from.granted_score")).otherwise(F.col("score")).alias("score"),
        F.when(taken, F.col("from.ancestor")).alias("inherited_from"),
    )
