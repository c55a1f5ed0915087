"""Licences of source files: from their own notices, else from the nearest directory above that has a licence file.

Texts are compared with templates by the cosine of sparse TF-IDF vectors. Rare terms count most; a term that no template
has counts as the rarest, so ordinary text stays far from all templates. Every line is compared with the one-line
notices. Paragraphs, a block comment at the head of the file and the whole text of a licence file are also compared with
the usual file headers and the full licence texts in ``licenses``. The nearest template that reaches ``LEAST_COSINE``
(``LEAST_TEXT_COSINE`` for headers and full texts) gives the licence. An ``SPDX-License-Identifier`` says it outright and
comes first; a reservation of all rights, which many licences begin with, counts only if nothing else is found.

A licence file (``LICENSE``, ``LICENCE``, ``COPYING`` or ``UNLICENSE``, with any ending) covers its directory and all
below it. Files without a notice take the licence of their nearest ancestor directory: the distinct directories are
joined, one row for each of their ancestors, with the directories that hold a licence file.

Rows: a NULL or empty text has no notice of its own. A NULL path has no directory. If a directory has several licence
files, the best match counts, and of equal ones the first by name of licence.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from math import log, sqrt
from pathlib import Path
import re

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import written

TERM = re.compile(r"[^\W_]+(?:[.-][^\W_]+)*")
LEAST_COSINE = 0.6
LEAST_TEXT_COSINE = 0.8  # long texts share many common words
RESULTS = ("license", "score", "license_from")
LICENSE_FILE = r"(?i)^(licen[cs]e|copying|unlicense)([._-].*)?$"

RESERVED = "all-rights-reserved"
SPDX = re.compile(r"SPDX-License-Identifier:[ \t]*(\(*[\w.+:-]*\w\+?\)*(?:[ \t]+(?:AND|OR|WITH)[ \t]+\(*[\w.+:-]*\w\+?\)*)*)", re.I)
SAME_TERMS = re.compile(r"(?<=\d)(?:-only|-or-later|\+)(?![\w-])")
PARAGRAPH = re.compile(r"(?:^[^\S\n]*+\S[^\n]*+(?:\n|\Z)){2,}+", re.M)
HEAD_COMMENT = re.compile(r"""(?:#![^\n]*+\n)?+\s*+(?:/\*.*?\*/|<!--.*?-->|"{3}.*?"{3}|'{3}.*?'{3})""", re.S)

# Usual one-line notices of common licences, by SPDX identifier where there is one.
NOTICES = {
    "AGPL-3.0": ["GNU Affero General Public License",
                 "Licensed under the GNU Affero General Public License, version 3."],
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0."],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License."],
    "BSD-3-Clause": ["Use of this source code is governed by a BSD-style license.",
                     "Licensed under the BSD 3-Clause License."],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "CC-BY-4.0": ["Licensed under CC BY 4.0.",
                  "This work is licensed under a Creative Commons Attribution 4.0 International License."],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0.",
                     "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 License."],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0.",
                     "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 License."],
    "GPL-2.0": ["This work is licensed under the GNU General Public License, version 2."],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3."],
    "ISC": ["Licensed under the ISC License."],
    "LGPL-2.1": ["This work is licensed under the GNU Lesser General Public License, version 2.1."],
    "LGPL-3.0": ["This work is licensed under the GNU Lesser General Public License, version 3."],
    "MIT": ["Released under the MIT License.", "Licensed under the MIT License.", "The MIT License (MIT)"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."],
    RESERVED: ["All rights reserved.", "Copyright (c). All rights reserved."],
    "public-domain": ["This is free and unencumbered software released into the public domain."],
}

GNU_HEADER = """This {0} is free software; you can redistribute it and/or modify it under the terms of the GNU {1}General Public
License as published by the Free Software Foundation, either version {2} of the License, or (at your option) any later
version. This {0} is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY; without even the implied
warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See the GNU {1}General Public License for more details.
You should have received a copy of the GNU {1}General Public License along with this {0}."""

# What files usually begin with under licences whose full text is too long for that.
HEADERS = {
    "AGPL-3.0": [GNU_HEADER.format("program", "Affero ", "3")],
    "Apache-2.0": ["""Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0 Unless
required by applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific language
governing permissions and limitations under the License."""],
    "GPL-2.0": [GNU_HEADER.format("program", "", "2")],
    "GPL-3.0": [GNU_HEADER.format("program", "", "3")],
    "LGPL-2.1": [GNU_HEADER.format("library", "Lesser ", "2.1")],
    "LGPL-3.0": [GNU_HEADER.format("library", "Lesser ", "3")],
    "MPL-2.0": ["""This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
MPL was not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""],
}


def full_texts() -> dict[str, list[str]]:
    """Headers and full licence texts by licence."""
    texts = {name: list(own) for name, own in HEADERS.items()}
    for file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):
        texts.setdefault(file.stem, []).append(file.read_text())
    return texts


class Templates:
    """Weighted term vectors of notices or longer texts, of which a match needs at least the cosine ``least``."""

    def __init__(self, notices: dict[str, list[str]], least: float):
        texts = [(name, Counter(TERM.findall(t.lower()))) for name, own in sorted(notices.items()) for t in own]
        spread = Counter(term for _, terms in texts for term in terms)
        self.least = least
        self.names = [name for name, _ in texts]
        self.weights = {term: log((1 + len(texts)) / (1 + n)) + 1 for term, n in spread.items()}
        self.rarest = log(1 + len(texts)) + 1
        self.terms: dict[str, list[tuple[int, float]]] = defaultdict(list)
        for i, (_, terms) in enumerate(texts):
            size = sqrt(sum((n * self.weights[t]) ** 2 for t, n in terms.items()))
            for term, n in terms.items():
                self.terms[term].append((i, n * self.weights[term] / size))

    def match(self, text: str) -> tuple[str | None, float]:
        """The nearest template's licence and its cosine, if that is enough."""
        counts = Counter(TERM.findall(text.lower()))
        known = unknown = 0.0
        for term, n in counts.items():
            if term in self.weights:
                known += (n * self.weights[term]) ** 2
            else:
                unknown += (n * self.rarest) ** 2
        # No cosine exceeds the known terms' share of the length. A single word is no notice.
        if len(counts) < 2 or known < self.least ** 2 * (known + unknown):
            return None, 0.0
        products = defaultdict(float)
        for term, n in counts.items():
            for i, part in self.terms.get(term, ()):
                products[i] += n * self.weights[term] * part
        best = max(products, key=lambda i: (products[i], -i))
        score = min(1.0, products[best] / sqrt(known + unknown))
        return (self.names[best], score) if score >= self.least else (None, 0.0)


class Scanner:
    """Finds a file's own licence."""

    def __init__(self, notices: dict[str, list[str]], texts: dict[str, list[str]]):
        self.lines, self.texts = Templates(notices, LEAST_COSINE), Templates(texts, LEAST_TEXT_COSINE)

    def find(self, text: str, is_license: bool) -> tuple[str | None, float | None]:
        if tag := SPDX.search(text):
            return SAME_TERMS.sub("", " ".join(tag[1].split())), 1.0
        blocks = PARAGRAPH.findall(text)
        if head := HEAD_COMMENT.match(text):
            blocks.append(head[0])
        if is_license:
            blocks.append(text)
        found = [self.lines.match(part) for part in text.split("\n") + blocks]
        found += map(self.texts.match, blocks)
        name, score = max(found, key=lambda m: (m[0] is not None, m[0] != RESERVED, m[1]))
        return (name, score) if name else (None, None)


def own_licenses(files: DataFrame, path: str, text: str, notices: dict[str, list[str]]) -> DataFrame:
    """Add ``license`` and ``score`` from each file's own text, which is left out of the result."""
    longer = full_texts()

    @F.pandas_udf("license string, score double")
    def scan(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        scanner = Scanner(notices, longer)
        for texts, whole in batches:
            rows = [scanner.find(content or "", bool(is_license)) for content, is_license in zip(texts, whole)]
            yield pd.DataFrame(rows, columns=["license", "score"])

    others = [F.col(f"`{c}`") for c in files.columns if c not in (text, *RESULTS)]
    named = F.coalesce(F.element_at(F.split(path, "/"), -1).rlike(LICENSE_FILE), F.lit(False))
    return (files.withColumn("_found", scan(F.col(text), named)).withColumn("_names_license", named)
            .select(*others, "_found.license", "_found.score", "_names_license"))


def scan_licenses(files: DataFrame, path: str = "path", text: str = "text",
                  notices: dict[str, list[str]] = NOTICES) -> DataFrame:
    """Every file's other columns with ``license``, ``score`` and ``license_from``, which replace any of these names.

    ``license_from`` is ``file`` for a notice of its own, else the directory it inherits from; all three are NULL where
    nothing is found.
    """
    found = written(own_licenses(files, path, text, notices).withColumn(
        "_directory", F.regexp_replace(path, "(^|/)[^/]*$", "")), "notices")
    best = F.struct((F.col("license") == RESERVED).alias("last"), (-F.col("score")).alias("order"), "license", "score")
    licensed = (found.where("_names_license and license is not null").groupBy(F.col("_directory").alias("above"))
                .agg(F.min(best).alias("best")))
    steps = F.split("_directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.struct(
        n.alias("depth"), F.array_join(F.slice(steps, F.lit(1), n), "/").alias("above")))
    lines = (found.where("license is null and _directory is not null").select("_directory").distinct()
             .select("_directory", F.explode(above).alias("step")).select("_directory", "step.*"))
    nearest = (lines.join(licensed, "above").groupBy("_directory")
               .agg(F.max_by(F.struct("above", "best.license", "best.score"), "depth").alias("inherited")))
    own = F.col("license").isNotNull()
    kept = [F.col(f"`{c}`") for c in files.columns if c not in (text, *RESULTS)]
    return found.join(nearest, "_directory", "left").select(
        *kept, F.when(own, F.col("license")).otherwise(F.col("inherited.license")).alias("license"),
        F.when(own, F.col("score")).otherwise(F.col("inherited.score")).alias("score"),
        F.when(own, "file").otherwise(F.col("inherited.above")).alias("license_from"))
