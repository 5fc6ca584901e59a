"""Find license notices, headers and whole license texts inside documents.

Every text is cut into windows that overlap by half and are twice as long as the
template looked for, so a notice always lies whole in one window.  MinHash values
of the window's word shingles are compared with the template's; one equal value
(a band of one row) makes a candidate.  A window that holds a notice with the
least containment accepted shares at least ``0.8 / 2.2`` of the joint shingles, so
``BANDS`` values miss it with a probability below one in ten thousand.  Candidates
are verified by the exact share of the template's shingles in the window.  Only
templates that share a shingle with the text are looked for.

Licenses quote and resemble each other.  Of notices that lie over each other, the one
with the most shingles found, less those missing, stays.  Short notices must agree
word for word, as one word or number more names another license; their usual wordings
are templates of their own.

Defined results: a NULL or empty text matches nothing.  Templates shorter than a
shingle are one shingle of all their words.
"""

from __future__ import annotations

from pathlib import Path

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import (bound_text_batches, read_table, shingle_hashes, with_computed,
                                   words_of)

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
BANDS = 21

# Notices by which texts name their license, with the license's SPDX identifier where it has one.
NOTICES = {
    "AGPL-3.0": "This work is licensed under the GNU Affero General Public License, version 3.",
    "Apache-2.0": "Licensed under the Apache License, Version 2.0.",
    "BSD-3-Clause": "Use of this source code is governed by a BSD-style license.",
    "CC-BY-4.0": "Licensed under the Creative Commons Attribution 4.0 International License.",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0.",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3.",
    "MIT": "Released under the MIT License.",
    "MPL-2.0": "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    "all rights reserved": "All rights reserved.",
}

# Other usual wordings of such notices.
WORDINGS = [(name, f"{how} the {title}") for how in ("licensed under", "released under", "under the terms of") for name, title in [
    ("AGPL-3.0", "GNU Affero General Public License version 3"), ("AGPL-3.0", "GNU Affero General Public License v3.0"),
    ("Apache-2.0", "Apache License Version 2.0"), ("Apache-2.0", "Apache License 2.0"), ("Apache-2.0", "Apache 2.0 license"),
    ("BSD-2-Clause", "BSD 2-Clause License"), ("BSD-3-Clause", "BSD 3-Clause License"),
    ("GPL-2.0", "GNU General Public License version 2"), ("GPL-2.0", "GNU General Public License v2.0"),
    ("GPL-3.0", "GNU General Public License version 3"), ("GPL-3.0", "GNU General Public License v3.0"),
    ("ISC", "ISC License"), ("LGPL-2.1", "GNU Lesser General Public License version 2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License version 3"), ("MIT", "MIT License"),
    ("MPL-2.0", "Mozilla Public License Version 2.0"), ("MPL-2.0", "Mozilla Public License 2.0")]]


def standard_templates() -> list[tuple[str, str]]:
    """``(license, text)`` of all notices, and of the license texts and headers in ``license_texts``."""
    texts = [(p.parent.name, p.read_text("utf-8")) for p in sorted(Path(__file__).with_name("license_texts").glob("*/*.txt"))]
    tags = [(name, f"SPDX-License-Identifier: {name}") for name in sorted({name for name, _ in texts})]
    return [*NOTICES.items(), *WORDINGS, *tags, *texts]


class TemplateIndex:
    """Templates of one shingle size and one number of shingles."""

    def __init__(self, size: int, count: int):
        self.size, self.count = size, count
        self.names: list[str] = []
        self.shingles: list[set] = []
        self.mix = np.random.default_rng(11).integers(0, 2**63, (BANDS, 1), np.uint64) * np.uint64(2) + np.uint64(1)
        self.least: list[np.ndarray] = []
        self.known: set[int] = set()

    def add(self, name: str, words: list[bytes]) -> None:
        self.names.append(name)
        self.shingles.append({tuple(words[i:i + self.size]) for i in range(self.count)})
        hashes = shingle_hashes(words, self.size)
        self.known.update(hashes.tolist())
        self.least.append((hashes * self.mix).min(axis=1, keepdims=True))

    def search(self, words: list[bytes], hashes: np.ndarray):
        """Yield ``(name, first word, last word + 1, containment, shingles found less missing)`` of verified windows."""
        blocks = -(-len(hashes) // self.count)
        padded = np.full(blocks * self.count, hashes[-1], np.uint64)
        padded[:len(hashes)] = hashes
        least = (padded * self.mix).reshape(BANDS, blocks, self.count).min(axis=2)
        if blocks > 1:
            least = np.minimum(least[:, :-1], least[:, 1:])
        found = {(int(b), t) for t, template in enumerate(self.least)
                 for b in np.flatnonzero((least == template).any(axis=0))}
        for block, t in sorted(found):
            start = block * self.count
            runs = {i: tuple(words[i:i + self.size])
                    for i in range(start, min(start + 2 * self.count, len(hashes)))}
            hit = np.array([i for i, run in runs.items() if run in self.shingles[t]], np.int64)
            share = len({runs[i] for i in hit.tolist()}) / len(self.shingles[t])
            if share >= CONTAINMENT:
                # The notice is where the hits lie closest; single ones elsewhere in the window are chance.
                ends = np.searchsorted(hit, hit + self.count + self.count // 4)
                at = int(np.argmax(ends - np.arange(len(hit))))
                hit = hit[at:ends[at]].tolist()
                score = 2 * len({runs[i] for i in hit}) - len(self.shingles[t])
                yield self.names[t], hit[0], hit[-1] + self.size, share, score


def template_indexes(templates: list[tuple[str, str]]) -> list[TemplateIndex]:
    indexes: dict[tuple[int, int], TemplateIndex] = {}
    for name, text in templates:
        words = words_of(text)
        if words:
            size = min(SHINGLE_WORDS, len(words))
            key = size, len(words) - size + 1
            indexes.setdefault(key, TemplateIndex(*key)).add(name, words)
    return list(indexes.values())


def known_shingles(indexes: list[TemplateIndex]) -> dict[int, np.ndarray]:
    """The sorted shingle hashes of all templates, by shingle size."""
    return {size: np.array(sorted(set().union(*(x.known for x in indexes if x.size == size))), np.uint64)
            for size in {x.size for x in indexes}}


def notices_in(text: str | None, indexes: list[TemplateIndex], known: dict[int, np.ndarray]) -> list[dict]:
    """The notices of one text, each place counted once."""
    words = words_of(text)
    found = set()
    for size, shingles in known.items():
        hashes = shingle_hashes(words, size)
        shared = hashes[shingles[np.minimum(np.searchsorted(shingles, hashes), len(shingles) - 1)] == hashes].tolist()
        for index in indexes if shared else []:
            if index.size == size and not index.known.isdisjoint(shared):
                found.update(index.search(words, hashes))
    kept: list[tuple] = []
    for notice in sorted(found, key=lambda x: (-x[4], -x[3], x[1], x[2], x[0])):
        _, start, end, *_ = notice
        if all(2 * (min(end, e) - max(start, s)) <= end - start for _, s, e, *_ in kept):
            kept.append(notice)
    return [{"license": n, "start_word": s, "end_word": e, "containment": c}
            for n, s, e, c, _ in sorted(kept, key=lambda x: (x[1], x[0]))]


def with_license_notices(documents: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """``documents`` with an array column ``notices``: license, word span, containment."""
    bound_text_batches(documents.sparkSession)
    templates = standard_templates() if templates is None else list(templates.items())

    def make():
        indexes = template_indexes(templates)
        known = known_shingles(indexes)
        return lambda texts: [[notices_in(t, indexes, known) for t in texts]]

    return with_computed(documents, "text", make, "notices array<struct<license: string, "
                         "start_word: long, end_word: long, containment: double>>")


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """The license notices of every document: how many, which, and where."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return with_license_notices(documents).select(
        "doc_id", F.size("notices").alias("n_notices"),
        F.array_sort(F.array_distinct("notices.license")).alias("licenses"), "notices")
