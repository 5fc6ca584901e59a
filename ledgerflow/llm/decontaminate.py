"""Find benchmark passages in documents with Wu-Manber multi-pattern search.

Both sides are reduced to words: A-Z lower-cased, every other ASCII character
that is no letter or digit a separator, everything beyond ASCII part of a word.
A pattern is ``window_words`` consecutive words of a benchmark item, or all its
words when it has fewer.  The search reads a document from block to block: a
table tells how far the next possible end of a pattern lies behind the block
just read, so most positions are never looked at.  Where the shift is zero, the
patterns whose prefix ends in that block are compared directly.  Patterns are
searched in classes of similar length, because the shortest pattern bounds the
shift.

The benchmark is cut into slices of bounded size.  One slice is sent to the
tasks at a time, and what several slices find is merged per document.

Defined results: a NULL or empty text has no words and no hits.  A benchmark
item without words matches nothing.  An item without an ``item_id`` marks words
as hit but is not listed.  Items that repeat an ``item_id`` count once.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import (bound_text_batches, read_table, stored, unused_name, with_computed, without_fields,
                                   words_of)

WINDOW_WORDS = 10
# Bytes of benchmark text whose patterns are held by one task at once.
SLICE_BYTES = 8_000_000

_HIT_NAMES = ("n_words", "n_hit", "n_items", "items_sha256")
_HITS = "struct<n_words: long, n_hit: long, n_items: long, items_sha256: string>"

class WuManber:
    """Search for many byte strings of at least ``shortest`` bytes at once."""

    def __init__(self, patterns: dict[bytes, object]):
        shortest = min(map(len, patterns))
        # Long blocks are rare in ordinary text, which keeps the shifts long.
        self.block = max(1, min(12, shortest // 3))
        self.reach = shortest
        self.default = shortest - self.block + 1
        self.shift: dict[bytes, int] = {}
        self.ends: dict[bytes, list] = defaultdict(list)
        for pattern, payload in patterns.items():
            for end in range(self.block, shortest + 1):
                block = pattern[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.default), shortest - end)
            self.ends[pattern[shortest - self.block:shortest]].append((pattern, payload))

    def search(self, text: bytes):
        """Yield ``(start, pattern, payload)`` of every occurrence."""
        shift, default, size = self.shift.get, self.default, self.block
        end, last = self.reach, len(text)
        while end <= last:
            step = shift(text[end - size:end], default)
            if step:
                end += step
                continue
            start = end - self.reach
            for pattern, payload in self.ends[text[end - size:end]]:
                if text.startswith(pattern, start):
                    yield start, pattern, payload
            end += 1


def length_classes(items: list[tuple[object, str]], window_words: int) -> list[WuManber]:
    """Searches over all windows of the items, the windows grouped by length."""
    owners: dict[bytes, set] = defaultdict(set)
    for item_id, text in items:
        words = words_of(text)
        for i in range(max(1, len(words) - window_words + 1) if words else 0):
            owners[b" " + b" ".join(words[i:i + window_words]) + b" "].add(item_id)
    classes: dict[int, dict] = defaultdict(dict)
    for pattern, ids in owners.items():
        classes[min(len(pattern).bit_length(), 6)][pattern] = ids
    return [WuManber(c) for c in classes.values()]


def hits(text: str | None, searches: list[WuManber]) -> tuple[int, list[list[int]], set]:
    """Word count, hit word ranges ``[from, to)`` and the items found."""
    words = words_of(text)
    line = b" " + b" ".join(words) + b" "
    found = [(start, start + len(p) - 1, ids) for s in searches for start, p, ids in s.search(line)]
    if not found:
        return len(words), [], set()
    spaces = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    merged: list[list[int]] = []
    for lo, hi in sorted(zip(np.searchsorted(spaces, [f[0] for f in found]).tolist(),
                             np.searchsorted(spaces, [f[1] for f in found]).tolist())):
        if merged and lo <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], hi)
        else:
            merged.append([lo, hi])
    return len(words), merged, set().union(*(f[2] for f in found))


def _covered(ranges) -> int:
    """Words covered by ranges that may overlap."""
    covered, last = 0, 0
    for lo, hi in sorted(map(tuple, ranges)):
        covered += max(0, hi - max(lo, last))
        last = max(last, hi)
    return covered


def _slices(benchmark: DataFrame, slice_bytes: int):
    """The items in slices of bounded size, read one after another."""
    part, held = [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").where("text is not null").toLocalIterator():
        if held + len(row[1]) > slice_bytes and part:
            yield part
            part, held = [], 0
        part.append((row[0], row[1]))
        held += len(row[1])
    yield part


def _summary(ranges, items) -> tuple[int, int, str]:
    names = sorted(i for i in items if i is not None)
    return _covered(ranges), len(names), hashlib.sha256(",".join(names).encode()).hexdigest()


def with_benchmark_hits(documents: DataFrame, benchmark: DataFrame,
                        window_words: int = WINDOW_WORDS, slice_bytes: int = SLICE_BYTES,
                        name: str = "benchmark_hits") -> DataFrame:
    """``documents`` with a column ``name``: a struct of ``n_words``, ``n_hit``,
    ``n_items`` and ``items_sha256``."""
    spark = documents.sparkSession
    bound_text_batches(spark)

    def searching(items, finish):
        sent = spark.sparkContext.broadcast(items)

        def make():
            searches = length_classes(sent.value, window_words)

            def compute(texts):
                found = [hits(t, searches) for t in texts]
                if finish:
                    return [[dict(zip(_HIT_NAMES, (n, *_summary(r, i)))) for n, r, i in found]]
                return [[f[0] for f in found], [f[1] for f in found], [list(f[2]) for f in found]]
            return compute
        return make

    slices = _slices(benchmark, slice_bytes)
    first, second = next(slices), next(slices, None)
    if second is None:
        return with_computed(documents, "text", searching(first, True), f"{name} {_HITS}")

    row = unused_name(documents, "searched_row")
    documents = documents.select(*[F.col(f"`{f.name}`") for f in without_fields(documents, name)])
    rows = stored(documents.withColumn(row, F.monotonically_increasing_id()))
    parts = None
    for items in chain([first, second], slices):
        part = stored(with_computed(rows.select(row, "text"), "text", searching(items, False),
                                    "n long, ranges array<array<int>>, items array<string>").drop("text"))
        parts = part if parts is None else parts.unionByName(part)

    def merge():
        return lambda found: [[dict(zip(_HIT_NAMES, (
            f["n"], *_summary(chain(*f["ranges"]), set(chain(*f["items"])))))) for f in found]]

    merged = parts.groupBy(row).agg(F.struct(
        F.first("n").alias("n"), F.collect_list("ranges").alias("ranges"),
        F.collect_list("items").alias("items")).alias("found"))
    merged = with_computed(merged, "found", merge, f"{name} {_HITS}").drop("found")
    return rows.join(merged, row).drop(row)


def contaminated_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document repeats benchmark items, and how many items."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return (with_benchmark_hits(documents, read_table(spark, source_dir, "benchmark"))
            .select("doc_id", "benchmark_hits.*", (F.col("benchmark_hits.n_hit") > 0).alias("contaminated")))


def without_contamination(documents: DataFrame, benchmark: DataFrame,
                          window_words: int = WINDOW_WORDS) -> DataFrame:
    """The documents in which no benchmark window occurs."""
    hits = unused_name(documents, "benchmark_hits")
    return with_benchmark_hits(documents, benchmark, window_words, name=hits).where(f"{hits}.n_hit = 0").drop(hits)
