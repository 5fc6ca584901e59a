"""Passages that repeat, exactly or nearly, across documents.

For each of ``HASHES`` hash functions, a document's word shingles are cut into
compact windows: the Cartesian tree over the hashes yields, for each shingle, the
widest stretch in which it is the smallest.  Every stretch of at least
``min_words`` words lies in one such window, so two documents that share a passage
have windows with the same smallest shingle there.  Windows are joined on that
shingle and one beside it; where their intervals overlap by a passage's length, the
earlier document's text is laid beside the later one and the share of common shingles
is verified.

A window meets one partner only, the first with its key, so that copies cost one link
each and a passage that a third of all documents have is no hot group.  The first partner
may share less than a passage, such as a common line.  Keys for which that happened are
marked in a bit map of fixed size, and a second pass over the texts hashes every stretch of
``min_words`` words in windows with marked keys as a whole.  Equal hashes are exact repeats of the
earliest document that has them, so no other partner is lost.

Every repeat is linked to an earlier document, not to all.  Exact repeats are all found.
Of passages of 50 words with one word changed, measured, under 1 % are missed.

Defined results: texts that are NULL or have fewer than ``min_words`` words repeat
nothing.  Rows without a ``doc_id`` are not compared.  Passages that repeat inside one
document only are not reported.  Rows that share a ``doc_id`` count as one document.
Other columns of the documents may have any name.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import (bound_text_batches, read_table, shingle_hashes, stored, unused_name, with_computed,
                                   words_of)

SHINGLE_WORDS = 5
SIMILARITY = 0.8
MIN_WORDS = 50
HASHES = 4
CONTEXT_WORDS = 5
# Bits of the map of marked keys.  More marked keys than bits cost time, never results.
MARK_BITS = 1 << 24

_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _over_spans(values: np.ndarray, span: int, pick) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``span`` neighbours, by doubling."""
    size = 1
    while size * 2 <= span:
        values = pick(values[:-size], values[size:])
        size *= 2
    return values if size == span else pick(values[:size - span], values[span - size:])


def compact_windows(hashes: np.ndarray, width: int) -> list[tuple[int, int, int]]:
    """``(first, smallest, last)`` of every maximal stretch of at least ``width``
    in which the hash at ``smallest`` is the least.  Zeros part documents."""
    if len(hashes) < width:
        return []
    least = _over_spans(hashes, width, np.minimum)
    edge = np.zeros(width - 1, hashes.dtype)
    # A hash is a node of the tree's upper part when some stretch of full width has it as its least.
    nodes = np.flatnonzero(_over_spans(np.concatenate([edge, least, edge]), width, np.maximum) == hashes)
    out, stack = [], [(-1, 0)]
    for at, value in [*zip(nodes.tolist(), hashes[nodes].tolist()), (len(hashes), 0)]:
        while len(stack) > 1 and stack[-1][1] > value:
            low, held = stack.pop()
            if held and at - stack[-1][0] - 1 >= width:
                out.append((stack[-1][0] + 1, low, at - 1))
        stack.append((at, value))
    return out


class _Batch:
    """The shingles of a batch of documents one after the other, zeros between them, and their windows."""

    def __init__(self, batch: pa.RecordBatch, min_words: int):
        parts, docs, starts, size = [np.zeros(1, np.uint64)], [], [], 1
        for doc, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist()):
            words = words_of(text)
            if len(words) >= min_words:
                docs.append(doc)
                starts.append(size)
                parts += [shingle_hashes(words, SHINGLE_WORDS) | np.uint64(1), np.zeros(1, np.uint64)]
                size += len(parts[-2]) + 1
        self.flat, self.starts, self.docs = np.concatenate(parts), np.array(starts), np.array(docs, np.int64)

    def windows(self, width: int) -> tuple[np.ndarray, ...]:
        """Per window: key, place of its smallest shingle, and how far it reaches before and after it."""
        mixes = np.random.default_rng(5).integers(0, 2**63, HASHES, np.uint64) * np.uint64(2) + np.uint64(1)
        edge = np.zeros(CONTEXT_WORDS, np.uint64)
        padded, columns = np.concatenate([edge, self.flat, edge]), []
        for n, mix in enumerate(mixes):
            hashes = self.flat * mix
            hashes ^= hashes >> np.uint64(31)
            hashes[self.flat == 0] = 0
            first, low, last = np.array(compact_windows(hashes, width), dtype=np.int64).reshape(-1, 3).T
            # The shingle beside it, on a side that the smallest one itself names.
            side = np.where(hashes[low] >> np.uint64(7) & np.uint64(1), 0, 2 * CONTEXT_WORDS)
            key = (hashes[low] + np.uint64(n)) * np.uint64(0x9E3779B97F4A7C15) ^ padded[low + side]
            columns.append((key.view(np.int64), low, low - first, last - low))
        return tuple(np.concatenate(c) for c in zip(*columns))

    def owner(self, places: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.starts, places, side="right") - 1


def _windows(min_words: int):
    """Rows ``key, doc, at, before, after`` per window.  Where ``source`` is set, the window
    repeats that document's, at ``source_at``.  Where ``doc`` is not, only its key is to be marked."""
    def run(batches):
        width = min_words - SHINGLE_WORDS + 1
        for batch in batches:
            texts = _Batch(batch, min_words)
            if not len(texts.docs):
                continue
            key, low, before, after = texts.windows(width)
            owner = texts.owner(low)
            doc, at = texts.docs[owner], low - texts.starts[owner]
            order = np.lexsort((at, doc, key))
            key, doc, at, before, after = (c[order] for c in (key, doc, at, before, after))
            first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]]))
            leader = np.repeat(first, np.diff([*first, len(key)]))
            repeats = leader != np.arange(len(key))
            overlap = np.minimum(before, before[leader]) + np.minimum(after, after[leader]) + 1
            fits = (doc != doc[leader]) & (overlap >= SIMILARITY * width)
            kept = ~repeats | fits
            yield pa.RecordBatch.from_arrays(
                [pa.array(c[kept]) for c in (key, doc, at, before, after)]
                + [pa.array(c[leader][kept], mask=~repeats[kept]) for c in (doc, at)], names=WINDOW)
            marked = pa.array(np.unique(key[~kept]))
            yield pa.RecordBatch.from_arrays(
                [marked, *[pa.nulls(len(marked), pa.int64()) for _ in WINDOW[1:]]], names=WINDOW)
    return run


WINDOW = ["key", "doc", "at", "before", "after", "source", "source_at"]


STRETCH = ["stretch", "doc", "source", "lo", "hi"]


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    total = a * np.uint64(0x9E3779B97F4A7C15) + (b ^ b >> np.uint64(31)) * np.uint64(0xD6E8FEB86659FD93)
    return total ^ total >> np.uint64(29)


def _whole_stretches(min_words: int, marks: np.ndarray):
    """Rows ``stretch, doc, source, lo, hi``: a hash of each ``min_words`` words inside a marked
    window.  Where ``source`` is set, an earlier document of the batch has the words from ``lo`` to ``hi``."""
    def run(batches):
        width = min_words - SHINGLE_WORDS + 1
        for batch in batches:
            texts = _Batch(batch, min_words)
            if not len(texts.docs):
                continue
            key, low, before, after = texts.windows(width)
            bit = key & (MARK_BITS - 1)
            some = np.flatnonzero(marks[bit >> 3] >> (bit & 7).astype(np.uint8) & 1)
            low, before, after = low[some], before[some], after[some]
            ends = np.zeros(len(texts.flat) + 1, np.int64)
            np.add.at(ends, low - before, 1)
            np.add.at(ends, low + after - width + 2, -1)
            places = np.flatnonzero(np.cumsum(ends) > 0)
            owner = texts.owner(places)
            whole = _over_spans(texts.flat, width, _mixed)[places].view(np.int64)
            doc, at = texts.docs[owner], places - texts.starts[owner]
            order = np.lexsort((doc, whole))
            ranked = whole[order]
            first = np.flatnonzero(np.concatenate([np.ones(min(1, len(order)), bool), ranked[1:] != ranked[:-1]]))
            source = np.empty_like(doc)
            source[order] = np.repeat(doc[order[first]], np.diff([*first, len(order)]))
            # Neighbouring stretches with one source are one row.
            settled = np.flatnonzero(source != doc)
            d, s, lo = doc[settled], source[settled], at[settled]
            starts = np.flatnonzero(np.concatenate([np.ones(min(1, len(d)), bool), (d[1:] != d[:-1]) | (s[1:] != s[:-1]) | (lo[1:] != lo[:-1] + 1)]))
            ends = np.concatenate([starts[1:], [len(d)]])[:len(starts)] - 1
            open_ = source == doc
            columns = [np.concatenate(c) for c in (
                (whole[open_], whole[settled][starts]), (doc[open_], d[starts]), (source[open_], s[starts]),
                (at[open_], lo[starts]), (at[open_] + min_words, lo[ends] + min_words))]
            unknown = np.arange(len(columns[0])) < open_.sum()
            yield pa.RecordBatch.from_arrays([pa.array(c, mask=unknown if i == 2 else None) for i, c in enumerate(columns)], names=STRETCH)
    return run


def bit_map(keys: DataFrame) -> np.ndarray:
    """A map of ``MARK_BITS`` bits with those set that ``key`` names, as bytes."""
    bit = F.pmod("key", F.lit(MARK_BITS)) + 1
    parts = (keys.groupBy(F.bitmap_bucket_number(bit).alias("part"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits")).collect())
    out = np.zeros((MARK_BITS >> 15, 4096), np.uint8)
    for r in parts:
        out[r["part"] - 1] = np.frombuffer(r["bits"], np.uint8)
    return out.ravel()


def repeated_stretches(words: list[bytes], source: list[bytes], min_words: int) -> list[list[int]]:
    """Word ranges of ``words`` in which every stretch of ``min_words`` words has
    shingle similarity 0.8 or more with ``source``."""
    width = min_words - SHINGLE_WORDS + 1
    known = set(zip(*(source[i:] for i in range(SHINGLE_WORDS))))
    common = np.fromiter((s in known for s in zip(*(words[i:] for i in range(SHINGLE_WORDS)))), np.int64)
    if len(common) < width:
        return []
    total = np.concatenate([[0], np.cumsum(common)])
    shared = total[width:] - total[:-width]
    good = np.flatnonzero(shared >= SIMILARITY * (2 * width - shared))
    out: list[list[int]] = []
    for start in good.tolist():
        if out and start <= out[-1][1]:
            out[-1][1] = start + width
        else:
            out.append([start, start + width])
    ranges = []
    for lo, hi in out:
        inside = lo + np.flatnonzero(common[lo:hi])
        ranges.append([int(inside[0]), int(inside[-1]) + SHINGLE_WORDS])
    return ranges


def repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``doc_id, source_doc_id, start_word, end_word``: passages that repeat one of an
    earlier document, in words from 0, the end excluded."""
    bound_text_batches(documents.sparkSession)
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    windows = texts.mapInArrow(_windows(min_words), ", ".join(f"{c} long" for c in WINDOW))
    # What was settled inside a batch needs no partner any more; it only passes through, spread evenly.
    settled = F.col("source").isNotNull() | F.col("doc").isNull()
    earliest = Window.partitionBy(F.when(settled, F.xxhash64("key", "doc", "at")).otherwise(F.col("key")), settled).orderBy("doc", "at")
    first = lambda c: F.first(c).over(earliest)
    joined = windows.select(*WINDOW, first("doc").alias("d"), first("at").alias("a"), first("before").alias("b"),
                            first("after").alias("f"))
    overlap = F.least("before", "b") + F.least("after", "f") + 1
    fits = F.col("source").isNotNull() | (overlap >= SIMILARITY * (min_words - SHINGLE_WORDS + 1))
    # A pair per linked window; a key to be marked is a pair without a source.
    pairs = joined.where("doc is null or source < doc or (source is null and d < doc)").select(
        F.when(F.col("doc").isNotNull() & fits, F.coalesce("source", "d")).alias("source"),
        F.when(F.col("doc").isNotNull() & fits, F.col("doc")).otherwise(F.col("key")).alias("doc"),
        F.when(F.col("doc").isNotNull() & fits, F.struct("key", "at", (F.coalesce("source_at", "a") - F.col("at")).alias("shift"))).alias("w"))
    pairs = stored(pairs.groupBy("doc", "source").agg(
        F.min("w.shift").alias("least"), F.max("w.shift").alias("most"), F.collect_list("w.key").alias("keys"),
        F.collect_list("w.at").alias("places")))
    marked = pairs.where("source is null").select(F.col("doc").alias("key"))
    pairs = pairs.where("source is not null")

    # The words are shuffled once, compressed, down to those of linked documents.
    def pack():
        compress = zstandard.ZstdCompressor().compress
        return lambda texts: [[compress(b" ".join(words_of(t))) for t in texts]]

    linked = pairs.select(F.explode(F.array("doc", "source")).alias("doc_id")).distinct()
    packed = stored(with_computed(texts, "text", pack, "words binary").drop("text").join(linked, "doc_id", "left_semi"))
    source = packed.select(F.col("doc_id").alias("source"), F.col("words").alias("source_words"))
    sides = (pairs.join(source, "source").join(packed.withColumnRenamed("doc_id", "doc"), "doc")
             .select("doc", "source", F.struct("words", "source_words", "least", "most", "keys", "places").alias("sides")))

    def make():
        unpack = zstandard.ZstdDecompressor().decompress

        def compare(side):
            words, source = unpack(side["words"]).split(), unpack(side["source_words"]).split()
            near = source[max(0, side["least"] - min_words):max(0, len(words) + side["most"] + min_words)]
            ranges = repeated_stretches(words, near, min_words)
            failed = {k for k, at in zip(side["keys"], side["places"]) if not any(lo <= at < hi for lo, hi in ranges)}
            return {"ranges": ranges, "failed": list(failed)}
        return lambda sides: [[compare(s) for s in sides]]

    found = stored(with_computed(sides, "sides", make, "found struct<ranges: array<array<long>>, failed: array<long>>")
                   .select("doc", "source", "found.*"))
    marks = bit_map(marked.unionByName(found.select(F.explode("failed").alias("key"))))
    near = found.select("doc", "source", F.explode("ranges").alias("r")).select("doc", "source", F.col("r")[0].alias("lo"), F.col("r")[1].alias("hi"))
    every = near.unionByName(exact_repeats(texts, min_words, marks)) if marks.any() else near
    return merged_ranges(every).select(F.col("doc").alias("doc_id"), F.col("source").alias("source_doc_id"),
                                       F.col("lo").alias("start_word"), F.col("hi").alias("end_word"))


def merged_ranges(ranges: DataFrame) -> DataFrame:
    """``ranges(doc, source, lo, hi)`` with those of one pair that touch or overlap made one."""
    order = Window.partitionBy("doc", "source").orderBy("lo", "hi")
    reached = F.max("hi").over(order.rowsBetween(Window.unboundedPreceding, -1))
    starts = F.coalesce(F.col("lo") > reached, F.lit(True)).cast("int")
    return (ranges.withColumn("starts", starts).withColumn("passage", F.sum("starts").over(order))
            .groupBy("doc", "source", "passage").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("passage"))


def exact_repeats(texts: DataFrame, min_words: int, marks: np.ndarray) -> DataFrame:
    """``doc, source, lo, hi`` of stretches near marked keys that an earlier document has word for word."""
    stretches = texts.mapInArrow(_whole_stretches(min_words, marks), ", ".join(f"{c} long" for c in STRETCH))
    settled = F.col("source").isNotNull()
    same = Window.partitionBy(F.when(settled, F.xxhash64("doc", "lo")).otherwise(F.col("stretch")), settled)
    return (stretches.select("doc", F.coalesce("source", F.min("doc").over(same)).alias("source"), "lo", "hi")
            .where("source < doc"))


def passages_across_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every passage of 50 words or more that repeats one of an earlier document."""
    return repeated_passages(read_table(spark, source_dir, "documents"))


def cut_ranges(text: str, ranges: list[list[int]]) -> str:
    """``text`` without the words of ``ranges`` and what stands between them."""
    words = [m.span() for m in _WORD.finditer(text)]
    out, at = [], 0
    for lo, hi in sorted(map(list, ranges)):
        start, end = words[lo][0], words[min(hi, len(words)) - 1][1]
        if start > at:
            out.append(text[at:start])
        at = max(at, end)
    return "".join([*out, text[at:]])


def without_repeated_passages(documents: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``documents`` with each repeated passage kept in one document only.  Documents
    in which no word is left go.  ``n_chars``, where it exists, follows the text."""
    doc, ranges, source, result = (unused_name(documents, n) for n in ("passage_doc", "ranges", "cut_source", "cut_text"))
    found = (repeated_passages(documents, min_words).groupBy(F.col("doc_id").alias(doc))
             .agg(F.collect_set(F.array("start_word", "end_word")).alias(ranges)))
    joined = (documents.join(found, F.col("doc_id") == F.col(doc), "left")
              .withColumn(source, F.when(F.col(ranges).isNotNull(), F.struct("text", F.col(ranges).alias("ranges")))))

    def make():
        return lambda rows: [[None if r is None else cut_ranges(r["text"], r["ranges"]) for r in rows]]

    cut = with_computed(joined.drop(doc, ranges), source, make, f"{result} string")
    changed = F.col(source).isNotNull()
    kept = cut.where(~changed | F.col(result).rlike(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"))
    new = {"text": F.when(changed, F.col(result)).otherwise(F.col("text"))}
    if "n_chars" in documents.columns:
        new["n_chars"] = F.when(changed, F.length(result)).otherwise(F.col("n_chars")).cast(
            documents.schema["n_chars"].dataType)
    return kept.withColumns(new).drop(source, result)
