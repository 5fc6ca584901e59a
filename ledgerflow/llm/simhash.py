"""Near-duplicate documents by SimHash fingerprints and pivot distance tables.

A fingerprint is 64 bits.  Each bit is set when it is set in over half of the
XXH64 hashes (seed 42) of the document's word shingles.  Two documents link
when their fingerprints differ in at most ``max_bits`` bits; linked documents
form components.

Comparisons run over distinct fingerprints, so copies cost one row however many
there are.  The bits are cut into ``max_bits + 2`` blocks.  Fingerprints within
``max_bits`` differ in at most that many blocks, so at least two blocks agree,
and every link appears among the rows that share some pair of blocks.  Among
those rows, a table of Hamming distances to reference fingerprints discards a
pair as soon as one coordinate differs by more than ``max_bits`` (the triangle
inequality), and the survivors are verified bit by bit.  A pair of blocks shared
by very many fingerprints is cut into parts, and each pair of parts is compared
in its own task, so no group has to fit one task.  Tasks return one edge per
linked fingerprint instead of all pairs.

Defined results: a NULL text counts as empty; a text without words has
fingerprint zero and links like any other; rows that repeat a ``doc_id`` each
get their row back; rows without a ``doc_id`` take part, and a component that
has no other rows has a NULL ``component_id``.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import (bound_text_batches, connected_components, local_roots,
                                   read_table, stored, with_computed)

SHINGLE_WORDS = 4
MAX_BITS = 4
PIVOTS = 24
# Fingerprints of one block pair that a task compares with each other at most (about twice this).
PART_ROWS = 2048

_LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit fingerprint of one text."""
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    k = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[i:] for i in range(k))))
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(s, 42) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    over_half = bits.sum(axis=0, dtype=np.int64) * 2 > len(hashes)
    return int(np.packbits(over_half, bitorder="little").view("<u8")[0])


def _pivots(count: int) -> np.ndarray:
    return np.random.default_rng(7).integers(0, 2**64, size=count, dtype=np.uint64)


def close_pairs(keys: np.ndarray, prints: np.ndarray, max_bits: int,
                pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of fingerprints with equal keys (sorted) within ``max_bits``."""
    table = np.bitwise_count(prints[None, :] ^ pivots[:, None]).astype(np.int8)
    left, right = [], []
    for shift in range(1, len(keys)):
        i = np.flatnonzero(keys[shift:] == keys[:-shift])
        if not len(i):
            break
        for distances in table:
            i = i[np.abs(distances[i] - distances[i + shift]) <= max_bits]
            if not len(i):
                break
        i = i[np.bitwise_count(prints[i] ^ prints[i + shift]) <= max_bits]
        left.append(i)
        right.append(i + shift)
    if not left:
        return np.zeros(0, int), np.zeros(0, int)
    return np.concatenate(left), np.concatenate(right)


def _edges(max_bits: int):
    def run(frames):
        pivots = _pivots(PIVOTS)

        def compare(keys, prints):
            a, b = close_pairs(keys, prints.view(np.uint64), max_bits, pivots)
            root = local_roots(len(prints), a, b)
            moved = np.flatnonzero(root != np.arange(len(prints)))
            return pd.DataFrame({"a": prints[moved], "b": prints[root[moved]]}).drop_duplicates()

        keys, prints = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for frame in frames:
            keys = np.concatenate([keys, frame["key"].to_numpy()])
            prints = np.concatenate([prints, frame["fp"].to_numpy()])
            if not len(keys):
                continue
            done = int(np.searchsorted(keys, keys[-1]))  # the last key may go on in the next batch
            if done:
                yield compare(keys[:done], prints[:done])
                keys, prints = keys[done:], prints[done:]
        if len(keys):
            yield compare(keys, prints)
    return run


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS,
                      part_rows: int = PART_ROWS) -> DataFrame:
    """Edges ``(a, b)`` that connect all distinct fingerprints ``fp`` within
    ``max_bits`` of each other, directly or through other edges."""
    blocks = max_bits + 2
    cuts = [64 * i // blocks for i in range(blocks + 1)]
    masks = [((1 << (hi - lo)) - 1) << lo for lo, hi in zip(cuts, cuts[1:])]
    signed = lambda v: v - (1 << 64) if v >> 63 else v
    keys = F.array(*[F.xxhash64(F.lit(n), F.col("fp").bitwiseAND(F.lit(signed(masks[i] | masks[j])).cast("long")))
                     for n, (i, j) in enumerate(combinations(range(blocks), 2))])
    keyed = prints.select("fp", F.explode(keys).alias("key"))
    sizes = (keyed.groupBy("key").agg(F.count("*").alias("n")).where("n > 1")
             .select("key", F.ceil(F.col("n") / part_rows).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fp"), F.col("parts"))
    dealt = (keyed.join(sizes, "key")
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select("fp", F.when(F.col("parts") == 1, F.col("key")).otherwise(
                 F.xxhash64("key", F.least(part, F.col("other")), F.greatest(part, F.col("other"))))
                 .alias("key")))
    return (dealt.repartition("key").sortWithinPartitions("key")
            .mapInPandas(_edges(max_bits), "a long, b long"))


def near_duplicate_documents(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                             max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id, fingerprint, component_id`` for every row of ``documents``."""
    bound_text_batches(documents.sparkSession)

    def make():
        return lambda texts: [np.array([fingerprint(t, shingle_words) for t in texts],
                                       dtype=np.uint64).view(np.int64)]

    prints = stored(with_computed(documents.select("doc_id", "text"), "text", make, "fp long")
                    .select("doc_id", "fp"))
    distinct = stored(prints.groupBy("fp").agg(F.min("doc_id").alias("first_doc")))
    roots = connected_components(fingerprint_links(distinct, max_bits)).withColumnRenamed("node", "fp")
    rooted = stored(distinct.join(roots, "fp", "left").withColumn("root", F.coalesce("component", "fp")))
    firsts = rooted.groupBy("root").agg(F.min("first_doc").alias("component_id"))
    component = rooted.join(firsts, "root").select("fp", "component_id")
    return prints.join(component, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_components(spark: SparkSession, source_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    return near_duplicate_documents(read_table(spark, source_dir, "documents"))


def without_near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS,
                            max_bits: int = MAX_BITS) -> DataFrame:
    """``documents`` with one document, the smallest ``doc_id``, of each component.
    Rows without a ``doc_id`` stay."""
    found = near_duplicate_documents(documents, shingle_words, max_bits)
    extra = found.where("doc_id <> component_id").select("doc_id")
    return documents.join(extra, "doc_id", "left_anti").select(*documents.columns)
