"""Vector codes: each vector as a few small numbers that name entries of trained codebooks.

Vectors become integers and are cut into equal parts.  Each part position has a codebook,
which starts as the parts of the first vectors and is moved to the mean of the parts
assigned to it, round by round.  All arithmetic is on integers, so results don't depend on
how rows are dealt to tasks.

The nearest entry is found by slices and masks.  Per dimension the entries' coordinates
are sorted, and every place in that order carries a bit mask of the entries before it.  A
radius around a part selects a range in each dimension; the masks at its two ends give the
entries inside, and the masks of all dimensions, ANDed, the entries in the box.  The first
radius is the typical distance between entries.  Where the box is empty it is doubled, and
where its nearest entry lies farther away than the radius, the search is repeated with that
distance, so the result is exact.

Each round is one pass over the vectors in which tasks only return sums per entry.

Defined results: vectors that are NULL or empty, hold NULL or non-finite components, or are
not of the commonest length are left out.  Scaled components are held to 2^26 either way.
A length that the parts don't divide is filled up with zeros.  Fewer vectors than entries
give smaller codebooks.  Rows without a ``vec_id`` come last where codebooks start; of rows
with equal ids, the smallest vector comes first.  New columns replace those of their name.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.common import finite_rows, read_table, stored, summed_over_tasks, vector_length, without_fields

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
LIMIT = 2.0**26
# Labels (a few dozen bytes each) that are sent to every task at most; more are joined by a shuffle.
BROADCAST_ROWS = 100_000


def integer_parts(rows: np.ndarray, parts: int) -> np.ndarray:
    """``rows`` of doubles as integers, in the shape (part, row, component)."""
    scaled = np.clip(np.floor(SCALE * rows), -LIMIT, LIMIT).astype(np.int64)
    width = -(-rows.shape[1] // parts)
    scaled = np.pad(scaled, ((0, 0), (0, width * parts - rows.shape[1])))
    return np.ascontiguousarray(scaled.reshape(len(rows), parts, width).transpose(1, 0, 2))


class Codebook:
    """At most 64 entries of one part position, indexed for exact nearest-entry search."""

    def __init__(self, entries: np.ndarray):
        if len(entries) > 64:
            raise ValueError("a codebook has at most 64 entries, one per bit of a mask")
        self.entries = entries
        self.order = np.argsort(entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(entries, self.order, 0).T.copy()
        bits = np.uint64(1) << self.order.T.astype(np.uint64)
        none = np.zeros((len(bits), 1), np.uint64)
        self.before = np.concatenate([none, np.bitwise_or.accumulate(bits, axis=1)], axis=1)
        apart = ((entries[:, None] - entries[None]) ** 2).sum(axis=2)
        apart = apart[apart > 0]
        self.radius = max(1, int(np.sqrt(np.median(apart)))) if len(apart) else 1

    def inside(self, parts: np.ndarray, radius: np.ndarray) -> np.ndarray:
        """Masks of the entries within ``radius`` of each part in every dimension."""
        masks = np.full(len(parts), ~np.uint64(0))
        for values, before, place in zip(self.sorted, self.before, parts.T):
            low = np.searchsorted(values, place - radius, "left")
            high = np.searchsorted(values, place + radius, "right")
            masks &= before[high] ^ before[low]
        return masks

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The nearest entry of each part, the lowest of equally near ones, and its squared distance."""
        far = np.iinfo(np.int64).max
        chosen, distance = np.zeros(len(parts), np.int64), np.full(len(parts), far)
        left, radius = np.arange(len(parts)), np.full(len(parts), self.radius)
        while len(left):
            some, near, which = parts[left], np.full(len(left), far), np.zeros(len(left), np.int64)
            masks = self.inside(some, radius)
            for i, entry in enumerate(self.entries):
                at = np.flatnonzero(masks >> np.uint64(i) & np.uint64(1))
                away = ((some[at] - entry) ** 2).sum(axis=1)
                closer = away < near[at]
                near[at[closer]], which[at[closer]] = away[closer], i
            chosen[left], distance[left] = which, near
            # An entry outside the box is farther away than the radius in some dimension.
            open_ = near > radius * radius
            reach = np.where(near < far, np.ceil(np.sqrt(near.astype(np.float64))).astype(np.int64) + 1, 2 * radius)
            left, radius = left[open_], reach[open_]
        return chosen, distance


def train_codebooks(vectors: DataFrame, length: int, parts: int = PARTS, entries: int = ENTRIES,
                    rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks in the shape (part, entry, component), from all ``vectors``."""
    if not length:
        return np.zeros((parts, 0, 0), np.int64)
    usable = F.size("embedding") == length
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    first = (vectors.where(usable & finite).select("vec_id", "embedding")
             .orderBy(F.asc_nulls_last("vec_id"), "embedding").limit(entries).collect())
    books = integer_parts(np.array([r["embedding"] for r in first], np.float64).reshape(-1, length), parts)
    for _ in range(rounds if len(first) else 0):
        shape = (*books.shape[:2], books.shape[2] + 1)

        def assign(batches, books=books, shape=shape):
            out, indexes = np.zeros(shape, np.int64), [Codebook(b) for b in books]
            for batch in batches:
                cut = integer_parts(finite_rows(batch.column(0), length)[1], parts)
                for sums, index, part in zip(out, indexes, cut):
                    chosen = index.nearest(part)[0]
                    np.add.at(sums, chosen, np.column_stack([part, np.ones(len(part), np.int64)]))
            return out.ravel()

        sums = summed_over_tasks(vectors.select("embedding"), assign, int(np.prod(shape)), "long").reshape(shape)
        count = sums[:, :, -1:]
        books = np.where(count > 0, sums[:, :, :-1] // np.maximum(1, count), books)
    return books


def with_codes(vectors: DataFrame, books: np.ndarray, length: int) -> DataFrame:
    """``vectors`` without ``embedding``, with ``code``, the entries' indexes, and ``error``,
    the squared distance between the vector and what its code stands for."""
    others = without_fields(vectors, "embedding", "code", "error")
    added = StructType.fromDDL("code array<int>, error long").fields

    def encode(batches):
        indexes = [Codebook(b) for b in books]
        for batch in batches:
            at, rows = finite_rows(batch.column("embedding"), length)
            found = [index.nearest(part) for index, part in zip(indexes, integer_parts(rows, len(books)))]
            codes = np.stack([f[0] for f in found], axis=1).astype(np.int32)
            offsets = pa.array(np.arange(len(at) + 1, dtype=np.int32) * len(books))
            kept = batch.select([f.name for f in others]).take(pa.array(at)).columns if others else []
            yield pa.RecordBatch.from_arrays(
                [*kept, pa.ListArray.from_arrays(offsets, pa.array(codes.ravel())), pa.array(sum(f[1] for f in found))],
                names=[*(f.name for f in others), "code", "error"])

    return vectors.mapInArrow(encode, StructType([*others, *added]))


def codebook_text(books: np.ndarray, length: int) -> str:
    """All entries' components in decimal, by part, entry and position, joined by commas."""
    width = books.shape[2]
    return ",".join(str(v) for i, book in enumerate(books) for entry in book
                    for v in entry[:max(0, length - i * width)].tolist())


def embedding_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every embedding's code and error, the error of all embeddings with its label, and a digest of the codebooks."""
    vectors = read_table(spark, source_dir, "embeddings").select("vec_id", "label", "embedding")
    length = vector_length(vectors)
    books = train_codebooks(vectors, length)
    if not books.size:
        return spark.createDataFrame([], "vec_id long, code string, error long, label_error long, codebooks_sha256 string")
    coded = stored(with_codes(vectors, books, length))
    totals = stored(coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error")))
    if totals.count() <= BROADCAST_ROWS:
        totals = F.broadcast(totals)
    digest = hashlib.sha256(codebook_text(books, length).encode()).hexdigest()
    text = F.concat(*[F.lpad(F.lower(F.hex(F.col("code")[i])), 2, "0") for i in range(len(books))])
    return (coded.join(totals, F.col("label").eqNullSafe(F.col("of")))
            .select("vec_id", text.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")))
