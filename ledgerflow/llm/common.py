"""Small helpers shared by the training-data operators."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from ledgerflow.session import shared_root

# Rows of text handed to a Python task at once: bounds its memory when texts are long.
TEXT_ROWS_PER_BATCH = 1000

_WORD_BYTES = bytes(c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else c + 32 if 65 <= c <= 90
                    else 32 for c in range(256))


def words_of(text: str | None) -> list[bytes]:
    """A text's words: runs of ASCII letters and digits and of anything beyond
    ASCII, with A-Z lower-cased.  NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_WORD_BYTES).split()


def shingle_hashes(words: list[bytes], size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; none when there are fewer words."""
    each = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    count = max(0, len(words) - size + 1)
    total = np.zeros(count, np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + each[i:i + count]
    return total ^ (total >> np.uint64(29))


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def bound_text_batches(spark: SparkSession) -> None:
    """Keep Arrow batches of texts small.  A smaller setting stays as it is."""
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if int(spark.conf.get(key)) > TEXT_ROWS_PER_BATCH or int(spark.conf.get(key)) <= 0:
        spark.conf.set(key, str(TEXT_ROWS_PER_BATCH))


def unused_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` is called so."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def without_fields(df: DataFrame, *names: str) -> list[StructField]:
    """The fields of ``df`` other than those called ``names``, in upper or lower case."""
    left_out = {n.lower() for n in names}
    return [f for f in df.schema.fields if f.name.lower() not in left_out]


def with_computed(df: DataFrame, source: str, make: Callable, fields: str) -> DataFrame:
    """``df`` with more columns, computed in Python from the column ``source``.

    ``make()`` runs once per task and returns a function from a list of values to
    one list per new column.  Every other column passes through as Arrow data.  New
    columns replace those of their name.
    """
    added = StructType.fromDDL(fields)
    types = to_arrow_schema(added)
    passed = without_fields(df, *added.names)
    names = [f.name for f in passed]

    def run(batches):
        compute = make()
        for batch in batches:
            columns = compute(batch.column(source).to_pylist())
            new = [pa.array(c, type=f.type) for c, f in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), *new], names=[*names, *types.names])

    return df.mapInArrow(run, StructType([*passed, *added.fields]))


def stored(df: DataFrame) -> DataFrame:
    """``df`` written once to the shared checkpoint folder, its lineage cut, so
    that later reads neither repeat the work nor depend on one executor."""
    shared_root(df.sparkSession)
    return df.checkpoint()


def vector_length(vectors: DataFrame) -> int:
    """The commonest length of the arrays in ``embedding``, the longest of equally common ones; 0 if there are none."""
    lengths = vectors.where("size(embedding) > 0").groupBy(F.size("embedding").alias("length")).count()
    first = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    return first["length"] if first else 0


def finite_rows(column: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Which arrays of ``column`` have ``length`` finite components, and those as rows of doubles."""
    sizes = pc.fill_null(pc.list_value_length(column), -1).to_numpy(zero_copy_only=False)
    values = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(sizes == length)
    if len(fits) < len(sizes):
        values = values[np.repeat(sizes == length, np.maximum(sizes, 0))]
    rows = values.reshape(len(fits), length)
    finite = np.isfinite(rows).all(axis=1)
    return fits[finite], rows[finite]


def summed_over_tasks(df: DataFrame, compute: Callable, size: int, kind: str) -> np.ndarray:
    """The ``size`` numbers that ``compute(batches)`` returns in each task, added up.

    ``kind`` is ``long`` or ``double``.  Only the sums reach the driver.
    """
    def run(batches):
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(compute(batches))], names=["at", "value"])

    sums = df.mapInArrow(run, f"at long, value {kind}").groupBy("at").agg(F.sum("value").alias("value")).toPandas()
    out = np.zeros(size, np.int64 if kind == "long" else np.float64)
    out[sums["at"]] = sums["value"]
    return out


def local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest index reachable from each of ``n`` nodes over edges ``a``-``b``."""
    label = np.arange(n)
    while len(a):
        low = np.minimum(label[a], label[b])
        new = label.copy()
        np.minimum.at(new, label[a], low)
        np.minimum.at(new, label[b], low)
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
        live = label[a] != label[b]
        a, b = a[live], b[live]
    while not np.array_equal(label, label[label]):
        label = label[label]
    return label


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``, both longs;
    ``component`` is the smallest node that can be reached.

    Each round joins every node to the neighbour (or itself) that comes first in
    a random order of that round, and keeps only edges between the joined nodes.
    A constant share of nodes disappears per round whatever the shape, so chains
    of any length end after logarithmically many rounds.  A node with very many
    edges is reduced by partial aggregation and, in joins, split by adaptive
    execution.
    """
    edges = stored(edges.where("a <> b").select(F.least("a", "b").alias("a"),
                                                F.greatest("a", "b").alias("b")).distinct())
    steps = []
    live = edges
    while not live.isEmpty():
        order = len(steps)
        rank = lambda c: F.struct(F.xxhash64(F.lit(order), c).alias("h"), F.col(c).alias("to"))
        ends = live.select(F.explode(F.array(
            F.struct(F.col("a").alias("node"), F.least(rank("a"), rank("b")).alias("first")),
            F.struct(F.col("b").alias("node"), F.least(rank("a"), rank("b")).alias("first")))).alias("e"))
        step = stored(ends.groupBy("e.node").agg(F.min("e.first").alias("first"))
                      .select("node", F.col("first.to").alias("parent")))
        steps.append(step)
        left = step.select(F.col("node").alias("a"), F.col("parent").alias("pa"))
        right = step.select(F.col("node").alias("b"), F.col("parent").alias("pb"))
        live = stored(live.join(left, "a").join(right, "b").where("pa <> pb")
                      .select(F.least("pa", "pb").alias("a"), F.greatest("pa", "pb").alias("b"))
                      .distinct())
    if not steps:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = steps.pop()
    while steps:
        later = roots.select(F.col("node").alias("parent"), F.col("parent").alias("root"))
        roots = (steps.pop().join(later, "parent", "left")
                 .select("node", F.coalesce("root", "parent").alias("parent")))
    roots = stored(roots)
    smallest = roots.groupBy("parent").agg(F.min("node").alias("component"))
    return roots.join(smallest, "parent").select("node", "component")
