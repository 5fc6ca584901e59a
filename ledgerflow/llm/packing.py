"""Pack tokenized documents into as few fixed-length sequences as possible.

Minimum bin slack: each sequence starts with the longest piece left, and a
subset-sum dynamic programme, one bit per reachable total, finds the pieces that
fill the rest best.  Pieces of one length are interchangeable, so the programme
runs on how many pieces there are of each length: at most ``sequence_tokens``
numbers whatever the corpus size.  A combination that can be repeated is taken as
often as the counts allow.  The resulting plan is a short list of combinations;
Spark numbers the pieces of each length and looks up their places in it.

A document's tokens are its ids and a closing id 0.  Only documents longer than
a sequence are cut: the first piece takes what does not fill a whole sequence.

Defined results: a NULL or empty text is the closing id alone.  Repeated rows are
packed as often as they occur.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.llm.common import bound_text_batches, read_table, stored, with_computed
from ledgerflow.llm.tokens import Encoder, default_tokenizer

SEQUENCE_TOKENS = 2048


def fullest(counts: dict[int, int], room: int) -> dict[int, int]:
    """The lengths, each at most as often as it is available, with the largest
    total that fits ``room``.  Longer pieces go first, so short ones stay for later."""
    reach, steps, full = 1, [], (1 << (room + 1)) - 1
    for length in sorted((n for n in counts if n <= room), reverse=True):
        for _ in range(min(counts[length], room // length)):
            grown = (reach | reach << length) & full
            if grown == reach:
                break
            steps.append((length, reach))
            reach = grown
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        if not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan_sequences(counts: dict[int, int], sequence_tokens: int) -> dict[str, np.ndarray]:
    """For runs of pieces of one length: the first number of the run, how many of
    them share a sequence, the first sequence and the offset there."""
    left = {n: c for n, c in counts.items() if c}
    used = dict.fromkeys(left, 0)
    runs, sequence = [], 0
    while left:
        longest = max(left)
        left[longest] -= 1
        chosen = fullest({n: c for n, c in left.items() if c}, sequence_tokens - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[n] // k for n, k in chosen.items())
        offset = 0
        for n, k in chosen.items():
            runs.append((n, used[n], k, sequence, offset))
            offset += n * k
            used[n] += times * k
            left[n] -= times * k
            if not left[n]:
                del left[n]
        sequence += times
    runs.sort()
    return dict(zip(("length", "first", "share", "sequence", "offset"),
                    np.array(runs, dtype=np.int64).reshape(-1, 5).T))


def _place(plan: dict[str, np.ndarray]):
    def run(batches):
        # One sorted number per run: the length above the number of the piece.
        starts = (plan["length"] << 48) + plan["first"]
        for batch in batches:
            length = batch.column("length").to_numpy(zero_copy_only=False)
            number = batch.column("number").to_numpy(zero_copy_only=False)
            at = np.searchsorted(starts, (length << 48) + number, side="right") - 1
            nth, slot = np.divmod(number - plan["first"][at], plan["share"][at])
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(plan["sequence"][at] + nth),
                 pa.array(plan["offset"][at] + slot * length)],
                names=[*batch.schema.names, "sequence_id", "offset"])
    return run


def token_pieces(documents: DataFrame, tokenizer_path: str,
                 sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``documents`` without their text, a row per piece: ``piece, start, length, ids_crc32``."""
    bound_text_batches(documents.sparkSession)

    def make():
        encoder = Encoder(tokenizer_path)

        def compute(texts):
            out = []
            for text in texts:
                ids = encoder.ids(text).astype("<u4").tobytes() + b"\0\0\0\0"
                total = len(ids) // 4
                cuts = [0, *range(total % sequence_tokens or sequence_tokens, total + 1, sequence_tokens)]
                out.append([{"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[4 * a:4 * b])}
                            for i, (a, b) in enumerate(zip(cuts, cuts[1:]))])
            return [out]
        return compute

    pieces = with_computed(documents, "text", make,
                           "pieces array<struct<piece: int, start: long, length: long, ids_crc32: long>>")
    return pieces.drop("text").select("*", F.explode("pieces").alias("p")).select("*", "p.*").drop("pieces", "p")


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``."""
    spark = pieces.sparkSession
    # Pieces of one length are numbered in shares, so a length that most documents have is no hot group.
    shares = int(spark.conf.get("spark.sql.shuffle.partitions"))
    pieces = stored(pieces.withColumn("share", F.pmod(F.monotonically_increasing_id(), F.lit(shares)).cast("int")))
    counts = stored(pieces.groupBy("length", "share").agg(F.count("*").alias("n")))
    lengths = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = plan_sequences(lengths, sequence_tokens)
    before = Window.partitionBy("length").orderBy("share").rowsBetween(Window.unboundedPreceding, -1)
    firsts = counts.select("length", "share", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("length", "share").orderBy("ids_crc32")
    numbered = (pieces.withColumn("nth", F.row_number().over(within) - 1).join(firsts, ["length", "share"])
                .withColumn("number", F.col("first") + F.col("nth")).drop("share", "first", "nth"))
    schema = StructType([*numbered.schema.fields, *StructType.fromDDL("sequence_id long, offset long").fields])
    return numbered.mapInArrow(_place(plan), schema).drop("number")


def pack_documents(documents: DataFrame, tokenizer_path: str,
                   sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every piece of every document with its place in a sequence."""
    return pack_pieces(token_pieces(documents.select("doc_id", "text"), tokenizer_path, sequence_tokens),
                       sequence_tokens)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens."""
    return pack_documents(read_table(spark, source_dir, "documents"), default_tokenizer()).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
