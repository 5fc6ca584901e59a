"""Text quality by a compression classifier.

Two zstandard dictionaries are trained, one on good and one on bad labelled text.  A text
is cut into windows, and each window is compressed with both.  Good text becomes smaller
with the good dictionary and bad text with the bad one; the difference, divided by the sum
of both sizes, is the evidence.  Text that says the same over and over compresses well with
either, so the compressed share of the text is evidence too.  A logistic regression on the
labelled documents turns the evidence into a calibrated score.

Training pieces are lines, cut at the length of a window, that occur in documents of one
kind only: a line that good and bad documents share says nothing about either.  At most
``SAMPLE_DOCUMENTS`` labelled documents are used, and a bounded number of pieces of each
kind.  Scoring reads every byte of every document.

Defined results: a NULL or empty text is one empty window.  Labels that are NULL are not
used.  Without labels of both kinds the score is the share of good labels, or 0 when there
are none.
"""

from __future__ import annotations

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bound_text_batches, read_table, stored, unused_name, with_computed
from ledgerflow.llm.toxicity import fit_logistic

WINDOW_BYTES = 512
GOOD_SCORE = 0.3
SAMPLE_DOCUMENTS = 20_000
DICTIONARY_BYTES = 16_384
# Training pieces per dictionary at most: about a hundred times its size, as zstandard advises.
PIECES = 4_000


def train_dictionary(pieces: list[str]) -> bytes:
    """A dictionary from pieces of text.  Where they are too few to train on, they are the dictionary."""
    samples = [p.encode("utf-8", "surrogatepass") for p in pieces]
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, level=3).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-DICTIONARY_BYTES:].rjust(8, b"\n")


def training_pieces(labelled: DataFrame, good: int) -> list[str]:
    """Pieces of lines that occur in documents of this kind only, in an order that is random but the same each time."""
    lines = labelled.select("good", F.explode(F.split("text", "\n")).alias("line"))
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.length("line")), F.lit(WINDOW_BYTES))
    pieces = lines.select("good", F.explode(F.transform(starts, lambda i: F.substring(
        F.col("line"), i, F.lit(WINDOW_BYTES)))).alias("piece")).where("length(piece) >= 16")
    one_kind = pieces.groupBy("piece").agg(F.min("good").alias("least"), F.max("good").alias("most"))
    picked = one_kind.where((F.col("least") == good) & (F.col("most") == good)).orderBy(F.xxhash64("piece"), "piece")
    return [r["piece"] for r in picked.select("piece").limit(PIECES).collect()]


def evidence(text: str | None, bad, good) -> list[float]:
    """Normalised size difference of the whole text and of its most suspicious window, how
    small its smallest window and its windows on average become, and its length."""
    data = (text or "").encode("utf-8", "surrogatepass")
    windows = [data[i:i + WINDOW_BYTES] for i in range(0, len(data), WINDOW_BYTES)] or [b""]
    b = np.fromiter((len(bad(w)) for w in windows), np.float64, len(windows))
    g = np.fromiter((len(good(w)) for w in windows), np.float64, len(windows))
    size = np.maximum(1, np.fromiter(map(len, windows), np.float64, len(windows)))
    # A last window that is shorter than the others would look unusual for its length alone.
    full = slice(None, -1) if len(windows) > 1 and size[-1] < WINDOW_BYTES else slice(None)
    share = np.minimum(b, g) / size
    return [float((g.sum() - b.sum()) / (g.sum() + b.sum())), float(((g - b) / (g + b))[full].max()),
            float(-np.log(share[full].min())), float(-np.log(share.mean())), float(np.log(size.sum()))]


def with_evidence(documents: DataFrame, dictionaries: tuple[bytes, bytes], name: str) -> DataFrame:
    """``documents`` with the evidence for the bad and the good dictionary in the column ``name``."""
    bound_text_batches(documents.sparkSession)

    def make():
        bad, good = (zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(d), write_checksum=False,
                                              write_content_size=False, write_dict_id=False).compress for d in dictionaries)
        return lambda texts: [[evidence(t, bad, good) for t in texts]]

    return with_computed(documents, "text", make, f"{name} array<double>")


def with_quality(documents: DataFrame, labelled: DataFrame, name: str = "quality_score") -> DataFrame:
    """``documents`` with the column ``name``, a score from 0 to 1, learnt from
    ``labelled(text, good)`` with good 0 or 1, a sample of bounded size."""
    labelled = labelled.where("good in (0, 1) and text is not null")
    labelled = stored(labelled.select("text", F.col("good").cast("int")))
    kinds = labelled.groupBy("good").count().collect()
    if len(kinds) < 2:
        return documents.withColumn(name, F.lit(float(bool(kinds) and kinds[0]["good"])))
    dictionaries = tuple(train_dictionary(training_pieces(labelled, kind)) for kind in (0, 1))
    fitted = with_evidence(labelled, dictionaries, "evidence").select("evidence", "good").toPandas()
    x = np.array(fitted["evidence"].tolist())
    mean, spread = x.mean(axis=0), np.maximum(x.std(axis=0), 1e-9)
    weights = fit_logistic((x - mean) / spread, fitted["good"].to_numpy(float))
    slopes = weights[1:] / spread
    held = unused_name(documents, "evidence")
    total = sum((F.col(held)[i] * float(w) for i, w in enumerate(slopes)), F.lit(float(weights[0] - mean @ slopes)))
    return with_evidence(documents, dictionaries, held).withColumn(name, 1 / (1 + F.exp(-total))).drop(held)


def _held_out(doc_id: str):
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(5)) == 0, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``doc_id, text, good`` of labelled documents outside the held-out fifth: all, or
    ``sample_documents`` at random when there are more.  The sample is drawn from the labels,
    so it is small enough to be sent to the documents and no text is shuffled."""
    good = labels.where("quality is not null and doc_id is not null").select("doc_id", F.col("quality").alias("good"))
    sample = stored(good.where(~_held_out("doc_id")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_documents))
    return documents.select("doc_id", "text").join(F.broadcast(sample), "doc_id")


def document_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality score of every document, and whether its label was held out."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = with_quality(documents, labelled_texts(documents, read_table(spark, source_dir, "labels")), "score")
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))
