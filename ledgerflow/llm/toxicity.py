"""Toxicity by compression distance.

Two zstandard dictionaries are trained from labelled documents.  Both hold the
strings that begin the most frequent words.  The toxic one adds strings that mark
toxic documents, the ordinary one as many bytes of strings that occur in ordinary
documents only.  A window of text that compresses better with the toxic dictionary
is evidence.  How much better counts as evidence, and how much evidence a
document needs, is calibrated on the labelled documents by logistic regression.

The classifier is fitted on a sample of at most ``sample_documents`` labelled
documents (all when there are fewer).  Scoring reads every word of every document.

Defined results: a NULL or empty text has no windows and gets the score of a text
without evidence.  Labels that are NULL are not used.  Without labels of both
kinds the score is the share of toxic labels, or 0 when there are none.
"""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.common import bound_text_batches, read_table, stored, unused_name, with_computed

WINDOW_WORDS = 8
TOXIC_SCORE = 0.7
SAMPLE_DOCUMENTS = 20_000
# Bytes of the part that both dictionaries share, and at most of the part that differs.
SHARED_BYTES, OWN_BYTES = 2_000, 1_500
# Word beginnings of these many characters are candidates for a dictionary.
STEMS = (4, 5, 6, 7)
# A string marks toxic documents when it is this many times as frequent there as
# elsewhere and begins a word in at least this share of them.
MARK_RATIO, MARK_SHARE = 20.0, 0.01

# Around every window and at the end of both dictionaries.  Its match makes every window worth
# compressing, however short, and keeps words off the last bytes, where no match is sought.
_FRAME = bytes(range(1, 25))


def _joined(strings: Iterable[str], size: int) -> bytes:
    """As many of the strings as fit, the first at the end, where they are cheapest to refer to."""
    out, held = [], 0
    for s in strings:
        b = f" {s}\0".encode("utf-8", "surrogatepass")  # texts have no NUL, so no match runs into the next string
        if held + len(b) <= size:
            out.append(b)
            held += len(b)
    return b"".join(reversed(out))


def distinct_marks(counts: dict[str, int]) -> list[str]:
    """The strings, most frequent first, without those that others make needless:
    ``lose`` where it nearly always goes on to ``loser``, and ``scums`` beside ``scum``."""
    whole = {s for s, n in counts.items()
             if not any(t != s and t.startswith(s) and m >= 0.7 * n for t, m in counts.items())}
    kept = [s for s in whole if not any(s[:i] in whole for i in range(1, len(s)))]
    return sorted(kept, key=lambda s: (-counts[s], s))


def train_dictionaries(labelled: DataFrame) -> tuple[bytes, bytes]:
    """The toxic and the ordinary dictionary from ``labelled(text, toxic)``."""
    words = F.split(F.lower("text"), r"\s+")
    pairs = F.zip_with(words, F.slice(words, 2, F.size(words)), lambda a, b: F.struct(a.alias("before"), b.alias("word")))
    # A word counts once for each word it follows, so what copies of one document repeat counts once.
    seen = (labelled.select("toxic", F.explode(pairs).alias("p")).where("p.word is not null")
            .groupBy("p.before", "p.word").agg(F.max("toxic").alias("t"), F.max(1 - F.col("toxic")).alias("o")))
    words = stored(seen.groupBy("word").agg(F.sum("t").alias("t"), F.sum("o").alias("o")))
    totals = words.agg(F.sum("t").alias("t"), F.sum("o").alias("o")).first()
    least = max(4, MARK_SHARE * labelled.where("toxic = 1").count())
    stems = (words.select("t", "o", F.explode(F.array_distinct(F.array(
        *[F.substring("word", 1, n) for n in STEMS]))).alias("stem"))
        .where(F.length("stem") >= STEMS[0]).groupBy("stem").agg(F.sum("t").alias("t"), F.sum("o").alias("o")))
    stems = stored(stems.where("t + o >= 5"))
    ratio = ((F.col("t") + 0.5) / (totals["t"] or 1)) / ((F.col("o") + 0.5) / (totals["o"] or 1))
    top = lambda df, *order: {r["stem"]: r["t"] for r in df.orderBy(*order, "stem").limit(2000).collect()}
    toxic = top(stems.where((ratio >= MARK_RATIO) & (F.col("t") >= least)), F.desc("t"))
    shared = top(stems.where(ratio < MARK_RATIO), F.desc("o"))
    ordinary = top(stems.where("t = 0"), F.asc("o"))
    base, marks = _joined(shared, SHARED_BYTES) + _FRAME, _joined(distinct_marks(toxic), OWN_BYTES)
    # Equal lengths put the shared part at the same distance, so it costs the same in both.
    return marks + base, _joined(ordinary, len(marks)).rjust(len(marks), b"\0") + base


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    # Matches of five bytes or more: shorter ones are chance.
    params = zstandard.ZstdCompressionParameters(
        window_log=13, hash_log=12, chain_log=12, search_log=3, min_match=5, strategy=zstandard.STRATEGY_GREEDY,
        write_content_size=False, write_checksum=False, write_dict_id=False)
    held = zstandard.ZstdCompressionDict(dictionary, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return zstandard.ZstdCompressor(dict_data=held, compression_params=params)


def window_gains(text: str | None, toxic, ordinary) -> np.ndarray:
    """Bytes by which each window compresses better with the toxic dictionary."""
    words = (text or "").lower().encode("utf-8", "surrogatepass").split()
    windows = [_FRAME + b" " + b" ".join(words[i:i + WINDOW_WORDS]) + _FRAME[:12] for i in range(0, len(words), WINDOW_WORDS)]
    return np.array([len(ordinary(w)) - len(toxic(w)) for w in windows], dtype=np.int64)


def _features(gains: np.ndarray) -> list[float]:
    """Windows with at least 1, 2 and 3 bytes of gain, and the largest gain."""
    return [*(float(np.log1p((gains >= g).sum())) for g in (1, 2, 3)),
            float(min(6, max(0, gains.max(initial=0))))]


def with_evidence(documents: DataFrame, dictionaries: tuple[bytes, bytes], name: str = "evidence") -> DataFrame:
    """``documents`` with the column ``name``, the features of the score."""
    bound_text_batches(documents.sparkSession)

    def make():
        toxic, ordinary = (_compressor(d).compress for d in dictionaries)
        return lambda texts: [[_features(window_gains(t, toxic, ordinary)) for t in texts]]

    return with_computed(documents, "text", make, f"{name} array<double>")


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 0.1) -> np.ndarray:
    """Weights of a logistic regression, the intercept first, by Newton's method."""
    x = np.column_stack([np.ones(len(x)), x])
    w = np.zeros(x.shape[1])
    penalty = ridge * np.eye(len(w))
    penalty[0, 0] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        step = np.linalg.solve((x * (p * (1 - p) + 1e-9)[:, None]).T @ x + penalty, x.T @ (y - p) - penalty @ w)
        w += step
        if np.abs(step).max() < 1e-8:
            break
    return w


def with_toxicity(documents: DataFrame, labelled: DataFrame,
                  sample_documents: int = SAMPLE_DOCUMENTS, name: str = "toxicity") -> DataFrame:
    """``documents`` with a column ``name`` from 0 to 1, learnt from
    ``labelled(text, toxic)`` with toxic 0 or 1.  Other columns of ``labelled`` only
    make the sample take copies of one text one by one, not all or none."""
    labelled = labelled.where("toxic in (0, 1) and text is not null")
    known = labelled.count()
    if known > sample_documents:
        share = F.lit(int(sample_documents / known * 1_000_000))
        labelled = labelled.where(F.pmod(F.xxhash64(*labelled.columns), F.lit(1_000_000)) < share)
    labelled = stored(labelled.select("text", F.col("toxic").cast("int")))
    kinds = labelled.groupBy("toxic").count().collect()
    if len(kinds) < 2:
        return documents.withColumn(name, F.lit(float(bool(kinds) and kinds[0]["toxic"])))
    dictionaries = train_dictionaries(labelled)
    fitted = with_evidence(labelled, dictionaries).select("evidence", "toxic").toPandas()
    weights = fit_logistic(np.array(fitted["evidence"].tolist()), fitted["toxic"].to_numpy(float)).tolist()
    held = unused_name(documents, "evidence")
    sum_ = sum((F.col(held)[i] * w for i, w in enumerate(weights[1:])), F.lit(weights[0]))
    return with_evidence(documents, dictionaries, held).withColumn(name, 1 / (1 + F.exp(-sum_))).drop(held)


def _held_out(doc_id):
    return F.coalesce(F.pmod(F.crc32(F.col(doc_id).cast("string").cast("binary")), F.lit(3)) == 1, F.lit(False))


def labelled_texts(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id, text, toxic`` of the labelled documents outside the held-out third."""
    return (documents.select("doc_id", "text").join(labels.where("toxic is not null").select("doc_id", "toxic"), "doc_id")
            .where(~_held_out("doc_id")).select("doc_id", "text", "toxic"))


def document_toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of every document, and whether its label was held out."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    scored = with_toxicity(documents, labelled_texts(documents, read_table(spark, source_dir, "labels")))
    return scored.select("doc_id", _held_out("doc_id").alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= TOXIC_SCORE).cast("int").alias("predicted"))


def without_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents whose score stays below the toxic score."""
    score = unused_name(documents, "toxicity")
    scored = with_toxicity(documents, labelled_texts(documents, labels), name=score)
    return scored.where(F.col(score) < TOXIC_SCORE).drop(score)
