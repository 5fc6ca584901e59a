"""Token counts of whole documents, exactly as the tokenizer file gives them.

The vocabulary of a byte-level BPE tokenizer file is loaded into ``tiktoken``,
which returns the same ids as the ``tokenizers`` library about ten times faster;
the tests hold one against the other.  ``tiktoken`` fails on very long runs of white
space, so texts that hold one are left to ``tokenizers``.

Huge documents are cut into chunks that overlap, so that many tasks share one
document and none holds it whole.  Neighbouring chunks are spliced at a position
in their overlap where both start a unit, a stretch that the tokenizer's pattern
always cuts out.  The cutting rule only looks forward, so from a common start
both chunks must go on alike: the splice is proven, not guessed.  The last unit
of a chunk may be cut short and is never used.  Where an overlap holds no common
start, the document is cut again with twice the overlap, until the chunk covers
it all.

Defined results: a NULL or empty text has 0 bytes and 0 tokens.  Special strings
inside a text become special tokens, as the library does by default.
"""

from __future__ import annotations

import json
import os
import re
from functools import cached_property

import numpy as np
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from ledgerflow.llm.common import bound_text_batches, read_table, stored, with_computed, without_fields

TOKENIZER_FILE = "byte_bpe_50k.json"
TOKEN_LIMIT = 512
CHUNK_CHARS = 65_536
OVERLAP_CHARS = 512

# The pattern by which the byte-level BPE vocabulary cuts texts before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

_WS = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# All but the last of several white-space characters; white space at the end; a word with the one before it.
_UNITS = re.compile(f"[{_WS}]+(?=[{_WS}][^{_WS}])|[{_WS}]+\\Z|[{_WS}]?[^{_WS}]+")
_LONG_SPACE = re.compile(f"[{_WS}]{{10000}}")
_BETWEEN_WORDS = re.compile(f"(?<=[^{_WS}])(?=[{_WS}][^{_WS}])")


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


class Encoder:
    """The ids of texts by a byte-level BPE tokenizer file."""

    def __init__(self, path: str):
        self.path = path
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # Printable bytes stand for themselves in the file, the others for the characters from 256 on.
        printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in printable]
        byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile(f"({'|'.join(map(re.escape, special))})") if special else None
        self.bpe = tiktoken.Encoding("file", pat_str=PATTERN, special_tokens=special, mergeable_ranks={
            bytes(map(byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special})

    def ids(self, text: str | None) -> np.ndarray:
        """The text's ids.  Long texts are encoded in stretches that end between two words."""
        parts, start, text = [], 0, text or ""
        while len(text) - start > CHUNK_CHARS and (cut := _BETWEEN_WORDS.search(text, start + CHUNK_CHARS)):
            parts.append(text[start:cut.start()])
            start = cut.start()
        parts.append(text[start:])
        encoded = [self._encoded(p) for p in parts]
        return encoded[0] if len(encoded) == 1 else np.concatenate(encoded)

    def _encoded(self, text: str) -> np.ndarray:
        if _LONG_SPACE.search(text):
            return np.array(self.library.encode(text, add_special_tokens=False).ids, np.uint32)
        return self.bpe.encode_to_numpy(text, allowed_special="all")

    @cached_property
    def library(self) -> Tokenizer:
        return Tokenizer.from_file(self.path)

    def units(self, text: str) -> list[str]:
        if self.special and self.special.search(text):
            return [u for i, part in enumerate(self.special.split(text))
                    for u in ([part] if i % 2 else _UNITS.findall(part))]
        return _UNITS.findall(text)


def _count_tokens(path: str):
    def make():
        encoder = Encoder(path)
        return lambda texts: [[len(encoder.ids(t)) for t in texts]]
    return make


def _chunk_starts(path: str, chunk_chars: int, overlap: int):
    """Per chunk: its tokens, and where units start near its edges with the tokens before them."""
    def make():
        encoder = Encoder(path)

        def compute(chunks):
            out = []
            for chunk in chunks:
                units = encoder.units(chunk["text"])
                counts = [len(encoder.ids(u)) for u in units]
                at = np.cumsum([0, *map(len, units)])[:-1].tolist()
                before = np.cumsum([0, *counts]).tolist()
                starts = list(zip(at, before))
                out.append({"total": before[-1],
                            "head": [list(x) for x in starts if x[0] < overlap],
                            "tail": [[p - chunk_chars, n] for p, n in starts[:-1] if p >= chunk_chars]})
            return [out]
        return compute
    return make


def splice(chunks: list[dict]) -> int | None:
    """Tokens of a document from its chunks in order, or None where two of them
    have no common unit start in their overlap."""
    total, skipped = 0, 0
    for chunk, following in zip(chunks, chunks[1:]):
        heads = dict(map(tuple, following["head"]))
        common = next(((n, heads[p]) for p, n in chunk["tail"] if p in heads), None)
        if common is None:
            return None
        total += common[0] - skipped
        skipped = common[1]
    return total + chunks[-1]["total"] - skipped


def _count_huge(rows: DataFrame, path: str, chunk_chars: int, overlap: int) -> DataFrame:
    """``row, n_tokens`` for ``rows(row, text)`` cut into overlapping chunks."""
    done = None
    while True:
        last = F.greatest(F.lit(0), F.ceil((F.length("text") - overlap) / chunk_chars).cast("int") - 1)
        chunks = rows.select("row", F.posexplode(F.transform(F.sequence(F.lit(0), last), lambda k: F.substring(
            F.col("text"), k * chunk_chars + 1, F.lit(chunk_chars + overlap)))).alias("k", "text"))
        # Every chunk is its own row before it is encoded, so the chunks of one text spread over tasks.
        encoded = with_computed(
            chunks.repartition(F.col("row"), F.col("k")).select("row", "k", F.struct("text").alias("chunk")), "chunk",
            _chunk_starts(path, chunk_chars, overlap),
            "edges struct<total: long, head: array<array<long>>, tail: array<array<long>>>")
        whole = encoded.groupBy("row").agg(F.sort_array(F.collect_list(F.struct("k", "edges"))).alias("chunks"))
        counted = stored(with_computed(
            whole, "chunks", lambda: lambda docs: [[splice([c["edges"] for c in d]) for d in docs]],
            "n_tokens long").select("row", "n_tokens"))
        fine = counted.where("n_tokens is not null")
        done = fine if done is None else done.unionByName(fine)
        failed = counted.where("n_tokens is null")
        if failed.isEmpty():
            return done
        rows = stored(rows.join(failed.select("row"), "row", "left_semi"))
        overlap *= 2
        chunk_chars = max(chunk_chars, overlap)


def with_token_counts(documents: DataFrame, tokenizer_path: str, chunk_chars: int = CHUNK_CHARS,
                      overlap_chars: int = OVERLAP_CHARS) -> DataFrame:
    """``documents`` with a column ``n_tokens``, which replaces one of that name."""
    documents = documents.select(*[F.col(f"`{f.name}`") for f in without_fields(documents, "n_tokens")])
    bound_text_batches(documents.sparkSession)
    size = F.coalesce(F.length("text"), F.lit(0))
    usual = with_computed(documents.where(size <= chunk_chars + overlap_chars), "text",
                          _count_tokens(tokenizer_path), "n_tokens long")
    huge = stored(documents.where(size > chunk_chars + overlap_chars)
                  .select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")))
    if huge.isEmpty():
        return usual
    counts = _count_huge(huge.select("row", "document.text"), tokenizer_path, chunk_chars, overlap_chars)
    return usual.unionByName(huge.join(counts, "row").select("document.*", "n_tokens"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds the token limit."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return with_token_counts(documents, default_tokenizer()).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"))
