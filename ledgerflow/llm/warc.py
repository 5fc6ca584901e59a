"""Write web pages as WARC archives and read them back.

Archives are ordinary files of many records, written in parallel.  A page's HTML is
the payload of its record.  Of pages with equal payloads, the one with the largest
``page_id`` is stored; the others become ``revisit`` records that name it.

A payload may itself hold the bytes that start a record, so finding those bytes does
not prove a boundary.  Readers cut the files at every such place in parallel.  Each
piece states where the record that it may start ends, which is where its successor
must begin.  Following these links from the start of a file, in steps that double
each round (pointer jumping), reaches the true records only.  Pieces that are never
reached are payload, and are put back into the record in which they lie.  The chain must
end where the file does; an archive in which it doesn't is damaged and raises an error.

Defined results: NULL html is an empty payload.  Empty payloads are equal to each
other.  Pages without a ``page_id`` or with a repeated one get records of their own;
``refers_to`` is never the page itself.  A NULL url is written as an empty one.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored
from ledgerflow.session import new_work_dir, remove_own_dir

MAGIC = "WARC/1.1\r\n"
END = "\r\n\r\n"
CUT = END + MAGIC
# Pages per archive file at most, so that a file's record list stays small.
FILE_RECORDS = 50_000
# Repeated payloads (about 100 bytes each) that are sent to every task at most; more are joined by a shuffle.
BROADCAST_ROWS = 100_000
# What a revisit record claims about its payload, by the name that the format gives it.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def base32_sha1(value: Column) -> Column:
    """The bare upper-case base32 SHA-1, as archives write it.  Five hex digits make four characters."""
    digits = F.sha1(value)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.upper(F.concat(*groups)), "0123456789ABCDEFGHIJKLMNOPQRSTUV",
                       "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def write_archives(pages: DataFrame, path: str, date: dt.datetime | None = None) -> None:
    """Write ``pages(page_id, url, html)`` as WARC files to the new folder ``path``.

    ``date`` is when the pages were captured, the present by default."""
    written = (date or dt.datetime.now(dt.UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    pages = pages.select("page_id", F.regexp_replace(F.coalesce("url", F.lit("")), r"[\r\n]", "").alias("url"),
                         payload.alias("payload"), base32_sha1(payload).alias("digest"))
    # Only payloads that occur more than once; usually few, so the pages need not be shuffled.
    originals = stored(pages.groupBy("digest").agg(F.max("page_id").alias("original"), F.count("*").alias("n"))
                       .where("n > 1").drop("n"))
    if originals.count() <= BROADCAST_ROWS:
        originals = F.broadcast(originals)
    text = lambda *parts: F.concat(*[F.lit(p) if isinstance(p, str) else p.cast("string") for p in parts])
    revisit = F.coalesce(F.col("page_id") < F.col("original"), F.lit(False))
    http = text("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: ",
                F.octet_length("payload"), END)
    block = F.when(revisit, http).otherwise(F.concat(http, "payload"))
    record = text(MAGIC, "WARC-Type: ", F.when(revisit, "revisit").otherwise("response"),
                  "\r\nWARC-Record-ID: <urn:page:", F.coalesce(F.col("page_id").cast("string"), F.lit("")),
                  ">\r\nWARC-Date: ", written, "\r\nWARC-Target-URI: ", F.col("url"), "\r\nWARC-Payload-Digest: sha1:", F.col("digest"),
                  F.when(revisit, text("\r\nWARC-Refers-To: <urn:page:", F.col("original"), ">\r\nWARC-Profile: ", REVISIT_PROFILE)).otherwise(""),
                  "\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: ",
                  F.octet_length(block), END, block)
    (pages.join(originals, "digest", "left").select(record.alias("value")).write
     .option("lineSep", END).option("maxRecordsPerFile", FILE_RECORDS).text(path))


def _pieces(spark: SparkSession, path: str) -> DataFrame:
    """The archives cut at every record start, real or not, with the place of each piece in its file.

    The first piece of a file still has the bytes that start its record.  Other pieces may
    begin with the same bytes, as payload, so ``starts`` only tells that they are there."""
    block = F.col("_metadata.file_block_start")
    return (spark.read.option("lineSep", CUT).text(path)
            .select(F.col("_metadata.file_path").alias("file"), block.alias("block"),
                    F.monotonically_increasing_id().alias("nth"), "value",
                    ((block == 0) & F.startswith("value", F.lit(MAGIC))).alias("starts")))


WITHOUT_START = f"substring(value, {len(MAGIC) + 1})"


def _parsed(pieces: DataFrame) -> DataFrame:
    """``pieces`` with the header fields, and length and digest of the payload, of the record that ``text`` starts."""
    field = lambda source, pattern: F.nullif(F.regexp_extract(source, pattern, 1), F.lit(""))
    size = lambda c: (F.octet_length(c) + len(END)).cast("long")
    first = pieces.withColumn("head", F.substring_index("text", END, 1))
    first = first.withColumn("http", F.substring_index(F.expr(f"substring(text, length(head) + {len(END) + 1})"), END, 1))
    first = (first.withColumn("declared", field("head", r"\r\nContent-Length: (\d{1,15})").cast("long"))
             .withColumn("before_payload", size("head") + size("http"))
             .withColumn("end", size("head") + F.col("declared")))
    payload = F.expr("substring(cast(text as binary), cast(before_payload + 1 as int), "
                     "cast(greatest(0, end - before_payload) as int))")
    return (first.withColumn("record_type", field("head", r"^WARC-Type: (\w+)"))
            .withColumn("record_id", field("head", r"\r\nWARC-Record-ID: <urn:page:([^>]*)>"))
            .withColumn("refers_to", field("head", r"\r\nWARC-Refers-To: <urn:page:([^>]*)>"))
            .withColumn("payload_bytes", F.when(F.col("record_type") == "revisit", field(
                "http", r"\r\nContent-Length: (\d{1,15})").cast("long")).otherwise(F.col("end") - F.col("before_payload")))
            .withColumn("payload_digest", F.when(F.col("record_type") == "revisit", field(
                "head", r"\r\nWARC-Payload-Digest: sha1:(\w+)")).otherwise(base32_sha1(payload))))


def reachable(links: DataFrame) -> DataFrame:
    """The ``(file, start)`` that following ``links(file, start, next)`` from 0 reaches."""
    reached = links.where("start = 0").select("file", "start")
    jumps = links.where("next is not null")
    while not jumps.isEmpty():
        hop = jumps.withColumnRenamed("next", "after")
        reached = stored(reached.unionByName(reached.join(hop, ["file", "start"])
                                             .select("file", F.col("after").alias("start"))).distinct())
        later = jumps.select("file", F.col("start").alias("next"), F.col("next").alias("after"))
        jumps = stored(jumps.join(later, ["file", "next"]).select("file", "start", F.col("after").alias("next")))
    return reached


RECORD = ["record_id", "record_type", "refers_to", "payload_bytes", "payload_digest"]


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """``record_id, record_type, refers_to, payload_bytes, payload_digest`` of every
    record; for responses, length and digest are taken from the payload in the file."""
    order = Window.partitionBy("file").orderBy("block", "nth")
    text = F.when(F.col("starts"), F.expr(WITHOUT_START)).otherwise(F.col("value"))
    # Only header fields, lengths and digests leave the scan, not the payloads.
    pieces = _parsed(_pieces(spark, path).withColumn("text", text)).select(
        "file", "block", "nth", "starts", F.octet_length("value").cast("long").alias("size"), "end",
        F.md5("value").alias("piece"), *RECORD)
    # Places count from the end of the first record's starting bytes.
    before = F.sum(F.col("size") + len(CUT)).over(order.rowsBetween(Window.unboundedPreceding, -1))
    pieces = (pieces.withColumn("start", F.coalesce(before - len(MAGIC), F.lit(0)))
              .withColumn("starts", F.col("starts") & (F.col("start") == 0))
              .withColumn("size", F.col("size") - F.when(F.col("starts"), len(MAGIC)).otherwise(0)))
    pieces = stored(pieces.withColumn("next", F.col("start") + F.col("end") + len(CUT)))
    real = reachable(pieces.select("file", "start", "next")).withColumn("real", F.lit(True))
    pieces = stored(pieces.join(real, ["file", "start"], "left"))
    ends = pieces.groupBy("file").agg(F.max(F.when(F.col("real"), F.col("next"))).alias("reached"),
                                      F.max(F.col("start") + F.col("size") + len(MAGIC)).alias("length"))
    damaged = ends.where(~F.col("reached").eqNullSafe(F.col("length"))).first()
    if damaged:
        raise ValueError(f"{damaged['file']}: records end at byte {damaged['reached']} of {damaged['length']}")
    whole = pieces.where("real and size >= end").select(*RECORD)
    cut = pieces.where("real and size < end")
    if cut.isEmpty():
        return whole

    # Records whose payload holds record starts: put their pieces together again.
    owner = F.last(F.when(F.col("real"), F.col("start")), ignorenulls=True).over(
        Window.partitionBy("file").orderBy("start"))
    parts = (pieces.withColumn("owner", owner)
             .join(cut.select("file", F.col("start").alias("owner")), ["file", "owner"], "left_semi"))
    texts = (_pieces(spark, path).select(F.md5("value").alias("piece"), "value")
             .join(parts.select("piece").distinct(), "piece", "left_semi").dropDuplicates(["piece"]))
    joined = (parts.join(texts, "piece").withColumn("text", text).groupBy("file", "owner")
              .agg(F.array_sort(F.collect_list(F.struct("start", "text"))).alias("parts"))
              .select(F.array_join("parts.text", CUT).alias("text")))
    return whole.unionByName(_parsed(joined).select(*RECORD))


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """All pages written to archives and read back: size, digest and record type."""
    path = new_work_dir(spark, "warc")
    write_archives(read_table(spark, source_dir, "pages"), path)
    records = stored(read_archives(spark, path).select(
        F.col("record_id").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
        F.col("refers_to").cast("long").alias("refers_to")))
    remove_own_dir(spark, path)
    return records
