"""Link quoted replies to the messages they answer, and order the conversation.

Replies quote earlier messages in lines that begin with ``>``, one mark per level.
Consecutive lines of one level form a passage.  What a message says itself is its
lines without a mark.  A passage, each of its paragraphs and each of its lines are
normalised (letters and digits only, lower case) and hashed, and joined to the messages
of their conversation that say exactly that, as a whole, in a run of lines between
quotes, in a paragraph or in a line.  So replies that quote a part, or answer between
quoted lines, are linked too.  A message answers the earlier message that its outermost
known quote repeats; whole passages count before paragraphs and these before lines,
and then the latest message before others.

Only DataFrame functions are used.  The depth of each message comes from pointer
jumping, which doubles its steps every round, so a chain of thousands of replies takes
a dozen rounds, and no conversation is gathered in one task.

Defined results: a NULL or empty text quotes nothing and is never an original.  A
message without a matching quote starts a thread.  Of rows with equal ``conv_id`` and
``turn`` each gets its row; a quote links to their turn.  Messages without a
``conv_id`` or ``turn`` start threads of their own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.common import read_table, stored

_MARKS = r"^((?:[ \t]*>)+)"
# Turns looked through at once for the latest original; a line that a long conversation repeats spreads over tasks.
TURNS_AT_ONCE = 256


def quoted_lines(text: Column) -> Column:
    """An array of ``(level, line)``, the level 0 for a message's own lines."""
    marks = lambda line: F.regexp_extract(line, _MARKS, 1)
    return F.transform(F.split(F.coalesce(text, F.lit("")), "\r?\n"), lambda line: F.struct(
        F.length(F.regexp_replace(marks(line), r"[^>]", "")).alias("level"),
        F.regexp_replace(line, _MARKS + " ?", "").alias("line")))


def _at_level(lines: str, level: int) -> Column:
    return F.array_join(F.transform(F.filter(lines, lambda x: x["level"] == level), lambda x: x["line"]), "\n")


def passage_hash(text: Column) -> Column:
    """Hash of the normalised passage; NULL where no letter or digit is left."""
    plain = F.regexp_replace(F.lower(text), r"[^\p{L}\p{N}]+", " ")
    return F.when(F.length(F.trim(plain)) > 0, F.unhex(F.md5(F.trim(plain))))


def part_hashes(text: Column) -> Column:
    """``(part, hash)`` of a passage (part 0), its paragraphs (1) and its lines (2)."""
    parts = [F.transform(pieces, lambda x, n=n: F.struct(F.lit(n).alias("part"), passage_hash(x).alias("hash"))) for n, pieces in enumerate(
        [F.array(text), F.filter(F.split(text, r"\n(?:[ \t]*\n)+"), lambda x: x != text), F.filter(F.split(text, "\n"), lambda x: x != text)])]
    return F.filter(F.concat(*parts), lambda x: x["hash"].isNotNull())


def with_passages(messages: DataFrame) -> DataFrame:
    """``messages`` with ``passages``: arrays of consecutive ``lines`` of one level, as
    ``(level, line)``; its own have level 0.  Every line is read once, however many there are."""
    level = lambda i: F.element_at("lines", i)["level"]
    starts = F.filter(F.sequence(F.lit(1), F.size("lines")), lambda i: F.when(i == 1, True).otherwise(
        level(i) != level(F.greatest(i - 1, F.lit(1)))))
    joined = lambda start, end: F.array_join(F.transform(F.slice("lines", start, end - start), lambda x: x["line"]), "\n")
    passage = lambda start, k: F.struct(level(start).alias("level"), joined(
        start, F.coalesce(F.get("starts", k + 1), F.size("lines") + 1)).alias("line"))
    return messages.withColumn("starts", starts).withColumn("passages", F.transform("starts", passage)).drop("starts")


def link_quotes(messages: DataFrame) -> DataFrame:
    """``messages(conv_id, turn, role, text)`` as reply-ordered conversations.

    Returns ``conv_id, thread, depth, turn, reply_to, n_quotes, role, text``.  ``text``
    has no quotes; ``reply_to`` and ``thread`` are turns: the message answered and the
    first of the thread.  Ordered by the first four columns, each message follows the
    one it answers.
    """
    lines = messages.select("conv_id", "turn", "role", quoted_lines(F.col("text")).alias("lines"))
    lines = with_passages(lines).withColumn("text", F.trim(_at_level("lines", 0)))
    own = F.transform(F.filter("passages", lambda p: p["level"] == 0), lambda p: p["line"])
    quotes = F.filter("passages", lambda p: p["level"] > 0)
    rows = stored(lines.select(
        "conv_id", "turn", "role", "text", F.size(quotes).alias("n_quotes"),
        F.transform(F.flatten(F.transform(F.array_distinct(F.concat(F.array("text"), own)), part_hashes)),
                    lambda x: x["hash"]).alias("says"),
        F.flatten(F.transform(quotes, lambda p: F.transform(part_hashes(p["line"]), lambda x: F.struct(
            (p["level"] * 3 + x["part"]).alias("rank"), x["hash"].alias("hash"))))).alias("quoted")))
    keyed = rows.where("conv_id is not null and turn is not null")
    turn_type = keyed.schema["turn"].dataType
    # Originals and quotes of one passage side by side in turn order: the last original before a quote is the one meant.
    said = (keyed.select("conv_id", "turn", F.explode("says").alias("hash")).distinct()
            .select("conv_id", "turn", "hash", F.lit(None).cast("int").alias("rank"), F.col("turn").alias("original")))
    asked = (keyed.select("conv_id", "turn", F.explode("quoted").alias("q")).groupBy("conv_id", "turn", F.col("q.hash").alias("hash"))
             .agg(F.min("q.rank").alias("rank")).withColumn("original", F.lit(None).cast(turn_type)))
    # Only what is quoted somewhere in the conversation needs its originals.
    said = said.join(asked.select("conv_id", "hash").distinct(), ["conv_id", "hash"], "left_semi").select(*asked.columns)
    both = stored(said.unionByName(asked).withColumn("span", F.floor(F.col("turn") / TURNS_AT_ONCE)))
    before = (both.groupBy("conv_id", "hash", "span").agg(F.max("original").alias("latest")).withColumn("before", F.max("latest").over(
        Window.partitionBy("conv_id", "hash").orderBy("span").rowsBetween(Window.unboundedPreceding, -1))).where("before is not null").drop("latest"))
    earlier = (Window.partitionBy("conv_id", "hash", "span").orderBy("turn")
               .rangeBetween(Window.unboundedPreceding, -1))
    found = (both.withColumn("inside", F.max("original").over(earlier)).where("original is null")
             .join(before, ["conv_id", "hash", "span"], "left").withColumn("found", F.coalesce("inside", "before"))
             .where("found is not null"))
    parents = stored(found.groupBy("conv_id", "turn").agg(F.max(F.struct(-F.col("rank"), "found"))["found"].alias("reply_to")))

    # Pointer jumping: `up` lies `steps` replies above a message.  Only messages that have
    # not reached the start of their thread take part in the next round.
    going = parents.select("conv_id", "turn", F.col("reply_to").alias("up"), F.lit(1).alias("steps"))
    arrived = going.limit(0)
    while not going.isEmpty():
        above = going.unionByName(arrived).select(
            "conv_id", F.col("turn").alias("up"), F.col("up").alias("top"), F.col("steps").alias("more"))
        jumped = stored(going.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "turn", F.coalesce("top", "up").alias("up"),
            (F.col("steps") + F.coalesce("more", F.lit(0))).alias("steps"), F.col("top").isNotNull().alias("moved")))
        arrived = arrived.unionByName(jumped.where("not moved").drop("moved"))
        going = jumped.where("moved").drop("moved")
    placed = parents.join(arrived, ["conv_id", "turn"])
    return rows.join(placed, ["conv_id", "turn"], "left").select(
        "conv_id", F.coalesce("up", "turn").alias("thread"), F.coalesce("steps", F.lit(0)).alias("depth"), "turn",
        "reply_to", "n_quotes", "role", "text")


def reply_ordered_conversations(spark: SparkSession, source_dir: str) -> DataFrame:
    """All messages of a folder's ``conversations`` without quotes, linked to what they answer."""
    return link_quotes(read_table(spark, source_dir, "conversations"))
