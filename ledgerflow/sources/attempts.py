"""Parse the labelled-attempts text into one row per listed transfer.

The text is a sequence of blocks::

    BEGIN LAUNDERING ATTEMPT - <TYPE>[: <metadata>]
    <11-field transfer line>
    ...
    END LAUNDERING ATTEMPT - <TYPE>

Line order carries the meaning: a transfer line belongs to the last ``BEGIN``
above it.  Reading the text in one task would not scale, so the parse is a
distributed prefix scan:

1. Lines are grouped into chunks of consecutive lines (a range of line numbers,
   or one file split when reading text files).  Each chunk is bounded in size.
2. One small aggregate per chunk gives its number of ``BEGIN`` lines and its
   last header.
3. A window over the chunk summaries (one row per chunk, so tiny) gives each
   chunk the attempt count and header in force before it.
4. A window within each chunk numbers the attempts and carries the header
   down onto the transfer lines, starting from the inherited state.

The header is carried as one struct so a block without metadata does not
inherit the metadata of the block before it.  The result does not depend on
how lines are split into chunks or tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow import schemas
from ledgerflow.functions.text import strip_ws

# Lines per chunk when numbering comes from line numbers.  A chunk is the unit
# one task orders, so it bounds per-task memory; the chunk summary has
# lines / LINES_PER_CHUNK rows.
LINES_PER_CHUNK = 1 << 16


def lines_from_table(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Adapt ``(source_file, line_no, line)`` rows to the ordered-line form."""
    return lines.select(
        "source_file",
        F.floor((F.col("line_no") - 1) / F.lit(lines_per_chunk)).cast("bigint").alias("chunk"),
        F.col("line_no").alias("pos"),
        "line",
    )


def parse_attempt_lines(ordered: DataFrame) -> DataFrame:
    """Parse ordered lines ``(source_file, chunk, pos, line)`` into the 14
    columns of :data:`ledgerflow.schemas.RAW_PATTERNS`."""
    at = F.locate(" - ", F.col("text"))
    lines = (
        ordered
        .select("source_file", "chunk", "pos", strip_ws(F.col("line")).alias("text"))
        .filter(F.col("text") != "")
        .withColumn("is_begin", F.col("text").startswith("BEGIN"))
        .withColumn("is_end", F.col("text").startswith("END"))
        .withColumn("_after", F.when(F.col("is_begin") & (at > 0),
                                     F.expr("substring(text, locate(' - ', text) + 3)"))
                    .when(F.col("is_begin"), F.lit("")))
    )
    colon = F.locate(":", F.col("_after"))
    type_text = strip_ws(F.when(colon > 0, F.substring_index(F.col("_after"), ":", 1))
                         .otherwise(F.col("_after")))
    meta_text = strip_ws(F.when(colon > 0, F.expr("substring(_after, locate(':', _after) + 1)")))
    header = F.when(
        F.col("is_begin"),
        F.struct(type_text.alias("pattern_type"),
                 F.when(meta_text != "", meta_text).alias("pattern_metadata")),
    )
    lines = lines.withColumn("header", header).drop("_after")

    # Step 2: one row per chunk.
    chunk_summary = lines.groupBy("source_file", "chunk").agg(
        F.count_if(F.col("is_begin")).alias("begins"),
        F.max_by(F.col("header"), F.when(F.col("is_begin"), F.col("pos"))).alias("last_header"),
    )
    # Step 3: state in force before each chunk; the summary has one row per
    # chunk, so this unpartitioned window runs over a small table.
    before = Window.orderBy("source_file", "chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_state = chunk_summary.select(
        "source_file", "chunk",
        F.coalesce(F.sum("begins").over(before), F.lit(0)).alias("prior_begins"),
        F.last("last_header", ignorenulls=True).over(before).alias("inherited_header"),
    )
    # Step 4: carry the state down within each chunk.
    upto = (Window.partitionBy("source_file", "chunk").orderBy("pos")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    carried = (
        lines.filter(~F.col("is_end"))
        .join(chunk_state, ["source_file", "chunk"], "left")
        .select(
            "text", "is_begin",
            (F.col("prior_begins") + F.sum(F.col("is_begin").cast("bigint")).over(upto))
            .alias("pattern_group_id"),
            F.coalesce(F.last("header", ignorenulls=True).over(upto),
                       F.col("inherited_header")).alias("hdr"),
        )
    )
    fields = F.split(F.col("text"), ",", -1)
    transfers = (
        carried.filter(~F.col("is_begin"))
        .withColumn("fields", fields)
        .filter(F.size("fields") == len(schemas.TRANSFER_FIELDS))
    )
    return transfers.select(
        F.col("pattern_group_id").cast("bigint").alias("pattern_group_id"),
        F.col("hdr.pattern_type").alias("pattern_type"),
        F.col("hdr.pattern_metadata").alias("pattern_metadata"),
        *[F.col("fields").getItem(i).alias(name) for i, name in enumerate(schemas.TRANSFER_FIELDS)],
    )


def parse_attempt_table(lines: DataFrame, lines_per_chunk: int = LINES_PER_CHUNK) -> DataFrame:
    """Parse the ``raw_attempt_lines`` table (files in name order, then line_no)."""
    return parse_attempt_lines(lines_from_table(lines, lines_per_chunk))


def export_patterns_csv(parsed: DataFrame, path: str, null_value: str = "") -> None:
    """Write the 14 parsed columns as CSV with a header row, replacing ``path``.

    By default a NULL is an empty field, as spreadsheet tools expect; an
    empty text is then read back as NULL too.  Pass a marker such as ``\\N``
    as ``null_value`` (and to the reader) for an exact round trip.
    """
    (parsed.select(*schemas.PARSED_ATTEMPT_FIELDS)
     .write.mode("overwrite").option("header", True).option("nullValue", null_value)
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


# Equivalent SQL (DuckDB), checked against the DataFrame code by the tests.
# It covers the parse, over the ``raw_attempt_lines`` table:
# numbers BEGIN lines in text order and attaches each block's header by number.
PARSED_ATTEMPTS_SQL_CTES = r"""
attempt_text AS (
    SELECT source_file, line_no,
           regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS text
    FROM raw_attempt_lines
),
attempt_marked AS (
    SELECT *, starts_with(text, 'BEGIN') AS is_begin, starts_with(text, 'END') AS is_end
    FROM attempt_text WHERE text <> ''
),
attempt_numbered AS (
    SELECT *, sum(CASE WHEN is_begin THEN 1 ELSE 0 END)
              OVER (ORDER BY source_file, line_no ROWS UNBOUNDED PRECEDING) AS gid
    FROM attempt_marked
),
attempt_after AS (
    SELECT gid, CASE WHEN position(' - ' IN text) > 0
                     THEN substr(text, position(' - ' IN text) + 3) ELSE '' END AS after
    FROM attempt_numbered WHERE is_begin
),
attempt_headers AS (
    SELECT gid,
           regexp_replace(CASE WHEN position(':' IN after) > 0
                               THEN substr(after, 1, position(':' IN after) - 1)
                               ELSE after END, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS pattern_type,
           nullif(regexp_replace(CASE WHEN position(':' IN after) > 0
                                      THEN substr(after, position(':' IN after) + 1) END,
                                 '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g'), '') AS pattern_metadata
    FROM attempt_after
),
attempt_fields AS (
    SELECT gid, string_split(text, ',') AS f
    FROM attempt_numbered WHERE NOT is_begin AND NOT is_end
),
parsed_attempts AS (
    SELECT CAST(a.gid AS BIGINT) AS pattern_group_id, h.pattern_type, h.pattern_metadata,
           f[1] AS "timestamp", f[2] AS from_bank, f[3] AS from_account, f[4] AS to_bank,
           f[5] AS to_account, f[6] AS amount_received, f[7] AS receiving_currency,
           f[8] AS amount_paid, f[9] AS payment_currency, f[10] AS payment_format,
           f[11] AS is_laundering
    FROM attempt_fields a LEFT JOIN attempt_headers h ON a.gid = h.gid
    WHERE len(f) = 11
)"""

PARSED_ATTEMPTS_SQL = "WITH " + PARSED_ATTEMPTS_SQL_CTES + "\nSELECT * FROM parsed_attempts"
