"""The attempt-text parser: edge cases and independence from how lines are
split into chunks, tasks and files."""

import pytest

from ledgerflow import schemas
from ledgerflow.sources import attempts
from ledgerflow.sources.tables import read_raw_attempt_lines

from helpers import data_dir

# Made up for the test: odd headers, a transfer before any block, a block
# without metadata after one with it, a truncated line, a line after END, and
# white space around lines.
LINE = "2022/09/05 10:00,010,AAA,020,BBB,1.00,Euro,1.00,Euro,Wire,1"
TEXT = [
    "# comment line",
    LINE,
    "BEGIN LAUNDERING ATTEMPT - FAN-OUT:  degree 3",
    "  " + LINE + "\t",
    LINE.rsplit(",", 1)[0],
    "END LAUNDERING ATTEMPT - FAN-OUT",
    LINE + "\r",
    "   ",
    "BEGIN LAUNDERING ATTEMPT - cycle:",
    LINE,
    "BEGIN LAUNDERING ATTEMPT",
    LINE,
    "BEGIN LAUNDERING ATTEMPT - RANDOM: a: b ",
    LINE,
    "END",
]


def parse(spark, text, per_chunk):
    lines = spark.createDataFrame([("f.txt", i + 1, t) for i, t in enumerate(text)],
                                  schemas.RAW_ATTEMPT_LINES)
    return attempts.parse_attempt_table(lines, per_chunk)


@pytest.mark.parametrize("per_chunk", [1, 2, 3, 5, 1 << 16])
def test_edge_cases(spark, per_chunk):
    got = [tuple(r) for r in parse(spark, TEXT, per_chunk)
           .select("pattern_group_id", "pattern_type", "pattern_metadata", "timestamp", "from_account")
           .orderBy("pattern_group_id").collect()]
    when = "2022/09/05 10:00"
    assert got == [
        (0, None, None, when, "AAA"),
        (1, "FAN-OUT", "degree 3", when, "AAA"),
        (1, "FAN-OUT", "degree 3", when, "AAA"),
        (2, "cycle", None, when, "AAA"),
        (3, "", None, when, "AAA"),
        (4, "RANDOM", "a: b", when, "AAA"),
    ]


def test_fields_are_not_trimmed(spark):
    text = ["BEGIN LAUNDERING ATTEMPT - STACK", "2022/09/05 10:00, 010,A , 020,B,1,Euro,1,Euro,Wire,1"]
    r = parse(spark, text, 1 << 16).first()
    assert (r["from_bank"], r["from_account"]) == (" 010", "A ")


@pytest.mark.parametrize("per_chunk", [1, 7, 64])
def test_result_does_not_depend_on_chunking(spark, per_chunk):
    lines = read_raw_attempt_lines(spark, f"{data_dir('odd')}/raw_attempt_lines.parquet")
    whole = attempts.parse_attempt_table(lines)
    split = attempts.parse_attempt_table(lines.repartition(5), per_chunk)
    assert sorted(map(tuple, whole.collect())) == sorted(map(tuple, split.collect()))
