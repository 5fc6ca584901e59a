"""Scans of delimited files: every column stays text (leading zeros kept),
columns bind by position whatever the header says, and seeds read back."""
from ledgerflow.sources import seeds


def keep_spaces(writer):
    """Spark's CSV writer trims white space unless told not to."""
    return (writer.option("ignoreLeadingWhiteSpace", False)
            .option("ignoreTrailingWhiteSpace", False))


def test_seed_csv_with_byte_order_mark(spark, tmp_path):
    path = tmp_path / "dim_currency.csv"
    path.write_bytes("﻿currency\nUS Dollar\nEuro\n".encode("utf-8"))
    got = sorted(r[0] for r in seeds.read_seed_csv(spark, str(path), "currency").collect())
    assert got == ["Euro", "US Dollar"]
