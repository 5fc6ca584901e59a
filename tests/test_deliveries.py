"""Loads from files and withdrawn deliveries, with transfers made up for these tests."""

import datetime as dt
from dataclasses import replace

import pytest

from ledgerflow import jobs
from ledgerflow.plans import daily
from ledgerflow.plans.storage import Warehouse
from ledgerflow.schemas import ACCOUNT_CSV_HEADER, TRANSFER_FIELDS

FOUR = dt.date(2022, 9, 4)


def write_transfers(folder, name, *rows):
    """A CSV file of (time, receiver, payment format) rows."""
    lines = [f'{time},010,8000EBD30,020,{account},5.00,Euro,5.00,Euro,{how},0' for time, account, how in rows]
    (folder / name).write_text("\n".join([",".join(TRANSFER_FIELDS), *lines]) + "\n")


@pytest.fixture
def delivered(tmp_path):
    """Two days of transfers, an account with quotes, commas and a line break in its name, and one attempt."""
    write_transfers(tmp_path, "transfers_2022-09-03.csv", ("2022/09/03 04:05", "8000F4580", "ACH"), ("2022/09/03 04:05", "8000F4580", "ACH"))
    write_transfers(tmp_path, "transfers_2022-09-04.csv", ("2022/09/04 04:05", " 8000F4580", '"Wire, ""old"""'), ("2022/09/04 05:05", '""', ""))
    (tmp_path / "accounts.csv").write_text(",".join(ACCOUNT_CSV_HEADER) + '\n"First ""Old"" Bank,\nLtd",10,8000EBD30,E1,\n')
    (tmp_path / "attempts.txt").write_text(
        "BEGIN LAUNDERING ATTEMPT - CYCLE\n2022/09/03 04:05,010,8000EBD30,020,8000F4580,5.00,Euro,5.00,Euro,ACH,1\nEND LAUNDERING ATTEMPT - CYCLE\n")
    return tmp_path


def source_paths(folder):
    return f"{folder}/transfers_*.csv", f"{folder}/accounts.csv", f"{folder}/attempts.txt"


def files_of(folder, table):
    return {str(p.relative_to(folder)): p.stat().st_mtime_ns for p in folder.glob(f"{table}/*/*.parquet")}


def test_values_survive_files(spark, delivered):
    fact = jobs.load_source_files(spark, *source_paths(delivered), root=f"{delivered}/wh").orderBy("transaction_timestamp").collect()
    assert [(r.to_account, r.payment_format, r.pattern_group_id, r.from_entity_id) for r in fact] == [
        ("8000F4580", "ACH", 1, "E1"), (" 8000F4580", 'Wire, "old"', -1, "E1"), ("", None, -1, "E1")]
    assert Warehouse(spark, f"{delivered}/wh").read("dim_banks").first().bank_name == 'First "Old" Bank,\nLtd'


def contents(wh):
    return {t: sorted(map(str, wh.read(t).collect())) for t in daily.DATED_TABLES}
