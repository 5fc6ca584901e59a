"""Account histories and searches on a few transfers made up for these tests."""

import datetime as dt

import pytest

from ledgerflow.operators import audit, clean

SCHEMA = ("transaction_sk string, transaction_timestamp timestamp_ntz, from_account_sk string, to_account_sk string, "
          "amount_received double, receiving_currency string, amount_paid double, payment_currency string, is_laundering boolean")


def at(minutes):
    return dt.datetime(2022, 9, 1) + dt.timedelta(minutes=minutes)


def made_up(spark, *rows):
    """Rows of (minute, from, to, amount, currency), numbered in order."""
    return spark.createDataFrame([(f"t{i:03}", at(m), f, t, a, c, a, c, i % 2 == 0) for i, (m, f, t, a, c) in enumerate(rows)], SCHEMA)


def test_owners_are_found_under_padded_ids_and_stray_spaces(spark):
    moved = spark.createDataFrame(
        [("t1", "k1", " A1", 10, "k2", "B2", 20), ("t2", "k1", " A1", 10, "k1", " A1", 10), ("t3", "k3", "C3", 30, None, None, 30)],
        "transaction_sk string, from_account_sk string, from_account string, from_bank long, to_account_sk string, to_account string, to_bank long")
    accounts = spark.createDataFrame(
        [("p1", "A1 ", 10, None, "Zoe"), ("p2", "A1", 10, "E2", None), ("p3", "A1", 10, "E2", "Ann"), ("k2", "B2", 20, "E3", "Bo"), ("p4", "c3", 30, "E4", "Cy")],
        "bank_account_surrogate_key string, account_number string, bank_id long, entity_id string, entity_name string")
    assert [tuple(r) for r in audit.owner_link_repair(moved, accounts).collect()] == [("k1", " A1", 10, "E2", "Ann", 3, 2)]


def test_published_figures_are_those_of_the_midnight_after(spark):
    def row(account, amount, landed):
        return ("2022/09/01 10:00", "1", account, "2", "B", amount, "Euro", amount, "Euro", "Wire", "0", landed, dt.date(2022, 9, 1))
    midnight = dt.datetime(2022, 9, 2)
    bronze = spark.createDataFrame(
        [row("A", "5", midnight), row("A", "7", midnight + dt.timedelta(microseconds=1)), row("C", "1", midnight), row("D", "2", at(9000))],
        "timestamp string, from_bank string, from_account string, to_bank string, to_account string, amount_received string, receiving_currency "
        "string, amount_paid string, payment_currency string, payment_format string, is_laundering string, landed_at timestamp_ntz, event_date date")
    patterns = spark.createDataFrame([], "transaction_sk string, timestamp timestamp_ntz, pattern_group_id long")
    accounts = clean.silver_accounts(spark.createDataFrame(
        [], "bank_name string, bank_id string, account_number string, entity_id string, entity_name string"))
    got = [tuple(r) for r in audit.published_vs_current(bronze, patterns, accounts).collect()]
    assert got == [(dt.date(2022, 9, 1), "Euro", 2, 3, 6.0, 10.0)]
