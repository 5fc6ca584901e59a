"""A small hand-built load with known answers.

All rows below are made up for the test: two banks, five account lines (one
exact copy, one zero-padded bank id), eight transfers over two days and one
attempt-text file.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs, schemas
from ledgerflow.operators.suite import row_rules_report

ACCOUNTS = [
    ("North Bank #1", "10", "A1", "E1", "Alpha"),
    ("North Bank #1", "10", "A1", "E1", "Alpha"),
    ("North Bank #1", "10", "A2", "E1", "Alpha"),
    ("South Bank #2", "20", "B1", "E2", "Beta"),
    ("South Bank #2", "020", "B2", "E3", "Gamma"),
]

T = {
    "T1": "2022/09/01 00:20,010,A1,020,B1,100.00,US Dollar,100.00,US Dollar,ACH,1",
    "T2": "2022/09/01 00:20,010,A1,020,B1,250.00,US Dollar,250.00,US Dollar,Wire,0",
    "T3": "2022/09/01 00:45,010,A1,010,A1,40.00,Euro,40.00,Euro,Reinvestment,1",
    "T4": "2022/09/01 09:00,010,A1,10,A2,90.00,Euro,100.00,US Dollar,Wire,0",
    "T5": "2022/09/01 23:59,020,B1,010,A2,60.00,US Dollar,60.00,US Dollar,ACH,1",
    "T6": "2022/09/02 00:01,010,A2,010,A1,55.00,US Dollar,55.00,US Dollar,ACH,1",
    "T7": "2022/09/02 12:00,020,B1,020,B2,0.004,Bitcoin,0.004,Bitcoin,Bitcoin,0",
    "T8": "2022/09/02 13:00,010,A1,020,B1,5.00,Yen,-5.00,Yen,Cash,0",
}

ATTEMPT_TEXT = [
    "BEGIN LAUNDERING ATTEMPT - STACK",
    "too,few,fields",
    "END LAUNDERING ATTEMPT - STACK",
    "",
    "BEGIN LAUNDERING ATTEMPT - CYCLE:  Max 3 hops",
    T["T1"],
    T["T5"],
    "END LAUNDERING ATTEMPT - CYCLE",
    T["T6"],
]

LANDED = dt.datetime(2022, 9, 3, 0, 0)


@pytest.fixture(scope="module")
def golden_dir(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("golden"))
    transfers = [tuple(T[k].split(",")) + (LANDED,) for k in sorted(T)]
    spark.createDataFrame(transfers, schemas.RAW_TRANSFERS).write.parquet(f"{root}/raw_transfers.parquet")
    spark.createDataFrame(ACCOUNTS, schemas.RAW_ACCOUNTS).write.parquet(f"{root}/raw_accounts.parquet")
    lines = [("attempts_a.txt", i + 1, line) for i, line in enumerate(ATTEMPT_TEXT)]
    spark.createDataFrame(lines, schemas.RAW_ATTEMPT_LINES).write.parquet(
        f"{root}/raw_attempt_lines.parquet")
    spark.createDataFrame([("US Dollar",), ("Euro",), ("Yen",), ("Bitcoin",)],
                          schemas.CURRENCY_LIST).write.parquet(f"{root}/currency_list.parquet")
    spark.createDataFrame([("ACH", "a"), ("Wire", "w"), ("Cash", "c"), ("Reinvestment", "r"),
                           ("Bitcoin", "b")], schemas.PAYMENT_FORMAT_LIST).write.parquet(
        f"{root}/payment_format_list.parquet")
    return root


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_parse_keeps_listed_transfers_of_the_cycle(spark, golden_dir):
    parsed = jobs.parse_laundering_attempts(spark, golden_dir)
    got = rows(parsed.select("pattern_group_id", "pattern_type", "pattern_metadata", "timestamp"))
    assert got == [(2, "CYCLE", "Max 3 hops", "2022/09/01 00:20"),
                   (2, "CYCLE", "Max 3 hops", "2022/09/01 23:59"),
                   (2, "CYCLE", "Max 3 hops", "2022/09/02 00:01")]


def test_keys(spark, golden_dir):
    fact = jobs.full_fact(spark, golden_dir)
    t1 = fact.filter(F.col("transaction_timestamp") == F.lit(dt.datetime(2022, 9, 1, 0, 20))).first()
    assert t1["transaction_sk"] == "9e07b8f5a34cbcd03cbff070abdef05f"
    assert t1["from_account_sk"] == "9b21c2c4b34d2bff5f658ae2e182a242"
    assert t1["amount_paid"] == 100.0 and t1["payment_format"] == "ACH"  # T1 beats T2 on label


def test_counts(spark, golden_dir):
    assert jobs.silver_accounts(spark, golden_dir).count() == 4
    assert jobs.dim_banks(spark, golden_dir).count() == 2
    assert jobs.dim_entity(spark, golden_dir).count() == 3
    assert jobs.fact_transactions_daily(spark, golden_dir, "2022-09-01").count() == 4
    assert jobs.fact_transactions_daily(spark, golden_dir, "2022-09-02").count() == 3


def test_dim_patterns(spark, golden_dir):
    assert rows(jobs.dim_patterns(spark, golden_dir)) == sorted([
        (-1, "Unclassified", None, -1, None, None, -1),
        (2, "CYCLE", "Max 3 hops", 3, dt.datetime(2022, 9, 1, 0, 20), dt.datetime(2022, 9, 2, 0, 1), 1),
    ], key=str)


def test_bank_flow_matrix(spark, golden_dir):
    assert rows(jobs.bank_flow_matrix(spark, golden_dir)) == sorted([
        (10, 20, "US Dollar", 1, 100.0), (10, 10, "Euro", 1, 40.0), (10, 10, "US Dollar", 2, 155.0),
        (20, 10, "US Dollar", 1, 60.0), (20, 20, "Bitcoin", 1, 0.0), (10, 20, "Yen", 1, -5.0),
    ], key=str)


def test_patterns_summary(spark, golden_dir):
    assert rows(jobs.patterns_summary(spark, golden_dir)) == sorted([
        (2, "CYCLE", "Max 3 hops", "ACH", "US Dollar", 3, 3, 1),
        (-1, "Unclassified", None, "Reinvestment", "Euro", 1, 1, 0),
    ], key=str)


def _key(account, bank):
    import hashlib
    return hashlib.md5(f"{account}-{bank}".encode()).hexdigest()


ACTIVITY = {
    ("2022-09-01", "A1", 10): (3, 1, 3, 1, 2, 1, 1, 2, 3, True, 3, 1),
    ("2022-09-01", "A2", 10): (0, 2, 0, 2, 0, 2, 1, 2, 1, True, 2, 1),
    ("2022-09-01", "B1", 20): (1, 1, 1, 1, 1, 1, 0, 2, 2, True, 1, 1),
    ("2022-09-02", "A1", 10): (1, 1, 1, 1, 1, 1, 0, 1, 1, True, 1, 0),
    ("2022-09-02", "A2", 10): (1, 0, 1, 0, 1, 0, 0, 0, 1, True, 1, 1),
    ("2022-09-02", "B1", 20): (1, 1, 1, 1, 1, 1, 0, 1, 0, False, 1, 0),
    ("2022-09-02", "B2", 20): (0, 1, 0, 1, 0, 1, 0, 0, 0, False, 1, 0),
}


@pytest.mark.parametrize("day", ["2022-09-01", "2022-09-02"])
def test_account_activity(spark, golden_dir, day):
    got = {r[0]: tuple(r[2:]) for r in jobs.account_activity_summary(spark, golden_dir, day).collect()}
    want = {_key(a, b): v for (d, a, b), v in ACTIVITY.items() if d == day}
    assert got == want


CURRENCY = {
    ("2022-09-01", "A1", 10): {"US Dollar": (200, 0, -200), "Euro": (40, 40, 0)},
    ("2022-09-01", "A2", 10): {"Euro": (0, 90, 90), "US Dollar": (0, 60, 60)},
    ("2022-09-01", "B1", 20): {"US Dollar": (60, 100, 40)},
    ("2022-09-02", "A1", 10): {"Yen": (-5, 0, 5), "US Dollar": (0, 55, 55)},
    ("2022-09-02", "A2", 10): {"US Dollar": (55, 0, -55)},
    ("2022-09-02", "B1", 20): {"Bitcoin": (0, 0, 0), "Yen": (0, 5, 5)},
    ("2022-09-02", "B2", 20): {"Bitcoin": (0, 0, 0)},
}


@pytest.mark.parametrize("day", ["2022-09-01", "2022-09-02"])
def test_account_currency(spark, golden_dir, day):
    got = {(r[0], r[2]): tuple(r[3:]) for r in jobs.account_currency_summary(spark, golden_dir, day).collect()}
    want = {(_key(a, b), c): tuple(float(x) for x in v)
            for (d, a, b), per in CURRENCY.items() if d == day for c, v in per.items()}
    assert got == want


def test_checks_catch_the_bad_rows(spark, golden_dir):
    t8 = "2022/09/02 13:00"
    paid = rows(jobs.check_amount_paid(spark, golden_dir))
    assert [r[1] for r in paid] == [-5.0]
    same = rows(jobs.check_same_currency_amount(spark, golden_dir))
    import hashlib
    assert same == [(hashlib.md5(f"A1-B1-{t8}".encode()).hexdigest(),)]
    orphans = {(r[0], r[1]) for r in jobs.check_relationships(spark, golden_dir).collect()}
    assert ("to_account_sk", _key("B2", 20)) in orphans
    fact = jobs.full_fact(spark, golden_dir)
    assert fact.filter(F.col("to_entity_id").isNull()).count() == 1


def test_rule_suite_counts_planted_faults(spark, golden_dir):
    report = jobs.quality_report(spark, golden_dir, as_of="2022-09-01").collect()
    failures = {(r["table_name"], r["column_name"], r["rule"]): r["failures"] for r in report}
    assert len(failures) == len(report)
    expected = {
        ("silver_transactions", "amount_paid", "at_least_zero"): 1,          # T8
        ("silver_transactions", "amount_paid", "amount_paid_positive"): 1,
        ("silver_transactions", "transaction_timestamp", "not_in_future"): 3,  # T6, T7, T8
        ("fact_transactions", "amount_paid", "at_least_zero"): 1,
        ("fact_transactions", "amount_received", "same_amount_if_same_currency"): 1,
        ("fact_transactions", "to_account_sk", "relationships"): 1,          # T7 to B2, listed under bank 020
        ("fact_transactions", "to_entity_id", "not_null"): 1,
        ("account_currency_summary", "amount_transferred", "at_least_zero"): 1,
        ("bank_flow_matrix", "total_transferred", "at_least_zero"): 1,
    }
    assert {k: n for k, n in failures.items() if n} == expected


def test_row_rules_count_every_kind_of_fault(spark):
    faults = spark.createDataFrame(
        [(None, 24, -1, "2022-02-30"), ("x", 23, 60, "2022-02-28"), ("Wire", None, 5, None), ("Wire", -1, 0, "2022-2-1")],
        "format string, hour int, minute int, day string")
    rules = [("format", "not_null", None), ("format", "accepted_values", ["Wire"]), ("hour", "hour_range", None),
             ("minute", "minute_range", None), ("minute", "at_least_zero", None), ("day", "date_format", None)]
    found = {(r["column_name"], r["rule"]): r["failures"] for r in row_rules_report(faults, "t", rules).collect()}
    assert found == {("format", "not_null"): 1, ("format", "accepted_values"): 1, ("hour", "hour_range"): 2,
                     ("minute", "minute_range"): 2, ("minute", "at_least_zero"): 1, ("day", "date_format"): 3}


def test_reports_read_a_warehouse(spark, golden_dir, tmp_path):
    jobs.backfill_range(spark, golden_dir, "2022-09-01", "2022-09-02", root=str(tmp_path))
    for report in (jobs.payment_format_analysis, jobs.hourly_heatmap, jobs.overview_kpis, jobs.currency_trend,
                   jobs.bank_flow_named):
        stored = report(spark, "no such folder", root=str(tmp_path))
        assert rows(stored) == rows(report(spark, golden_dir)), report.__name__
