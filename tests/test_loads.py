"""Stored loads: reruns change nothing, days load in any order, upserts keep
rows a later delivery lacks and reject bad batches, and history follows a
changed schema."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerflow import jobs
from ledgerflow.operators import marts
from ledgerflow.plans import daily
from ledgerflow.plans.layers import Layers
from ledgerflow.plans.storage import RejectedBatch, Warehouse

from helpers import data_dir


def table_rows(wh, name):
    return sorted((tuple(r) for r in wh.read(name).collect()), key=str)


@pytest.fixture(scope="module")
def landed(spark, tmp_path_factory):
    def make():
        wh = Warehouse(spark, str(tmp_path_factory.mktemp("wh")))
        daily.land_bronze(Layers.from_dir(spark, data_dir("odd")).raw, wh)
        return wh
    return make


DAYS = ["2022-09-03", "2022-09-04", "2022-09-05"]


def test_rerun_and_order_do_not_matter(spark, landed):
    forward, backward = landed(), landed()
    static_f = daily.load_static(forward)
    for d in DAYS:
        daily.load_days(forward, [d], static_f)
    static_b = daily.load_static(backward)
    for d in reversed(DAYS):
        daily.load_days(backward, [d], static_b)
    daily.load_days(backward, DAYS[:1], static_b)
    for t in daily.DATED_TABLES:
        assert table_rows(forward, t) == table_rows(backward, t), t


def test_backfill_equals_in_memory(spark, landed):
    wh = landed()
    daily.backfill(wh, DAYS[0], DAYS[-1], days_per_pass=2)
    fact = Layers.from_dir(spark, data_dir("odd")).fact(DAYS[0], DAYS[-1])
    assert sorted(map(tuple, wh.read(daily.FACT).drop("transaction_date").collect()), key=str) == \
        sorted(map(tuple, fact.collect()), key=str)
    hourly = marts.hourly_transaction_patterns(fact)
    stored = wh.read(daily.HOURLY).select(*hourly.columns)
    assert stored.exceptAll(hourly).count() == 0 and hourly.exceptAll(stored).count() == 0
    flow = spark.table("bank_flow_matrix")
    assert flow.exceptAll(marts.bank_flow_matrix(fact)).count() == 0


def test_upsert_keeps_rows_the_batch_lacks(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    day = dt.date(2022, 9, 2)
    first = spark.createDataFrame([("a", 1, day), ("b", 2, day)], "k string, v int, transaction_date date")
    second = spark.createDataFrame([("b", 20, day), ("c", 30, day)], "k string, v int, transaction_date date")
    wh.upsert("t", first, ["k"])
    wh.upsert("t", second, ["k"])
    wh.upsert("t", second, ["k"])
    assert sorted((r[0], r[1]) for r in wh.read("t").collect()) == [("a", 1), ("b", 20), ("c", 30)]


@pytest.mark.parametrize("bad", [[("x", 1), ("x", 2)], [(None, 1)]])
def test_upsert_rejects_bad_batches(spark, tmp_path, bad):
    wh = Warehouse(spark, str(tmp_path))
    day = dt.date(2022, 9, 2)
    wh.upsert("t", spark.createDataFrame([("a", 1, day)], "k string, v int, transaction_date date"), ["k"])
    batch = spark.createDataFrame([r + (day,) for r in bad], "k string, v int, transaction_date date")
    with pytest.raises(RejectedBatch):
        wh.upsert("t", batch, ["k"])
    assert [(r[0], r[1]) for r in wh.read("t").collect()] == [("a", 1)]


def test_upsert_with_null_mart_keys_replaces_them(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    day = dt.date(2022, 9, 2)
    schema = "currency string, n int, transaction_date date"
    wh.upsert("m", spark.createDataFrame([(None, 1, day), ("Euro", 2, day)], schema),
              ["currency", "transaction_date"], nulls_are_values=True)
    wh.upsert("m", spark.createDataFrame([(None, 5, day)], schema),
              ["currency", "transaction_date"], nulls_are_values=True)
    assert sorted((r[0] or "", r[1]) for r in wh.read("m").collect()) == [("", 5), ("Euro", 2)]


def test_schema_following_upsert(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    day, other = dt.date(2022, 9, 2), dt.date(2022, 9, 1)
    wh.upsert("t", spark.createDataFrame([("a", 1, "x", other), ("b", 2, "y", day)],
                                         "k string, v int, gone string, transaction_date date"), ["k"])
    batch = spark.createDataFrame([("b", 20, 7.5, day)], "k string, v int, added double, transaction_date date")
    wh.upsert_following_schema("t", batch, ["k"])
    got = wh.read("t")
    assert got.columns == ["k", "v", "added", "transaction_date"]
    assert sorted(tuple(r) for r in got.collect()) == [("a", 1, None, other), ("b", 20, 7.5, day)]


def test_upsert_by_key_job_matches_one_full_load(spark):
    source = data_dir("odd")
    merged = jobs.upsert_by_key(spark, source, "2022-09-02")
    full = jobs.silver_transactions_daily(spark, source, "2022-09-02")
    # Keys the later delivery restates take its version; others keep the earlier one.
    assert merged.select("transaction_sk").distinct().count() == merged.count()
    assert {r[0] for r in merged.select("transaction_sk").collect()} == \
        {r[0] for r in full.select("transaction_sk").collect()}


def test_daily_refresh_reports_counts(spark, tmp_path):
    out = {r[0]: r[1] for r in jobs.daily_refresh(spark, data_dir("odd"), "2022-09-02",
                                                  root=str(tmp_path)).collect()}
    fact = jobs.fact_transactions_daily(spark, data_dir("odd"), "2022-09-02").count()
    assert out["fact_transactions_daily"] == fact
    assert out["dim_date_minutes"] == 44640 and out["dim_date_days"] == 30


def test_reload_late_days(spark, tmp_path):
    source = data_dir("odd")
    since = "2022-09-26 00:00:00"
    got = {r[0]: r[1] for r in jobs.reload_late_days(spark, source, since, root=str(tmp_path)).collect()}
    bronze = Layers.from_dir(spark, source).bronze_transfers
    want_days = {r[0] for r in bronze.filter(F.col("landed_at") > F.lit(since).cast("timestamp_ntz"))
                 .filter(F.col("event_date").isNotNull()).select("event_date").distinct().collect()}
    assert set(got) == want_days
    fact = Layers.from_dir(spark, source).fact()
    for d, n in got.items():
        assert n == fact.filter(F.to_date("transaction_timestamp") == F.lit(d)).count()
    assert daily.last_load(Warehouse(spark, str(tmp_path))) is not None


def test_failed_schema_change_keeps_the_table(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    day = F.lit("2022-09-01").cast("date").alias("transaction_date")
    wh.upsert("t", spark.range(3).select(F.col("id").alias("k"), day), ["k"])
    # The added column fails only when its values are computed, in the final write.
    broken = spark.range(2).select(F.col("id").alias("k"), F.lit("x").alias("extra"), day)
    kept = wh._staged
    wh._staged = lambda table, df: (kept(table, df)[0], df.withColumn("extra", F.raise_error("made to fail").cast("string")))
    with pytest.raises(Exception, match="made to fail"):
        wh.upsert_following_schema("t", broken, ["k"])
    assert {r.k for r in wh.read("t").collect()} == {0, 1, 2}


def made_up_inputs(spark, source, rows):
    """The raw inputs of a folder with transfers made up for the test."""
    raw = Layers.from_dir(spark, source).raw
    columns = ["timestamp", "from_bank", "from_account", "to_bank", "to_account", "amount_received", "receiving_currency",
               "amount_paid", "payment_currency", "payment_format", "is_laundering", "landed_at"]
    schema = ", ".join(f"`{c}` {'timestamp_ntz' if c == 'landed_at' else 'string'}" for c in columns)
    made = [(time, "010", "8000EBD30", "020", account, "5.00", "Euro", "5.00", "Euro", how, "0", landed)
            for time, account, how, landed in rows]
    return replace(raw, transfers=spark.createDataFrame(made, schema))


def test_restatement_empties_its_old_mart_group(spark, tmp_path):
    wh, source = Warehouse(spark, str(tmp_path)), data_dir("odd")
    first = ("2022/09/03 04:05", "8000F4580", "ACH", dt.datetime(2022, 9, 3, 5))
    restated = (*first[:2], "Wire", dt.datetime(2022, 9, 6, 5))
    daily.daily_refresh(wh, "2022-09-03", raw=made_up_inputs(spark, source, [first]))
    got = daily.reload_late_days(wh, "2022-09-05 00:00:00", raw=made_up_inputs(spark, source, [first, restated]))
    assert [tuple(r) for r in got.collect()] == [(dt.date(2022, 9, 3), 1)]
    assert [(r.payment_format, r.total_transactions) for r in wh.read(daily.HOURLY).collect()] == [("Wire", 1)]
    assert daily.read_bronze(wh).count() == 2


def test_rows_with_old_or_no_landing_time_are_loaded(spark, tmp_path):
    wh, source = Warehouse(spark, str(tmp_path)), data_dir("odd")
    at = dt.datetime(2022, 9, 5, 5)
    first = ("2022/09/05 04:05", "8000F4580", "ACH", at)
    late = [("2022/09/03 04:05", "8000F4581", "ACH", at), ("2022/09/03 04:06", "8000F4582", "ACH", None),
            ("2022/09/04 04:05", "8000F4583", "ACH", dt.datetime(2022, 9, 4, 5)), first]
    daily.daily_refresh(wh, "2022-09-05", raw=made_up_inputs(spark, source, [first]))
    for _ in range(2):
        daily.daily_refresh(wh, "2022-09-05", raw=made_up_inputs(spark, source, [first, *late]))
        assert daily.read_bronze(wh).count() == 5
    got = daily.reload_late_days(wh, "2022-09-06 00:00:00", raw=made_up_inputs(spark, source, [first, *late]))
    assert {tuple(r) for r in got.collect()} == {(dt.date(2022, 9, 3), 2), (dt.date(2022, 9, 4), 1), (dt.date(2022, 9, 5), 1)}
    assert daily.reload_late_days(wh, "2022-09-06 00:00:00").count() == 0


def test_resume_redoes_what_its_own_run_left(spark, tmp_path):
    wh, source = Warehouse(spark, str(tmp_path)), data_dir("odd")
    rows = [(f"2022/09/0{d} 04:05", "8000F4580", "ACH", dt.datetime(2022, 9, d, 5)) for d in (3, 4)]
    daily.backfill(wh, "2022-09-03", "2022-09-04", raw=made_up_inputs(spark, source, rows))
    more = [(f"2022/09/0{d} 06:07", "8000F4581", "ACH", dt.datetime(2022, 9, 7, d)) for d in (3, 4)]
    daily.land_bronze(made_up_inputs(spark, source, rows + more), wh)
    # A second backfill that stopped after its first day.
    run_id = daily.begin_backfill(wh, "2022-09-03", "2022-09-04")
    daily.load_days(wh, ["2022-09-03"], run_id=run_id)
    assert daily.last_backfill(wh, "2022-09-03", "2022-09-04") == (run_id, {dt.date(2022, 9, 3)})
    daily.resume_backfill(wh, "2022-09-03", "2022-09-04")
    assert wh.read(daily.FACT).count() == 4


def test_jobs_store_the_same_rows_again(spark, tmp_path):
    for job in (jobs.silver_transactions_daily, jobs.hourly_transaction_patterns, jobs.dim_banks,
                jobs.bank_flow_matrix, jobs.parse_laundering_attempts):
        first, second = (sorted(map(str, job(spark, data_dir("odd"), root=str(tmp_path)).collect())) for _ in range(2))
        assert first and first == second, job.__name__
